"""Lossless CSV reading and writing.

The dialect is UTF-8 with a header. Quotes are escaped by doubling, backslashes are literal, and surrounding
whitespace and quoted line breaks are preserved. An empty field is null, and `""` is an empty string.
"""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable, so it is read by a single task and must stay small.
_ROWS_PER_FILE = 2_000_000
_HEADER_BYTES = 1 << 16


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write the DataFrame to a new directory of CSV files."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(output_dir)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_ending: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. A header mismatch or malformed record fails the job that reads it.

    If `line_ending` is not set, it is detected from the first file's header. Set `splittable` to read large
    files in parallel, but only if no value contains a line break.
    """
    line_options = (
        {}
        if splittable
        else {
            "multiLine": True,
            "lineSep": line_ending or _detect_line_ending(spark, path),
        }
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        **line_options,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Empty fields are null regardless of this option; the default would also read `""` as null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path)


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    for uri in sorted(spark.read.text(path).inputFiles()):
        if header_match := re.match(
            rb"[^\0\r\n]*(\r?\n)", files.read_bytes(spark, unquote(uri), _HEADER_BYTES)
        ):
            return header_match[1].decode()
    return "\n"
