"""Append-only error log shared by all cleaning jobs. Timestamps are in UTC."""

import traceback
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.named_table import CatalogTable
from tallyworks.sources.table import Table

SCHEMA = (
    "log_id bigint, error_message string, error_time timestamp_ntz, procedure_name string, "
    "batch_info string, error_number int, error_line int"
)
MAX_MESSAGE_LENGTH = 4000
MAX_BATCH_INFO_LENGTH = 200

_MAX_ATTEMPTS = 20


@contextmanager
def logging_failures(
    log: Table | CatalogTable, procedure_name: str, batch_info: str
) -> Iterator[None]:
    """Create the log table if needed. If the block raises, append one log row and re-raise the exception.

    DataFrames are lazily evaluated, so the block must include the write action, not just the transformations.
    """
    log.create_if_absent(StructType.fromDDL(SCHEMA))
    try:
        yield
    except Exception as error:
        details = {
            "error_message": (str(error) or type(error).__name__)[:MAX_MESSAGE_LENGTH],
            "procedure_name": procedure_name,
            "batch_info": batch_info[:MAX_BATCH_INFO_LENGTH],
            "error_number": getattr(error, "errno", None),
            "error_line": traceback.extract_tb(error.__traceback__)[-1].lineno,
        }
        append = (
            _append_to_catalog_table
            if isinstance(log, CatalogTable)
            else _append_to_published_table
        )
        try:
            append(log, details)
        except Exception as log_error:
            error.add_note(f"The failure could not be logged: {log_error}")
        raise


def _append_to_published_table(log: Table, details: dict) -> None:
    """Commit the row together with the next log ID using optimistic concurrency, retrying on write conflicts."""
    for _ in range(_MAX_ATTEMPTS):
        version = log.version()
        id_and_time = _get_next_id_and_time(
            version.notes.get("log_id"), version.notes.get("error_time")
        )
        with suppress(FileExistsError):
            log.append(
                _build_log_row(log.spark, details | id_and_time),
                notes=id_and_time,
                after=version,
            )
            return
    raise FileExistsError(f"{log.path} refused {_MAX_ATTEMPTS} new versions in a row")


def _append_to_catalog_table(log: CatalogTable, details: dict) -> None:
    """Append a row with the next log ID. Concurrent writers never lose rows, but may produce duplicate IDs."""
    last_id, last_time = log.read().agg(F.max("log_id"), F.max("error_time")).first()
    log.append(
        _build_log_row(
            log.spark,
            details
            | _get_next_id_and_time(last_id, last_time and last_time.isoformat()),
        )
    )


def _get_next_id_and_time(last_id: int | None, last_time: str | None) -> dict:
    now = datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
    return {"log_id": (last_id or 0) + 1, "error_time": max(now, last_time or now)}


def _build_log_row(spark: SparkSession, entry: dict) -> DataFrame:
    columns = (
        F.lit(entry[field.name]).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(SCHEMA)
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)
