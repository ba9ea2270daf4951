"""Ingest business source data into published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.numbering import number_rows
from tallyworks.plans.businesses.oldest import COLUMNS, union_businesses
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.raw import SCHEMAS
from tallyworks.sources.table import Table

SOURCE_TABLES = ("businesses", "new_businesses", "countries", "categories")

_ID_SORT_COLUMNS = ["year_founded", "business", "country_code", "category_code"]


def read_source_tables(
    spark: SparkSession,
    data_dir: str,
    line_ending: str | None = None,
    splittable: bool = False,
) -> list[DataFrame]:
    """Read the four source tables, each from the file or directory `<data_dir>/<name>.csv`."""
    return [
        read_csv(
            spark, f"{data_dir}/{name}.csv", SCHEMAS[name], line_ending, splittable
        )
        for name in SOURCE_TABLES
    ]


def combine_source_tables(
    businesses: DataFrame,
    new_businesses: DataFrame,
    countries: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Union both business tables and look up category and country names, which are null for unmatched codes."""
    df = union_businesses(businesses, new_businesses)
    for lookup_df, join_key in (
        (categories, "category_code"),
        (countries, "country_code"),
    ):
        df = skew_safe_join(df, lookup_df, join_key, "left", keys_like=businesses)
    return df.select(
        "source",
        "business",
        "year_founded",
        "category_code",
        "category",
        "country_code",
        "country",
        "continent",
    )


def append_with_ids(table: Table, businesses: DataFrame, source: str) -> Table:
    """Append rows from files that have not been loaded yet, assigning the next `business_id` values.

    Each file is identified by its source, name and row checksum, and is recorded in the same commit as its
    rows. Loads are therefore idempotent, while a new or changed file is appended as a new batch. Rows with
    no input file are treated as a single file.
    """
    table.create_if_absent(
        StructType.fromDDL(
            f"business_id bigint, source string, {SCHEMAS['businesses']}"
        )
    )
    version = table.version()
    loaded_file_ids = set(version.notes.get("files", []))
    df = businesses.select(
        F.substring_index(F.input_file_name(), "/", -1).alias("file"), *COLUMNS
    )
    checksum = F.sum(F.xxhash64(F.to_json(F.struct(*COLUMNS))).cast("decimal(20, 0)"))
    files_by_id = {
        f"{source}/{name}:{digest}": name
        for name, digest in df.groupBy("file").agg(checksum).collect()
    }
    new_files = [
        name for file_id, name in files_by_id.items() if file_id not in loaded_file_ids
    ]
    if not new_files:
        return table
    (max_id,) = (
        table.read().agg(F.max("business_id")).first() if version.folders else (None,)
    )
    df = df.filter(F.col("file").isin(new_files)).select(
        F.lit(source).alias("source"), *COLUMNS
    )
    numbered_df = number_rows(
        df, _ID_SORT_COLUMNS, "business_id", start=(max_id or 0) + 1
    )
    return table.append(
        numbered_df,
        {"files": sorted(loaded_file_ids | files_by_id.keys())},
        after=version,
    )
