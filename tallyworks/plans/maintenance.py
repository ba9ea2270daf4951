"""Entry points for inspecting and maintaining published tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.series.publish import PublishedSeries
from tallyworks.sources.table import Table


def show_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return Table(spark, path).read()


def show_series(spark: SparkSession, published_in: str, table_name: str) -> DataFrame:
    """Read a single published series as a two-column table."""
    return PublishedSeries(spark, published_in).read(table_name)


def compact_table(spark: SparkSession, path: str) -> DataFrame:
    """Compact a table with many appends or partitions into a single plain Parquet folder."""
    return Table(spark, path).compact().read()


def unused_folders(spark: SparkSession, path: str) -> DataFrame:
    """List a table's unreferenced data folders, which can be deleted once no job is reading or writing them."""
    return spark.createDataFrame(
        [(folder,) for folder in Table(spark, path).unused_folders()], "folder string"
    )
