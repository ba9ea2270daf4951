"""Helpers for staging intermediate tables on shared storage and replacing global windows with range partitions."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.expressions import array_literal
from tallyworks.workspace import materialize, new_temp_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_FILE = 50_000


def stage(
    rows: DataFrame, purpose: str, estimated_rows: int | None = None, **options: str
) -> DataFrame:
    """Write `rows` to shared storage and read them back, cleaning up the upstream shuffle files.

    Spark would otherwise keep those files until the next garbage collection, and a corpus is too large to store
    multiple copies of. Pass `estimated_rows` to coalesce a small, narrow table and avoid writing many small files.
    """
    if estimated_rows is not None:
        rows = rows.coalesce(max(1, math.ceil(estimated_rows / _ROWS_PER_FILE)))
    with shuffle_file_cleanup(rows.sparkSession):
        return materialize(rows, purpose, **options)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files on completion."""
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def staged_briefly(
    rows: DataFrame, purpose: str, **options: str
) -> Iterator[DataFrame]:
    """Materialize `rows` like `stage`, but delete the temporary directory on exit."""
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, purpose)
    with shuffle_file_cleanup(spark):
        rows.write.options(**options).parquet(temp_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def assign_range_partitions(rows: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Range-partition `rows` by `order_by` into task-sized partitions and add the partition id as `range_no`."""
    return stage(
        rows.repartitionByRange(*order_by).withColumn(
            "range_no", F.spark_partition_id()
        ),
        "ranges",
    )


def compute_range_offsets(partitioned: DataFrame, weight_col: str) -> list[int]:
    """Return the cumulative sum of `weight_col` before each `range_no`, followed by the grand total."""
    totals = dict(partitioned.groupBy("range_no").sum(weight_col).collect())
    return list(
        accumulate(
            (totals.get(range_no, 0) for range_no in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )


def with_offsets(
    rows: DataFrame, order_by: list[Column | str], weight_col: str
) -> DataFrame:
    """Add `offset`, the sum of `weight_col` over all preceding rows. The `order_by` ordering must have no ties."""
    partitioned = assign_range_partitions(rows, order_by)
    range_offsets = compute_range_offsets(partitioned, weight_col)
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        array_literal(range_offsets, "array<bigint>")[F.col("range_no")]
        + F.sum(weight_col).over(cumulative_window)
        - F.col(weight_col)
    )
    return partitioned.repartitionById(len(range_offsets) - 1, "range_no").withColumn(
        "offset", offset
    )
