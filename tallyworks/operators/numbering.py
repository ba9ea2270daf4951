"""Sort and number rows that have no unique key, without a global window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import materialize


def tag_duplicate_rows(df: DataFrame, tag_column: str) -> DataFrame:
    """Add a unique tag to each row so that duplicates can be distributed across tasks.

    Sorting within partitions first keeps the tags deterministic across task retries.
    """
    return df.sortWithinPartitions(*df.columns).withColumn(
        tag_column, F.monotonically_increasing_id()
    )


def sort_with_salt(df: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Sort by `sort_columns`, salting ties so that they can span multiple partitions."""
    return tag_duplicate_rows(df, "_copy").orderBy(*sort_columns, "_copy").drop("_copy")


def number_rows(
    df: DataFrame, sort_columns: list[str], id_column: str, start: int = 1
) -> DataFrame:
    """Prepend `id_column` with consecutive IDs from `start`, ordered by `sort_columns` ascending, nulls first.

    Rows are sorted once, in parallel, and numbered within each partition. Each partition is then offset
    by the row count of the preceding ones, so only one count per partition is collected. `sort_columns`
    should leave no ties between distinct rows.
    """
    sorted_df = sort_with_salt(df, sort_columns).select(
        *df.columns,
        F.spark_partition_id().alias("_partition"),
        F.monotonically_increasing_id().alias("_place"),
    )
    sorted_df = materialize(sorted_df, "sorted-rows")
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = F.get(F.lit(offsets), "_partition")
    return sorted_df.select((F.col("_place") + offset).alias(id_column), *df.columns)
