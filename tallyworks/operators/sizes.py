"""Broadcast and partitioning decisions based on a DataFrame's input size. None triggers a Spark job."""

from pyspark.sql import DataFrame

UNKNOWN_BYTES = 2**63 - 1

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
# Compressed input size at which parsing time roughly equals task startup overhead.
_MIN_BYTES_PER_TASK = 256 << 10


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's inputs, or at least `UNKNOWN_BYTES` if Spark has no estimate."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the DataFrame's input is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition an input that is too small for Spark to split but expensive to process.

    The shuffle only pays off if it at least doubles the parallelism, so large inputs are returned unchanged.
    """
    size_bytes = input_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        rows.repartition(num_partitions, partition_column)
        if num_partitions >= 2 * num_splits
        else rows
    )
