"""Run a streaming query that writes to a versioned table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.sources.table import Table


def consume(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataFrame:
    """Process all input that has arrived since the last run, then stop and return the table's rows.

    The checkpoint is stored in the table's folder to keep the two together. On restart, Spark
    replays any unfinished micro-batch with the same batch ID, so `process_batch` must be
    idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
