"""Streaming entry points. Each incrementally reads one raw table from `data_dir`.

Each call processes the files added since the last call with the same `output_dir`, in micro-batches of
`files_per_batch`, and returns the target table. Results are independent of arrival order, batch
boundaries and restarts, provided all runs use the same `run_time` to fill missing timestamps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.cleaning import CleaningPipeline, CleaningRules
from tallyworks.plans.patients.trends import weekly_counts
from tallyworks.plans.retail.rules import CUSTOMERS, ORDER_ITEMS, ORDERS
from tallyworks.plans.series.load import SeriesTables
from tallyworks.run_times import default_run_time
from tallyworks.sources.raw import read_table, read_tables, stream_table
from tallyworks.sources.table import Table
from tallyworks.streaming import updates
from tallyworks.streaming.runner import consume
from tallyworks.workspace import resolve_output_folder


def refresh_series_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load responses into the `series` table and record failed fetches in `fetch_log`."""
    tables = SeriesTables(spark, resolve_output_folder(spark, output_dir))
    tables.create_if_absent(read_table(spark, data_dir, "series_stored"))
    payloads_df = stream_table(spark, data_dir, "series_payloads", files_per_batch)
    consume(payloads_df, tables.series, lambda batch_df, _: tables.load(batch_df))
    return tables.values()


def stream_series_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the number of failed fetches since the last successful fetch for each series."""
    folder = resolve_output_folder(spark, output_dir)
    fetches_table = Table(spark, f"{folder}/seen_fetches")
    streaks_table = Table(spark, f"{folder}/series_failures")
    streaks_table.create_if_absent(StructType.fromDDL(updates.FAILURES_SCHEMA))
    payloads_df = stream_table(spark, data_dir, "series_payloads", files_per_batch)
    return consume(
        payloads_df,
        streaks_table,
        lambda batch_df, _: updates.update_failure_streaks(
            batch_df, fetches_table, streaks_table
        ),
    )


def _run_cleaning_stream(
    rules: CleaningRules,
    partition_expr: Column,
    raw_df: DataFrame,
    output_dir: str | None,
    run_time: datetime | None = None,
) -> DataFrame:
    spark = raw_df.sparkSession
    repaired_df = CleaningPipeline(
        raw_df, rules, run_time or default_run_time()
    ).repaired
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/{rules.table}")
    table.create_if_absent(repaired_df.schema)
    return consume(
        repaired_df,
        table,
        lambda batch_df, _: table.upsert_partitions(
            batch_df, rules.duplicates, partition_expr
        ),
    )


def stream_clean_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming customers. A late-arriving older account replaces the stored one."""
    raw_df = stream_table(spark, data_dir, CUSTOMERS.table, files_per_batch)
    partition_expr = updates.hash_bucket(CUSTOMERS.duplicates.key_struct())
    return _run_cleaning_stream(CUSTOMERS, partition_expr, raw_df, output_dir, run_time)


def stream_clean_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming order items and deduplicate them across micro-batches."""
    raw_df = stream_table(spark, data_dir, ORDER_ITEMS.table, files_per_batch)
    return _run_cleaning_stream(
        ORDER_ITEMS, updates.id_range_bucket("order_id"), raw_df, output_dir
    )


def stream_daily_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Maintain daily order counts and amounts, handling late-arriving and duplicate orders."""
    folder, run_time = (
        resolve_output_folder(spark, output_dir),
        run_time or default_run_time(),
    )
    orders_table = Table(spark, f"{folder}/kept_orders")
    totals_table = Table(spark, f"{folder}/daily_order_totals")
    totals_table.create_if_absent(StructType.fromDDL(updates.DAILY_TOTALS_SCHEMA))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates.update_daily_totals(
            CleaningPipeline(batch_df, ORDERS, run_time), orders_table, totals_table
        )

    return consume(
        stream_table(spark, data_dir, ORDERS.table, files_per_batch),
        totals_table,
        process_batch,
    )


def stream_covid_weekly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly infection, admission and death counts per region as case reports arrive."""
    counts_df = weekly_counts(
        stream_table(spark, data_dir, "covid_patients", files_per_batch)
    )
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/covid_weekly_counts"
    )
    table.create_if_absent(counts_df.schema)
    return consume(
        counts_df,
        table,
        lambda batch_df, _: table.upsert(batch_df, updates.KEEP_LATEST_WEEKLY_COUNTS),
        "update",
    )


def stream_oldest_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the oldest businesses per continent, seeded from `businesses` and updated from `new_businesses`."""
    businesses_df, countries_df = read_tables(
        spark, data_dir, "businesses", "countries"
    )
    oldest_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/oldest_businesses"
    )
    reports_df = businesses_df.withColumn("report_count", F.lit(1))
    oldest_table.create_if_absent(
        updates.get_oldest_businesses_by_continent(reports_df, countries_df)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates.update_oldest_businesses(batch_df, batch_id, countries_df, oldest_table)

    return consume(
        stream_table(spark, data_dir, "new_businesses", files_per_batch),
        oldest_table,
        process_batch,
    )
