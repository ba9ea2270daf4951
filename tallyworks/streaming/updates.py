"""Micro-batch handlers for the streaming jobs. Every table update is atomic and idempotent.

No stream uses a watermark, because revisions and older duplicates can arrive arbitrarily late. State
from earlier batches is therefore stored in tables, where its size is not limited. State tables that
grow with the input are partitioned, and each batch reads and rewrites only the affected partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.operators.dedup import Deduplicator
from tallyworks.operators.joins import skew_safe_join
from tallyworks.plans.businesses.oldest import find_oldest_businesses
from tallyworks.plans.retail.rules import normalize_currency
from tallyworks.plans.series import history, responses
from tallyworks.sources.table import Table
from tallyworks.workspace import materialize

DAILY_TOTALS_SCHEMA = (
    "order_day date, currency string, order_count bigint, total_amount double"
)
FAILURES_SCHEMA = (
    "series_id string, fetches bigint, failures bigint, last_status string, "
    "last_loaded_at timestamp_ntz, failures_since bigint"
)

_NUM_HASH_BUCKETS = 32
_IDS_PER_RANGE_BUCKET = 1_000_000
_NUM_RANGE_BUCKETS = 4096

_KEEP_FIRST_SUBMISSION = Deduplicator(key=["duplicate_key"], by=["order_id"])
# Counts never decrease, so the row with the highest count is the latest.
_KEEP_LATEST_STREAK = Deduplicator(key=["series_id"], by=["fetches"], highest=True)
KEEP_LATEST_WEEKLY_COUNTS = Deduplicator(
    key=["region", "week_start"],
    by=["infections", "admissions", "deaths"],
    highest=True,
)


def hash_bucket(key: Column | str) -> Column:
    """Return a hash partition expression for keys that arrive in arbitrary order."""
    return F.pmod(F.xxhash64(key), _NUM_HASH_BUCKETS)


def id_range_bucket(id_column: str) -> Column:
    """Return a range partition expression for mostly increasing IDs, so each batch affects few partitions."""
    return F.pmod(
        F.expr(f"coalesce({id_column}, 0) DIV {_IDS_PER_RANGE_BUCKET}"),
        _NUM_RANGE_BUCKETS,
    )


def update_daily_totals(
    pipeline: CleaningPipeline, orders_table: Table, totals_table: Table
) -> None:
    """Upsert incoming orders and recompute the daily totals for the affected months.

    Incrementing the totals would be incorrect, because a late-arriving first submission can replace an
    order with a different amount or currency.
    """
    incoming_df = pipeline.repaired.select(
        F.col("order_date").cast("date").alias("order_day"),
        pipeline.rules.duplicates.key_struct().alias("duplicate_key"),
        "order_id",
        normalize_currency(),
        "order_total",
    )
    month = F.year("order_day") * 100 + F.month("order_day")
    affected_months = orders_table.upsert_partitions(
        incoming_df, _KEEP_FIRST_SUBMISSION, month
    )
    is_affected = month.isin(affected_months)
    recomputed_df = (
        orders_table.read(affected_months)
        .filter(is_affected)
        .groupBy("order_day", "currency")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("order_total").alias("total_amount"),
        )
    )
    totals_table.replace(
        totals_table.read().filter(~is_affected).unionByName(recomputed_df)
    )


def update_failure_streaks(
    payloads_df: DataFrame, fetches_table: Table, streaks_table: Table
) -> None:
    """Upsert incoming fetch statuses and recompute the failure streaks for the affected series."""
    statuses_df = materialize(
        responses.get_fetch_statuses(responses.decode(payloads_df)), "fetch-statuses"
    )
    buckets = fetches_table.upsert_partitions(
        statuses_df, responses.ONE_DELIVERY, hash_bucket("series_id")
    )
    affected_series_df = statuses_df.select("series_id").distinct()
    fetches_df = skew_safe_join(
        fetches_table.read(buckets),
        affected_series_df,
        "series_id",
        "left_semi",
        spread_by="fetch_id",
    )
    streaks_table.upsert(
        history.compute_failure_streaks(fetches_df), _KEEP_LATEST_STREAK
    )


def get_oldest_businesses_by_continent(
    reports_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Return the oldest businesses per continent, each with its total `report_count`."""
    reports_df = reports_df.select(
        "country_code", "business", "year_founded", "report_count"
    )
    return (
        find_oldest_businesses(reports_df, countries_df, "continent")
        .groupBy("continent", "country_code", "business", "year_founded")
        .agg(F.sum("report_count").alias("report_count"))
    )


def update_oldest_businesses(
    businesses_df: DataFrame,
    batch_id: int,
    countries_df: DataFrame,
    oldest_table: Table,
) -> None:
    """Recompute the oldest businesses per continent from the stored and incoming rows.

    Report counts are additive, so the batch ID is committed with them and replayed batches are skipped.
    """
    if oldest_table.notes().get("batch_id", -1) >= batch_id:
        return
    incoming_df = businesses_df.withColumn("report_count", F.lit(1))
    candidates_df = oldest_table.read().unionByName(
        incoming_df, allowMissingColumns=True
    )
    oldest_table.replace(
        get_oldest_businesses_by_continent(candidates_df, countries_df),
        {"batch_id": batch_id},
    )
