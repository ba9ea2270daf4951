"""Maintain the series table, which holds one value per series and date, through upserts.

Each row records its source fetch, and the latest fetch takes precedence regardless of arrival order.
Loads are therefore idempotent and order-independent. Rows are never deleted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.dedup import Deduplicator
from tallyworks.plans.series import responses
from tallyworks.sources.table import Table
from tallyworks.workspace import materialize

KEY_COLUMNS = ["series_id", "obs_date"]
OBSERVATION_COLUMNS = [*KEY_COLUMNS, "obs_value"]
LINEAGE_COLUMNS = ["fetched_at", "fetch_id", "pos"]
KEEP_LATEST_VALUE = Deduplicator(key=KEY_COLUMNS, by=LINEAGE_COLUMNS, highest=True)


def get_initial_values(stored_df: DataFrame) -> DataFrame:
    """Return the stored values with null lineage columns, so that any fetched value overrides them."""
    return stored_df.select(
        *OBSERVATION_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("int").alias("pos"),
    )


def union_all_values(stored_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Union the stored values with all valid fetched values, including lineage columns."""
    return get_initial_values(stored_df).unionByName(responses.observations(decoded_df))


def get_current_values(stored_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return the latest value per series and date, as the series table would hold it after the load."""
    return KEEP_LATEST_VALUE.apply(union_all_values(stored_df, decoded_df))


@dataclass(frozen=True)
class SeriesTables:
    """The published series table in `output_dir`, and the log of the fetches loaded into it."""

    spark: SparkSession
    output_dir: str

    @property
    def series(self) -> Table:
        return Table(self.spark, f"{self.output_dir}/series")

    @property
    def fetch_log(self) -> Table:
        return Table(self.spark, f"{self.output_dir}/fetch_log")

    def create_if_absent(self, stored_df: DataFrame) -> None:
        self.series.create_if_absent(get_initial_values(stored_df))

    def load(self, payloads_df: DataFrame) -> None:
        """Atomically upsert the valid rows of responses not yet in the fetch log, then log each fetch's status."""
        if self.fetch_log.version():
            fetch_ids_df = payloads_df.select("fetch_id").distinct()
            new_ids_df = materialize(
                fetch_ids_df.join(self.fetch_log.read(), "fetch_id", "left_anti"),
                "new-fetches",
            )
            if new_ids_df.isEmpty():
                return
            payloads_df = payloads_df.join(new_ids_df, "fetch_id", "left_semi")
        decoded_df = materialize(responses.decode(payloads_df), "decoded")
        self.series.upsert(responses.observations(decoded_df), KEEP_LATEST_VALUE)
        self.fetch_log.upsert(
            responses.get_fetch_statuses(decoded_df), responses.ONE_DELIVERY
        )

    def values(self) -> DataFrame:
        return self.series.read().select(*OBSERVATION_COLUMNS)


def compute_catalog_coverage(
    catalog_df: DataFrame, stored_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Return the fetch counts, row count, date range and coverage status for each catalog series."""
    fetch_counts_df = payloads_df.groupBy("series_id").agg(
        F.count_distinct("fetch_id").alias("fetches")
    )
    values_df = union_all_values(stored_df, responses.decode(payloads_df))
    # For each series, one row per fetch that has a valid value, and one row per date.
    grouped_df = values_df.groupingSets(
        [["series_id", "fetch_id"], KEY_COLUMNS], *KEY_COLUMNS, "fetch_id"
    ).count()
    series_stats_df = grouped_df.groupBy("series_id").agg(
        F.count("fetch_id").alias("loaded_fetches"),
        F.count("obs_date").alias("row_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    coverage_status = (
        F.when(F.col("fetches") == 0, "never_fetched")
        .when(F.col("loaded_fetches") == 0, "never_loaded")
        .otherwise("loaded")
    )
    return (
        catalog_df.select("series_id")
        .join(fetch_counts_df, "series_id", "left")
        .join(series_stats_df, "series_id", "left")
        .fillna(0, ["fetches", "loaded_fetches", "row_count"])
        .withColumn("coverage", coverage_status)
    )
