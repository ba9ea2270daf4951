"""Change history of the series table: revisions, point-in-time snapshots and withdrawn values."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.dates import timestamp_ntz_literal
from tallyworks.functions.numbers import is_finite
from tallyworks.operators.hot_keys import compute_hot_key_splits
from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.sizes import fits_broadcast
from tallyworks.plans.series import responses
from tallyworks.plans.series.load import (
    KEY_COLUMNS,
    KEEP_LATEST_VALUE,
    LINEAGE_COLUMNS,
    OBSERVATION_COLUMNS,
    union_all_values,
    get_initial_values,
)
from tallyworks.workspace import materialize


def _fetch_order_window(*partition_columns: str) -> WindowSpec:
    """Return a window with the stored value first, then fetches in time order, each by descending position."""
    return Window.partitionBy(*partition_columns).orderBy(
        "fetched_at", "fetch_id", F.desc("pos")
    )


def _with_upsert_effect(observations: DataFrame, window: WindowSpec) -> DataFrame:
    is_duplicate = F.coalesce(
        F.lag("fetch_id").over(window) == F.col("fetch_id"), F.lit(False)
    )
    effect = (
        F.when(F.row_number().over(window) == 1, "inserted")
        .when(F.lag("obs_value").over(window) == F.col("obs_value"), "unchanged")
        .otherwise("updated")
    )
    return (
        observations.withColumn("repeated", is_duplicate)
        .filter("NOT repeated")
        .withColumn("effect", effect)
    )


def build_upsert_log(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per stored value and per date in each fetch, with its `effect`: inserted, updated or unchanged.

    Values are compared in a window partitioned by series and date. To limit skew, series with too many
    fetches are also partitioned by hour, with each partition seeded from the previous one's last value.
    """
    observations = union_all_values(stored, responses.decode_deduplicated(payloads))
    series_hash = F.xxhash64("series_id")
    hot_keys = (
        []
        if fits_broadcast(payloads)
        else list(compute_hot_key_splits(payloads, series_hash))
    )
    if not hot_keys:
        return _with_upsert_effect(observations, _fetch_order_window(*KEY_COLUMNS))

    is_hot_key = series_hash.isin(hot_keys)
    observations = observations.withColumn(
        "hour",
        F.when(
            is_hot_key, F.expr("unix_date(date(fetched_at)) * 24 + hour(fetched_at)")
        ),
    )
    next_hour = F.lead("hour").over(Window.partitionBy(*KEY_COLUMNS).orderBy("hour"))
    latest_per_hour = replace(KEEP_LATEST_VALUE, key=[*KEY_COLUMNS, "hour"]).apply(
        observations.filter(is_hot_key)
    )
    seed_rows = latest_per_hour.select(
        *OBSERVATION_COLUMNS, next_hour.alias("hour")
    ).filter(F.isnotnull("hour"))
    upsert_log = _with_upsert_effect(
        observations.unionByName(seed_rows, allowMissingColumns=True),
        _fetch_order_window(*KEY_COLUMNS, "hour"),
    )
    return upsert_log.filter("fetch_id IS NOT NULL OR hour IS NULL").drop("hour")


def count_upsert_effects(upsert_log: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged dates per fetch in the output of `build_upsert_log`."""
    counts = [
        F.count_if(F.col("effect") == e).alias(e)
        for e in ("inserted", "updated", "unchanged")
    ]
    return (
        upsert_log.filter(F.isnotnull("fetch_id"))
        .groupBy("fetch_id", "series_id")
        .agg(*counts)
    )


def build_revision_history(upsert_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from `build_upsert_log` output, with each `version` and its validity period."""
    window = _fetch_order_window(*KEY_COLUMNS)
    return upsert_log.filter("effect != 'unchanged'").select(
        *KEY_COLUMNS,
        F.row_number().over(window).alias("version"),
        "obs_value",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )


def get_values_as_of(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the value at `as_of` and the current value per series and date in `union_all_values` output."""
    version = F.struct(*LINEAGE_COLUMNS, "obs_value")
    was_available = F.isnull("fetched_at") | (
        F.col("fetched_at") <= timestamp_ntz_literal(as_of)
    )
    return (
        observations.groupBy(*KEY_COLUMNS)
        .agg(
            F.max(F.when(was_available, version)).alias("then"),
            F.max(version).alias("now"),
        )
        .filter(F.isnotnull("then"))
        .select(
            *KEY_COLUMNS,
            F.col("then.obs_value").alias("value_then"),
            F.col("now.obs_value").alias("value_now"),
        )
        .withColumn("revised", ~F.col("value_then").eqNullSafe(F.col("value_now")))
    )


def summarize_revisions(observations: DataFrame) -> DataFrame:
    """Summarize revisions from first to latest finite value for each series in `union_all_values` output.

    `mean_revision` covers only revised dates and shows whether initial estimates are biased low or high.
    """
    first_version_key = F.struct("fetched_at", "fetch_id", -F.col("pos"))
    revision = F.max_by("obs_value", F.struct(*LINEAGE_COLUMNS)) - F.min_by(
        "obs_value", first_version_key
    )
    return (
        observations.filter(is_finite("obs_value"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.nullifzero(revision).alias("revision"))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("date_count"),
            F.count("revision").alias("revised_dates"),
            F.avg("revision").alias("mean_revision"),
            F.max(F.abs("revision")).alias("largest_revision"),
        )
    )


def find_withdrawn_values(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Find current values that were `blanked` or `omitted` in their series' latest successful fetch."""
    records = decoded.filter(F.isnotnull("obs_date")).select(
        *OBSERVATION_COLUMNS,
        *LINEAGE_COLUMNS,
        F.when(F.isnull("obs_value"), F.col("fetch_id")).alias("blanked_by"),
    )
    # Compute both the current values and the null-value rows in a single pass over the responses.
    records = records.unionByName(get_initial_values(stored), allowMissingColumns=True)
    records = materialize(
        replace(KEEP_LATEST_VALUE, key=[*KEY_COLUMNS, "blanked_by"]).apply(records),
        "mentions",
    )
    null_records = records.filter(F.isnotnull("blanked_by")).select(
        *KEY_COLUMNS, "fetch_id", "blanked_by"
    )

    # The latest successful fetch overwrites every date it has a value for, so any current value
    # from another source has been withdrawn.
    latest_fetch_id = F.max(F.struct("fetched_at", "fetch_id")).over(
        Window.partitionBy("series_id")
    )["fetch_id"]
    reason = F.when(F.isnull("blanked_by"), "omitted").otherwise("blanked")
    return (
        records.filter(F.isnull("blanked_by"))
        .select(
            *OBSERVATION_COLUMNS,
            F.col("fetch_id").alias("origin"),
            latest_fetch_id.alias("fetch_id"),
        )
        .filter("fetch_id IS DISTINCT FROM origin")
        .join(null_records, [*KEY_COLUMNS, "fetch_id"], "left")
        .select(*OBSERVATION_COLUMNS, "fetch_id", reason.alias("reason"))
    )


def compute_failure_streaks(statuses: DataFrame) -> DataFrame:
    """Count each series' fetches, total failures and consecutive failures since its last successful load."""
    fetch_order = F.struct("fetched_at", "fetch_id")
    is_loaded = F.col("status") == "loaded"
    last_loaded = (
        statuses.filter(is_loaded)
        .groupBy("series_id")
        .agg(F.max(fetch_order).alias("last_loaded"))
    )
    return (
        skew_safe_join(statuses, last_loaded, "series_id", "left", spread_by="fetch_id")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~is_loaded).alias("failures"),
            F.max_by("status", fetch_order).alias("last_status"),
            F.max("last_loaded.fetched_at").alias("last_loaded_at"),
            F.count_if(
                F.isnull("last_loaded") | (fetch_order > F.col("last_loaded"))
            ).alias("failures_since"),
        )
    )
