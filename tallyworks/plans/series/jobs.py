"""Job entry points for the economic series. Each job reads its input from `data_dir` and returns a DataFrame.

`series_payloads` holds the raw API responses, `series_stored` the initial values that predate them, and
`series_catalog` the series to ingest. Jobs with an `output_dir` publish tables there.

Jobs that need the current values read them from the `loaded_in` directory, which `load_series` or
`refresh_series_stream` maintains. If it is not set, they recompute the values from all responses.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.plans.calendar.dimension import FIRST_DAY, LAST_DAY
from tallyworks.plans.retail.rules import ORDERS
from tallyworks.plans.series import analysis, export, forecast, history, load, responses
from tallyworks.plans.series.catalog import build_indicator_catalog
from tallyworks.plans.series.fetch import ingest_responses
from tallyworks.plans.series.own_tables import SeriesDatabase
from tallyworks.plans.series.publish import PublishedSeries
from tallyworks.run_times import default_as_of, default_run_time
from tallyworks.sources.database import Database, embedded_database
from tallyworks.sources.raw import SCHEMAS, read_table, table_path
from tallyworks.sources.service import OBSERVATIONS_URL, Service, http_service
from tallyworks.sources.table import Table
from tallyworks.workspace import materialize, resolve_output_folder


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def _read_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_stored")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_payloads")


def _read_decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.decode(_read_payloads(spark, data_dir))


def _read_current_values(
    spark: SparkSession, data_dir: str, loaded_in: str | None
) -> DataFrame:
    if loaded_in:
        return load.SeriesTables(spark, loaded_in).values()
    return load.get_current_values(
        _read_stored_values(spark, data_dir), _read_decoded_payloads(spark, data_dir)
    )


def _read_finite_values(
    spark: SparkSession, data_dir: str, loaded_in: str | None
) -> DataFrame:
    return analysis.filter_finite_values(
        _read_current_values(spark, data_dir, loaded_in)
    )


# Ingestion, loading and export


def init_series_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize `data_dir` with the built-in catalog and an empty `series_stored`, skipping existing tables."""
    build_indicator_catalog(spark).write.mode("ignore").parquet(
        table_path(data_dir, "series_catalog")
    )
    empty_df = spark.createDataFrame([], SCHEMAS["series_stored"])
    empty_df.write.mode("ignore").parquet(table_path(data_dir, "series_stored"))
    return _read_catalog(spark, data_dir)


def fetch_series(
    spark: SparkSession,
    data_dir: str,
    api_key: str | None,
    service: Service = http_service,
    url: str = OBSERVATIONS_URL,
    connections: int | None = None,
) -> DataFrame:
    """Fetch every catalog series once and append the raw responses to `series_payloads`."""
    landing_dir = table_path(data_dir, "series_payloads")
    return ingest_responses(
        _read_catalog(spark, data_dir), landing_dir, api_key, service, url, connections
    )


def load_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid observations from every ingested response into the `series` table.

    The table is seeded from `series_stored`. Each fetch's status is recorded in the `fetch_log` table.
    """
    tables = load.SeriesTables(spark, resolve_output_folder(spark, output_dir))
    tables.create_if_absent(_read_stored_values(spark, data_dir))
    tables.load(_read_payloads(spark, data_dir))
    return tables.values()


def publish_series_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_in: str | None = None,
) -> DataFrame:
    """Publish each catalog series under its own table name, value column and type.

    Use `show_series` to read one. An integer series with a value that overflows 32 bits is skipped entirely
    and listed in the `unpublished_series` table.
    """
    published = PublishedSeries(spark, resolve_output_folder(spark, output_dir))
    return published.publish(
        _read_catalog(spark, data_dir), _read_current_values(spark, data_dir, loaded_in)
    ).read_all()


def export_series_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    database_table: str = "series_values",
    loaded_in: str | None = None,
    id_type: str = export.DEFAULT_ID_TYPE,
) -> DataFrame:
    """Upsert the current values into a database table and return the table's contents.

    A new table is seeded from `series_stored` and uses `id_type` as the SQL type of `series_id`.
    If `database` is not set, the job does a dry run against an embedded database.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            exported_df = export_series_to_database(
                spark, data_dir, embedded_db, database_table, loaded_in, id_type
            )
            return materialize(exported_df, "delivered")
    table = export.series_table(spark, database, database_table, id_type)
    if table.create_if_absent():
        export.deliver(_read_stored_values(spark, data_dir), table)
    export.deliver(_read_current_values(spark, data_dir, loaded_in), table)
    return table.read()


def series_etl_to_database(
    spark: SparkSession,
    data_dir: str,
    api_key: str | None,
    database: Database,
    series_id: str | None = None,
    service: Service = http_service,
    url: str = OBSERVATIONS_URL,
) -> DataFrame:
    """Fetch one or all catalog series, upsert each into its own database table, and report each load's result.

    Missing tables are created with the series' value column and type, and seeded from `series_stored`.
    """
    catalog_df = _read_catalog(spark, data_dir)
    if series_id is not None:
        catalog_df = catalog_df.filter(catalog_df["series_id"] == series_id)
    return SeriesDatabase(spark, database).refresh(
        catalog_df, _read_stored_values(spark, data_dir), api_key, service, url
    )


# Response parsing and data quality


def series_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status or failure reason for each ingested response, with its row counts."""
    return responses.get_fetch_statuses(_read_decoded_payloads(spark, data_dir))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the responses into typed observations, keeping each fetch's version of each date."""
    return responses.observations(
        responses.decode_deduplicated(_read_payloads(spark, data_dir))
    )


def rejected_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid observations with their raw text and rejection reason."""
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/rejected_observations"
    )
    return table.replace(
        responses.get_rejected_observations(_read_payloads(spark, data_dir))
    ).read()


def series_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load coverage per catalog series, showing which were never fetched, never loaded or have no rows."""
    return load.compute_catalog_coverage(
        _read_catalog(spark, data_dir),
        _read_stored_values(spark, data_dir),
        _read_payloads(spark, data_dir),
    )


# History


def series_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged observation dates for each fetch."""
    return history.count_upsert_effects(
        history.build_upsert_log(
            _read_stored_values(spark, data_dir), _read_payloads(spark, data_dir)
        )
    )


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each observation with its validity period (SCD Type 2)."""
    return history.build_revision_history(
        history.build_upsert_log(
            _read_stored_values(spark, data_dir), _read_payloads(spark, data_dir)
        )
    )


def series_as_of(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Return a point-in-time snapshot of the series table as of `moment`, alongside the current values."""
    values_df = load.union_all_values(
        _read_stored_values(spark, data_dir), _read_decoded_payloads(spark, data_dir)
    )
    return history.get_values_as_of(values_df, moment or default_as_of())


def series_withdrawn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that remain in the table but are no longer published by the source."""
    return history.find_withdrawn_values(
        _read_stored_values(spark, data_dir), _read_decoded_payloads(spark, data_dir)
    )


def series_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of each series' revisions, relative to its first published values."""
    return history.summarize_revisions(
        load.union_all_values(
            _read_stored_values(spark, data_dir),
            _read_decoded_payloads(spark, data_dir),
        )
    )


# Analysis


def series_latest_values(
    spark: SparkSession, data_dir: str, loaded_in: str | None = None
) -> DataFrame:
    """Return each catalog series' latest value, its change from the previous value, and its range."""
    return analysis.get_latest_values(
        _read_catalog(spark, data_dir), _read_finite_values(spark, data_dir, loaded_in)
    )


def find_series_gaps(
    spark: SparkSession, data_dir: str, loaded_in: str | None = None
) -> DataFrame:
    """Find gaps in each series based on its inferred frequency."""
    return analysis.find_gaps(_read_finite_values(spark, data_dir, loaded_in))


def series_growth_rates(
    spark: SparkSession, data_dir: str, loaded_in: str | None = None
) -> DataFrame:
    """Compute period-on-period and year-on-year growth for every observation."""
    return analysis.compute_growth_rates(
        _read_finite_values(spark, data_dir, loaded_in)
    )


def series_quarterly_values(
    spark: SparkSession, data_dir: str, loaded_in: str | None = None
) -> DataFrame:
    """Resample all series to a quarterly grain."""
    return analysis.resample_quarterly(_read_finite_values(spark, data_dir, loaded_in))


def series_on_calendar(
    spark: SparkSession,
    data_dir: str,
    loaded_in: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Align all series to the daily calendar by forward-filling the latest observation."""
    return analysis.forward_fill_daily(
        _read_finite_values(spark, data_dir, loaded_in), first_day, last_day
    )


def series_order_correlation(
    spark: SparkSession,
    data_dir: str,
    loaded_in: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Correlate each series with the monthly count of cleaned retail orders."""
    orders_pipeline = CleaningPipeline(
        read_table(spark, data_dir, ORDERS.table),
        ORDERS,
        run_time or default_run_time(),
    )
    return analysis.correlate_with_orders(
        _read_finite_values(spark, data_dir, loaded_in), orders_pipeline.cleaned
    )


def find_correlated_series_pairs(
    spark: SparkSession,
    data_dir: str,
    loaded_in: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    threshold: float = 0.9,
) -> DataFrame:
    """Find pairs of series whose monthly changes are correlated."""
    return analysis.similar_pairs(
        _read_finite_values(spark, data_dir, loaded_in), first_day, last_day, threshold
    )


def series_trend_fit(
    spark: SparkSession, data_dir: str, loaded_in: str | None = None
) -> DataFrame:
    """Fit a linear trend to each series and extrapolate it one year ahead."""
    return analysis.fit_linear_trends(_read_finite_values(spark, data_dir, loaded_in))


def series_forecast_backtest(
    spark: SparkSession, data_dir: str, loaded_in: str | None = None, horizon: int = 6
) -> DataFrame:
    """Fit a forecast model for each series and backtest it on the most recent observations."""
    return forecast.backtest(_read_finite_values(spark, data_dir, loaded_in), horizon)
