"""Ingest raw API responses into the landing directory for downstream loads."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.service import (
    OBSERVATIONS_URL,
    Service,
    http_service,
    request_series,
)


def ingest_responses(
    catalog: DataFrame,
    landing_dir: str,
    api_key: str | None,
    service: Service = http_service,
    url: str = OBSERVATIONS_URL,
    max_connections: int | None = None,
) -> DataFrame:
    """Fetch every catalog series, append the responses to `landing_dir` and read back this run's rows.

    The written files have the `series_payloads` columns, plus `run_id` and an `error` for requests
    with no response. `outcome` in the result is `fetched`, `http_error` or `no_response`.
    """
    run_id = uuid.uuid4().hex
    responses = request_series(catalog, api_key, service, url, max_connections).select(
        F.shiftrightunsigned(F.xxhash64(F.lit(run_id), "series_id"), 1).alias(
            "fetch_id"
        ),
        "*",
        F.lit(run_id).alias("run_id"),
    )
    responses.write.mode("append").parquet(landing_dir)

    outcome = (
        F.when(F.isnull("http_status"), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .otherwise("fetched")
    )
    stored_responses = catalog.sparkSession.read.schema(responses.schema).parquet(
        landing_dir
    )
    return stored_responses.filter(F.col("run_id") == run_id).select(
        "series_id", "fetched_at", outcome.alias("outcome"), "http_status", "body"
    )
