"""Check that streaming jobs converge to the batch result regardless of arrival order, batching and restarts."""

import os
import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.series import plain_sql as series_sql
from tallyworks.sources.raw import SchemaError
from tallyworks.sources.table import Table
from tallyworks.streaming import jobs, plain_sql, runner
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_result,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
)

STREAMED_TABLES = {
    "refresh_series_stream": "series_payloads",
    "stream_series_failures": "series_payloads",
    "stream_clean_customers": "retail_customers",
    "stream_clean_order_items": "retail_order_items",
    "stream_daily_order_totals": "retail_orders",
    "stream_covid_weekly_counts": "covid_patients",
    "stream_oldest_businesses": "new_businesses",
}


def write_input_file(data_dir: Path, table: str, rows: list, days_old: int = 0) -> None:
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), file_path)
    os.utime(file_path, (time.time() - days_old * 86_400,) * 2)


def consume_and_crash(stream, table, apply_batch, *options):
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""

    def apply_then_crash(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise OSError("the power is cut")

    return runner.consume(stream, table, apply_then_crash, *options)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_recovers_from_crash_and_processes_year_old_file(
    spark, tmp_path, monkeypatch, name, table
):
    tables = make_edge_case_tables(seed=2)
    rows = tables.pop(table)
    Random(0).shuffle(rows)
    job = getattr(jobs, name)
    sql = getattr(plain_sql, name.upper())
    raw_dir = tmp_path / "raw"

    def run_job():
        return job(spark, str(raw_dir), str(tmp_path / "out"), files_per_batch=1)

    write_input_file(raw_dir, table, rows[0::3])
    write_tables(raw_dir, **tables)
    assert_same_result(run_job(), run_duckdb_sql(sql, str(raw_dir)))

    write_input_file(raw_dir, table, rows[1::3])
    write_input_file(raw_dir, table, rows[2::3], days_old=365)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the power is cut"
    ):
        patch.setattr(jobs, "consume", consume_and_crash)
        run_job()
    assert_same_result(run_job(), run_duckdb_sql(sql, str(raw_dir)))

    version_files = set(tmp_path.glob("out/*/versions/*.json"))
    run_job()
    assert set(tmp_path.glob("out/*/versions/*.json")) == version_files


def test_series_refresh_logs_every_fetch(spark, odd_dir, tmp_path):
    jobs.refresh_series_stream(spark, odd_dir, str(tmp_path))
    fetch_log_df = Table(spark, f"{tmp_path}/fetch_log").read()
    assert_same_result(
        fetch_log_df, run_duckdb_sql(series_sql.SERIES_FETCH_STATUS, odd_dir)
    )


def test_late_original_order_removes_duplicate_from_previous_currency_total(
    spark, tmp_path
):
    def ingest_and_get_totals(*orders):
        write_input_file(tmp_path, "retail_orders", list(orders))
        return [
            row[1:]
            for row in collect_sorted_rows(
                jobs.stream_daily_order_totals(spark, str(tmp_path), str(tmp_path))
            )
        ]

    next_day_order = (9, 1, "2020-01-02", "paid", 1.0, "USD")
    assert ingest_and_get_totals(
        (5, 1, "2020-01-01", "paid", 123456.7, "eur "), next_day_order
    ) == [("EUR", 1, 123456.7), ("USD", 1, 1)]
    assert ingest_and_get_totals((2, 1, "2020-01-01", "paid", 123457.2, "GBP")) == [
        ("GBP", 1, 123457.2),
        ("USD", 1, 1),
    ]
    assert ingest_and_get_totals() == [("GBP", 1, 123457.2), ("USD", 1, 1)]


def test_single_day_batch_does_not_read_other_month_partitions(spark, tmp_path):
    def ingest_and_get_totals(*orders):
        write_input_file(tmp_path, "retail_orders", list(orders))
        return [
            row[2:]
            for row in collect_sorted_rows(
                jobs.stream_daily_order_totals(spark, str(tmp_path), str(tmp_path))
            )
        ]

    assert ingest_and_get_totals(
        (1, 1, "2020-01-31", "paid", 1.0), (2, 1, "2020-02-01", "paid", 2.0)
    ) == [(1, 1), (1, 2)]
    (january_file,) = tmp_path.glob("kept_orders/data/*/*=202001/*.parquet")
    january_file.write_text("made up for the test: reading this file would fail")
    assert ingest_and_get_totals((3, 2, "2020-02-01", "paid", 4.0)) == [(1, 1), (2, 6)]


def test_stream_accepts_empty_directory_and_rejects_file_with_missing_columns(
    spark, tmp_path
):
    landing_dir = tmp_path / "retail_customers.parquet"
    landing_dir.mkdir()
    assert jobs.stream_clean_customers(spark, str(tmp_path), str(tmp_path)).count() == 0
    pq.write_table(
        make_arrow_table("retail_customers", [(1, "Al")]).drop_columns("email"),
        landing_dir / "0.parquet",
    )
    with pytest.raises(SchemaError, match="email is missing"):
        jobs.stream_clean_customers(spark, str(tmp_path), str(tmp_path))
