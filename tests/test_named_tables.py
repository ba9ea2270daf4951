"""Tests for in-place catalog table cleaning, time-zone-aware timestamps, and defaulting the run time to now."""

import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.retail import jobs
from tallyworks.run_times import RUN_TIME_ENV_VAR
from tallyworks.sources.named_table import CatalogTable
from tallyworks.sources.raw import SchemaError
from tallyworks.streaming.jobs import stream_clean_customers
from tests.support import make_raw_df, collect_sorted_rows

# Both map to the same New York local time, in the hour that repeats when DST ends.
DST_AMBIGUOUS_TIMES_UTC = ["2020-11-01 05:30:00", "2020-11-01 06:30:00"]


def as_utc(df, column):
    return df.withColumn(
        column, F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")
    )


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    """Unset the run time override, create an empty catalog schema and return its name."""
    monkeypatch.delenv(RUN_TIME_ENV_VAR)
    schema_name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema_name} LOCATION '{tmp_path}/the shop'")
    return schema_name


def test_in_place_cleaning_preserves_schema_and_defaults_to_current_time(
    strict_spark, shop
):
    orders = [
        (i, 7, timestamp, "\tpaid", 1.0)
        for i, timestamp in enumerate([*DST_AMBIGUOUS_TIMES_UTC * 2, None])
    ]
    orders = as_utc(
        make_raw_df(strict_spark, "retail_orders", orders), "order_date"
    ).withColumn("note", F.lit("kept"))
    products = make_raw_df(
        strict_spark,
        "retail_products",
        [(1, "A", None, None, " 1.50", "n/a"), (2, "a")],
    )
    orders.write.saveAsTable(f"{shop}.orders")
    products.write.saveAsTable(f"{shop}.products")

    start_time = datetime.now(UTC)
    for _ in range(2):
        table_names = {
            "orders": f"{shop}.orders",
            "products": f"{shop}.products",
            "error_log": f"{shop}.log",
        }
        assert collect_sorted_rows(
            jobs.clean_named_tables(strict_spark, **table_names), "rows_out"
        ) == [(1,), (3,)]
    cleaned_orders, cleaned_products, error_log = map(
        strict_spark.table, table_names.values()
    )
    assert (cleaned_orders.dtypes, cleaned_products.dtypes, error_log.count()) == (
        orders.dtypes,
        products.dtypes,
        0,
    )
    assert collect_sorted_rows(cleaned_orders, "order_id", "status", "note") == [
        (i, "paid", "kept") for i in (0, 1, 4)
    ]
    ((filled_time,),) = collect_sorted_rows(
        cleaned_orders.filter("order_id = 4"), "order_date"
    )
    assert start_time <= filled_time <= datetime.now(UTC)
    local_time = filled_time.astimezone().replace(tzinfo=None)
    assert collect_sorted_rows(cleaned_products) == [
        (1, "A", "Unnamed Product", "Uncategorized", "1.5", "0.0", True, local_time)
    ]


def test_failed_run_is_logged_and_leaves_table_unchanged(spark, shop, monkeypatch):
    products_df = make_raw_df(
        spark, "retail_products", [(1, "A", "Bolt", "Parts"), (2, "A", "Bolt", "Parts")]
    )
    products_df.write.saveAsTable(f"{shop}.products")
    products_df.write.partitionBy("category").saveAsTable(f"{shop}.partitioned")
    with pytest.raises(SchemaError):
        jobs.clean_named_tables(
            spark, orders=f"{shop}.products", error_log=f"{shop}.log"
        )
    with pytest.raises(ValueError, match="without partitions"):
        jobs.clean_named_tables(
            spark, products=f"{shop}.partitioned", error_log=f"{shop}.log"
        )

    def fail_on_alter(table, statement, execute=CatalogTable._execute, **kwargs):
        if statement.startswith("ALTER"):
            raise OSError("the power is cut")
        return execute(table, statement, **kwargs)

    monkeypatch.setattr(CatalogTable, "_execute", fail_on_alter)
    with pytest.raises(OSError):
        jobs.clean_named_tables(
            spark, products=f"{shop}.products", error_log=f"{shop}.log"
        )
    assert collect_sorted_rows(spark.table(f"{shop}.products")) == collect_sorted_rows(
        products_df
    )
    procedures = ["sp_Clean_Orders", "sp_Clean_Products", "sp_Clean_Products"]
    assert collect_sorted_rows(
        spark.table(f"{shop}.log"), "log_id", "procedure_name"
    ) == list(enumerate(procedures, 1))


@pytest.mark.parametrize("job", [jobs.clean_customers, stream_clean_customers])
def test_cleaning_files_preserves_time_zone_aware_timestamps(
    strict_spark, shop, tmp_path, job
):
    rows = [
        {
            "customer_id": 1,
            "first_name": "Al",
            "created_at": DST_AMBIGUOUS_TIMES_UTC[1],
        },
        {"customer_id": 2},
    ]
    customers_df = as_utc(
        make_raw_df(strict_spark, "retail_customers", rows), "created_at"
    )
    customers_df.write.parquet(f"{tmp_path}/retail_customers.parquet")
    start_time = datetime.now(UTC)
    (original_time,), (filled_time,) = collect_sorted_rows(
        job(strict_spark, str(tmp_path)), "created_at"
    )
    assert original_time == datetime(
        2020, 11, 1, 6, 30, tzinfo=UTC
    ) and start_time <= filled_time <= datetime.now(UTC)
