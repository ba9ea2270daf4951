"""Tests for the cleaning rules on manually verified rows. All customers and their corrupted text are synthetic."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.plans.retail import jobs, rules
from tallyworks.plans.retail.publish import RetailCleaningRun
from tallyworks.plans.retail.repairs import (
    backfill_items,
    clean_until_stable,
    recover_contacts,
)
from tallyworks.plans.retail.rules import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyworks.sources.raw import SchemaError, read_table
from tallyworks.sources.table import Table
from tests.support import (
    make_arrow_table,
    assert_same_result,
    make_raw_df,
    collect_sorted_rows,
    write_tables,
)

RUN_TIME = datetime(2025, 1, 2, 3, 4, 5)


def make_cleaning(spark, table_rules, rows):
    return CleaningPipeline(
        make_raw_df(spark, table_rules.table, rows), table_rules, RUN_TIME
    )


def test_cleans_and_deduplicates_customers(spark):
    raw_rows = [
        (
            1,
            " Ann\t",
            "Lee",
            "a@x.io",
            "555",
            " 1 Rd",
            " Rome",
            "RM",
            "1",
            "2020-01-02",
        ),
        (2, "ANN", "Lee ", "A@x.io", "555", "x", "Rome", "RM", "1", "2020-01-03"),
        (3, " Bo", "Ray", "b@x.io", "(1) 2-3", "x", "Oslo", "OS", "2", "2020-01-01"),
        (4, "Cy ", "O'Neil", "c@x.io", "555", "x", "Cork", "CO", "3", "2020-01-01"),
        (5,),
        (6, None, None, None, "7\n", None, None, None, None, "2021-01-01"),
        (7, "Cy", "O'Neil", "c@x.io", "555", "y", "Cork", "CO", "3", "2020-01-01"),
    ]
    expected = [
        (1, "Ann", "Lee", "a@x.io", "555", " 1 Rd", "Rome", "RM", "1", "2020-01-02"),
        raw_rows[2],
        raw_rows[3],
        (
            6,
            "Unknown",
            "Unknown",
            "noemail@example.com",
            "7",
            "N/A",
            "Unknown",
            "Unknown",
            "00000",
            "2021-01-01",
        ),
    ]
    pipeline = make_cleaning(spark, CUSTOMERS, raw_rows)
    assert_same_result(pipeline.cleaned, make_arrow_table("retail_customers", expected))
    assert collect_sorted_rows(pipeline.deleted) == [(2, 1, 2), (5, 6, 2), (7, 4, 2)]


def test_name_matching_is_case_insensitive_and_accent_sensitive(spark):
    names = [
        "Zoé",
        "ZOÉ",
        "Zoe\u0301",
        "Zoe",
        "Οδυσσευς",
        "ΟΔΥΣΣΕΥΣ",
        "Straße",
        "STRASSE",
        "Zoé\xa0",
    ]
    pipeline = make_cleaning(spark, CUSTOMERS, list(enumerate(names)))
    assert collect_sorted_rows(pipeline.deleted, "deleted_id", "kept_id") == [
        (1, 0),
        (5, 4),
    ]


def test_cleans_and_deduplicates_orders(spark):
    raw_rows = [
        (1, 10, "2024-01-01", "paid\r\n", 5.0, None, "a", "b", "c", "1"),
        (2, 11),
        (3, 12, "2024-01-01", "paid", 123456.7, "EUR", "a", "b", "c", "1"),
        (4, 12, "2024-01-01", "open", 123457.2, "EUR", "a", "b", "c", "1"),
        (5, 11, None, "open", -0.0, "EUR", "a", "b", "c", "1"),
    ]
    expected = [
        (1, 10, "2024-01-01", "paid", 5.0, "", "a", "b", "c", "1"),
        (
            2,
            11,
            str(RUN_TIME),
            "Unknown",
            0.0,
            "USD",
            "N/A",
            "Unknown",
            "Unknown",
            "00000",
        ),
        raw_rows[2],
    ]
    assert_same_result(
        make_cleaning(spark, ORDERS, raw_rows).cleaned,
        make_arrow_table("retail_orders", expected),
    )
    exact_totals_df = make_cleaning(spark, rules.ORDERS_EXACT_TOTALS, raw_rows).cleaned
    assert_same_result(
        exact_totals_df, make_arrow_table("retail_orders", [*expected, raw_rows[3]])
    )


def test_order_deduplication_rounds_totals_half_away_from_zero(spark):
    totals = [
        1234.57,
        1234.565,
        1234.56,
        -100001.0,
        -100000.5,
        -100000.0,
        1e6,
        999999.5,
    ]
    pipeline = make_cleaning(
        spark, ORDERS, [(i, 1, None, None, total) for i, total in enumerate(totals)]
    )
    assert collect_sorted_rows(pipeline.deleted, "deleted_id", "kept_id") == [
        (1, 0),
        (4, 3),
        (7, 6),
    ]


def test_order_deduplication_uses_millisecond_precision_in_any_time_zone(strict_spark):
    times = [
        "2020-03-08 02:30:00",
        "2020-03-08 02:30:00.000999",
        "2020-03-08 02:30:00.001",
    ]
    times += [
        "2020-03-08 03:30:00",
        "1969-12-31 23:59:59.9999",
        "1970-01-01 00:00:00.0001",
    ]
    pipeline = make_cleaning(
        strict_spark, ORDERS, [(i, 1, time) for i, time in enumerate(times)]
    )
    assert collect_sorted_rows(pipeline.deleted, "deleted_id", "kept_id") == [(1, 0)]


def test_cleans_and_deduplicates_order_items(spark):
    raw_rows = [
        (1, 1, 1, "A\t1", "2", "1.5", "99"),
        (2, 1, 1, "a1", "5", "1.5", "7.5"),
        (3, 1, 2, None, None, "4", "8"),
        (4, 2, 2, "\t", "3.7", "NaN", "x"),
    ]
    assert collect_sorted_rows(make_cleaning(spark, ORDER_ITEMS, raw_rows).cleaned) == [
        (1, 1, 1, "A1", 2, 1.5, 3.0),
        (3, 1, 2, "UNKNOWN", 0, 4.0, 0.0),
        (4, 2, 2, "", 0, 0.0, 0.0),
    ]


def test_cleans_and_deduplicates_products(spark):
    raw_rows = [
        (1, "S1\n", "Bolt", None, "2.5", "n/a", None, None),
        (2, None, "Nut", "Parts", "1", "1", False, "2021-01-01"),
        (3, None, None, None, None, "1e1", False, "2020-01-01"),
    ]
    assert collect_sorted_rows(make_cleaning(spark, PRODUCTS, raw_rows).cleaned) == [
        (1, "S1", "Bolt", "", 2.5, 0.0, True, RUN_TIME),
        (
            3,
            "UNKNOWN",
            "Unnamed Product",
            "Uncategorized",
            0.0,
            10.0,
            False,
            datetime(2020, 1, 1),
        ),
    ]


def test_accepts_numeric_types_and_extra_columns(spark):
    schema = "order_item_id int, order_id int, product_id int, sku string, quantity int, unit_price double"
    rows = [
        (1, 1, 1, "A", 2, 1.5, 9.0, " x\n"),
        (2, 1, 2, "B", None, float("nan"), None, None),
    ]
    raw_df = spark.createDataFrame(rows, f"{schema}, line_total double, note string")
    assert collect_sorted_rows(
        CleaningPipeline(raw_df, ORDER_ITEMS, RUN_TIME).cleaned
    ) == [
        (1, 1, 1, "A", 2, 1.5, 3.0, " x\n"),
        (2, 1, 2, "B", 0, 0.0, 0.0, None),
    ]


def test_cleans_all_rows_regardless_of_flagged_row_count(spark):
    raw_rows = [(i, i, 1, "é", "2", "3", "0") for i in range(600)] + [
        (600, 600, 1, "A\t", "2", "3", "0")
    ]
    cleaned_df = make_cleaning(spark, ORDER_ITEMS, raw_rows).cleaned
    assert collect_sorted_rows(cleaned_df.groupBy("sku", "line_total").count()) == [
        ("A", 6.0, 1),
        ("é", 6.0, 600),
    ]


@pytest.mark.parametrize(
    "table_rules",
    [
        ORDERS,
        ORDER_ITEMS,
        PRODUCTS,
        rules.ORDERS_EXACT_TOTALS,
        rules.CUSTOMERS_FULL_SCRUB,
    ],
)
def test_cleaning_is_idempotent(spark, odd_dir, table_rules):
    first_pass_df = CleaningPipeline(
        read_table(spark, odd_dir, table_rules.table), table_rules, RUN_TIME
    ).cleaned
    assert_same_result(
        CleaningPipeline(first_pass_df, table_rules, datetime(2030, 1, 1)).cleaned,
        first_pass_df,
    )


def test_phone_default_exposes_more_duplicates_in_second_pass(spark):
    raw_rows = [
        (1, " Al", "B", "a@x.io", None),
        (2, "Al", "B", "a@x.io", "5", "x", "x", "x", "x", "2030-01-01"),
    ]
    pipeline = make_cleaning(spark, CUSTOMERS, raw_rows)
    assert pipeline.cleaned.count() == 2
    converged_df = clean_until_stable(pipeline)
    assert collect_sorted_rows(
        converged_df, "customer_id", "first_name", "last_changed_pass"
    ) == [(1, "Al", 2)]


def test_recover_contacts_takes_only_missing_fields_from_latest_duplicate(spark):
    raw_rows = [
        (1, "Al", "B", "a@x.io", " ", "1 Rd", None, None, None, "2020-01-01"),
        (2, "Al", "B", "a@x.io", "222", "2 Rd", None, None, None, "2022-01-01"),
        (3, "Al", "B", "a@x.io", "333", "3 Rd", None, None, None, "2021-01-01"),
        (4, "Cy", "D", None, None, None),
        (5, "Cy", "D", None, "555", "5 Rd"),
    ]
    assert collect_sorted_rows(
        recover_contacts(make_cleaning(spark, CUSTOMERS, raw_rows))
    ) == [(1, "222", None, None, None, None)]


def test_backfill_is_idempotent(spark, odd_dir):
    products_pipeline = CleaningPipeline(
        read_table(spark, odd_dir, PRODUCTS.table), PRODUCTS, RUN_TIME
    )
    first_pass_df = jobs.backfill_items_from_products(spark, odd_dir)
    assert not first_pass_df.filter("patched").isEmpty()
    second_pass_df = backfill_items(
        CleaningPipeline(first_pass_df, ORDER_ITEMS, RUN_TIME), products_pipeline
    )
    assert_same_result(
        second_pass_df, first_pass_df.withColumn("patched", F.lit(False))
    )


@pytest.mark.parametrize(("order_ids", "left"), [([1, 2, 2, 9, None], 3), ([2, 2], 0)])
def test_purge_records_removed_row_count(spark, tmp_path, order_ids, left):
    items = [(i, order_id, i) for i, order_id in enumerate(order_ids)]
    data_dir = write_tables(
        tmp_path / "raw", retail_orders=[(1, 5), (2, 5)], retail_order_items=items
    )
    assert (
        jobs.purge_items_of_deleted_orders(spark, data_dir, str(tmp_path)).count()
        == left
    )
    assert Table(spark, f"{tmp_path}/purged_order_items").notes() == {"rows_removed": 2}


def test_read_validation_and_write_failures_are_logged_and_publish_nothing(
    spark, tmp_path
):
    run = RetailCleaningRun(spark, str(tmp_path), RUN_TIME)
    valid_df = make_raw_df(spark, "retail_products", [(1, "A")])
    run.clean(PRODUCTS, lambda: valid_df)
    assert run.error_log.read().count() == 0

    with pytest.raises(AnalysisException):
        run.clean(
            ORDERS,
            partial(read_table, spark, str(tmp_path / "nowhere"), "retail_orders"),
        )
    with pytest.raises(SchemaError):
        run.clean(PRODUCTS, lambda: valid_df.drop("product_id"))
    with pytest.raises(Exception, match="disk on fire"):
        run.clean(
            PRODUCTS,
            lambda: valid_df.withColumn(
                "sku", F.raise_error("disk on fire").cast("string")
            ),
        )

    error_log_df = run.error_log.read()
    assert collect_sorted_rows(error_log_df, "log_id", "procedure_name") == [
        (1, "sp_Clean_Orders"),
        (2, "sp_Clean_Products"),
        (3, "sp_Clean_Products"),
    ]
    assert (
        "product_id is missing"
        in error_log_df.filter("log_id = 2").first().error_message
    )
    assert collect_sorted_rows(
        run.table(PRODUCTS).read(), "product_id", "sku", "created_at"
    ) == [(1, "A", RUN_TIME)]
    assert run.table(ORDERS).version() is None
