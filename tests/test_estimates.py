"""Tests that compare each approximate result with the exact result."""

from collections import defaultdict
from datetime import date

import pytest

from tallyworks.plans.patients import jobs as patients
from tallyworks.plans.retail import jobs as retail
from tallyworks.plans.retail import plain_sql as retail_sql
from tallyworks.plans.series import jobs as series
from tallyworks.plans.series import plain_sql as series_sql
from tests.support import assert_same_result, collect_sorted_rows, run_duckdb_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(rows):
    """Group the last column's values, using the other columns as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_quantiles(estimates, groups, probabilities):
    assert [row[:2] for row in estimates] == list(groups)
    for first_key, second_key, count, *quantiles in estimates:
        values = groups[first_key, second_key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * count
            )


def test_approx_deduplicated_row_counts_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_rows(
        run_duckdb_sql(retail_sql.CLEAN_RETAIL_TABLES, data_dir),
        "table_name",
        "rows_in",
        "rows_out",
    )
    estimates = collect_sorted_rows(retail.approx_cleaning_survivors(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (_, rows_in, estimate, duplicate_count), (_, _, rows_out) in zip(
        estimates, exact
    ):
        assert estimate == pytest.approx(rows_out, rel=0.03, abs=3)
        assert duplicate_count == rows_in - estimate >= 0


def test_approx_active_customers_are_within_tolerance(spark, data_dir):
    sql = """SELECT year(order_date) * 12 + month(order_date) - 1, customer_id FROM retail_orders
             WHERE order_date IS NOT NULL AND customer_id IS NOT NULL"""
    ids_by_month = {
        month: ids
        for (month,), ids in group_values_by_key(
            collect_sorted_rows(run_duckdb_sql(sql, data_dir))
        ).items()
    }
    estimates = collect_sorted_rows(retail.approx_active_customers(spark, data_dir))
    for (month_start, order_count, monthly_active, trailing_active), (
        month,
        ids,
    ) in zip(estimates, ids_by_month.items(), strict=True):
        trailing_year_ids = {
            customer_id
            for lag in range(12)
            for customer_id in ids_by_month.get(month - lag, [])
        }
        assert (month_start, order_count) == (
            date(month // 12, month % 12 + 1, 1),
            len(ids),
        )
        assert monthly_active == pytest.approx(len(set(ids)), rel=0.05, abs=3)
        assert trailing_active == pytest.approx(len(trailing_year_ids), rel=0.05, abs=3)


def test_approx_order_total_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"SELECT year(order_date), upper(trim(currency, ' ')), order_total FROM ({retail_sql.CLEAN_ORDERS})"
    estimates = collect_sorted_rows(
        retail.approx_order_total_quantiles(spark, data_dir)
    )
    assert_quantiles(
        estimates,
        group_values_by_key(collect_sorted_rows(run_duckdb_sql(sql, data_dir))),
        [0.5, 0.9, 0.99],
    )


def test_approx_hospital_stay_quantiles_are_within_tolerance(spark, data_dir):
    sql = """SELECT lower(rtrim(region, ' ')), lower(rtrim(severity, ' ')),
                    hospital_discharge_date - hospital_admission_date AS days
             FROM covid_patients WHERE days >= 0"""
    estimates = collect_sorted_rows(
        patients.approx_hospital_stay_quantiles(spark, data_dir)
    )
    assert_quantiles(
        estimates,
        group_values_by_key(collect_sorted_rows(run_duckdb_sql(sql, data_dir))),
        [0.5, 0.9],
    )


def test_finds_frequent_products_when_long_tail_exceeds_sketch_capacity(
    spark, large_sample_dir
):
    expected = run_duckdb_sql(retail_sql.FREQUENT_PRODUCTS, large_sample_dir)
    assert_same_result(retail.frequent_products(spark, large_sample_dir), expected)


def test_correlated_series_pairs_are_accurate_with_high_recall(spark, data_dir):
    exact = {
        (a, b): value
        for a, b, value in collect_sorted_rows(
            run_duckdb_sql(series_sql.ALL_SIMILAR_SERIES_PAIRS, data_dir)
        )
    }
    actual = collect_sorted_rows(series.find_correlated_series_pairs(spark, data_dir))
    assert [value for _, _, value in actual] == pytest.approx(
        [exact[a, b] for a, b, _ in actual]
    )
    assert len(actual) == len({pair[:2] for pair in actual}) >= int(0.97 * len(exact))
