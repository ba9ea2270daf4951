"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import datetime

import pytest

from tallyworks.operators import hot_keys
from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.plans.businesses import jobs as businesses
from tallyworks.plans.patients import jobs as patients
from tallyworks.plans.retail import jobs as retail
from tallyworks.plans.retail.rules import ALL_TABLE_RULES
from tallyworks.plans.series import jobs as series
from tallyworks.sources.raw import read_table
from tests.support import get_executed_plan


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle, from the top of the plan down."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize("rules", ALL_TABLE_RULES, ids=lambda rules: rules.table)
def test_cleaning_uses_one_scan_and_one_shuffle_with_map_side_deduplication(
    spark, odd_dir, rules
):
    plan = get_executed_plan(
        CleaningPipeline(
            read_table(spark, odd_dir, rules.table), rules, datetime.now()
        ).cleaned
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (series.series_fetch_status, 1),
        (series.clean_observations, 1),
        (series.series_as_of, 1),
        (series.series_revision_history, 2),
        (series.series_growth_rates, 2),
        (series.series_on_calendar, 2),
        (series.series_forecast_backtest, 2),
    ],
)
def test_series_reports_parse_once_without_joins(spark, odd_dir, job, shuffles):
    plan = get_executed_plan(job(spark, odd_dir))
    assert (
        len(re.findall(r"FileScan.*body", plan)),
        plan.count("Exchange"),
        plan.count("Join"),
    ) == (1, shuffles, 0)
    # One from_json call parses every response body; the four fallback calls for irregular bodies are guarded by CASE WHEN.
    assert (
        plan.count("from_json") == 5
        and len(re.findall(r"^(?:(?!CASE WHEN).)*from_json", plan, re.MULTILINE)) == 1
    )


def test_admission_filter_is_pushed_down(spark, odd_dir):
    plan = get_executed_plan(patients.hospitalizations(spark, odd_dir))
    assert (
        "PushedFilters: [IsNotNull(hospital_admission_date)]" in plan
        and "Exchange" not in plan
    )


def test_reports_prune_unused_columns(spark, odd_dir):
    plan = get_executed_plan(retail.order_total_mismatches(spark, odd_dir))
    assert (
        "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:timestamp_ntz,order_total:double>"
        in plan
    )


def test_oldest_business_report_avoids_shuffling_full_table(spark, odd_dir):
    plan = get_executed_plan(businesses.oldest_business_per_continent(spark, odd_dir))
    assert get_shuffle_keys(plan) == ["continent", "country_code"]
    assert "partial_min(year_founded" in plan and "SortMergeJoin" not in plan


def test_order_item_deduplication_shares_shuffle_with_orders_join(
    strict_spark, sample_dir
):
    plan = get_executed_plan(retail.monthly_category_revenue(strict_spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[order_id#\w+, product_id", plan)
    assert not re.search(r"Exchange hashpartitioning\(order_id#\w+, product_id", plan)


def test_merge_counts_partition_by_hour_only_for_skewed_series(
    strict_spark, odd_dir, sample_dir
):
    hourly_shuffle_pattern = (
        r"Exchange hashpartitioning\(series_id#\w+, obs_date#\w+, hour"
    )
    assert re.search(
        hourly_shuffle_pattern,
        get_executed_plan(series.series_merge_counts(strict_spark, odd_dir)),
    )
    assert not re.search(
        hourly_shuffle_pattern,
        get_executed_plan(series.series_merge_counts(strict_spark, sample_dir)),
    )


def test_order_items_are_scanned_once_for_hot_keys_and_once_for_report(
    strict_spark, odd_dir, monkeypatch
):
    probed_files = []
    original_input_bytes = hot_keys.input_bytes
    monkeypatch.setattr(
        hot_keys,
        "input_bytes",
        lambda df: probed_files.extend(df.inputFiles()) or original_input_bytes(df),
    )
    plan = get_executed_plan(retail.monthly_category_revenue(strict_spark, odd_dir))
    assert (
        str(probed_files).count("retail_order_items")
        == 1
        == len(re.findall(r"FileScan.*order_item_id", plan))
    )


def test_loaded_table_is_read_without_shuffle(spark, odd_dir):
    assert "Exchange" not in get_executed_plan(series.load_series(spark, odd_dir))
