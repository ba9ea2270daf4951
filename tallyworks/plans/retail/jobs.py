"""Entry points for the retail jobs. Each reads raw tables from `data_dir` and returns its result.

Jobs with an `output_dir` publish tables there. `run_time` fills null timestamps and defaults to the current time.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import CleaningPipeline, CleaningRules
from tallyworks.plans.retail import (
    audit,
    category_model,
    estimates,
    identity,
    profiling,
    repairs,
    sales,
)
from tallyworks.plans.retail.named_tables import clean_in_place
from tallyworks.plans.retail.publish import RetailCleaningRun
from tallyworks.plans.retail.rules import (
    ALL_TABLE_RULES,
    CUSTOMERS,
    CUSTOMERS_FULL_SCRUB,
    ORDER_ITEMS,
    ORDERS,
    ORDERS_EXACT_TOTALS,
    PRODUCTS,
)
from tallyworks.run_times import default_run_time
from tallyworks.sources.raw import read_table
from tallyworks.sources.table import Table
from tallyworks.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def _build_cleaning_pipelines(
    spark: SparkSession,
    data_dir: str,
    *tables: CleaningRules,
    run_time: datetime | None = None,
) -> list[CleaningPipeline]:
    run_time = run_time or default_run_time()
    return [
        CleaningPipeline(read_table(spark, data_dir, rules.table), rules, run_time)
        for rules in tables
    ]


def _union_table_reports(
    tables: Iterable[CleaningPipeline],
    report_fn: Callable[[CleaningPipeline], DataFrame],
) -> DataFrame:
    """Union the per-table reports, adding a `table_name` column to identify the source."""
    reports = [
        report_fn(pipeline).select(F.lit(pipeline.rules.table).alias("table_name"), "*")
        for pipeline in tables
    ]
    return reduce(DataFrame.union, reports)


def _clean_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
    rules: CleaningRules,
) -> DataFrame:
    run = RetailCleaningRun(
        spark, resolve_output_folder(spark, output_dir), run_time or default_run_time()
    )
    return run.clean(rules, lambda: read_table(spark, data_dir, rules.table)).read()


# Cleaning


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scrub customers, fill defaults and deduplicate by name and email, keeping the earliest account."""
    return _clean_and_publish(spark, data_dir, output_dir, run_time, CUSTOMERS)


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scrub orders, fill defaults and deduplicate, keeping the first submission.

    The deduplication key is the customer, the timestamp to the millisecond and the total to six significant digits.
    """
    return _clean_and_publish(spark, data_dir, output_dir, run_time, ORDERS)


def clean_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scrub order lines, cast numeric columns, recompute totals and deduplicate, keeping the first line."""
    return _clean_and_publish(spark, data_dir, output_dir, run_time, ORDER_ITEMS)


def clean_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scrub products, cast numeric columns, fill defaults and keep the earliest listing per SKU."""
    return _clean_and_publish(spark, data_dir, output_dir, run_time, PRODUCTS)


def clean_retail_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean and publish all four tables as one restartable run; report rows changed and deleted."""
    run = RetailCleaningRun(
        spark, resolve_output_folder(spark, output_dir), run_time or default_run_time()
    )
    return run.clean_all(data_dir).read()


def clean_named_tables(
    spark: SparkSession,
    customers: str | None = None,
    orders: str | None = None,
    order_items: str | None = None,
    products: str | None = None,
    error_log: str = "error_log",
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean the given catalog tables in place and return their resulting row counts."""
    rules_and_names = zip(ALL_TABLE_RULES, (customers, orders, order_items, products))
    table_names = {rules.table: name for rules, name in rules_and_names if name}
    clean_in_place(spark, table_names, error_log, run_time)
    row_counts = [(name, spark.table(name).count()) for name in table_names.values()]
    return spark.createDataFrame(row_counts, "table_name string, rows_out bigint")


def clean_orders_exact_totals(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Clean orders, deduplicating on the exact total instead of six significant digits."""
    (orders,) = _build_cleaning_pipelines(
        spark, data_dir, ORDERS_EXACT_TOTALS, run_time=run_time
    )
    return orders.cleaned


def clean_customers_full_scrub(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Clean customers, scrubbing every row so that duplicates differing only in padding are also removed."""
    (customers,) = _build_cleaning_pipelines(
        spark, data_dir, CUSTOMERS_FULL_SCRUB, run_time=run_time
    )
    return customers.cleaned


def clean_customers_until_stable(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Clean customers until convergence, since filling defaults exposes more dirty values and duplicates."""
    return repairs.clean_until_stable(
        *_build_cleaning_pipelines(spark, data_dir, CUSTOMERS, run_time=run_time)
    )


# Raw table profiling


def dirty_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, values with forbidden characters and dirty values that cleaning would miss, per text column."""
    return _union_table_reports(
        _build_cleaning_pipelines(spark, data_dir, *ALL_TABLE_RULES),
        profiling.text_profile,
    )


def dirty_rows_preview(spark: SparkSession, data_dir: str, top: int = 500) -> DataFrame:
    """Preview the first rows flagged for scrubbing in each table, with the columns that triggered the flag."""
    pipelines = _build_cleaning_pipelines(spark, data_dir, *ALL_TABLE_RULES)
    return _union_table_reports(
        pipelines, lambda pipeline: profiling.preview_flagged_rows(pipeline, top)
    )


def bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null or unparseable numeric values that cleaning would silently replace with zero."""
    return _union_table_reports(
        _build_cleaning_pipelines(spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS),
        profiling.bad_numbers,
    )


def line_total_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines whose stated total is not quantity times unit price."""
    return profiling.find_line_total_mismatches(
        *_build_cleaning_pipelines(spark, data_dir, ORDER_ITEMS)
    )


def approx_cleaning_survivors(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Estimate each table's row count after deduplication, as a cheap check before cleaning."""
    pipelines = _build_cleaning_pipelines(
        spark, data_dir, *ALL_TABLE_RULES, run_time=run_time
    )
    return _union_table_reports(pipelines, profiling.estimated_survivors)


# Cleaning audits


def cleaning_change_log(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the old and new value of every text field that is scrubbed, set to an empty string or defaulted."""
    return _union_table_reports(
        _build_cleaning_pipelines(spark, data_dir, *ALL_TABLE_RULES, run_time=run_time),
        audit.text_changes,
    )


def deleted_duplicates(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Map each deleted duplicate to its surviving record."""
    pipelines = _build_cleaning_pipelines(
        spark, data_dir, *ALL_TABLE_RULES, run_time=run_time
    )
    return _union_table_reports(pipelines, lambda pipeline: pipeline.deleted)


def default_collisions(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the rows deleted only because a default value caused a deduplication key collision."""
    return _union_table_reports(
        _build_cleaning_pipelines(spark, data_dir, *ALL_TABLE_RULES, run_time=run_time),
        audit.default_collisions,
    )


def orphan_references(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Count valid and orphaned foreign key references between the cleaned tables."""
    customers, orders, items, products = _build_cleaning_pipelines(
        spark, data_dir, *ALL_TABLE_RULES, run_time=run_time
    )
    orders_audit = audit.audit_foreign_keys(orders, {"order_customer": customers})
    return orders_audit.union(
        audit.audit_foreign_keys(
            items, {"item_order": orders, "item_product": products}
        )
    )


def order_total_mismatches(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the cleaned orders whose total is not the sum of their cleaned lines."""
    orders, items = _build_cleaning_pipelines(
        spark, data_dir, ORDERS, ORDER_ITEMS, run_time=run_time
    )
    return audit.find_order_total_mismatches(orders.cleaned, items.cleaned)


# Cross-table repairs


def backfill_items_from_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing SKUs and missing or unparseable prices on order lines from the products table."""
    backfilled = repairs.backfill_items(
        *_build_cleaning_pipelines(spark, data_dir, ORDER_ITEMS, PRODUCTS)
    )
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/backfilled_order_items"
    )
    return table.replace(backfilled).read()


def purge_items_of_deleted_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Delete the cleaned order lines whose order was removed as a duplicate.

    The number of lines removed is logged, and stored as `rows_removed` in the table's metadata.
    """
    items, orders = _build_cleaning_pipelines(
        spark, data_dir, ORDER_ITEMS, ORDERS, run_time=run_time
    )
    purge_metrics = Observation()
    remaining_items = (
        repairs.flag_items_of_deleted_orders(items, orders)
        .observe(purge_metrics, F.count_if("order_deleted").alias("rows_removed"))
        .filter("NOT order_deleted")
        .drop("order_deleted")
    )
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/purged_order_items"
    )
    table.replace(remaining_items, audit=lambda written_df: purge_metrics.get)
    _log.info("removed %d lines of deleted orders", table.notes()["rows_removed"])
    return table.read()


def recovered_customer_contacts(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the phones and addresses missing from surviving accounts but present in their deleted duplicates."""
    return repairs.recover_contacts(
        *_build_cleaning_pipelines(spark, data_dir, CUSTOMERS, run_time=run_time)
    )


def relink_orders(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Remap the orders of deleted duplicate customers to the surviving customer ID."""
    return repairs.relink_orders(
        *_build_cleaning_pipelines(
            spark, data_dir, ORDERS, CUSTOMERS, run_time=run_time
        )
    )


# Sales reports


def order_line_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the order line fact table, keyed to the date dimension and the deduplicated tables."""
    facts = sales.build_sales_facts(
        *_build_cleaning_pipelines(spark, data_dir, *ALL_TABLE_RULES, run_time=run_time)
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, output_dir)}/order_line_facts")
        .replace(facts)
        .read()
    )


def orders_by_calendar_day(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Count cleaned orders and distinct customers per day, including days with no orders."""
    return sales.count_daily_orders(
        *_build_cleaning_pipelines(spark, data_dir, ORDERS, run_time=run_time)
    )


def _load_sales_lines(
    spark: SparkSession, data_dir: str, run_time: datetime | None, facts_in: str | None
) -> DataFrame:
    if facts_in:
        return Table(spark, f"{facts_in}/order_line_facts").read()
    items, orders, products = _build_cleaning_pipelines(
        spark, data_dir, ORDER_ITEMS, ORDERS, PRODUCTS, run_time=run_time
    )
    return sales.build_sales_lines(items, orders.cleaned, products)


def monthly_category_revenue(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    facts_in: str | None = None,
) -> DataFrame:
    """Aggregate the units, revenue and cost of cleaned order lines by month, currency and category.

    If `facts_in` is set, read the `order_line_facts` table published there and skip cleaning and joins.
    """
    return sales.monthly_category_revenue(
        _load_sales_lines(spark, data_dir, run_time, facts_in)
    )


def top_products_per_category(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    top: int = 10,
    facts_in: str | None = None,
) -> DataFrame:
    """Rank the best-selling products of each category, keeping ties.

    If `facts_in` is set, read the `order_line_facts` table published there. Products are still read for their SKUs.
    """
    run_time = run_time or default_run_time()
    (products,) = _build_cleaning_pipelines(
        spark, data_dir, PRODUCTS, run_time=run_time
    )
    return sales.get_top_products(
        _load_sales_lines(spark, data_dir, run_time, facts_in), products, top
    )


def customer_order_summary(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Summarize each surviving customer's orders per currency, across their duplicate accounts."""
    return sales.summarize_customer_orders(
        *_build_cleaning_pipelines(
            spark, data_dir, ORDERS, CUSTOMERS, run_time=run_time
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ordering customers per month and over the trailing twelve months."""
    return estimates.estimate_active_customers(
        read_table(spark, data_dir, ORDERS.table)
    )


def approx_order_total_quantiles(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of cleaned order totals per year and currency."""
    (orders,) = _build_cleaning_pipelines(spark, data_dir, ORDERS, run_time=run_time)
    return estimates.estimate_order_total_quantiles(orders.cleaned)


def frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the products that appear in at least the given fraction of raw order lines."""
    return estimates.frequent_products(
        read_table(spark, data_dir, ORDER_ITEMS.table), share
    )


# Entity resolution and machine learning


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are directly or transitively connected by a shared email or phone."""
    return identity.resolve_identities(read_table(spark, data_dir, CUSTOMERS.table))


def near_duplicate_customers(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    max_edits: int = 2,
) -> DataFrame:
    """Find the duplicate accounts that cleaning misses because of a typo in the name or email."""
    (customers,) = _build_cleaning_pipelines(
        spark, data_dir, CUSTOMERS, run_time=run_time
    )
    return identity.find_near_duplicates(customers.cleaned, max_edits)


def product_category_model(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Train a classifier on product names to predict categories for uncategorized products."""
    (products,) = _build_cleaning_pipelines(
        spark, data_dir, PRODUCTS, run_time=run_time
    )
    return category_model.predict_categories(products.cleaned)
