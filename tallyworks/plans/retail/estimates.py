"""Approximate sales metrics that use mergeable sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.plans.retail.rules import normalize_currency

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_CUSTOMER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers with orders for each month and its trailing 12-month window."""
    monthly_sketches = (
        orders.dropna(subset=["order_date", "customer_id"])
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_id", _CUSTOMER_SKETCH_BITS).alias("customers"),
        )
    )
    # Merge each month's sketch into the trailing windows of that month and the next 11.
    is_same_month = F.col("ahead") == 0
    return (
        monthly_sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("month", "ahead").alias("month_start"))
        .agg(
            F.max(F.when(is_same_month, F.col("rows"))).alias("order_rows"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("customers"))).alias(
                "est_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "est_customers_12m"
            ),
        )
        .filter(F.isnotnull("order_rows"))
    )


def estimate_order_total_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of cleaned order totals per year and currency."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "order_total", list(levels.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy(
        F.year("order_date").alias("year_number"), normalize_currency()
    ).agg(
        F.count("*").alias("order_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(levels))
    )


def frequent_products(items: DataFrame, min_support: float) -> DataFrame:
    """Find products on at least a `min_support` fraction of order lines, with product and total line counts.

    The first pass finds at most 2 / `min_support` candidates with a fixed-size summary. The second counts
    only those candidates, so the long tail of products is never shuffled.
    """
    lines = items.select("product_id").dropna()
    summary = lines.freqItems(["product_id"], min_support / 2)
    candidates = summary.select(F.explode(summary.columns[0]).alias("candidate"))
    counts = (
        lines.join(
            F.broadcast(candidates),
            F.col("product_id") == F.col("candidate"),
            "left_semi",
        )
        .groupBy("product_id")
        .agg(F.count("*").alias("est_lines"))
    )
    total = lines.agg(F.count("*")).scalar()
    return counts.withColumn("total_lines", total).filter(
        F.col("est_lines") / F.col("total_lines") >= min_support
    )
