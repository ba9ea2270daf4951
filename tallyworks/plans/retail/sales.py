"""Order line fact table and sales reports. Amounts are not converted between currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import date_key
from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.operators.joins import make_shared_skew_probes, skew_safe_join
from tallyworks.plans.calendar.dimension import build_date_spine, add_date_attributes
from tallyworks.plans.retail.rules import normalize_category, normalize_currency


def build_sales_lines(
    items: CleaningPipeline, orders: DataFrame, products: CleaningPipeline
) -> DataFrame:
    """Join cleaned order lines to the given cleaned orders and remap them to the surviving products.

    Lines with a null or unknown product are retained with null category and cost.
    """
    headers = orders.select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_key"),
        normalize_currency(),
    )
    product_lookup = products.survivors("category", "cost").withColumn(
        "category", normalize_category()
    )
    order_probe, product_probe = make_shared_skew_probes(
        items.raw, "order_id", "product_id"
    )
    lines = items.cleaned_join(headers, "order_id", probe=order_probe)
    lines = skew_safe_join(
        lines,
        product_lookup,
        "product_id",
        "left",
        spread_by="order_item_id",
        probe=product_probe,
    )
    return lines.select(
        "order_item_id",
        "order_id",
        "date_key",
        "customer_id",
        F.coalesce("kept_id", "product_id").alias("product_id"),
        "category",
        "currency",
        "quantity",
        "line_total",
        (F.col("quantity") * F.col("cost")).alias("line_cost"),
    )


def build_sales_facts(
    customers: CleaningPipeline,
    orders: CleaningPipeline,
    items: CleaningPipeline,
    products: CleaningPipeline,
) -> DataFrame:
    """Build the fact table with `build_sales_lines`, remapping orders to the surviving customers.

    Only deleted accounts need a lookup.
    """
    id_mapping = customers.deleted.select(
        F.col("deleted_id").alias("customer_id"), "kept_id"
    )
    joined = skew_safe_join(
        orders.cleaned,
        id_mapping,
        "customer_id",
        "left",
        spread_by="order_id",
        keys_like=orders.raw,
    )
    return build_sales_lines(
        items,
        joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")),
        products,
    )


def monthly_category_revenue(sales_lines: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and cost from `build_sales_lines` by month, currency and category."""
    month_start = F.expr(
        "make_date(date_key DIV 10000, date_key DIV 100 % 100, 1)"
    ).alias("month_start")
    return sales_lines.groupBy(month_start, "currency", "category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("line_cost").alias("total_cost"),
    )


def get_top_products(
    sales_lines: DataFrame, products: CleaningPipeline, top_n: int
) -> DataFrame:
    """Return each category's top products by units sold in `build_sales_lines` output. Ties share a rank."""
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("units")))
    return (
        sales_lines.filter(F.isnotnull("category"))
        .groupBy("product_id", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(products.repaired.select("product_id", "sku"), "product_id")
        .select("category", "place", "product_id", "sku", "units", "order_count")
    )


def count_daily_orders(orders: CleaningPipeline) -> DataFrame:
    """Count cleaned orders and distinct customers for every day from the first order to the last."""
    order_date = F.col("order_date").cast("date")
    daily_counts = orders.cleaned.groupBy(order_date.alias("date_value")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    # Duplicates share a date, so get the range before deduplication to read one column and avoid a shuffle.
    calendar = add_date_attributes(build_date_spine(orders.repaired, order_date))
    return (
        calendar.join(daily_counts, "date_value", "left")
        .fillna(0, ["order_count", "customer_count"])
        .select(
            "date_key",
            "date_value",
            "day_name",
            "is_weekend",
            "order_count",
            "customer_count",
        )
    )


def summarize_customer_orders(
    orders: CleaningPipeline, customers: CleaningPipeline
) -> DataFrame:
    """Summarize orders by surviving customer and currency, including orders from deleted duplicate accounts."""
    # Pre-aggregate by account to avoid skew in the join.
    per_account = orders.cleaned.groupBy("customer_id", normalize_currency()).agg(
        F.count("*").alias("orders"),
        F.sum("order_total").alias("spent"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    per_customer = (
        per_account.join(customers.survivors(), "customer_id")
        .groupBy(F.col("kept_id").alias("customer_id"), "currency")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("spent").alias("total_spent"),
            F.min("first").alias("first_order_at"),
            F.max("last").alias("last_order_at"),
        )
    )
    all_customers = customers.cleaned.select("customer_id").join(
        per_customer, "customer_id", "left"
    )
    return all_customers.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("order_count", "total_spent")}
    )
