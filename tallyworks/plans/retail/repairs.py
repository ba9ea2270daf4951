"""Data repairs that require multiple cleaning passes or multiple tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text, clean_whitespace
from tallyworks.operators.cleaning import CleaningPipeline, parse_numeric_columns
from tallyworks.operators.joins import skew_safe_join
from tallyworks.plans.retail.rules import is_valid_email


def clean_until_stable(pipeline: CleaningPipeline) -> DataFrame:
    """Clean a table until it converges and add `last_changed_pass` (0 for unchanged rows).

    A default value, such as the phone `N/A`, can flag its row for another pass. Two passes always
    reach a fixed point: the first leaves no nulls, so each row is scrubbed at most once more, and
    scrubbing is idempotent.
    """
    df = pipeline.raw.withColumn("last_changed_pass", F.lit(0))
    for pass_number in (1, 2):
        last_changed_pass = F.when(F.col("changed"), pass_number).otherwise(
            F.col("last_changed_pass")
        )
        df = CleaningPipeline(
            df, pipeline.rules, pipeline.run_time
        ).cleaned_with_changes
        df = df.withColumn("last_changed_pass", last_changed_pass).drop("changed")
    return df


def recover_contacts(customers: CleaningPipeline) -> DataFrame:
    """Return the latest phone or address from deleted duplicates for surviving accounts missing one.

    Address, city, state and zip come from the same record, and missing parts stay null. Accounts
    without a valid email are excluded because their duplicates may be different people.
    """
    sort_key = F.struct(*customers.rules.duplicates.by)

    def recover_field(column: str, *related_columns: str) -> Column:
        has_value = F.isnotnull(f"before.{column}") & (clean_whitespace(column) != "")
        related_values = (
            F.when(F.isnotnull(f"before.{name}"), F.col(name)).alias(name)
            for name in related_columns
        )
        latest = F.max(F.when(has_value, F.struct(sort_key, column, *related_values)))
        return F.when(~F.min_by(has_value, sort_key), latest)

    return (
        customers.tracked.filter(is_valid_email(normalize_text("email")))
        .groupBy(customers.rules.duplicates.key_struct())
        .agg(
            F.min_by("customer_id", sort_key).alias("customer_id"),
            recover_field("phone").alias("line"),
            recover_field("address", "city", "state", "zip").alias("place"),
        )
        .filter("line IS NOT NULL OR place IS NOT NULL")
        .select(
            "customer_id",
            "line.phone",
            "place.address",
            "place.city",
            "place.state",
            "place.zip",
        )
    )


def backfill_items(items: CleaningPipeline, products: CleaningPipeline) -> DataFrame:
    """Backfill null SKUs and unparseable prices in the raw order lines from the raw products."""
    has_valid_price = parse_numeric_columns(products.raw, products.rules)[
        "price"
    ].isNotNull()
    product_lookup = products.raw.select(
        "product_id",
        F.col("sku").alias("new_sku"),
        F.when(has_valid_price, F.col("price")).alias("new_price"),
    )
    is_price_missing = parse_numeric_columns(items.raw, items.rules)[
        "unit_price"
    ].isNull()
    return (
        skew_safe_join(
            items.raw, product_lookup, "product_id", "left", spread_by="order_item_id"
        )
        .withColumns(
            {
                "new_sku": F.when(F.isnull("sku"), F.col("new_sku")),
                "new_price": F.when(is_price_missing, F.col("new_price")),
            }
        )
        .withColumns(
            {
                "sku": F.coalesce("new_sku", "sku"),
                "unit_price": F.coalesce("new_price", "unit_price"),
                "patched": F.isnotnull("new_sku") | F.isnotnull("new_price"),
            }
        )
        .select(*items.raw.drop("patched").columns, "patched")
    )


def flag_items_of_deleted_orders(
    items: CleaningPipeline, orders: CleaningPipeline
) -> DataFrame:
    """Add `order_deleted` to the cleaned order lines, true if the order was removed as a duplicate."""
    deleted_orders = orders.raw.join(orders.cleaned, "order_id", "left_anti")
    deleted_orders = deleted_orders.select(
        "order_id", F.lit(True).alias("order_deleted")
    )
    flagged_items = items.cleaned_join(deleted_orders, "order_id", "left")
    return flagged_items.select(
        *items.raw.columns, F.isnotnull("order_deleted").alias("order_deleted")
    )


def relink_orders(orders: CleaningPipeline, customers: CleaningPipeline) -> DataFrame:
    """Remap each cleaned order's `customer_id` to the account that survived deduplication."""
    link_status = (
        F.when(F.isnull("customer_id"), "none")
        .when(F.isnull("kept_id"), "unknown")
        .when(F.col("kept_id") == F.col("customer_id"), "kept")
        .otherwise("relinked")
    )
    id_mapping = customers.survivors()
    joined = skew_safe_join(
        orders.cleaned,
        id_mapping,
        "customer_id",
        "left",
        spread_by="order_id",
        keys_like=orders.raw,
    )
    return joined.select(
        "order_id",
        F.col("customer_id").alias("old_customer_id"),
        F.coalesce("kept_id", "customer_id").alias("customer_id"),
        link_status.alias("link_status"),
        "order_date",
        "order_total",
        "currency",
    )
