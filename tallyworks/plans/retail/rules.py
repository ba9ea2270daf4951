"""Cleaning rules for the four retail tables: forbidden characters, defaults and deduplication keys.

Defaults are applied before deduplication, so all products without a SKU collapse into one row,
as do all customers without a name and email. `deleted_duplicates` lists every row dropped this way.
"""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import CleaningRules
from tallyworks.operators.dedup import Deduplicator

DEFAULT_EMAIL = "noemail@example.com"
DEFAULT_CATEGORY = "Uncategorized"

_NON_ALPHA_PATTERN = "[^a-zA-Z ]"
_NON_PRINTABLE_PATTERN = "[^ -~]"

# Avoid `date_trunc`: it converts through the session time zone and merges hours at DST transitions.
_ORDER_DATE_MILLIS_EXPR = (
    "order_date - make_dt_interval(0, 0, 0, extract(SECOND FROM order_date) % 0.001)"
)
# Adding zero normalizes -0.0 to 0.0 so that both format identically.
_ROUNDED_TOTAL_EXPR = "format_string('%.5e', order_total + 0D)"


def _normalize_text_sql(column: str) -> str:
    return f"lower(rtrim({column}))"


CUSTOMERS = CleaningRules(
    table="retail_customers",
    id_column="customer_id",
    forbidden={
        "first_name": _NON_ALPHA_PATTERN,
        "last_name": _NON_ALPHA_PATTERN,
        "email": "[^a-zA-Z0-9@._-]",
        "phone": "[^0-9+() -]",
        "city": _NON_ALPHA_PATTERN,
        "state": _NON_ALPHA_PATTERN,
    },
    defaults={
        "first_name": "Unknown",
        "last_name": "Unknown",
        "email": DEFAULT_EMAIL,
        "phone": "N/A",
        "address": "N/A",
        "city": "Unknown",
        "state": "Unknown",
        "zip": "00000",
    },
    timestamps=("created_at",),
    duplicates=Deduplicator(
        key=[
            _normalize_text_sql("first_name"),
            _normalize_text_sql("last_name"),
            _normalize_text_sql("email"),
        ],
        by=["created_at", "customer_id"],
    ),
)

ORDERS = CleaningRules(
    table="retail_orders",
    id_column="order_id",
    forbidden=dict.fromkeys(
        [
            "status",
            "currency",
            "shipping_address",
            "shipping_city",
            "shipping_state",
            "shipping_zip",
        ],
        _NON_PRINTABLE_PATTERN,
    ),
    scrub_empties_nulls=True,
    defaults={
        "status": "Unknown",
        "currency": "USD",
        "shipping_address": "N/A",
        "shipping_city": "Unknown",
        "shipping_state": "Unknown",
        "shipping_zip": "00000",
    },
    amounts=("order_total",),
    timestamps=("order_date",),
    duplicates=Deduplicator(
        key=["customer_id", _ORDER_DATE_MILLIS_EXPR, _ROUNDED_TOTAL_EXPR],
        by=["order_id"],
    ),
)

ORDER_ITEMS = CleaningRules(
    table="retail_order_items",
    id_column="order_item_id",
    forbidden={"sku": _NON_PRINTABLE_PATTERN},
    defaults={"sku": "UNKNOWN"},
    quantities=("quantity",),
    amounts=("unit_price", "line_total"),
    recomputed={"line_total": "quantity * unit_price"},
    duplicates=Deduplicator(
        key=["order_id", "product_id", _normalize_text_sql("sku")], by=["order_item_id"]
    ),
)

PRODUCTS = CleaningRules(
    table="retail_products",
    id_column="product_id",
    forbidden=dict.fromkeys(
        ["sku", "product_name", "category"], _NON_PRINTABLE_PATTERN
    ),
    scrub_empties_nulls=True,
    defaults={
        "sku": "UNKNOWN",
        "product_name": "Unnamed Product",
        "category": DEFAULT_CATEGORY,
        "is_active": True,
    },
    amounts=("price", "cost"),
    timestamps=("created_at",),
    duplicates=Deduplicator(
        key=[_normalize_text_sql("sku")], by=["created_at", "product_id"]
    ),
)

ALL_TABLE_RULES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)

# Stricter variants: deduplicate customers that differ only by whitespace padding, and compare
# exact totals so that rounding does not merge distinct large orders.
CUSTOMERS_FULL_SCRUB = replace(CUSTOMERS, scrub_every_row=True)
ORDERS_EXACT_TOTALS = replace(
    ORDERS,
    duplicates=Deduplicator(
        key=["customer_id", _ORDER_DATE_MILLIS_EXPR, "order_total"], by=["order_id"]
    ),
)


def is_valid_email(email: Column) -> Column:
    """Check that an already lowercased email contains `@` and is not the default placeholder."""
    return email.contains("@") & (email != DEFAULT_EMAIL)


def normalize_currency() -> Column:
    """Trim and uppercase `currency` for grouping in reports, since cleaning does not normalize it."""
    return F.upper(F.trim("currency")).alias("currency")


def normalize_category() -> Column:
    """Trim and lowercase `category` for grouping in reports, since cleaning does not normalize it."""
    return F.lower(F.trim("category")).alias("category")
