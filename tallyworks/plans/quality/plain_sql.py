"""DuckDB SQL equivalents of the constraint checks, run against views named after the raw tables."""

_KEYS = [
    ("retail_customers", "customer_id"),
    ("retail_orders", "order_id"),
    ("retail_order_items", "order_item_id"),
    ("retail_products", "product_id"),
    ("covid_patients", "patient_id"),
    ("series_payloads", "fetch_id"),
]
_LENGTHS = [
    ("retail_orders", "status", 100),
    ("retail_orders", "currency", 10),
    ("retail_orders", "shipping_address", 400),
    ("retail_orders", "shipping_city", 200),
    ("retail_orders", "shipping_state", 100),
    ("retail_orders", "shipping_zip", 50),
    ("retail_order_items", "sku", 100),
]
_CHECKS = [
    *((table, key, "not_null", f"count(*) - count({key})") for table, key in _KEYS),
    *(
        (table, key, "unique", f"count({key}) - count(DISTINCT {key})")
        for table, key in _KEYS
    ),
    *(
        (table, name, "max_length", f"count(*) FILTER (length({name}) > {n})")
        for table, name, n in _LENGTHS
    ),
]
_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{rule}' AS rule, {count} AS violations FROM {table}"
    for table, name, rule, count in _CHECKS
)

CHECK_CONSTRAINTS = f"SELECT *, sum(violations) OVER (PARTITION BY table_name) = 0 AS table_ok FROM ({_COUNTS})"
