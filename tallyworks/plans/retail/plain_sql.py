"""DuckDB reference queries for the retail jobs, using views named after the raw tables and the default run time."""

_RUN_TIME = "TIMESTAMP '2024-06-01 00:00:00'"

_CUSTOMER_FLAGS = {
    "first_name": "[^a-zA-Z ]",
    "last_name": "[^a-zA-Z ]",
    "email": "[^a-zA-Z0-9@._-]",
    "phone": "[^0-9+() -]",
    "city": "[^a-zA-Z ]",
    "state": "[^a-zA-Z ]",
}
_ORDER_TEXTS = [
    "status",
    "currency",
    "shipping_address",
    "shipping_city",
    "shipping_state",
    "shipping_zip",
]
_FLAGS = {
    "customers": _CUSTOMER_FLAGS,
    "orders": dict.fromkeys(_ORDER_TEXTS, "[^ -~]"),
    "order_items": {"sku": "[^ -~]"},
    "products": dict.fromkeys(["sku", "product_name", "category"], "[^ -~]"),
}
_IDS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
}


def amount_sql(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_quantity_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS INTEGER) END"


def _clean_whitespace_sql(text: str) -> str:
    return f"trim(replace(replace(replace({text}, chr(9), ''), chr(10), ''), chr(13), ''), ' ')"


def _dirty(text: str) -> str:
    return f"{_clean_whitespace_sql(text)} <> rtrim({text}, ' ')"


def _flagged(table: str) -> str:
    condition = " OR ".join(
        f"regexp_matches({name}, '{pattern}')"
        for name, pattern in _FLAGS[table].items()
    )
    return f"coalesce({condition}, false)"


def _clean_text_columns_sql(
    table: str, source: str, null_text: str = "NULL", every_row: bool = False
) -> str:
    should_scrub = (
        "true"
        if every_row
        else f"{_flagged(table)} AND ({' OR '.join(map(_dirty, _FLAGS[table]))})"
    )
    columns = ", ".join(
        f"CASE WHEN chosen THEN coalesce({_clean_whitespace_sql(name)}, {null_text}) ELSE {name} END AS {name}"
        for name in _FLAGS[table]
    )
    return f"(SELECT * REPLACE ({columns}) FROM (SELECT *, {should_scrub} AS chosen FROM {source}))"


def _deduplicate_sql(
    name: str, source_query: str, id_column: str, key: str, order_by: str
) -> str:
    return f"""
grouped_{name} AS (
    SELECT *, first_value({id_column}) OVER (PARTITION BY {key} ORDER BY {order_by}) AS kept_id,
           count(*) OVER (PARTITION BY {key}) AS group_size
    FROM ({source_query})),
clean_{name} AS (SELECT * EXCLUDE (kept_id, group_size) FROM grouped_{name} WHERE {id_column} = kept_id)"""


def _clean_customers_sql(
    name: str = "customers", source: str = "retail_customers", every_row: bool = False
) -> str:
    fill_defaults_query = f"""
    SELECT customer_id, coalesce(first_name, 'Unknown') AS first_name,
           coalesce(last_name, 'Unknown') AS last_name, coalesce(email, 'noemail@example.com') AS email,
           coalesce(phone, 'N/A') AS phone, coalesce(address, 'N/A') AS address,
           coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
           coalesce(zip, '00000') AS zip, coalesce(created_at, {_RUN_TIME}) AS created_at
    FROM {_clean_text_columns_sql("customers", source, every_row=every_row)}"""
    dedup_key = "lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), lower(rtrim(email, ' '))"
    return _deduplicate_sql(
        name, fill_defaults_query, "customer_id", dedup_key, "created_at, customer_id"
    )


# Round the total's decimal representation; formatting directly to six digits would round its binary value.
_SIX_DIGITS = """(round(split_part(printf('%.14e', order_total), 'e', 1)::DECIMAL(18, 14), 5)
    || 'e' || split_part(printf('%.14e', order_total), 'e', 2))::DOUBLE"""


def _clean_orders_sql(total_key: str = _SIX_DIGITS) -> str:
    fill_defaults_query = f"""
    SELECT order_id, customer_id, coalesce(order_date, {_RUN_TIME}) AS order_date,
           coalesce(status, 'Unknown') AS status,
           CASE WHEN isfinite(order_total) THEN order_total ELSE 0 END AS order_total,
           coalesce(currency, 'USD') AS currency, coalesce(shipping_address, 'N/A') AS shipping_address,
           coalesce(shipping_city, 'Unknown') AS shipping_city,
           coalesce(shipping_state, 'Unknown') AS shipping_state,
           coalesce(shipping_zip, '00000') AS shipping_zip
    FROM {_clean_text_columns_sql("orders", "retail_orders", null_text="''")}"""
    dedup_key = (
        f"customer_id, strftime(order_date, '%Y-%m-%d %H:%M:%S.%g'), {total_key}"
    )
    return _deduplicate_sql(
        "orders", fill_defaults_query, "order_id", dedup_key, "order_id"
    )


_CUSTOMERS = _clean_customers_sql()
ORDERS_CTE = _clean_orders_sql()

_ITEMS = _deduplicate_sql(
    "order_items",
    f"""
    SELECT *, quantity * unit_price AS line_total FROM (
        SELECT order_item_id, order_id, product_id, coalesce(sku, 'UNKNOWN') AS sku,
               coalesce({_parse_quantity_sql("quantity")}, 0) AS quantity,
               coalesce({amount_sql("unit_price")}, 0) AS unit_price
        FROM {_clean_text_columns_sql("order_items", "retail_order_items")})""",
    "order_item_id",
    "order_id, product_id, lower(rtrim(sku, ' '))",
    "order_item_id",
)

_PRODUCTS = _deduplicate_sql(
    "products",
    f"""
    SELECT product_id, coalesce(sku, 'UNKNOWN') AS sku,
           coalesce(product_name, 'Unnamed Product') AS product_name,
           coalesce(category, 'Uncategorized') AS category,
           coalesce({amount_sql("price")}, 0) AS price, coalesce({amount_sql("cost")}, 0) AS cost,
           coalesce(is_active, true) AS is_active, coalesce(created_at, {_RUN_TIME}) AS created_at
    FROM {_clean_text_columns_sql("products", "retail_products", null_text="''")}""",
    "product_id",
    "lower(rtrim(sku, ' '))",
    "created_at, product_id",
)

_CLEANED = f"WITH {_CUSTOMERS}, {ORDERS_CTE}, {_ITEMS}, {_PRODUCTS}"

CLEAN_CUSTOMERS = f"WITH {_CUSTOMERS} SELECT * FROM clean_customers"
CLEAN_ORDERS = f"WITH {ORDERS_CTE} SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS = f"WITH {_ITEMS} SELECT * FROM clean_order_items"
CLEAN_PRODUCTS = f"WITH {_PRODUCTS} SELECT * FROM clean_products"
CLEAN_ORDERS_EXACT_TOTALS = (
    f"WITH {_clean_orders_sql('order_total')} SELECT * FROM clean_orders"
)
CLEAN_CUSTOMERS_FULL_SCRUB = (
    f"WITH {_clean_customers_sql(every_row=True)} SELECT * FROM clean_customers"
)

# Run four passes, more than the job does, to verify that the result has converged.
CLEAN_CUSTOMERS_UNTIL_STABLE = f"""
WITH {_clean_customers_sql("1")}, {_clean_customers_sql("2", "clean_1")},
     {_clean_customers_sql("3", "clean_2")}, {_clean_customers_sql("4", "clean_3")}
SELECT p4.*, CASE WHEN p4 IS DISTINCT FROM p3 THEN 4 WHEN p3 IS DISTINCT FROM p2 THEN 3
                  WHEN p2 IS DISTINCT FROM p1 THEN 2 WHEN p1 IS DISTINCT FROM p0 THEN 1
                  ELSE 0 END AS last_changed_pass
FROM clean_4 p4
JOIN clean_3 p3 ON p3.customer_id = p4.customer_id
JOIN clean_2 p2 ON p2.customer_id = p4.customer_id
JOIN clean_1 p1 ON p1.customer_id = p4.customer_id
JOIN retail_customers p0 ON p0.customer_id = p4.customer_id
"""

_TYPED_RAW = {
    "customers": "retail_customers",
    "orders": "retail_orders",
    "order_items": f"""(SELECT * REPLACE ({_parse_quantity_sql("quantity")} AS quantity,
        {amount_sql("unit_price")} AS unit_price, {amount_sql("line_total")} AS line_total)
        FROM retail_order_items)""",
    "products": f"""(SELECT * REPLACE ({amount_sql("price")} AS price, {amount_sql("cost")} AS cost)
        FROM retail_products)""",
}

CLEAN_RETAIL_TABLES = _CLEANED + " UNION ALL ".join(
    f"""
    SELECT 'retail_{table}' AS table_name, count(*) AS rows_in,
           count(c.{key}) FILTER (c IS DISTINCT FROM r) AS rows_changed,
           count(*) - count(c.{key}) AS rows_deleted, count(c.{key}) AS rows_out, 'succeeded' AS status
    FROM {_TYPED_RAW[table]} r LEFT JOIN clean_{table} c ON c.{key} = r.{key}"""
    for table, key in _IDS.items()
)

DIRTY_TEXT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT 'retail_{table}' AS table_name, '{name}' AS column_name,
           count(*) - count({name}) AS null_rows,
           count(*) FILTER (regexp_matches({name}, '{pattern}')) AS flagged_rows,
           count(*) FILTER (contains({name}, chr(9)) OR contains({name}, chr(10))
                            OR contains({name}, chr(13))) AS control_rows,
           count(*) FILTER ({_dirty(name)}) AS dirty_rows,
           count(*) FILTER ({_dirty(name)} AND NOT {_flagged(table)}) AS missed_rows
    FROM retail_{table}"""
    for table, patterns in _FLAGS.items()
    for name, pattern in patterns.items()
)


def _flagged_columns_sql(table: str) -> str:
    case_exprs = (
        f"CASE WHEN regexp_matches({name}, '{pattern}') THEN '{name}' END"
        for name, pattern in _FLAGS[table].items()
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


DIRTY_ROWS_PREVIEW = " UNION ALL ".join(
    f"""
    SELECT 'retail_{table}' AS table_name, {key} AS row_id,
           (row_number() OVER (ORDER BY {key}))::INTEGER AS place, {_flagged_columns_sql(table)} AS flagged_columns
    FROM retail_{table} WHERE {_flagged(table)} QUALIFY place <= 500"""
    for table, key in _IDS.items()
)

_NUMBER_TEXTS = [
    ("order_items", "quantity", _parse_quantity_sql),
    ("order_items", "unit_price", amount_sql),
    ("order_items", "line_total", amount_sql),
    ("products", "price", amount_sql),
    ("products", "cost", amount_sql),
]

BAD_NUMBERS = """
    SELECT 'retail_orders' AS table_name, order_id AS row_id, 'order_total' AS column_name,
           CASE WHEN isnan(order_total) THEN 'NaN' WHEN order_total > 0 THEN 'Infinity'
                WHEN order_total < 0 THEN '-Infinity' END AS raw_value,
           CASE WHEN order_total IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
    FROM retail_orders WHERE order_total IS NULL OR NOT isfinite(order_total)""" + "".join(
    f"""
    UNION ALL
    SELECT 'retail_{table}', {_IDS[table]}, '{name}', {name},
           CASE WHEN {name} IS NULL THEN 'missing' ELSE 'unreadable' END
    FROM retail_{table} WHERE {parse_fn(name)} IS NULL"""
    for table, name, parse_fn in _NUMBER_TEXTS
)

LINE_TOTAL_CORRECTIONS = f"""
SELECT order_item_id, coalesce(t, 0) AS old_total, coalesce(q, 0) * coalesce(p, 0) AS new_total,
       CASE WHEN q IS NULL OR p IS NULL THEN 'bad_factor' WHEN t IS NULL THEN 'bad_total'
            ELSE 'mismatch' END AS cause
FROM (SELECT order_item_id, {_parse_quantity_sql("quantity")} AS q, {amount_sql("unit_price")} AS p,
             {amount_sql("line_total")} AS t FROM retail_order_items)
WHERE abs(old_total - new_total) > 0.005
"""

CLEANING_CHANGE_LOG = _CLEANED + " UNION ALL ".join(
    f"""
    SELECT 'retail_{table}' AS table_name, {_IDS[table]} AS row_id, '{name}' AS column_name,
           r.{name} AS old_value, c.{name} AS new_value,
           CASE WHEN r.{name} IS NOT NULL THEN 'scrubbed' WHEN c.{name} = '' THEN 'emptied'
                ELSE 'defaulted' END AS cause
    FROM retail_{table} r JOIN clean_{table} c USING ({_IDS[table]})
    WHERE r.{name} IS DISTINCT FROM c.{name}"""
    for table, columns in (
        _FLAGS | {"customers": [*_CUSTOMER_FLAGS, "address", "zip"]}
    ).items()
    for name in columns
)

DELETED_DUPLICATES = _CLEANED + " UNION ALL ".join(f"""
    SELECT 'retail_{table}' AS table_name, {key} AS deleted_id, kept_id, group_size
    FROM grouped_{table} WHERE {key} <> kept_id""" for table, key in _IDS.items())

_DEFAULTABLE_KEYS = {
    "customers": (["first_name", "last_name", "email"], "created_at, customer_id"),
    "orders": (["order_date", "order_total"], "order_id"),
    "order_items": (["sku"], "order_item_id"),
    "products": (["sku"], "created_at, product_id"),
}


def _collisions_sql(table: str) -> str:
    (columns, order_by), key = _DEFAULTABLE_KEYS[table], _IDS[table]
    has_value = {name: f"r.{name} IS NOT NULL" for name in columns} | {
        "order_total": "isfinite(r.order_total)"
    }
    defaulted_columns = " || ".join(
        f"if({has_value[name]}, []::VARCHAR[], ['{name}'])" for name in columns
    )
    return f"""
    SELECT 'retail_{table}' AS table_name, {key} AS deleted_id, kept_id,
           array_to_string([name FOR name IN {columns} IF list_contains(defaulted || of_kept, name)], ',')
               AS defaulted_columns
    FROM (SELECT *, first_value(defaulted) OVER (PARTITION BY kept_id ORDER BY {order_by}) AS of_kept,
                 row_number() OVER (PARTITION BY kept_id, if(defaulted = [], NULL, {key}) ORDER BY {order_by}) AS place
          FROM (SELECT g.*, {defaulted_columns} AS defaulted FROM grouped_{table} g JOIN retail_{table} r USING ({key})))
    WHERE {key} <> kept_id AND place = 1"""


DEFAULT_COLLISIONS = _CLEANED + " UNION ALL ".join(map(_collisions_sql, _IDS))

_LINKS = [
    ("order_customer", "orders", "customers"),
    ("item_order", "order_items", "orders"),
    ("item_product", "order_items", "products"),
]

ORPHAN_REFERENCES = _CLEANED + " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, count(*) FILTER (c.{_IDS[parent]} IS NULL) AS null_rows,
           count(*) FILTER (p.kept_id = c.{_IDS[parent]}) AS matched_rows,
           count(*) FILTER (p.kept_id <> c.{_IDS[parent]}) AS deleted_parent_rows,
           count(c.{_IDS[parent]}) FILTER (p.kept_id IS NULL) AS unknown_parent_rows
    FROM clean_{child} c LEFT JOIN grouped_{parent} p ON p.{_IDS[parent]} = c.{_IDS[parent]}"""
    for relationship, child, parent in _LINKS
)

ORDER_TOTAL_MISMATCHES = f"""{_CLEANED}
SELECT order_id, order_total, count(order_item_id) AS line_count, coalesce(sum(line_total), 0) AS lines_total
FROM clean_orders LEFT JOIN clean_order_items USING (order_id)
GROUP BY order_id, order_total HAVING abs(order_total - lines_total) > 0.005
"""

BACKFILL_ITEMS_FROM_PRODUCTS = f"""
SELECT order_item_id, order_id, product_id, CASE WHEN takes_sku THEN their_sku ELSE sku END AS sku, quantity,
       CASE WHEN takes_price THEN price ELSE unit_price END AS unit_price, line_total,
       takes_sku OR takes_price AS patched
FROM (SELECT i.*, p.sku AS their_sku, price, i.sku IS NULL AND p.sku IS NOT NULL AS takes_sku,
             {amount_sql("unit_price")} IS NULL AND {amount_sql("price")} IS NOT NULL AS takes_price
      FROM retail_order_items i LEFT JOIN retail_products p ON p.product_id = i.product_id)
"""

PURGE_ITEMS_OF_DELETED_ORDERS = f"""{_CLEANED}
SELECT * FROM clean_order_items i
WHERE NOT EXISTS (SELECT 1 FROM grouped_orders o WHERE o.order_id = i.order_id AND o.order_id <> o.kept_id)
"""

RECOVERED_CUSTOMER_CONTACTS = f"""WITH {_CUSTOMERS},
accounts AS (
    SELECT g.* REPLACE (if(r.city IS NULL, NULL, g.city) AS city, if(r.state IS NULL, NULL, g.state) AS state,
                        r.zip AS zip),
           coalesce({_clean_whitespace_sql("r.phone")}, '') <> '' AS has_phone,
           coalesce({_clean_whitespace_sql("r.address")}, '') <> '' AS has_address
    FROM grouped_customers g JOIN retail_customers r USING (customer_id)
    WHERE contains(g.email, '@') AND lower(rtrim(g.email, ' ')) <> 'noemail@example.com'),
phones AS (SELECT DISTINCT ON (kept_id) * FROM accounts WHERE has_phone ORDER BY created_at DESC, 1 DESC),
places AS (SELECT DISTINCT ON (kept_id) * FROM accounts WHERE has_address ORDER BY created_at DESC, 1 DESC)
SELECT k.customer_id, t.phone, p.address, p.city, p.state, p.zip
FROM accounts k
LEFT JOIN phones t ON t.kept_id = k.customer_id AND NOT k.has_phone
LEFT JOIN places p ON p.kept_id = k.customer_id AND NOT k.has_address
WHERE t.has_phone OR p.has_address
"""

_RELINKED = """
relinked AS (
    SELECT order_id, o.customer_id AS old_customer_id, coalesce(c.kept_id, o.customer_id) AS customer_id,
           CASE WHEN c.kept_id = o.customer_id THEN 'kept' WHEN c.kept_id <> o.customer_id THEN 'relinked'
                WHEN o.customer_id IS NULL THEN 'none' ELSE 'unknown' END AS link_status,
           order_date, order_total, currency
    FROM clean_orders o LEFT JOIN grouped_customers c ON c.customer_id = o.customer_id)"""

RELINK_ORDERS = f"{_CLEANED}, {_RELINKED} SELECT * FROM relinked"

_FACTS = """
facts AS (
    SELECT order_item_id, i.order_id, strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
           coalesce(c.kept_id, o.customer_id) AS customer_id, coalesce(g.kept_id, i.product_id) AS product_id,
           lower(trim(p.category, ' ')) AS category, upper(trim(currency, ' ')) AS currency,
           quantity, line_total, quantity * p.cost AS line_cost
    FROM clean_order_items i
    JOIN clean_orders o ON o.order_id = i.order_id
    LEFT JOIN grouped_customers c ON c.customer_id = o.customer_id
    LEFT JOIN grouped_products g ON g.product_id = i.product_id
    LEFT JOIN clean_products p ON p.product_id = g.kept_id)"""

ORDER_LINE_FACTS = f"{_CLEANED}, {_FACTS} SELECT * FROM facts"

MONTHLY_CATEGORY_REVENUE = f"""{_CLEANED}, {_FACTS}
SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month_start, currency, category,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(line_total) AS revenue, sum(line_cost) AS total_cost
FROM facts GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""{_CLEANED}, {_FACTS},
sold AS (
    SELECT category, product_id, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count
    FROM facts WHERE category IS NOT NULL GROUP BY ALL)
SELECT s.category, (rank() OVER (PARTITION BY s.category ORDER BY units DESC))::INTEGER AS place,
       product_id, sku, units, order_count
FROM sold s JOIN clean_products USING (product_id) QUALIFY place <= 10
"""

ORDERS_BY_CALENDAR_DAY = f"""WITH {ORDERS_CTE},
days AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM clean_orders)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS date_value, dayname(day) AS day_name,
       isodow(day) >= 6 AS is_weekend, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM days LEFT JOIN clean_orders ON order_date::DATE = day GROUP BY day
"""

CUSTOMER_ORDER_SUMMARY = f"""{_CLEANED}, {_RELINKED}
SELECT customer_id, upper(trim(currency, ' ')) AS currency, count(order_id) AS order_count,
       coalesce(sum(order_total), 0) AS total_spent, min(order_date) AS first_order_at,
       max(order_date) AS last_order_at
FROM clean_customers LEFT JOIN relinked USING (customer_id) GROUP BY 1, 2
"""

FREQUENT_PRODUCTS = """
SELECT product_id, count(*) AS est_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM retail_order_items WHERE product_id IS NOT NULL
GROUP BY product_id QUALIFY est_lines * 1000 >= total_lines
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE
contacts AS (
    SELECT customer_id, lower({_clean_whitespace_sql("email")}) AS contact FROM retail_customers
    WHERE contains(contact, '@') AND contact <> 'noemail@example.com'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM retail_customers
    WHERE length(contact) >= 7 AND trim(contact, '0') <> ''),
links AS (SELECT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact)),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM retail_customers
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

NEAR_DUPLICATE_CUSTOMERS = f"""WITH {_CUSTOMERS},
accounts AS (
    SELECT customer_id,
           lower(trim(first_name, ' ') || '|' || trim(last_name, ' ') || '|' || trim(email, ' ')) AS text
    FROM clean_customers WHERE contains(email, '@') AND lower(trim(email, ' ')) <> 'noemail@example.com'),
close_pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.text AS text_a, b.text AS text_b
    FROM accounts a JOIN accounts b ON a.customer_id < b.customer_id
    WHERE abs(length(a.text) - length(b.text)) <= 2 AND levenshtein(a.text, b.text) <= 8),
-- levenshtein counts bytes, so each pair is respelled with one ASCII character per code point
respelled AS (
    SELECT *, array_to_string(list_distinct(string_split(text_a || text_b, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS ascii_letters
    FROM close_pairs)
SELECT customer_id_a, customer_id_b,
       levenshtein(translate(text_a, letters, ascii_letters),
                   translate(text_b, letters, ascii_letters))::INTEGER AS distance
FROM respelled WHERE distance <= 2
"""
