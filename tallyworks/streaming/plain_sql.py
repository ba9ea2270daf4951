"""DuckDB reference queries over the raw tables, giving each stream's expected output once all input is consumed."""

from tallyworks.plans.businesses import plain_sql as businesses
from tallyworks.plans.patients import plain_sql as patients
from tallyworks.plans.retail import plain_sql as retail
from tallyworks.plans.series import plain_sql as series

REFRESH_SERIES_STREAM = series.LOAD_SERIES
STREAM_SERIES_FAILURES = series.SERIES_FAILURE_STREAKS
STREAM_CLEAN_CUSTOMERS = retail.CLEAN_CUSTOMERS
STREAM_CLEAN_ORDER_ITEMS = retail.CLEAN_ORDER_ITEMS
STREAM_COVID_WEEKLY_COUNTS = patients.COVID_WEEKLY_COUNTS
STREAM_OLDEST_BUSINESSES = businesses.OLDEST_NAMES_PER_CONTINENT

STREAM_DAILY_ORDER_TOTALS = f"""WITH {retail.ORDERS_CTE}
SELECT order_date::DATE AS order_day, upper(trim(currency, ' ')) AS currency,
       count(*) AS order_count, sum(order_total) AS total_amount
FROM clean_orders GROUP BY 1, 2
"""
