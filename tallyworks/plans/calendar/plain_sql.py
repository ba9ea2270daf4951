"""DuckDB reference query for the date dimension, run against views named after the raw tables."""

DATE_DIMENSION_FOR_DATA = """
WITH years AS (
    SELECT year(order_date) AS y FROM retail_orders
    UNION SELECT year(date_of_infection) FROM covid_patients
    UNION SELECT year(date_of_reinfection) FROM covid_patients),
days AS (
    SELECT unnest(range(make_date(min(y), 1, 1), make_date(max(y) + 1, 1, 1), INTERVAL 1 DAY))::DATE AS d
    FROM years)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS date_value, day(d)::TINYINT AS day_number,
       month(d)::TINYINT AS month_number, monthname(d) AS month_name, quarter(d)::TINYINT AS quarter_number,
       year(d)::SMALLINT AS year_number, isodow(d)::TINYINT AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend
FROM days
"""
