"""The series results in DuckDB SQL over views named like the raw tables, with the default settings."""

from tallyworks.plans.retail.plain_sql import ORDERS_CTE, amount_sql

_LOADED = f"""
WITH fetches AS (
    SELECT fetch_id, series_id, fetched_at, coalesce(http_status < 400, false) AS answered,
           CASE WHEN answered AND json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM series_payloads)),
arrays AS (
    SELECT *, CASE WHEN json_type(document, '$.observations') = 'ARRAY'
                   THEN json_extract(document, '$.observations[*]') END AS items
    FROM fetches),
raw_elements AS (
    SELECT fetch_id, series_id, fetched_at, (place - 1)::INTEGER AS pos,
           json_extract_string(item, '$.date') AS raw_date, json_extract_string(item, '$.value') AS raw_value
    FROM (SELECT fetch_id, series_id, fetched_at, unnest(items) AS item,
                 generate_subscripts(items, 1) AS place FROM arrays)),
elements AS (
    SELECT *, CASE WHEN regexp_full_match(raw_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND raw_date >= '0001'
                   THEN TRY_CAST(raw_date AS DATE) END AS obs_date,
           {amount_sql("raw_value")} AS obs_value
    FROM raw_elements),
valid AS (SELECT * FROM elements WHERE obs_date IS NOT NULL AND obs_value IS NOT NULL),
statuses AS (
    SELECT fetch_id, series_id, fetched_at,
           CASE WHEN NOT answered THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN items IS NULL THEN 'no_observations' WHEN len(items) = 0 THEN 'empty'
                WHEN good IS NULL THEN 'no_valid_rows' ELSE 'loaded' END AS status,
           coalesce(len(items), 0)::BIGINT AS rows_received, coalesce(good, 0) AS rows_loaded
    FROM arrays LEFT JOIN (SELECT fetch_id, count(*) AS good FROM valid GROUP BY 1) USING (fetch_id)),
newest AS (
    SELECT series_id, obs_date, last(obs_value ORDER BY fetched_at, fetch_id, pos) AS obs_value
    FROM valid GROUP BY ALL),
loaded AS (
    SELECT series_id, obs_date, coalesce(n.obs_value, s.obs_value) AS obs_value
    FROM newest n FULL JOIN series_stored s USING (series_id, obs_date)),
finite AS (SELECT * FROM loaded WHERE isfinite(obs_value))"""

_STEPS = """
sources AS (
    SELECT series_id, obs_date, fetched_at, fetch_id, arg_max(obs_value, pos) AS obs_value
    FROM valid GROUP BY ALL
    UNION ALL SELECT series_id, obs_date, NULL, NULL, obs_value FROM series_stored),
steps AS (
    SELECT *, row_number() OVER in_order AS step, lag(obs_value) OVER in_order AS before
    FROM sources
    WINDOW in_order AS (PARTITION BY series_id, obs_date ORDER BY fetched_at NULLS FIRST, fetch_id))"""

_MONTHLY = """
monthly AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month, avg(obs_value) AS mean
    FROM finite GROUP BY ALL)"""

LOAD_SERIES = f"{_LOADED} SELECT * FROM loaded"

EXPORT_SERIES_TO_DATABASE = f"""{_LOADED}
SELECT series_id, obs_date, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value FROM loaded
"""

PUBLISH_SERIES_TABLES = f"""{_LOADED},
wanted AS (SELECT *, value_type = 'INT' AS whole FROM loaded JOIN series_catalog USING (series_id))
SELECT table_name, obs_date, value_column,
       CASE WHEN whole THEN TRY_CAST(trunc(obs_value) AS INTEGER) END AS int_value,
       CASE WHEN NOT whole THEN obs_value END AS float_value
FROM wanted
WHERE series_id NOT IN (
    SELECT series_id FROM wanted WHERE whole AND trunc(obs_value) NOT BETWEEN -2147483648 AND 2147483647)
"""

SERIES_FETCH_STATUS = f"{_LOADED} SELECT * FROM statuses"

CLEAN_OBSERVATIONS = f"{_LOADED} SELECT fetch_id, pos, series_id, fetched_at, obs_date, obs_value FROM valid"

REJECTED_OBSERVATIONS = f"""{_LOADED}
SELECT fetch_id, pos, series_id, raw_date, raw_value,
       CASE WHEN obs_date IS NULL THEN 'bad_date'
            WHEN raw_value IS NULL OR raw_value IN ('', '.') THEN 'missing_value'
            ELSE 'bad_value' END AS reason
FROM elements WHERE obs_date IS NULL OR obs_value IS NULL
"""

SERIES_LOAD_COVERAGE = f"""{_LOADED},
counted AS (
    SELECT series_id, count(fetch_id) AS fetches, count(*) FILTER (status = 'loaded') AS loaded_fetches
    FROM series_catalog LEFT JOIN statuses USING (series_id) GROUP BY 1)
SELECT series_id, fetches, loaded_fetches, count(obs_date) AS row_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       CASE WHEN fetches = 0 THEN 'never_fetched' WHEN loaded_fetches = 0 THEN 'never_loaded'
            ELSE 'loaded' END AS coverage
FROM counted LEFT JOIN loaded USING (series_id) GROUP BY series_id, fetches, loaded_fetches
"""

SERIES_MERGE_COUNTS = f"""{_LOADED}, {_STEPS}
SELECT fetch_id, series_id, count(*) FILTER (step = 1) AS inserted,
       count(*) FILTER (step > 1 AND before IS DISTINCT FROM obs_value) AS updated,
       count(*) FILTER (before = obs_value) AS unchanged
FROM steps WHERE fetch_id IS NOT NULL GROUP BY ALL
"""

SERIES_REVISION_HISTORY = f"""{_LOADED}, {_STEPS}
SELECT series_id, obs_date, (row_number() OVER versions)::INTEGER AS version, obs_value,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM steps WHERE step = 1 OR before IS DISTINCT FROM obs_value
WINDOW versions AS (PARTITION BY series_id, obs_date ORDER BY step)
"""

SERIES_AS_OF = f"""{_LOADED},
fetched_then AS (
    SELECT series_id, obs_date, last(obs_value ORDER BY fetched_at, fetch_id, pos) AS obs_value
    FROM valid WHERE fetched_at <= TIMESTAMP '2024-05-28 12:00:00' GROUP BY ALL),
loaded_then AS (
    SELECT series_id, obs_date, coalesce(f.obs_value, s.obs_value) AS value_then
    FROM fetched_then f FULL JOIN series_stored s USING (series_id, obs_date))
SELECT series_id, obs_date, value_then, obs_value AS value_now,
       value_then IS DISTINCT FROM obs_value AS revised
FROM loaded_then JOIN loaded USING (series_id, obs_date)
"""

SERIES_WITHDRAWN_VALUES = f"""{_LOADED},
latest AS (SELECT series_id, last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id FROM valid GROUP BY 1),
mentions AS (SELECT fetch_id, obs_date, count(obs_value) AS with_value FROM elements GROUP BY ALL)
SELECT series_id, obs_date, obs_value, fetch_id,
       CASE WHEN with_value = 0 THEN 'blanked' ELSE 'omitted' END AS reason
FROM loaded JOIN latest USING (series_id) LEFT JOIN mentions USING (fetch_id, obs_date)
WHERE coalesce(with_value, 0) = 0
"""

SERIES_FAILURE_STREAKS = f"""{_LOADED},
counted_back AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) AS back
    FROM statuses)
SELECT series_id, count(*) AS fetches, count(*) FILTER (status <> 'loaded') AS failures,
       arg_min(status, back) AS last_status, max(fetched_at) FILTER (status = 'loaded') AS last_loaded_at,
       coalesce(min(back) FILTER (status = 'loaded') - 1, count(*)) AS failures_since
FROM counted_back GROUP BY series_id
"""

SERIES_LATEST_VALUES = f"""{_LOADED},
lists AS (
    SELECT series_id, list(obs_date ORDER BY obs_date DESC) AS dates,
           list(obs_value ORDER BY obs_date DESC) AS numbers
    FROM finite GROUP BY 1)
SELECT series_id, subject, dates[1] AS latest_date, numbers[1] AS latest_value, dates[2] AS previous_date,
       numbers[2] AS previous_value, numbers[1] - numbers[2] AS value_change,
       list_min(numbers) AS min_value, list_max(numbers) AS max_value
FROM series_catalog LEFT JOIN lists USING (series_id)
"""

SERIES_REVISION_SIZES = f"""{_LOADED}, {_STEPS},
moves AS (
    SELECT series_id, arg_max(obs_value, step) - arg_min(obs_value, step) AS move
    FROM steps WHERE isfinite(obs_value) GROUP BY series_id, obs_date)
SELECT series_id, count(*) AS date_count, count(*) FILTER (move <> 0) AS revised_dates,
       avg(move) FILTER (move <> 0) AS mean_revision, max(abs(move)) FILTER (move <> 0) AS largest_revision
FROM moves GROUP BY series_id
"""

SERIES_GAPS = f"""{_LOADED},
stretches AS (
    SELECT series_id, obs_date AS last_date,
           lead(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS next_date
    FROM finite),
habits AS (
    SELECT series_id, quantile_disc(next_date - last_date, 0.5)::INTEGER AS usual_days,
           max(isodow(last_date)) <= 5 AS weekdays_only
    FROM stretches GROUP BY series_id)
SELECT series_id, last_date, next_date, usual_days,
       (CASE WHEN usual_days = 1 AND weekdays_only
             THEN len([day FOR day IN range(last_date, next_date, INTERVAL 1 DAY) IF isodow(day) <= 5])
             WHEN usual_days > 27 AND abs(usual_days - round(usual_days / 30.4375) * 30.4375) <= 3
             THEN round(date_diff('month', last_date, next_date) / round(usual_days / 30.4375))
             ELSE round((next_date - last_date) / usual_days) END - 1)::INTEGER AS missing_periods
FROM stretches JOIN habits USING (series_id) WHERE missing_periods > 0
"""

SERIES_GROWTH_RATES = f"""{_LOADED}
SELECT f.*, (f.obs_value - p.obs_value) / nullif(abs(p.obs_value), 0) AS period_growth,
       (f.obs_value - y.obs_value) / nullif(abs(y.obs_value), 0) AS yearly_growth
FROM finite f
ASOF LEFT JOIN finite p ON p.series_id = f.series_id AND p.obs_date < f.obs_date
LEFT JOIN finite y ON y.series_id = f.series_id AND y.obs_date = (f.obs_date - INTERVAL 1 YEAR)::DATE
"""

SERIES_QUARTERLY_VALUES = f"""{_LOADED}
SELECT series_id, year(obs_date)::INTEGER AS year_number, quarter(obs_date)::INTEGER AS quarter_number,
       count(*) AS obs_count, avg(obs_value) AS mean_value, arg_max(obs_value, obs_date) AS closing_value
FROM finite GROUP BY ALL
"""

SERIES_ON_CALENDAR = f"""{_LOADED},
days AS (
    SELECT series_id, unnest(generate_series(DATE '2018-01-01', DATE '2023-03-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT series_id FROM finite))
SELECT d.series_id, strftime(day, '%Y%m%d')::INTEGER AS date_key, obs_date, obs_value
FROM days d ASOF JOIN finite f ON f.series_id = d.series_id AND f.obs_date <= d.day
"""

SERIES_ORDER_CORRELATION = f"""{_LOADED}, {_MONTHLY}, {ORDERS_CTE},
volumes AS (SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS n FROM clean_orders GROUP BY 1)
SELECT series_id, count(*) AS month_count,
       CASE WHEN max(mean) - min(mean) >= 1e-9 AND max(n) > min(n) THEN corr(mean, n) END AS correlation
FROM monthly JOIN volumes USING (month) GROUP BY 1 HAVING month_count >= 12
"""

SERIES_TREND_FIT = f"""{_LOADED},
lines AS (
    SELECT series_id, count(*) AS obs_count, max(obs_date) AS last_date,
           regr_slope(obs_value, days_from_last) AS slope, regr_intercept(obs_value, days_from_last) AS level
    FROM (SELECT *, obs_date - max(obs_date) OVER (PARTITION BY series_id) AS days_from_last FROM finite)
    GROUP BY 1 HAVING obs_count >= 2)
SELECT series_id, obs_count, last_date, slope * 365.25 AS slope_per_year, level AS fitted_last,
       level + 365 * slope AS fitted_next_year
FROM lines
"""

# Compares every pair. The job may miss a few of these.
ALL_SIMILAR_SERIES_PAIRS = f"""{_LOADED}, {_MONTHLY},
changes AS (
    SELECT series_id, month, mean - lag(mean) OVER (PARTITION BY series_id ORDER BY month) AS change
    FROM monthly WHERE month BETWEEN DATE '2018-01-01' AND DATE '2023-03-01'),
profiles AS (
    SELECT * FROM changes WHERE change IS NOT NULL
    WINDOW whole AS (PARTITION BY series_id)
    QUALIFY count(*) OVER whole = 62 AND max(change) OVER whole - min(change) OVER whole >= 1e-9)
SELECT a.series_id AS series_id_a, b.series_id AS series_id_b, corr(a.change, b.change) AS correlation
FROM profiles a JOIN profiles b ON a.month = b.month AND a.series_id < b.series_id
GROUP BY ALL HAVING correlation >= 0.9
"""
