"""DuckDB reference queries for the business jobs, run against views named after the raw tables."""

_POOLED = """
WITH pooled AS (
    SELECT 'businesses' AS source, * FROM businesses UNION ALL SELECT 'new_businesses', * FROM new_businesses)"""

OLDEST_BUSINESS_PER_CONTINENT = """
SELECT continent, country, business, year_founded
FROM businesses JOIN countries USING (country_code)
WHERE continent IS NOT NULL AND year_founded IS NOT NULL
QUALIFY rank() OVER (PARTITION BY continent ORDER BY year_founded) = 1
ORDER BY continent, country NULLS FIRST, business NULLS FIRST
"""

OLDEST_BUSINESS_PER_COUNTRY = f"""{_POOLED},
oldest AS (
    SELECT country_code, business, year_founded, min(source) = 'new_businesses' AS is_new
    FROM pooled WHERE year_founded IS NOT NULL GROUP BY country_code, business, year_founded
    QUALIFY rank() OVER (PARTITION BY country_code ORDER BY year_founded) = 1)
SELECT country_code, country, continent, business, year_founded, is_new
FROM countries LEFT JOIN oldest USING (country_code)
"""

OLDEST_NAMES_PER_CONTINENT = f"""{_POOLED}
SELECT continent, country_code, business, year_founded, count(*) AS report_count
FROM pooled JOIN countries USING (country_code)
WHERE continent IS NOT NULL AND year_founded IS NOT NULL
GROUP BY continent, country_code, business, year_founded
QUALIFY rank() OVER (PARTITION BY continent ORDER BY year_founded) = 1
"""

OLDEST_YEAR_BY_COUNTRY_CATEGORY = """
SELECT continent, category, min(year_founded) AS year_founded
FROM businesses JOIN countries USING (country_code) JOIN categories USING (category_code)
GROUP BY country_code, category_code, continent, category
ORDER BY continent NULLS FIRST, category NULLS FIRST
"""

OLDEST_YEAR_BY_CONTINENT_CATEGORY = """
SELECT continent, category, min(year_founded) AS year_founded
FROM businesses JOIN countries USING (country_code) JOIN categories USING (category_code)
GROUP BY continent, category
ORDER BY continent NULLS FIRST, category NULLS FIRST
"""

CATEGORY_LONGEVITY = """
SELECT continent, category, count(*) AS business_count, min(year_founded) AS oldest_year,
       median(year_founded)::DOUBLE AS median_year,
       count(*) FILTER (year_founded < 1800) AS founded_before_1800
FROM (SELECT * FROM businesses UNION SELECT * FROM new_businesses)
JOIN countries USING (country_code) JOIN categories USING (category_code)
WHERE year_founded IS NOT NULL GROUP BY continent, category
"""

COUNTRIES_WITHOUT_BUSINESSES = f"""{_POOLED},
gaps AS (
    SELECT country_code FROM countries ANTI JOIN pooled USING (country_code)
    UNION ALL SELECT country_code FROM pooled WHERE business IS NULL)
SELECT continent, count(country) AS countries_without_businesses
FROM gaps JOIN countries USING (country_code) GROUP BY continent
"""

BUSINESS_COVERAGE_CHANGE = f"""{_POOLED},
judged AS (
    SELECT continent, count(business) FILTER (source = 'businesses') = 0 AS before, count(business) = 0 AS after
    FROM countries LEFT JOIN pooled USING (country_code) GROUP BY country_code, continent)
SELECT continent, count(*) AS country_count, count(*) FILTER (before) AS missing_before,
       count(*) FILTER (after) AS missing_after, missing_before - missing_after AS newly_covered
FROM judged GROUP BY continent
"""

ASSIGN_BUSINESS_IDS = f"""{_POOLED}
SELECT row_number() OVER (ORDER BY source, year_founded NULLS FIRST, business NULLS FIRST,
                                   country_code NULLS FIRST, category_code NULLS FIRST) AS business_id, *
FROM pooled
"""
