"""Find the oldest businesses by continent, country and category. All codes and names are matched exactly.

Country and continent are low-cardinality keys, so business rows are never shuffled by either. Founding
years are aggregated first, then joined back to select the oldest businesses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.numbering import sort_with_salt

COLUMNS = ["business", "year_founded", "category_code", "country_code"]


def union_businesses(businesses: DataFrame, new_businesses: DataFrame) -> DataFrame:
    """Union both tables, adding a `source` column with each row's table name."""
    initial_df = businesses.select(F.lit("businesses").alias("source"), *COLUMNS)
    return initial_df.union(new_businesses.select(F.lit("new_businesses"), *COLUMNS))


def find_oldest_businesses(
    businesses: DataFrame, countries: DataFrame, group_column: str
) -> DataFrame:
    """Return the businesses with the earliest founding year in each group, joined with their country columns.

    `group_column` is a column of `countries`. Rows with a null year, unknown country or null group are excluded.
    """
    min_years = (
        businesses.groupBy("country_code")
        .agg(F.min("year_founded").alias("year_founded"))
        .join(countries.filter(F.isnotnull(group_column)), "country_code")
        .withColumn(
            "record", F.min("year_founded").over(Window.partitionBy(group_column))
        )
        .filter("year_founded = record")
        .drop("record")
    )
    return skew_safe_join(
        businesses,
        min_years,
        ["country_code", "year_founded"],
        no_larger_than=countries,
    )


def oldest_per_continent(businesses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each continent's oldest businesses, including ties, sorted by continent, country and name."""
    sort_columns = ["continent", "country", "business"]
    oldest_businesses = find_oldest_businesses(businesses, countries, "continent")
    return sort_with_salt(
        oldest_businesses.select(*sort_columns, "year_founded"), sort_columns
    )


def oldest_per_country(
    businesses: DataFrame, new_businesses: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each country's distinct oldest businesses. `is_new` flags those found only in `new_businesses`.

    A country with no known founding year gets one row with null business columns.
    """
    oldest_businesses = (
        find_oldest_businesses(
            union_businesses(businesses, new_businesses), countries, "country_code"
        )
        .groupBy("country_code", "business", "year_founded")
        .agg(F.bool_and(F.col("source") == "new_businesses").alias("is_new"))
    )
    return countries.join(oldest_businesses, "country_code", "left").select(
        "country_code", "country", "continent", "business", "year_founded", "is_new"
    )


def earliest_years(
    businesses: DataFrame,
    countries: DataFrame,
    categories: DataFrame,
    per_country: bool,
) -> DataFrame:
    """Return the earliest `year_founded` by `continent` and `category`, sorted by those two columns.

    With `per_country`, the grain is country and category, so a (continent, category) pair can repeat.
    """
    years = (
        businesses.groupBy("country_code", "category_code")
        .agg(F.min("year_founded").alias("year_founded"))
        .join(countries, "country_code")
        .join(categories, "category_code")
        .select("continent", "category", "year_founded")
    )
    if not per_country:
        years = years.groupBy("continent", "category").agg(
            F.min("year_founded").alias("year_founded")
        )
    return years.orderBy("continent", "category")


def compute_founding_year_stats(
    businesses: DataFrame,
    new_businesses: DataFrame,
    countries: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Compute the count, earliest year and exact median year of distinct businesses per continent and category.

    The median is computed from a histogram of years, so no task has to process all the businesses in a group.
    """
    group_columns = ["continent", "category"]
    year = F.col("year_founded")
    count = F.col("count")
    histogram = (
        union_businesses(businesses, new_businesses)
        .select(*COLUMNS)
        .filter(year.isNotNull())
        .distinct()
        .groupBy("country_code", "category_code", year)
        .count()
        .join(countries, "country_code")
        .join(categories, "category_code")
        .groupBy(*group_columns, year)
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "through",
            F.sum(count).over(Window.partitionBy(*group_columns).orderBy(year)),
        )
        .withColumn("total", F.sum(count).over(Window.partitionBy(*group_columns)))
    )
    lower_median = F.min(F.when(2 * F.col("through") >= F.col("total"), year))
    upper_median = F.min(F.when(2 * F.col("through") > F.col("total"), year))
    return histogram.groupBy(*group_columns).agg(
        F.sum(count).alias("business_count"),
        F.min(year).alias("oldest_year"),
        (lower_median / 2 + upper_median / 2).alias("median_year"),
        F.sum(F.when(year < 1800, count).otherwise(0)).alias("founded_before_1800"),
    )
