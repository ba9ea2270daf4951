"""Coverage reports on countries that are missing from the business data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.businesses.oldest import union_businesses


def count_gaps_per_continent(countries: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count coverage gaps for each continent that has any. Countries with a null name contribute zero.

    A country with no business rows counts as one gap, as does each row with a null business name.
    """
    null_name_counts = businesses.groupBy("country_code").agg(
        F.count_if(F.isnull("business")).alias("unnamed")
    )
    named_country_gaps = F.when(F.isnotnull("country"), F.col("gaps")).otherwise(0)
    return (
        countries.join(null_name_counts, "country_code", "left")
        .withColumn("gaps", F.coalesce("unnamed", F.lit(1)))
        .filter("gaps > 0")
        .groupBy("continent")
        .agg(F.sum(named_country_gaps).alias("countries_without_businesses"))
    )


def compare_coverage(
    countries: DataFrame, businesses: DataFrame, new_businesses: DataFrame
) -> DataFrame:
    """Count countries with no named business per continent, before and after adding `new_businesses`."""
    covered_countries = (
        union_businesses(businesses, new_businesses)
        .filter(F.isnotnull("business"))
        .groupBy("country_code")
        .agg(F.bool_and(F.col("source") == "new_businesses").alias("only_new"))
    )
    missing_after = F.count_if(F.isnull("only_new"))
    newly_covered = F.count_if("only_new")
    return (
        countries.join(covered_countries, "country_code", "left")
        .groupBy("continent")
        .agg(
            F.count("*").alias("country_count"),
            (missing_after + newly_covered).alias("missing_before"),
            missing_after.alias("missing_after"),
            newly_covered.alias("newly_covered"),
        )
    )
