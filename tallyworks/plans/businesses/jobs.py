"""Entry points for the business tables. Each reads its input from `data_dir` and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.businesses import coverage, intake, oldest
from tallyworks.sources.raw import read_table, read_tables
from tallyworks.sources.table import Table
from tallyworks.workspace import resolve_output_folder


def oldest_business_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the oldest business on each continent, including ties."""
    return oldest.oldest_per_continent(
        *read_tables(spark, data_dir, "businesses", "countries")
    )


def oldest_business_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's oldest businesses across both business tables, including countries that have none."""
    tables = read_tables(spark, data_dir, "businesses", "new_businesses", "countries")
    return oldest.oldest_per_country(*tables)


def oldest_year_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the earliest founding year of each category in each country, labelled by continent."""
    tables = read_tables(spark, data_dir, "businesses", "countries", "categories")
    return oldest.earliest_years(*tables, per_country=True)


def oldest_year_by_continent_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest founding year of each category on each continent."""
    tables = read_tables(spark, data_dir, "businesses", "countries", "categories")
    return oldest.earliest_years(*tables, per_country=False)


def category_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute founding year statistics by continent and category."""
    return oldest.compute_founding_year_stats(
        *read_tables(spark, data_dir, *intake.SOURCE_TABLES)
    )


def countries_without_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coverage gaps per continent across both business tables."""
    countries, *business_dfs = read_tables(
        spark, data_dir, "countries", "businesses", "new_businesses"
    )
    return coverage.count_gaps_per_continent(
        countries, oldest.union_businesses(*business_dfs)
    )


def business_coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country coverage per continent before and after adding `new_businesses`."""
    tables = read_tables(spark, data_dir, "countries", "businesses", "new_businesses")
    return coverage.compare_coverage(*tables)


def import_business_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_ending: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Combine the four delivered CSV files in `data_dir` into the table `combined_businesses`.

    If no value holds a line break, `splittable` lets many tasks share a large file.
    """
    combined = intake.combine_source_tables(
        *intake.read_source_tables(spark, data_dir, line_ending, splittable)
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, output_dir)}/combined_businesses")
        .replace(combined)
        .read()
    )


def assign_business_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the new files of both deliveries to the table `numbered_businesses`, with gapless identity numbers."""
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/numbered_businesses"
    )
    for source in ("businesses", "new_businesses"):
        intake.append_with_ids(
            table, read_table(spark, data_dir, source), source=source
        )
    return table.read()
