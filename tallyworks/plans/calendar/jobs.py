"""Entry points that publish the date dimension as the table `<output_dir>/calendar`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.calendar import dimension
from tallyworks.sources.raw import read_tables
from tallyworks.sources.table import Table
from tallyworks.workspace import resolve_output_folder


def date_dimension(
    spark: SparkSession,
    output_dir: str | None = None,
    first_day: date = dimension.FIRST_DAY,
    last_day: date = dimension.LAST_DAY,
    week_start: dimension.WeekStart = "sunday",
) -> DataFrame:
    """Overwrite the calendar table with a date dimension for a fixed date range."""
    return _publish_calendar(
        dimension.build_date_dimension(spark, first_day, last_day, week_start),
        output_dir,
    )


def date_dimension_for_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the calendar table to cover all order and infection dates, extended to whole years.

    Weeks start on Monday. Fact dates are guaranteed to be within the dimension's range.
    """
    orders, patients = read_tables(spark, data_dir, "retail_orders", "covid_patients")
    order_dates = orders.select(F.col("order_date").cast("date").alias("day"))
    infection_dates = patients.select(
        F.explode(F.array("date_of_infection", "date_of_reinfection"))
    )
    date_spine = dimension.build_date_spine(
        order_dates.union(infection_dates), "day", whole_years=True
    )
    return _publish_calendar(
        dimension.add_date_attributes(date_spine, "monday"), output_dir
    )


def _publish_calendar(calendar: DataFrame, output_dir: str | None) -> DataFrame:
    spark = calendar.sparkSession
    return (
        Table(spark, f"{resolve_output_folder(spark, output_dir)}/calendar")
        .replace(calendar)
        .read()
    )
