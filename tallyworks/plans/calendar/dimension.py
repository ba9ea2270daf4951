"""Build the ten-column date dimension for a fixed range or for the date range of a dataset."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import date_key, date_sequence

# Default reporting period, inclusive of both dates.
FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2023, 3, 1)

MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"

WeekStart = Literal["sunday", "monday"]


def add_date_attributes(
    dates: DataFrame, week_start: WeekStart = "sunday"
) -> DataFrame:
    """Derive the date dimension columns from `date_value`. `day_of_week` is 1 on `week_start`."""
    if week_start not in ("sunday", "monday"):
        raise ValueError(f"weeks start on 'sunday' or 'monday', not on {week_start!r}")
    date_value = F.col("date_value")
    sunday_based_dow = F.dayofweek(date_value)
    day_of_week = (
        sunday_based_dow if week_start == "sunday" else F.weekday(date_value) + 1
    )
    return dates.select(
        date_key(date_value).alias("date_key"),
        date_value,
        F.dayofmonth(date_value).cast("tinyint").alias("day_number"),
        F.month(date_value).cast("tinyint").alias("month_number"),
        F.element_at(F.split(F.lit(MONTH_NAMES), " "), F.month(date_value)).alias(
            "month_name"
        ),
        F.quarter(date_value).cast("tinyint").alias("quarter_number"),
        F.year(date_value).cast("smallint").alias("year_number"),
        day_of_week.cast("tinyint").alias("day_of_week"),
        F.element_at(F.split(F.lit(DAY_NAMES), " "), sunday_based_dow).alias(
            "day_name"
        ),
        sunday_based_dow.isin(1, 7).alias("is_weekend"),
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    week_start: WeekStart = "sunday",
) -> DataFrame:
    """Build the date dimension from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the calendar can't start on {start_date} and end on {end_date}"
        )
    offsets = spark.range((end_date - start_date).days + 1)
    date_value = F.date_add(
        F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
    )
    return add_date_attributes(
        offsets.select(date_value.alias("date_value")), week_start
    )


def build_date_spine(
    df: DataFrame, date_column: Column | str, whole_years: bool = False
) -> DataFrame:
    """Return one `date_value` per day from the min to the max of `date_column`, or no rows if it is all null."""
    start_date = F.min(date_column)
    end_date = F.max(date_column)
    if whole_years:
        start_date = F.trunc(start_date, "year")
        end_date = F.make_date(F.year(end_date), F.lit(12), F.lit(31))
    date_range = df.agg(start_date.alias("first"), end_date.alias("last"))
    return date_range.select(
        F.explode(date_sequence("first", "last")).alias("date_value")
    )
