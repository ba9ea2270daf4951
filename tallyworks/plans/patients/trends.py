"""Case time series. Reports are pre-aggregated by date to keep the input to window functions small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import date_sequence, month_start, week_start
from tallyworks.functions.text import normalize_text
from tallyworks.plans.patients.cohorts import is_admitted, death_date, is_yes


def _explode_events(
    patients: DataFrame, *event_types: str
) -> tuple[DataFrame, list[Column]]:
    """Return one row per dated event of the given types, and a count expression for each type."""
    event_dates = {
        "infections": F.col("date_of_infection"),
        "reinfections": F.col("date_of_reinfection"),
        "admissions": F.col("hospital_admission_date"),
        "deaths": death_date(),
    }
    exploded_dates = F.posexplode(
        F.array(*(event_dates[name] for name in event_types))
    ).alias("kind", "day")
    events = patients.select(
        normalize_text("region").alias("region"), exploded_dates
    ).filter(F.isnotnull("day"))
    return events, [
        F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(event_types)
    ]


def daily_trend(patients: DataFrame) -> DataFrame:
    """Return zero-filled daily event counts with a 7-day moving average of infections and cumulative deaths."""
    event_types = ("infections", "reinfections", "admissions", "deaths")
    events, count_exprs = _explode_events(patients, *event_types)
    # Unpartitioned windows are safe here: the row count is bounded by the date range, not the number of reports.
    day_window = Window.orderBy("day")
    fill_dates = date_sequence(
        "day", F.coalesce(F.lead("day").over(day_window) - 1, "day")
    )
    daily_counts = (
        events.groupBy("day")
        .agg(*count_exprs)
        .withColumn("until_next", fill_dates)
        .withColumn("date_value", F.explode("until_next"))
        .select(
            "date_value",
            *(
                F.when(F.col("date_value") == F.col("day"), F.col(c))
                .otherwise(0)
                .alias(c)
                for c in event_types
            ),
        )
    )
    running_window = Window.orderBy("date_value")
    return daily_counts.withColumns(
        {
            "infections_7d": F.sum("infections").over(running_window.rowsBetween(-6, 0))
            / 7,
            "deaths_to_date": F.sum("deaths").over(running_window),
        }
    )


def weekly_counts(patients: DataFrame) -> DataFrame:
    """Count infections, admissions and deaths per region and week. Also supports streaming input."""
    events, count_exprs = _explode_events(
        patients, "infections", "admissions", "deaths"
    )
    return events.groupBy("region", week_start("day").alias("week_start")).agg(
        *count_exprs
    )


def strain_shares(patients: DataFrame) -> DataFrame:
    """Compute each strain's monthly case count and share, and flag each month's leading strains."""
    month_window = Window.partitionBy("month_start")
    known_strain_cases = F.when(F.isnotnull("strain"), F.col("cases"))
    return (
        patients.filter(F.isnotnull("date_of_infection"))
        .groupBy(
            month_start("date_of_infection").alias("month_start"),
            normalize_text("covid_strain").alias("strain"),
        )
        .agg(F.count("*").alias("cases"))
        .withColumns(
            {
                "share": F.col("cases") / F.sum("cases").over(month_window),
                "is_leading": F.coalesce(
                    known_strain_cases == F.max(known_strain_cases).over(month_window),
                    F.lit(False),
                ),
            }
        )
    )


def daily_occupancy(patients: DataFrame) -> DataFrame:
    """Count occupied beds, admissions and ICU beds per region for each day with nonzero occupancy.

    A stay without a valid discharge date counts as one day. Instead of exploding stays into daily rows,
    each emits +1 on admission and -1 the day after discharge, and occupancy is their running total.
    """
    start_date = F.col("hospital_admission_date")
    end_date_exclusive = F.greatest(start_date, "hospital_discharge_date") + 1
    events = F.array(
        F.struct(start_date.alias("day"), F.lit(1).alias("beds")),
        F.struct(end_date_exclusive.alias("day"), F.lit(-1).alias("beds")),
    )
    bed_delta = F.col("beds")
    daily_deltas = (
        patients.filter(is_admitted())
        .select(
            normalize_text("region").alias("region"),
            is_yes("icu_admission").alias("in_icu"),
            F.inline(events),
        )
        .groupBy("region", "day")
        .agg(
            F.sum(bed_delta).alias("beds"),
            F.count_if(bed_delta > 0).alias("arrivals"),
            F.sum(F.when(F.col("in_icu"), bed_delta).otherwise(0)).alias("icu_beds"),
        )
    )
    running_window = Window.partitionBy("region").orderBy("day")
    occupancy = daily_deltas.withColumns(
        {
            "occupied": F.sum(bed_delta).over(running_window),
            "icu_occupied": F.sum("icu_beds").over(running_window),
            "until": F.lead("day").over(running_window) - 1,
        }
    )
    daily_admissions = F.when(
        F.col("date_value") == F.col("day"), F.col("arrivals")
    ).otherwise(0)
    return (
        occupancy.filter("occupied > 0")
        .withColumn("date_value", F.explode(date_sequence("day", "until")))
        .select(
            "region",
            "date_value",
            "occupied",
            daily_admissions.alias("admitted"),
            "icu_occupied",
        )
    )
