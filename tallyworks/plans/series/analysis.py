"""Analyses of the series table. Each expects rows with finite values; see `filter_finite_values`.

The table has one row per series and date, so a window partitioned by series has at most one row per
calendar day, regardless of how often the series was fetched.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.dates import date_key, date_sequence, month_start
from tallyworks.functions.numbers import is_finite
from tallyworks.operators.correlation import find_correlated_pairs
from tallyworks.plans.series.load import OBSERVATION_COLUMNS

# Correlations treat a series as constant if its range is below this tolerance.
_CONSTANT_SERIES_TOLERANCE = 1e-9
_MIN_MONTHS = 12
_DAYS_PER_YEAR = 365.25
_DAYS_PER_MONTH = _DAYS_PER_YEAR / 12


def filter_finite_values(observations: DataFrame) -> DataFrame:
    return observations.filter(is_finite("obs_value")).select(*OBSERVATION_COLUMNS)


def _series_date_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("obs_date")


def get_latest_values(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the latest and previous values, their difference, and the min and max for each catalog series."""
    lag_columns = {
        "previous_date": F.lag("obs_date").over(_series_date_window()),
        "previous_value": F.lag("obs_value").over(_series_date_window()),
    }
    latest_value = F.max_by("obs_value", "obs_date")
    previous_value = F.max_by("previous_value", "obs_date")
    summaries = (
        observations.withColumns(lag_columns)
        .groupBy("series_id")
        .agg(
            F.max("obs_date").alias("latest_date"),
            latest_value.alias("latest_value"),
            F.max("previous_date").alias("previous_date"),
            previous_value.alias("previous_value"),
            (latest_value - previous_value).alias("value_change"),
            F.min("obs_value").alias("min_value"),
            F.max("obs_value").alias("max_value"),
        )
    )
    return catalog.select("series_id", "subject").join(summaries, "series_id", "left")


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps in each series, with their bounding dates, expected interval and missing period count.

    The expected interval is the median number of days between observations. Daily series with no weekend
    observations count only weekdays, so weekends are not reported as gaps. Intervals of whole months, as in
    monthly, quarterly and yearly series, are counted in calendar months.
    """
    series_window = Window.partitionBy("series_id")

    def count_weekdays_through(date_column: str) -> Column:
        # The Unix epoch was a Thursday, so offset by 3 to start weeks on Monday.
        return F.floor((F.unix_date(date_column) + 3) / 7) * 5 + F.least(
            F.weekday(date_column), F.lit(4)
        )

    interval_days = F.col("usual_days")
    interval_months = F.round(interval_days / _DAYS_PER_MONTH)
    is_month_based = (interval_months > 0) & (
        F.abs(interval_days - interval_months * _DAYS_PER_MONTH) <= 3
    )
    elapsed_weekdays = count_weekdays_through("next_date") - count_weekdays_through(
        "obs_date"
    )
    elapsed_months = F.round(
        F.months_between(F.trunc("next_date", "month"), F.trunc("obs_date", "month"))
    )
    elapsed_periods = (
        F.when((interval_days == 1) & F.col("weekdays_only"), elapsed_weekdays)
        .when(is_month_based, F.round(elapsed_months / interval_months))
        .otherwise(F.round(F.col("days") / interval_days))
    )
    return (
        observations.withColumn(
            "next_date", F.lead("obs_date").over(_series_date_window())
        )
        .withColumn("days", F.datediff("next_date", "obs_date"))
        .withColumn(
            "usual_days",
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").over(
                series_window
            ),
        )
        .withColumn(
            "weekdays_only", F.max(F.weekday("obs_date")).over(series_window) < 5
        )
        .select(
            "series_id",
            F.col("obs_date").alias("last_date"),
            "next_date",
            F.col("usual_days").cast("int"),
            (elapsed_periods - 1).cast("int").alias("missing_periods"),
        )
        .filter("missing_periods > 0")
    )


def compute_growth_rates(observations: DataFrame) -> DataFrame:
    """Compute period-over-period growth and year-over-year growth against the same calendar date."""
    obs_date_key = date_key("obs_date")

    def get_lagged_value(key_offset: int) -> Column:
        window = (
            Window.partitionBy("series_id")
            .orderBy(obs_date_key)
            .rangeBetween(-key_offset, -key_offset)
        )
        return F.max("obs_value").over(window)

    def compute_growth(base: Column) -> Column:
        return F.try_divide(F.col("obs_value") - base, F.abs(base))

    # Subtracting 10,000 from a yyyyMMdd key gives the same date a year earlier; February 29 maps to February 28.
    prior_year = F.when(
        obs_date_key % 10_000 == 229, get_lagged_value(10_001)
    ).otherwise(get_lagged_value(10_000))
    prior_period = F.lag("obs_value").over(
        Window.partitionBy("series_id").orderBy(obs_date_key)
    )
    return observations.withColumns(
        {
            "period_growth": compute_growth(prior_period),
            "yearly_growth": compute_growth(prior_year),
        }
    )


def resample_quarterly(observations: DataFrame) -> DataFrame:
    """Return the observation count, mean and last value per series and calendar quarter."""
    quarter_columns = [
        F.year("obs_date").alias("year_number"),
        F.quarter("obs_date").alias("quarter_number"),
    ]
    return observations.groupBy("series_id", *quarter_columns).agg(
        F.count("*").alias("obs_count"),
        F.avg("obs_value").alias("mean_value"),
        F.max_by("obs_value", "obs_date").alias("closing_value"),
    )


def forward_fill_daily(
    observations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each series' latest observation on or before each day in the date range.

    Equivalent to an as-of join, but avoids the join by exploding each observation over the days until the next.
    """
    start, end = F.lit(start_date), F.lit(end_date)
    fill_dates = date_sequence(
        F.greatest("obs_date", start), F.least(F.col("next_date") - 1, end)
    )
    return (
        observations.filter(F.col("obs_date") <= end)
        .withColumn("next_date", F.lead("obs_date").over(_series_date_window()))
        .withColumn("day", F.explode(fill_dates))
        .select("series_id", date_key("day").alias("date_key"), "obs_date", "obs_value")
    )


def fit_linear_trends(observations: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each series with at least two observations.

    The result includes the fitted values at the last observation date and one year later.
    """
    epoch_day = F.unix_date("obs_date")
    slope = F.regr_slope("obs_value", epoch_day)
    fitted_last = F.avg("obs_value") + slope * (F.max(epoch_day) - F.avg(epoch_day))
    return (
        observations.groupBy("series_id")
        .agg(
            F.count("*").alias("obs_count"),
            F.max("obs_date").alias("last_date"),
            (slope * _DAYS_PER_YEAR).alias("slope_per_year"),
            fitted_last.alias("fitted_last"),
            (fitted_last + slope * 365).alias("fitted_next_year"),
        )
        .filter("obs_count >= 2")
    )


def _compute_monthly_means(observations: DataFrame) -> DataFrame:
    month = month_start("obs_date").alias("month")
    return observations.groupBy("series_id", month).agg(
        F.avg("obs_value").alias("mean")
    )


def correlate_with_orders(observations: DataFrame, orders: DataFrame) -> DataFrame:
    """Correlate each series' monthly mean with the monthly order count; null if either is constant."""
    monthly_orders = orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders")
    )
    both_vary = (F.max("mean") - F.min("mean") >= _CONSTANT_SERIES_TOLERANCE) & (
        F.max("orders") > F.min("orders")
    )
    # In ANSI mode, `corr` raises on a constant input instead of returning null.
    pearson = F.try_divide(
        F.covar_pop("mean", "orders"), F.stddev_pop("mean") * F.stddev_pop("orders")
    )
    # The monthly counts have twelve rows per year regardless of order volume, so they are safe to broadcast.
    return (
        _compute_monthly_means(observations)
        .join(F.broadcast(monthly_orders), "month")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("month_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("month_count") >= _MIN_MONTHS)
    )


def similar_pairs(
    observations: DataFrame, start_date: date, end_date: date, threshold: float
) -> DataFrame:
    """Find pairs of series whose month-over-month changes have a correlation of at least `threshold`.

    Only series with an observation in every month overlapping the date range are included.
    """
    num_diffs = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )
    if num_diffs < 2:
        raise ValueError("a correlation needs a period of at least three months")
    means = F.sort_array(F.collect_list(F.struct("month", "mean")))["mean"]
    diffs = F.zip_with(
        F.slice("means", 2, num_diffs),
        F.slice("means", 1, num_diffs),
        lambda curr, prev: curr - prev,
    )
    diff_vectors = (
        _compute_monthly_means(observations)
        .filter(F.col("month").between(start_date.replace(day=1), end_date))
        .groupBy("series_id")
        .agg(means.alias("means"))
        .filter(F.size("means") == num_diffs + 1)
        .select(F.col("series_id").alias("id"), diffs.alias("profile"))
        .filter(
            F.array_max("profile") - F.array_min("profile")
            >= _CONSTANT_SERIES_TOLERANCE
        )
    )
    return find_correlated_pairs(diff_vectors, num_diffs, threshold).toDF(
        "series_id_a", "series_id_b", "correlation"
    )
