"""Per-series forecasts, backtested on the most recent observations.

The model is a random walk with drift and annual seasonality. The drift is the mean change per day.
The seasonal component is the mean detrended change for each calendar month, shrunk toward zero when
it is weak relative to the noise. Every window is partitioned by series, so all series are fitted in
parallel after a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import finite_or_null


def backtest(
    observations: DataFrame, horizon: int, min_observations: int = 30
) -> DataFrame:
    """Hold out and forecast the last `horizon` finite values of each series with enough observations.

    `naive`, the last training value, is the baseline forecast.
    """
    series_window = Window.partitionBy("series_id")
    date_window = series_window.orderBy("obs_date")
    forecast_step = (
        F.row_number().over(date_window) - F.count("*").over(series_window) + horizon
    )
    split_df = (
        observations.withColumns(
            {
                "horizon": forecast_step.cast("int"),
                "length": F.count("*").over(series_window),
            }
        )
        .filter(F.col("length") >= max(min_observations, horizon + 2))
        .withColumn("visible", F.when(F.col("horizon") < 1, F.col("obs_value")))
    )
    return (
        _with_forecast(split_df)
        .filter("horizon >= 1")
        .select(
            "series_id",
            "obs_date",
            "horizon",
            F.col("obs_value").alias("actual"),
            "naive",
            "forecast",
        )
    )


def _with_forecast(df: DataFrame) -> DataFrame:
    """Add `naive` and `forecast` for each series' trailing holdout rows, where `visible` is null."""
    series_window = Window.partitionBy("series_id")
    date_window = series_window.orderBy("obs_date")
    month_window = Window.partitionBy("series_id", F.month("obs_date"))
    change = F.col("change")
    days = F.col("days")
    residual = F.col("surprise")

    training_days = F.sum(F.when(change.isNotNull(), days)).over(series_window)
    expected_change = F.col("drift") * days + _seasonality_weight() * F.coalesce(
        "season", F.lit(0.0)
    )
    forecast = F.col("naive") + F.sum(
        F.when(F.isnull("visible"), F.col("expected_change"))
    ).over(date_window)
    return (
        df.withColumns(
            {
                "change": F.col("visible") - F.lag("visible").over(date_window),
                "days": F.datediff("obs_date", F.lag("obs_date").over(date_window)),
                "naive": F.last("visible", ignorenulls=True).over(date_window),
            }
        )
        .withColumn(
            "drift", F.try_divide(F.sum(change).over(series_window), training_days)
        )
        .withColumn("surprise", change - F.col("drift") * days)
        .withColumns(
            {
                "season": F.avg(residual).over(month_window),
                "seen": F.count(residual).over(month_window),
            }
        )
        .withColumn("expected_change", expected_change)
        .withColumn("forecast", F.coalesce(finite_or_null(forecast), "naive"))
    )


def _seasonality_weight() -> Column:
    """Return a shrinkage weight in [0, 1]: the share of between-month variance not explained by noise."""
    series_window = Window.partitionBy("series_id")
    residual = F.col("surprise")
    seasonal = F.col("season")

    def sum_over_training(term: Column) -> Column:
        return F.sum(F.when(residual.isNotNull(), term)).over(series_window)

    num_months = F.round(sum_over_training(F.try_divide(F.lit(1), "seen")))
    between_variance = F.try_divide(
        sum_over_training(seasonal * seasonal), num_months - 1
    )
    within_variance = F.try_divide(
        sum_over_training((residual - seasonal) ** 2),
        sum_over_training(F.lit(1)) - num_months,
    )
    return F.greatest(1 - F.try_divide(within_variance, between_variance), F.lit(0.0))
