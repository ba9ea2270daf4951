"""Tests for the ML models: holdout accuracy, no data leakage, and valid output on edge cases."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.plans.patients import jobs as patients
from tallyworks.plans.patients import models
from tallyworks.plans.retail import jobs as retail
from tallyworks.plans.retail.category_model import predict_categories
from tallyworks.plans.series import jobs as series
from tallyworks.plans.series.forecast import backtest
from tallyworks.sources.raw import read_table
from tests.support import assert_same_result, make_raw_df, collect_sorted_rows


def test_death_risk_model_meets_auc_and_calibration_targets_on_holdout(
    spark, large_sample_dir
):
    scored = (
        patients.death_risk_model(spark, large_sample_dir)
        .where("held_out AND died IS NOT NULL")
        .toPandas()
    )
    deaths = scored.died.sum()
    survivors = (~scored.died).sum()
    auc = (
        (scored.risk.rank()[scored.died].sum() - deaths * (deaths + 1) / 2)
        / deaths
        / survivors
    )
    assert auc >= 0.75
    assert scored.risk.mean() == pytest.approx(scored.died.mean(), abs=0.01)


def test_hospital_stay_model_beats_median_baseline_on_holdout(spark, large_sample_dir):
    stays = (
        patients.hospital_stay_model(spark, large_sample_dir)
        .dropna(subset="stay_days")
        .toPandas()
    )
    holdout = stays[stays.held_out]
    train_median = stays[~stays.held_out].stay_days.median()
    assert holdout.predicted_days.rank().corr(holdout.stay_days.rank()) >= 0.5
    mae = (holdout.predicted_days - holdout.stay_days).abs().mean()
    assert mae <= 0.85 * (train_median - holdout.stay_days).abs().mean()


@pytest.mark.parametrize(
    ("model", "output", "highest"),
    [(models.death_risks, "risk", 1), (models.stay_lengths, "predicted_days", 1e4)],
)
def test_patient_models_score_edge_cases_without_holdout_leakage(
    spark, odd_dir, model, output, highest
):
    reports_df = read_table(spark, odd_dir, "covid_patients")
    is_training_row = F.col("patient_id") % 5 != 0
    altered_df = reports_df.withColumns(
        {
            "recovered": F.when(is_training_row, F.col("recovered")).otherwise("No"),
            "hospital_discharge_date": F.when(
                is_training_row, F.col("hospital_discharge_date")
            ),
        }
    )
    scores = model(reports_df).select("patient_id", output).toArrow()
    assert all(0 <= score <= highest for score in scores[output].to_pylist())
    assert_same_result(model(altered_df).select("patient_id", output), scores)


@pytest.mark.parametrize("ids", [[], [5], [1], [1, 2, 3]])
def test_patient_models_handle_small_or_empty_training_sets(spark, ids):
    same_day_stay = {
        "hospital_admission_date": "2022-01-01",
        "hospital_discharge_date": "2022-01-01",
    }
    rows = [
        {
            "patient_id": patient_id,
            "age": 20 * patient_id,
            "recovered": "Yes",
            **same_day_stay,
        }
        for patient_id in ids
    ]
    reports_df = make_raw_df(spark, "covid_patients", rows)
    assert models.death_risks(reports_df).where("risk BETWEEN 0 AND 1").count() == len(
        ids
    )
    assert models.stay_lengths(reports_df).where(
        "predicted_days BETWEEN 0 AND 1"
    ).count() == len(ids)


def test_patient_models_distinguish_rare_severities_despite_high_cardinality_feature(
    spark,
):
    schema = make_raw_df(spark, "covid_patients", []).schema
    reports_df = (
        spark.range(1, 300_181)
        .selectExpr(
            "id AS patient_id",
            "string(id % 2003) AS preexisting_condition",
            "CASE WHEN id <= 90 THEN 'grave' WHEN id <= 180 THEN 'slight' ELSE 'usual' END AS severity",
            "if(id <= 90 OR id > 180 AND pmod(hash(id), 4) = 0, 'No', 'Yes') AS recovered",
            "DATE '2022-01-01' AS hospital_admission_date",
            "DATE '2022-01-01' + CASE WHEN id <= 90 THEN 30 WHEN id <= 180 THEN 1 ELSE 6 END AS hospital_discharge_date",
        )
        .to(schema)
    )

    def average_by_severity(scored_df, column):
        avg_exprs = (
            f"avg({column}) FILTER (WHERE (patient_id - 1) DIV 90 = {group})"
            for group in (0, 1)
        )
        return scored_df.selectExpr(*avg_exprs).first()

    severe_mean, mild_mean = average_by_severity(models.death_risks(reports_df), "risk")
    assert severe_mean > 0.7 and mild_mean < 0.12
    severe_mean, mild_mean = average_by_severity(
        models.stay_lengths(reports_df), "predicted_days"
    )
    assert severe_mean > 20 and mild_mean < 2


def test_category_model_meets_accuracy_target_on_holdout(spark, large_sample_dir):
    scored_df = (
        retail.product_category_model(spark, large_sample_dir)
        .where("held_out")
        .dropna()
    )
    assert (
        scored_df.agg(F.expr("avg(int(known_category = predicted_category))")).first()[
            0
        ]
        >= 0.78
    )


def test_category_model_uses_only_training_labels_and_ignores_case(strict_spark):
    rows = [
        (1, "Acme Mallet", " Tools", "tools"),
        (2, "Bolt mallet", "TOOLS", "tools"),
        (3, "Acme Gießkanne", "Garden", "garden"),
        (4, "GIESSKANNE XL", "Uncategorized", "garden"),
        (5, "Lamp", "Lighting", "tools"),
        (6, "", "", "tools"),
    ]
    products_df = strict_spark.createDataFrame(
        rows, "product_id int, product_name string, category string, _ string"
    )
    predictions = collect_sorted_rows(
        predict_categories(products_df), "product_id", "predicted_category"
    )
    assert predictions == [(row[0], row[3]) for row in rows]
    assert collect_sorted_rows(
        predict_categories(products_df.where("product_id = 5"))
    ) == [(5, True, "lighting", None)]


def test_forecast_beats_naive_baseline(spark, large_sample_dir):
    mae_ratios_df = (
        series.series_forecast_backtest(spark, large_sample_dir)
        .groupBy("series_id")
        .agg(
            F.expr(
                "try_divide(avg(abs(forecast - actual)), avg(abs(naive - actual)))"
            ).alias("ratio")
        )
    )
    assert mae_ratios_df.agg(F.median("ratio")).first()[0] < 0.7


def make_monthly_rows(series_id, values):
    return [
        (series_id, date(2010 + i // 12, i % 12 + 1, 1), float(value))
        for i, value in enumerate(values)
    ]


def test_forecast_captures_trend_and_seasonality_and_stays_finite(spark):
    seasonal = [2 * i + 30 * math.sin(i * math.pi / 6) for i in range(67)]
    rows = (
        make_monthly_rows("Seasonal", seasonal)
        + make_monthly_rows("Flat", [5] * 30)
        + make_monthly_rows("Short", range(29))
    )
    rows += make_monthly_rows("Huge", [1.7e308, -1.7e308] * 15)
    results = (
        backtest(make_raw_df(spark, "series_stored", rows), 6)
        .orderBy("obs_date")
        .toPandas()
    )
    by_series = dict(list(results.groupby("series_id")))
    assert (
        set(by_series) == {"Seasonal", "Flat", "Huge"}
        and np.isfinite(results.forecast).all()
    )
    assert list(by_series["Flat"].forecast) == [5.0] * 6
    assert list(by_series["Seasonal"].horizon) == [1, 2, 3, 4, 5, 6]
    assert list(by_series["Seasonal"].actual) == seasonal[-6:]
    assert set(by_series["Seasonal"].naive) == {seasonal[-7]}
    assert list(by_series["Seasonal"].forecast) == pytest.approx(seasonal[-6:], abs=0.1)


def test_holdout_values_do_not_leak_into_forecast(spark):
    train_values = np.random.default_rng(0).normal(1, 3, 40).cumsum().tolist()
    rows = make_monthly_rows("A", train_values + [0] * 6) + make_monthly_rows(
        "B", train_values + [1e9, -5, 3, 2, 1e6, 7]
    )
    results_df = backtest(make_raw_df(spark, "series_stored", rows), 6)
    assert_same_result(
        *(
            results_df.where(F.col("series_id") == series_id).select(
                "horizon", "forecast"
            )
            for series_id in "AB"
        )
    )
