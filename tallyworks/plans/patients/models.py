"""Regression models for death risk and hospital length of stay.

All features are categorical, with a separate category for missing and out-of-range values, so any
report can be scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.regression import fit_additive_model
from tallyworks.plans.patients.cohorts import is_admitted, died, is_yes, stay_days
from tallyworks.plans.patients.outcomes import age_band

_PROFILE_FEATURES = [
    "age",
    "gender",
    "preexisting_condition",
    "covid_strain",
    "severity",
    "doses_received",
    "bmi",
]
DEATH_FEATURES = [*_PROFILE_FEATURES, "smoking_status"]
STAY_FEATURES = [*_PROFILE_FEATURES, "icu_admission"]

# Hold out every fifth patient, with all their reports, for model evaluation.
_HOLDOUT_MODULUS = 5
_RIDGE_PENALTY = 5.0


def death_risks(patients: DataFrame) -> DataFrame:
    """Return `patient_id`, `held_out`, `died` and the predicted `risk` of death for every report."""
    label = F.when(died(), True).when(is_yes("recovered"), False)
    reports = _prepare_features(patients, DEATH_FEATURES, label.alias("died"))
    training = reports.filter("NOT held_out AND died IS NOT NULL")
    model = fit_additive_model(
        training,
        DEATH_FEATURES,
        F.col("died").cast("double"),
        "binomial",
        _RIDGE_PENALTY,
    )
    risk = 1 / (1 + F.exp(-F.col("score")))
    return model.scored(reports).select(
        "patient_id", "held_out", "died", risk.alias("risk")
    )


def stay_lengths(patients: DataFrame) -> DataFrame:
    """Return the actual `stay_days`, where known, and `predicted_days` for every admission.

    The target is log-transformed, so the model predicts a typical stay and is robust to outliers from
    discharge dates that are off by a year.
    """
    extra_columns = ["hospital_admission_date", stay_days().alias("stay_days")]
    admissions = _prepare_features(
        patients.filter(is_admitted()), STAY_FEATURES, *extra_columns
    )
    training = admissions.filter("NOT held_out AND stay_days IS NOT NULL")
    model = fit_additive_model(
        training, STAY_FEATURES, F.log1p("stay_days"), "gaussian", _RIDGE_PENALTY
    )
    predicted_days = F.greatest(F.expm1("score"), F.lit(0.0))
    return model.scored(admissions).select(
        "patient_id",
        "hospital_admission_date",
        "held_out",
        "stay_days",
        predicted_days.alias("predicted_days"),
    )


def _prepare_features(
    patients: DataFrame, feature_names: list[str], *extra_columns: Column | str
) -> DataFrame:
    """Select `patient_id`, `held_out`, the extra columns, and each feature as a non-null string."""
    doses, bmi = F.col("doses_received"), F.col("bmi")
    binned_features = {
        "age": age_band(),
        "doses_received": F.when(doses.between(0, 10), doses).cast("string"),
        "bmi": F.when(bmi.between(10, 70), F.floor(bmi / 5)).cast("string"),
    }
    feature_columns = [
        F.coalesce(
            binned_features[name] if name in binned_features else F.lower(F.trim(name)),
            F.lit(""),
        ).alias(name)
        for name in feature_names
    ]
    held_out = F.coalesce(F.col("patient_id") % _HOLDOUT_MODULUS == 0, F.lit(True))
    return patients.select(
        "patient_id", held_out.alias("held_out"), *extra_columns, *feature_columns
    )
