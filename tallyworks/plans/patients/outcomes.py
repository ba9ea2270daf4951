"""Admission, death and length-of-stay metrics by patient group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text
from tallyworks.plans.patients.cohorts import is_admitted, died, is_yes, stay_days

MAX_PLAUSIBLE_AGE = 120

_ATTRIBUTES = (
    "gender",
    "preexisting_condition",
    "covid_strain",
    "severity",
    "vaccination_status",
    "smoking_status",
)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def age_band() -> Column:
    """Bin age into `0-9` through `80-89` and `90+`, or null if missing or implausible."""
    age = F.col("age")
    decade = age - age % 10
    return F.when(age.between(0, 89), F.concat_ws("-", decade, decade + 9)).when(
        age.between(90, MAX_PLAUSIBLE_AGE), "90+"
    )


def region_kpis(patients: DataFrame) -> DataFrame:
    """Count cases, patients, admissions and deaths per region, plus a grand total row flagged `is_total`."""
    reports = patients.select(
        F.explode(F.array(F.lit(False), F.lit(True))).alias("is_total"),
        normalize_text("region").alias("region"),
        F.lit(True).alias("is_case"),
        "patient_id",
        is_admitted().alias("admitted"),
        is_yes("icu_admission").alias("in_icu"),
        died().alias("died"),
    )
    # A placeholder row guarantees a grand total on empty input without affecting the counts.
    placeholder = patients.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(True).alias("is_total")
    )
    return (
        reports.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(
            "is_total", F.when(~F.col("is_total"), F.col("region")).alias("region")
        )
        .agg(
            F.count_if("is_case").alias("cases"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if("admitted").alias("admissions"),
            F.count_if("in_icu").alias("icu_cases"),
            F.count_if("died").alias("deaths"),
        )
        .withColumn("admission_rate", F.try_divide("admissions", "cases"))
        .withColumn("death_rate", F.try_divide("deaths", "cases"))
    )


def outcomes_by_group(patients: DataFrame) -> DataFrame:
    """Count cases, admissions and deaths for each value of each patient attribute in a single scan."""
    attributes = {name: normalize_text(name) for name in _ATTRIBUTES} | {
        "age_band": age_band()
    }
    reports = patients.withColumns(
        attributes | {"admitted": is_admitted(), "died": died()}
    )
    unpivoted = reports.unpivot(
        ["admitted", "died"], list(attributes), "attribute", "group_value"
    )
    return _aggregate_outcomes(unpivoted, "attribute", "group_value")


def outcomes_by_symptom(patients: DataFrame) -> DataFrame:
    """Count cases, admissions and deaths per symptom in the comma-separated `symptoms` column."""
    symptom = F.explode(F.array_distinct(F.split(F.lower(F.trim("symptoms")), " *, *")))
    exploded = patients.select(
        symptom.alias("symptom"), is_admitted().alias("admitted"), died().alias("died")
    )
    return _aggregate_outcomes(exploded.filter("symptom != ''"), "symptom")


def _aggregate_outcomes(reports: DataFrame, *group_columns: str) -> DataFrame:
    counts = reports.groupBy(*group_columns).agg(
        F.count("*").alias("cases"),
        F.count_if("admitted").alias("admissions"),
        F.count_if("died").alias("deaths"),
    )
    return counts.withColumn("death_rate", F.col("deaths") / F.col("cases"))


def estimate_stay_quantiles(patients: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile length of completed stays per region and severity."""
    quantiles = F.percentile_approx("days", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        patients.withColumn("days", stay_days())
        .filter(F.col("hospital_discharge_date") >= F.col("hospital_admission_date"))
        .groupBy(
            normalize_text("region").alias("region"),
            normalize_text("severity").alias("severity"),
        )
        .agg(
            F.count("*").alias("stays"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
        )
    )
