"""Death and hospitalization cohort definitions, and data quality checks for inconsistent reports.

The source has no death column, so "not recovered" is used as a proxy for death. Reports are not
deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text


def is_yes(flag_column: str) -> Column:
    return normalize_text(flag_column) == "yes"


def is_no(flag_column: str) -> Column:
    return normalize_text(flag_column) == "no"


def died() -> Column:
    return is_no("recovered")


def is_admitted() -> Column:
    """Return whether the admission date is present, regardless of the `hospitalized` flag."""
    return F.isnotnull("hospital_admission_date")


def death_date() -> Column:
    """Return a deceased patient's last infection date, the best available proxy for the date of death."""
    return F.when(died(), F.coalesce("date_of_reinfection", "date_of_infection"))


def stay_days() -> Column:
    """Return the length of stay in days, or null if either date is missing or discharge precedes admission."""
    days = F.datediff("hospital_discharge_date", "hospital_admission_date")
    return F.when(days >= 0, days)


def filter_deaths(patients: DataFrame) -> DataFrame:
    return patients.filter(died()).withColumn("death_date", death_date())


def filter_hospitalizations(patients: DataFrame) -> DataFrame:
    return patients.filter(is_admitted())


def count_conflicts(patients: DataFrame) -> DataFrame:
    """Count reports with inconsistent flags or dates, by patient and conflict type."""
    infection_date = F.col("date_of_infection")
    admission_date = F.col("hospital_admission_date")
    conflict_rules = {
        "hospitalized_without_date": is_yes("hospitalized") & ~is_admitted(),
        "admission_without_flag": is_no("hospitalized") & is_admitted(),
        "discharge_before_admission": F.col("hospital_discharge_date") < admission_date,
        "admission_before_infection": admission_date < infection_date,
        "reinfection_before_infection": F.col("date_of_reinfection") < infection_date,
        "reinfection_without_flag": is_no("reinfection")
        & F.isnotnull("date_of_reinfection"),
        "death_with_recovery_date": died() & F.isnotnull("date_of_recovery"),
    }
    conflicts = F.array(
        *(F.when(condition, name) for name, condition in conflict_rules.items())
    )
    return (
        patients.select("patient_id", F.explode(conflicts).alias("conflict"))
        .filter(F.isnotnull("conflict"))
        .groupBy("patient_id", "conflict")
        .agg(F.count("*").alias("report_count"))
    )
