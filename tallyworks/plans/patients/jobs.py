"""Entry points for the case report jobs. Each reads `covid_patients` from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.patients import cohorts, dashboard, models, outcomes, trends
from tallyworks.sources.raw import read_table
from tallyworks.workspace import resolve_output_folder


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_patients")


def reported_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the patients who did not recover, using the last infection date as the death date."""
    return cohorts.filter_deaths(_read_reports(spark, data_dir))


def hospitalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the patients who have a hospital admission date."""
    return cohorts.filter_hospitalizations(_read_reports(spark, data_dir))


def latest_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one report per patient, preferring known outcomes, so cohorts count each patient once."""
    return dashboard.get_latest_reports(_read_reports(spark, data_dir))


def patient_event_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the case dashboard: patient-level death and admission cohorts, date dimension and event facts."""
    return dashboard.refresh(
        _read_reports(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).read()


def patient_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with conflicting flags and dates, which distort the cohorts."""
    return cohorts.count_conflicts(_read_reports(spark, data_dir))


def covid_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily infections, admissions and deaths, with a 7-day moving average and a running total."""
    return trends.daily_trend(_read_reports(spark, data_dir))


def covid_strain_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strain's share of monthly infections."""
    return trends.strain_shares(_read_reports(spark, data_dir))


def hospital_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occupied hospital beds per region and day."""
    return trends.daily_occupancy(_read_reports(spark, data_dir))


def covid_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case, admission and death KPIs per region, plus a grand total."""
    return outcomes.region_kpis(_read_reports(spark, data_dir))


def covid_outcomes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admissions and deaths across age bands, strains, vaccination and other attributes."""
    return outcomes.outcomes_by_group(_read_reports(spark, data_dir))


def covid_symptom_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admissions and deaths across reported symptoms."""
    return outcomes.outcomes_by_symptom(_read_reports(spark, data_dir))


def approx_hospital_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile length of stay per region and severity."""
    return outcomes.estimate_stay_quantiles(_read_reports(spark, data_dir))


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a death risk model on features known at infection time and score every report."""
    return models.death_risks(_read_reports(spark, data_dir))


def hospital_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a length-of-stay model and score every admission, including ongoing stays."""
    return models.stay_lengths(_read_reports(spark, data_dir))
