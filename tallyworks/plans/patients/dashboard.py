"""Build the case dashboard tables, deduplicated to count patients rather than reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import date_key
from tallyworks.functions.text import normalize_text
from tallyworks.plans.calendar.dimension import build_date_spine, add_date_attributes
from tallyworks.plans.patients import cohorts
from tallyworks.sources.raw import get_declared_types
from tallyworks.sources.table import Table
from tallyworks.workspace import materialize

_REPORT_DATE_COLUMNS = [
    "date_of_infection",
    "hospital_admission_date",
    "hospital_discharge_date",
    "date_of_recovery",
    "date_of_reinfection",
]


def get_latest_reports(patients: DataFrame) -> DataFrame:
    """Deduplicate to one whole report per patient, with the number of source rows in `report_count`.

    Prefer reports with an outcome, then the latest date, then the greater value in the first differing
    column. Reports with a null patient ID can't be matched, so only exact duplicates are merged.
    """
    report = F.struct(*get_declared_types("covid_patients")).alias("report")
    has_outcome = F.ifnull(normalize_text("recovered").isin("yes", "no"), F.lit(False))
    sort_key = F.struct(has_outcome, F.greatest(*_REPORT_DATE_COLUMNS), report)
    return (
        patients.groupBy("patient_id", F.when(F.isnull("patient_id"), report))
        .agg(F.max(sort_key).alias("best"), F.count("*").alias("reports"))
        .select("best.report.*", F.col("reports").alias("report_count"))
    )


def build_event_facts(reports: DataFrame) -> DataFrame:
    """Explode reports into infection and any reinfection, admission or death events, with a `date_key` if dated."""
    event_rules = {
        "infection": (F.lit(True), F.col("date_of_infection")),
        "reinfection": (
            F.isnotnull("date_of_reinfection"),
            F.col("date_of_reinfection"),
        ),
        "admission": (cohorts.is_admitted(), F.col("hospital_admission_date")),
        "death": (cohorts.died(), cohorts.death_date()),
    }
    candidate_events = (
        F.struct(
            F.when(condition, event_type).alias("event_type"),
            event_date.alias("event_date"),
        )
        for event_type, (condition, event_date) in event_rules.items()
    )
    return (
        reports.select("patient_id", "region", F.inline(F.array(*candidate_events)))
        .filter(F.isnotnull("event_type"))
        .select(
            "patient_id",
            "event_type",
            "event_date",
            date_key("event_date").alias("date_key"),
            "region",
        )
        .withColumn("region", normalize_text("region"))
    )


def refresh(patients: DataFrame, output_dir: str) -> Table:
    """Overwrite each of the four dashboard tables atomically. The events table is written last and returned."""

    def publish(name: str, df: DataFrame) -> Table:
        return Table(patients.sparkSession, f"{output_dir}/{name}").replace(df)

    reports = materialize(
        get_latest_reports(patients).drop("report_count"), "latest-reports"
    )
    publish("patient_deaths", cohorts.filter_deaths(reports))
    publish("patient_admissions", cohorts.filter_hospitalizations(reports))
    publish(
        "patient_calendar",
        add_date_attributes(
            build_date_spine(
                build_event_facts(reports), "event_date", whole_years=True
            ),
            "monday",
        ),
    )
    return publish("patient_events", build_event_facts(reports))
