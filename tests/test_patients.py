"""Tests for the patient cohorts on manually verified reports. All patient data is synthetic."""

from datetime import date

from tallyworks.plans.patients import cohorts, trends
from tests.support import make_raw_df, collect_sorted_rows


def make_patient_reports_df(spark, columns, rows):
    return make_raw_df(
        spark, "covid_patients", [dict(zip(columns.split(), row)) for row in rows]
    )


def test_death_date_is_latest_infection_date(spark):
    rows = [
        (1, "No", "2022-01-01", None),
        (2, "no ", "2022-01-01", "2023-02-01"),
        (3, "Yes", "2022-01-01", None),
        (4, None, "2022-01-01", None),
        (5, "No", None, None),
        (6, " No", "2022-01-01", None),
    ]
    patients_df = make_patient_reports_df(
        spark, "patient_id recovered date_of_infection date_of_reinfection", rows
    )
    assert collect_sorted_rows(
        cohorts.filter_deaths(patients_df), "patient_id", "recovered", "death_date"
    ) == [
        (1, "No", date(2022, 1, 1)),
        (2, "no ", date(2023, 2, 1)),
        (5, "No", None),
    ]


def test_hospitalizations_filter_on_admission_date_and_ignore_hospitalized_flag(spark):
    rows = [
        (1, "Yes", "2022-01-03"),
        (2, "Yes", None),
        (3, "No", "2022-01-05"),
        (3, "No", "2022-01-05"),
    ]
    patients_df = make_patient_reports_df(
        spark, "patient_id hospitalized hospital_admission_date", rows
    )
    assert collect_sorted_rows(
        cohorts.filter_hospitalizations(patients_df), "patient_id"
    ) == [(1,), (3,), (3,)]


def test_daily_occupancy_includes_admission_and_discharge_dates_and_omits_empty_days(
    spark,
):
    rows = [
        ("2022-01-01", "2022-01-03", "yes"),
        ("2022-01-03", None, "No"),
        ("2022-01-06", "2021-01-07", None),
    ]
    patients_df = make_patient_reports_df(
        spark, "hospital_admission_date hospital_discharge_date icu_admission", rows
    )
    assert [
        (day.day, *counts)
        for _, day, *counts in collect_sorted_rows(trends.daily_occupancy(patients_df))
    ] == [
        (1, 1, 1, 1),
        (2, 1, 0, 1),
        (3, 2, 1, 1),
        (6, 1, 1, 0),
    ]
