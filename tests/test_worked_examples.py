"""Test reports on small synthetic datasets against hand-computed results rather than reference SQL."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tallyworks.cli import JOBS
from tallyworks.sources.table import Table
from tests.support import collect_sorted_rows, write_tables


def make_response_body(*observations):
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in observations]}
    )


JAN, FEB, MAR, APR = (date(2020, month, 1) for month in (1, 2, 3, 4))
MAY_1 = datetime(2024, 5, 1)
MAY_2 = datetime(2024, 5, 30)
NEWER_PAYLOAD = (
    1,
    "A",
    MAY_2,
    200,
    make_response_body(
        ("2020-01-01", "."),
        ("2020-03-01", "9"),
        ("2020-03-01", "5"),
        ("2020-04-01", "4"),
    ),
)
OLDER_BODY = make_response_body(
    ("2020-01-01", "1.00"),
    ("2020-02-30", "x"),
    ("2020-03-01", "3"),
    ("2020-04-01", "4d"),
)
SERIES_INPUTS = {
    "series_catalog": [
        (series_id, f"about {series_id}", series_id, "v", "FLOAT")
        for series_id in "ABC"
    ],
    "series_stored": [("A", JAN, 1.0), ("A", FEB, 2.0), ("B", JAN, None)],
    "series_payloads": [
        NEWER_PAYLOAD,
        NEWER_PAYLOAD,
        (2, "A", MAY_1, 200, OLDER_BODY),
        (3, "B", MAY_1, 500, make_response_body(("2020-01-01", "7"))),
    ],
}
SERIES_RESULTS = {
    "clean_observations": [
        (1, 1, "A", MAY_2, MAR, 9),
        (1, 2, "A", MAY_2, MAR, 5),
        (1, 3, "A", MAY_2, APR, 4),
        (2, 0, "A", MAY_1, JAN, 1),
        (2, 2, "A", MAY_1, MAR, 3),
    ],
    "rejected_observations": [
        (1, 0, "A", "2020-01-01", ".", "missing_value"),
        (2, 1, "A", "2020-02-30", "x", "bad_date"),
        (2, 3, "A", "2020-04-01", "4d", "bad_value"),
    ],
    "series_load_coverage": [
        ("A", 2, 2, 4, JAN, APR, "loaded"),
        ("B", 1, 0, 1, JAN, JAN, "never_loaded"),
        ("C", 0, 0, 0, None, None, "never_fetched"),
    ],
    "series_merge_counts": [(1, "A", 1, 1, 0), (2, "A", 1, 0, 1)],
    "series_as_of": [
        ("A", JAN, 1, 1, False),
        ("A", FEB, 2, 2, False),
        ("A", MAR, 3, 5, True),
        ("B", JAN, None, None, False),
    ],
    "series_withdrawn_values": [
        ("A", JAN, 1, 1, "blanked"),
        ("A", FEB, 2, 1, "omitted"),
    ],
    "series_revision_sizes": [("A", 4, 1, 2, 2)],
    "series_latest_values": [
        ("A", "about A", APR, 4, MAR, 5, -1, 1, 5),
        *((series_id, f"about {series_id}", *[None] * 7) for series_id in "BC"),
    ],
    "series_quarterly_values": [("A", 2020, 1, 3, 8 / 3, 5), ("A", 2020, 2, 1, 4, 4)],
}

# Month m of 2021 has m orders. The series are positively correlated, negatively correlated, constant, or too short.
MONTHS = [date(2021, month, 1) for month in range(1, 13)]
SLOPES = {"Up": 2, "Down": -1, "Flat": 0}
CORRELATION_INPUTS = {
    "retail_orders": [
        (100 * day.month + i, i, str(day)) for day in MONTHS for i in range(day.month)
    ],
    "series_stored": [
        *(
            (series_id, day, 5.0 + slope * day.month)
            for series_id, slope in SLOPES.items()
            for day in MONTHS
        ),
        *(("Short", day, 1.0 * day.month) for day in MONTHS[1:]),
    ],
}
CORRELATION_RESULTS = {
    "series_order_correlation": [("Down", 12, -1), ("Flat", 12, None), ("Up", 12, 1)]
}

# The least-squares fit of (0, 0), (1, 3) and (2, 0) has slope 0 and intercept 1.
TREND_INPUTS = {
    "series_stored": [
        (series_id, date(2020, 1, day), value)
        for series_id, values in {
            "Line": [1.0, 3.0, math.nan],
            "Peak": [0.0, 3.0, 0.0],
            "One": [1.0],
        }.items()
        for day, value in enumerate(values, 1)
    ]
}
TREND_RESULTS = {
    "series_trend_fit": [
        ("Line", 2, date(2020, 1, 2), 730.5, 3, 733),
        ("Peak", 3, date(2020, 1, 3), 0, 1, 1),
    ]
}

FRIDAY = datetime(2020, 1, 31, 9)
SUNDAY = datetime(2020, 2, 2, 9)
HOME = ("1", "Lane", "Oslo", "OS", "1")
SHIPPING = ("Lane", "Oslo", "OS", "1")
RETAIL_INPUTS = {
    "retail_customers": [
        (1, "Al", "Bo", "al@b.c", *HOME, "2019-01-01"),
        (2, "AL", "Bo ", "al@b.c", *HOME, "2019-06-01"),
        (3, " Cy", "Do", None, *HOME, "2019-01-01"),
    ],
    "retail_orders": [
        (10, 2, FRIDAY, "paid", 8.0, "eur ", *SHIPPING),
        (11, 2, FRIDAY, "paid", 8.0, "EUR", *SHIPPING),
        (12, 1, SUNDAY, "\tpaid", 5.0, "EUR", "Lane", None, "OS", "1"),
        (13, 9, SUNDAY, "paid", 1.0, "US DOLLARS!", *SHIPPING),
        (14, None, SUNDAY, "paid", None, "USD", *SHIPPING),
        (15, None, SUNDAY, "paid", 0.0, "USD", *SHIPPING),
        (16, None, SUNDAY, "paid", 0.0, "USD", *SHIPPING),
    ],
    "retail_order_items": [
        (100, 10, 21, "A", "2", "3", "6"),
        (101, 10, 21, "a", "5", "3", "16"),
        (102, 10, 22, "B", "2", "1", None),
        (103, 11, 20, "A", "x", "3", "3"),
        (104, 12, 99, "Z", "1", "4", "4.001"),
        (105, None, None, "Z", "1", "1", "1"),
    ],
    "retail_products": [
        (20, "A", "Axe", "Tools", "3", "1", True, "2019-01-01"),
        (21, "a", "Äxe", "Töys", "3", "9", True, "2019-02-01"),
        (22, None, "Bit", "tools ", "1", "0.5", True, "2019-01-01"),
        (23, None, "Cog", "Tools", "1", "1", True, "2019-02-01"),
    ],
}
RETAIL_RESULTS = {
    "dirty_rows_preview": [
        ("retail_orders", 12, 1, "status"),
        ("retail_products", 21, 1, "product_name,category"),
    ],
    "line_total_corrections": [
        (101, 16, 15, "mismatch"),
        (102, 0, 2, "bad_total"),
        (103, 3, 0, "bad_factor"),
    ],
    "cleaning_change_log": [
        ("retail_customers", 3, "email", None, "noemail@example.com", "defaulted"),
        ("retail_orders", 12, "shipping_city", None, "", "emptied"),
        ("retail_orders", 12, "status", "\tpaid", "paid", "scrubbed"),
        ("retail_products", 22, "sku", None, "UNKNOWN", "defaulted"),
    ],
    "default_collisions": [
        ("retail_orders", 15, 14, "order_total"),
        ("retail_products", 23, 22, "sku"),
    ],
    "orphan_references": [
        ("item_order", 1, 3, 1, 0),
        ("item_product", 1, 2, 1, 1),
        ("order_customer", 1, 1, 1, 1),
    ],
    "order_total_mismatches": [(12, 5, 1, 4), (13, 1, 0, 0)],
    "relink_orders": [
        (10, 2, 1, "relinked", FRIDAY, 8, "eur "),
        (12, 1, 1, "kept", SUNDAY, 5, "EUR"),
        (13, 9, 9, "unknown", SUNDAY, 1, "US DOLLARS!"),
        (14, None, None, "none", SUNDAY, 0, "USD"),
    ],
    "order_line_facts": [
        (100, 10, 20200131, 1, 20, "tools", "EUR", 2, 6, 2),
        (102, 10, 20200131, 1, 22, "tools", "EUR", 2, 2, 1),
        (104, 12, 20200202, 1, 99, None, "EUR", 1, 4, None),
    ],
    "orders_by_calendar_day": [
        (20200131, date(2020, 1, 31), "Friday", False, 1, 1),
        (20200201, FEB, "Saturday", True, 0, 0),
        (20200202, date(2020, 2, 2), "Sunday", True, 3, 2),
    ],
    "monthly_category_revenue": [
        (JAN, "EUR", "tools", 1, 4, 8, 3),
        (FEB, "EUR", None, 1, 1, 4, None),
    ],
    "top_products_per_category": [
        ("tools", 1, 20, "A", 2, 1),
        ("tools", 1, 22, "UNKNOWN", 2, 1),
    ],
    "customer_order_summary": [
        (1, "EUR", 2, 13, FRIDAY, SUNDAY),
        (3, None, 0, 0, None, None),
    ],
    "frequent_products": [(20, 1, 5), (21, 2, 5), (22, 1, 5), (99, 1, 5)],
}

SAT = date(2022, 12, 31)
SUN = date(2023, 1, 1)
MON = date(2023, 1, 2)
FIRST_REPORT = {"patient_id": 1, "age": 95, "region": "North", "date_of_infection": SAT}
FIRST_REPORT |= {"covid_strain": "Delta", "symptoms": "Fever"}
FINAL_REPORT = FIRST_REPORT | {
    "recovered": "no ",
    "date_of_reinfection": MON,
    "reinfection": "No",
    "symptoms": "fever, Cough",
}
NULL_ID_REPORT = {
    "region": "NORTH ",
    "date_of_infection": SUN,
    "hospital_admission_date": SAT,
    "icu_admission": "YES",
}
INVALID_AGE_REPORT = {"patient_id": 2, "date_of_infection": SAT, "age": 999}
PATIENT_INPUTS = {
    "covid_patients": [
        FIRST_REPORT,
        FINAL_REPORT,
        NULL_ID_REPORT,
        NULL_ID_REPORT,
        INVALID_AGE_REPORT,
    ]
}
UNKNOWN = [
    "gender",
    "preexisting_condition",
    "severity",
    "smoking_status",
    "vaccination_status",
]
PATIENT_RESULTS = {
    "patient_record_conflicts": [
        (None, "admission_before_infection", 2),
        (1, "reinfection_without_flag", 1),
    ],
    "covid_daily_trend": [
        (SAT, 3, 0, 2, 0, 3 / 7, 0),
        (SUN, 2, 0, 0, 0, 5 / 7, 0),
        (MON, 0, 1, 0, 1, 5 / 7, 1),
    ],
    "covid_strain_shares": [
        (date(2022, 12, 1), None, 1, 1 / 3, False),
        (date(2022, 12, 1), "delta", 2, 2 / 3, True),
        (SUN, None, 2, 1, False),
    ],
    "covid_region_kpis": [
        (False, None, 1, 1, 0, 0, 0, 0, 0),
        (False, "north", 4, 1, 2, 2, 1, 0.5, 0.25),
        (True, None, 5, 2, 2, 2, 1, 0.4, 0.2),
    ],
    "covid_outcomes_by_group": [
        ("age_band", None, 3, 2, 0, 0),
        ("age_band", "90+", 2, 0, 1, 0.5),
        ("covid_strain", None, 3, 2, 0, 0),
        ("covid_strain", "delta", 2, 0, 1, 0.5),
        *((attribute, None, 5, 2, 1, 0.2) for attribute in UNKNOWN),
    ],
    "covid_symptom_outcomes": [("cough", 1, 0, 1, 1), ("fever", 2, 0, 1, 0.5)],
    "stream_covid_weekly_counts": [
        (None, date(2022, 12, 25), 1, 0, 0),
        ("north", date(2022, 12, 25), 2, 2, 0),
        ("north", SUN, 2, 0, 1),
    ],
    "patient_event_facts": [
        (None, "admission", SAT, 20221231, "north"),
        (None, "infection", SUN, 20230101, "north"),
        (1, "death", MON, 20230102, "north"),
        (1, "infection", SAT, 20221231, "north"),
        (1, "reinfection", MON, 20230102, "north"),
        (2, "infection", SAT, 20221231, None),
    ],
}

INN_ROW = ("Inn", 900, "K", "A")
BUSINESS_INPUTS = {
    "countries": [
        ("A", "Aland", "North"),
        ("B", "Bland", "North"),
        ("C", "Cland", "South"),
    ],
    "categories": [("K", "Food")],
    "businesses": [
        INN_ROW,
        INN_ROW,
        ("Cafe", 1900, "K", "A"),
        ("Lost", 1, "K", "a"),
        (None, None, "K", "C"),
    ],
    "new_businesses": [INN_ROW, ("Mill", 900, "K", "A"), ("Bar", 2001, "K", "B")],
    "series_payloads": [
        (9, "A", "2024-01-01", 200, make_response_body(("2020-01-01", "1"))),
        (8, "A", "2023-01-01", 404),
    ]
    + [
        (7, "A", "2024-01-02", 200, "<html>"),
        (6, "B", "2024-01-01", 200, make_response_body()),
    ]
    * 2,
}
BUSINESS_RESULTS = {
    "oldest_business_per_country": [
        ("A", "Aland", "North", "Inn", 900, False),
        ("A", "Aland", "North", "Mill", 900, True),
        ("B", "Bland", "North", "Bar", 2001, True),
        ("C", "Cland", "South", None, None, None),
    ],
    "category_longevity": [("North", "Food", 4, 900, 1400, 2)],
    "business_coverage_change": [("North", 2, 1, 0, 1), ("South", 1, 1, 1, 0)],
    "stream_oldest_businesses": [
        ("North", "A", "Inn", 900, 3),
        ("North", "A", "Mill", 900, 1),
    ],
    "stream_series_failures": [
        ("A", 3, 2, "malformed", datetime(2024, 1, 1), 1),
        ("B", 1, 1, "empty", None, 1),
    ],
}

EXAMPLES = [
    (SERIES_INPUTS, SERIES_RESULTS),
    (CORRELATION_INPUTS, CORRELATION_RESULTS),
    (TREND_INPUTS, TREND_RESULTS),
    (RETAIL_INPUTS, RETAIL_RESULTS),
    (PATIENT_INPUTS, PATIENT_RESULTS),
    (BUSINESS_INPUTS, BUSINESS_RESULTS),
]
EXPECTED = {name: rows for _, results in EXAMPLES for name, rows in results.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example jobs and return their futures, keyed by job name.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_job(name, data_dir):
        return collect_sorted_rows(JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for tables, expected in EXAMPLES:
            data_dir = write_tables(tmp_path_factory.mktemp("example"), **tables)
            futures |= {name: pool.submit(run_job, name, data_dir) for name in expected}
    return futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-9) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in results[name].result()
    ] == EXPECTED[name]


def test_text_profile_counts_null_flagged_and_undetected_dirty_values(spark, tmp_path):
    profile = collect_sorted_rows(
        JOBS["dirty_text_profile"](spark, write_tables(tmp_path, **RETAIL_INPUTS))
    )
    assert len(profile) == 16 and [row for row in profile if any(row[2:])] == [
        ("retail_customers", "email", 1, 0, 0, 0, 0),
        ("retail_customers", "first_name", 0, 0, 0, 1, 1),
        ("retail_orders", "shipping_city", 1, 0, 0, 0, 0),
        ("retail_orders", "status", 0, 1, 1, 1, 0),
        ("retail_products", "category", 0, 1, 0, 0, 0),
        ("retail_products", "product_name", 0, 1, 0, 0, 0),
        ("retail_products", "sku", 2, 0, 0, 0, 0),
    ]


def test_constraint_checks_count_violations_and_flag_failing_tables(spark, tmp_path):
    checks = collect_sorted_rows(
        JOBS["check_constraints"](
            spark, write_tables(tmp_path, **RETAIL_INPUTS, **PATIENT_INPUTS)
        )
    )
    assert len(checks) == 19 and [row for row in checks if row[3]] == [
        ("covid_patients", "patient_id", "not_null", 2, False),
        ("covid_patients", "patient_id", "unique", 1, False),
        ("retail_orders", "currency", "max_length", 1, False),
    ]
    assert {row[0] for row in checks if not row[4]} == {
        "covid_patients",
        "retail_orders",
    }


def test_date_dimension_spans_full_years_of_orders_and_infections(spark, tmp_path):
    date_rows = collect_sorted_rows(
        JOBS["date_dimension_for_data"](
            spark, write_tables(tmp_path, **RETAIL_INPUTS, **PATIENT_INPUTS)
        )
    )
    assert len(date_rows) == 366 + 3 * 365
    assert date_rows[0] == (
        20200101,
        JAN,
        1,
        1,
        "January",
        1,
        2020,
        3,
        "Wednesday",
        False,
    )
    assert date_rows[-1] == (
        20231231,
        date(2023, 12, 31),
        31,
        12,
        "December",
        4,
        2023,
        7,
        "Sunday",
        True,
    )


def test_dashboard_tables_deduplicate_reports_by_patient(spark, tmp_path):
    data_dir = write_tables(tmp_path, **PATIENT_INPUTS)
    latest_reports = collect_sorted_rows(
        JOBS["latest_case_reports"](spark, data_dir),
        "patient_id",
        "recovered",
        "report_count",
    )
    assert latest_reports == [(None, None, 2), (1, "no ", 2), (2, None, 1)]
    JOBS["patient_event_facts"](spark, data_dir, data_dir)
    table_names = "patient_deaths", "patient_admissions", "patient_calendar"
    deaths_df, admissions_df, calendar_df = (
        Table(spark, f"{data_dir}/{name}").read() for name in table_names
    )
    assert (
        collect_sorted_rows(deaths_df, "patient_id", "death_date"),
        collect_sorted_rows(admissions_df, "patient_id"),
    ) == ([(1, MON)], [(None,)])
    assert (
        len(deaths_df.columns),
        len(admissions_df.columns),
        calendar_df.count(),
    ) == (27, 26, 730)


@pytest.mark.parametrize(
    "name", ["monthly_category_revenue", "top_products_per_category"]
)
def test_sales_reports_can_read_published_fact_table(spark, tmp_path, name):
    JOBS["order_line_facts"](
        spark, write_tables(tmp_path / "all", **RETAIL_INPUTS), str(tmp_path)
    )
    products_only_dir = write_tables(
        tmp_path / "products", retail_products=RETAIL_INPUTS["retail_products"]
    )
    assert (
        collect_sorted_rows(
            JOBS[name](spark, products_only_dir, facts_in=str(tmp_path))
        )
        == EXPECTED[name]
    )
