from pathlib import Path

import pytest

from tallyworks.plans.businesses import coverage, intake, jobs
from tallyworks.sources.raw import read_tables
from tallyworks.sources.table import Table
from tests.support import make_raw_df, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("businesses"),
        countries=[
            (code, f"{code}land", "North" if code < "C" else "South")
            for code in "ABCDE"
        ],
        categories=[("K1", "Food"), ("K2", "Bank")],
        businesses=[
            ("Mill", 900, "K1", "B"),
            ("Inn", 900, "K1", "A"),
            ("Mint", 1200, "K2", "C"),
            (None, 1500, "K2", "C"),
            ("Shop", None, "K2", "A"),
            ("Lost", 100, "K1", "Z"),
        ],
        new_businesses=[("Cafe", 1990, "K1", "D")],
    )


def test_oldest_businesses_are_sorted_and_include_ties(spark, data_dir):
    assert jobs.oldest_business_per_continent(spark, data_dir).collect() == [
        ("North", "Aland", "Inn", 900),
        ("North", "Bland", "Mill", 900),
        ("South", "Cland", "Mint", 1200),
    ]


@pytest.mark.parametrize(
    ("job", "sorted_by"),
    [
        (jobs.oldest_business_per_continent, ["continent", "country", "business"]),
        (jobs.oldest_year_by_country_category, ["continent", "category"]),
        (jobs.oldest_year_by_continent_category, ["continent", "category"]),
    ],
)
def test_reports_are_sorted_by_code_point_with_nulls_first(
    strict_spark, odd_dir, job, sorted_by
):
    report_df = job(strict_spark, odd_dir)
    assert [
        row[: len(sorted_by)] for row in report_df.collect()
    ] == collect_sorted_rows(report_df, *sorted_by)


def test_null_business_name_counts_as_coverage_gap(spark, data_dir):
    assert collect_sorted_rows(jobs.countries_without_businesses(spark, data_dir)) == [
        ("South", 2)
    ]
    first_batch_gaps_df = coverage.count_gaps_per_continent(
        *read_tables(spark, data_dir, "countries", "businesses")
    )
    assert collect_sorted_rows(first_batch_gaps_df) == [("South", 3)]


def test_earliest_years_repeat_per_country_but_not_per_continent(spark, data_dir):
    years = [("North", "Bank", None), ("North", "Food", 900), ("South", "Bank", 1200)]
    assert jobs.oldest_year_by_continent_category(spark, data_dir).collect() == years
    assert jobs.oldest_year_by_country_category(spark, data_dir).collect() == [
        *years[:2],
        *years[1:],
    ]


def test_ids_are_sequential_across_batches_and_loads_are_idempotent(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        jobs.assign_business_ids(spark, data_dir, str(tmp_path))
    table = Table(spark, f"{tmp_path}/numbered_businesses")
    intake.append_with_ids(
        table, make_raw_df(spark, "businesses", [("Forge", 5)] * 2), "third"
    )
    names = ["Shop", "Lost", "Inn", "Mill", "Mint", None, "Cafe", "Forge", "Forge"]
    assert collect_sorted_rows(table.read(), "business_id", "business") == list(
        enumerate(names, 1)
    )


def test_changed_batch_gets_new_ids_and_replay_is_skipped(spark, tmp_path):
    def load_batch(*names):
        raw_dir = write_tables(
            tmp_path / "raw",
            businesses=[("Inn", 900)],
            new_businesses=[(name, 2000) for name in names],
        )
        return collect_sorted_rows(
            jobs.assign_business_ids(spark, raw_dir, str(tmp_path)),
            "business_id",
            "business",
        )

    assert load_batch("Cafe") == [(1, "Inn"), (2, "Cafe")]
    assert (
        load_batch("Deli", "Bar")
        == load_batch("Bar", "Deli")
        == [(1, "Inn"), (2, "Cafe"), (3, "Bar"), (4, "Deli")]
    )


def test_import_combines_files_and_publishes_nothing_on_malformed_csv(spark, tmp_path):
    header = "business,year_founded,category_code,country_code\r\n"
    csv_contents = {
        "businesses": f'{header}"Inn, ""The""",900,K1,A\r\n"",,,Z\r\n',
        "new_businesses": f"{header},1990,K9,A\r\n",
        "countries": "country_code,country,continent\r\nA,NULL,North\r\n",
        "categories": "category_code,category\r\nK1,Food\r\n",
    }
    for name, content in csv_contents.items():
        Path(tmp_path, f"{name}.csv").write_bytes(content.encode())
    expected = [
        ("businesses", "", None, None, None, "Z", None, None),
        ("businesses", 'Inn, "The"', 900, "K1", "Food", "A", "NULL", "North"),
        ("new_businesses", None, 1990, "K9", None, "A", "NULL", "North"),
    ]
    assert (
        collect_sorted_rows(
            jobs.import_business_files(spark, str(tmp_path), str(tmp_path))
        )
        == expected
    )

    Path(tmp_path, "new_businesses.csv").write_bytes(
        f"{header}Cafe,long ago,K1,A\r\n".encode()
    )
    with pytest.raises(Exception, match="new_businesses.csv"):
        jobs.import_business_files(spark, str(tmp_path), str(tmp_path), "\r\n")
    assert (
        collect_sorted_rows(Table(spark, f"{tmp_path}/combined_businesses").read())
        == expected
    )
