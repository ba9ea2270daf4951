"""Tests for series fetching, loading, publishing and analysis, using manually verified responses.

All responses, including the malformed ones, are synthetic.
"""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.series import analysis, jobs, responses
from tallyworks.plans.series.catalog import INDICATORS
from tallyworks.plans.series.load import SeriesTables
from tallyworks.sources.raw import read_table
from tests.support import (
    assert_same_result,
    make_raw_df,
    collect_sorted_rows,
    write_tables,
)

# Dummy key for testing.
ACCESS_KEY = "made up/key"


def make_response_body(*observations):
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in observations]}
    )


VALID_RESPONSE_BODY = make_response_body(("2020-01-01", "1"))


def test_classifies_fetch_status_for_each_response_type(spark):
    cases = [
        (200, VALID_RESPONSE_BODY, "loaded", 1, 1),
        (399, f" \n{VALID_RESPONSE_BODY}\n", "loaded", 1, 1),
        (
            200,
            '{"observations":[1,null,"x",[],{"value":2,"date":"2020-01-01"}]}',
            "loaded",
            5,
            1,
        ),
        (
            200,
            make_response_body(("2020-01-01", "."), ("2020-02-30", "1")),
            "no_valid_rows",
            2,
            0,
        ),
        (
            200,
            '{"observations":[{"Date":"2020-01-01","Value":"1"}]}',
            "no_valid_rows",
            1,
            0,
        ),
        (
            200,
            '{"observations":[1,{"Date":"2020-01-01","Value":"1"}]}',
            "no_valid_rows",
            2,
            0,
        ),
        (
            200,
            json.dumps({"observations": ['{"date":"2020-01-01","value":"1"}']}),
            "no_valid_rows",
            1,
            0,
        ),
        (
            200,
            '{"observations":[{"date":"2020-01-01","value":1e999}]}',
            "no_valid_rows",
            1,
            0,
        ),
        (
            200,
            '{"x":1,"x":2,"observations":[{"date":"2020-01-01","value":"1"}]}',
            "loaded",
            1,
            1,
        ),
        (
            200,
            '{"x":1,"x":2,"observations":[{"date":"2020-01-01","value":"1"},7]}',
            "loaded",
            2,
            1,
        ),
        (200, VALID_RESPONSE_BODY.replace('"1"', "0." + "3" * 2000), "loaded", 1, 1),
        (
            200,
            r'{"observations":["{~date~:~2020-01-01~,~value~:1}"]}'.replace(
                "~", r"\u0022"
            ),
            "no_valid_rows",
            1,
            0,
        ),
        (200, '{"observations":[]}', "empty", 0, 0),
        *(
            (400, VALID_RESPONSE_BODY, "http_error", 0, 0),
            (None, VALID_RESPONSE_BODY, "http_error", 0, 0),
        ),
    ]
    no_observation_bodies = [
        "{}",
        '{"a":1,"a":2}',
        '{"Observations":[]}',
        f'{{"a":{VALID_RESPONSE_BODY}}}',
    ]
    no_observation_bodies += [
        f'{{"observations":{value}}}' for value in ("null", "{}", '"[]"', '""', "5")
    ]
    malformed_bodies = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "5",
        '"x"',
        "[]",
        f"[{VALID_RESPONSE_BODY}]",
        "{'observations':[]}",
    ]
    malformed_bodies += [
        VALID_RESPONSE_BODY[:-1],
        VALID_RESPONSE_BODY + " x",
        VALID_RESPONSE_BODY + VALID_RESPONSE_BODY,
        f"{VALID_RESPONSE_BODY},{VALID_RESPONSE_BODY}",
        VALID_RESPONSE_BODY + "]",
        VALID_RESPONSE_BODY + "}",
        VALID_RESPONSE_BODY + ",{}]",
    ]
    malformed_bodies += [
        VALID_RESPONSE_BODY + ',{"end_of_body":true}]} junk',
        '{}],"parts":[' + VALID_RESPONSE_BODY,
        '{1:2,"observations":[7]}',
    ]
    malformed_bodies += [
        VALID_RESPONSE_BODY.replace('"1"', value)
        for value in ("NaN", "01", '"1\n', '"1\t"', '"1",')
    ]
    cases += [(200, body, "no_observations", 0, 0) for body in no_observation_bodies]
    cases += [(200, body, "malformed", 0, 0) for body in malformed_bodies]

    payloads = [(i, "A", "2024-01-01", *case[:2]) for i, case in enumerate(cases)]
    statuses_df = responses.get_fetch_statuses(
        responses.decode(make_raw_df(spark, "series_payloads", payloads * 2))
    )
    actual = collect_sorted_rows(
        statuses_df, "fetch_id", "status", "rows_received", "rows_loaded"
    )
    assert [(*cases[i][:2], *outcome) for i, *outcome in actual] == cases


@pytest.mark.parametrize("stray", ["", ",7"])
def test_rejected_values_preserve_raw_text_regardless_of_other_array_elements(
    spark, stray
):
    values = [
        "1e999",
        "2.0",
        "-0.10",
        "true",
        '[1e999,{"value":1.50}]',
        "12345678901234567890.5",
    ]
    raw_value_by_json = {value: value for value in values} | {
        r'" \"5\", 6]\\"': ' "5", 6]\\',
        '""': "",
        "null": None,
    }
    elements = ",".join(
        f'{{"date":20200101.0,"value":{value}}}' for value in raw_value_by_json
    )
    payloads_df = make_raw_df(
        spark,
        "series_payloads",
        [(1, "A", "2024-01-01", 200, f'{{"observations":[{elements}{stray}]}}')],
    )
    expected = [
        ("20200101.0", raw_value) for raw_value in raw_value_by_json.values()
    ] + [(None, None)] * bool(stray)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            responses.get_rejected_observations(payloads_df),
            "pos",
            "raw_date",
            "raw_value",
        )
    ] == expected


def test_large_response_body_does_not_affect_fetch_status(spark):
    padded_body = F.concat(
        F.lit('{"notes":"'),
        F.repeat("series_id", 135 << 20),
        F.lit(f'",{VALID_RESPONSE_BODY[1:-2]},7]}}'),
    )
    payloads_df = make_raw_df(
        spark, "series_payloads", [(1, "A", "2024-01-01", 200)]
    ).repartition(1)
    statuses_df = responses.get_fetch_statuses(
        responses.decode(payloads_df.withColumn("body", padded_body))
    )
    assert collect_sorted_rows(
        statuses_df, "status", "rows_received", "rows_loaded"
    ) == [("loaded", 2, 1)]


def test_rerun_without_new_fetches_skips_parsing_and_publishing(
    spark, odd_dir, tmp_path, monkeypatch
):
    first_run_df = jobs.load_series(spark, odd_dir, str(tmp_path))
    monkeypatch.delattr(responses, "decode")
    assert (
        jobs.load_series(spark, odd_dir, str(tmp_path)).inputFiles()
        == first_run_df.inputFiles()
    )


def test_load_upserts_without_deleting_rows(spark, tmp_path):
    stored_rows = [
        ("A", "2019-12-01", 9.0),
        ("A", "2020-01-01", 1.0),
        ("A", "2020-02-01", 2.0),
        ("B", "2020-01-01"),
    ]
    march_observations = [
        ("2020-03-01", "3"),
        ("2020-03-01", "3.9"),
        ("2020-03-01", "NaN"),
    ]
    payloads = [
        (
            1,
            "A",
            "2024-05-02",
            200,
            make_response_body(
                ("2020-01-01", "1.5"), ("2020-02-01", "."), *march_observations
            ),
        ),
        (2, "B", "2024-05-02", 200, "<html"),
    ]
    data_dir = write_tables(
        tmp_path / "raw", series_stored=stored_rows, series_payloads=payloads
    )
    expected = [
        ("A", date(2019, 12, 1), 9.0),
        ("A", date(2020, 1, 1), 1.5),
        ("A", date(2020, 2, 1), 2.0),
        ("A", date(2020, 3, 1), 3.9),
        ("B", date(2020, 1, 1), None),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(jobs.load_series(spark, data_dir, str(tmp_path)))
            == expected
        )
    tables = SeriesTables(spark, str(tmp_path))
    assert collect_sorted_rows(
        tables.fetch_log.read(), "fetch_id", "status", "rows_loaded"
    ) == [
        (1, "loaded", 3),
        (2, "malformed", 0),
    ]

    late_payload = (
        3,
        "A",
        "2024-05-01",
        200,
        make_response_body(("2020-01-01", "7"), ("2020-04-01", "4")),
    )
    tables.load(make_raw_df(spark, "series_payloads", [late_payload]))
    assert collect_sorted_rows(tables.values()) == [
        *expected[:4],
        ("A", date(2020, 4, 1), 4.0),
        expected[4],
    ]


def test_reverted_value_creates_new_version(spark, tmp_path):
    values = ["1.50", "1.5", "2", "1.5"]
    payloads = [
        (i, "A", f"2024-05-0{i + 1}", 200, make_response_body(("2020-01-01", v)))
        for i, v in enumerate(values)
    ]
    data_dir = write_tables(
        tmp_path,
        series_stored=[("A", "2020-01-01", None)],
        series_payloads=payloads * 2,
    )
    assert collect_sorted_rows(
        jobs.series_revision_history(spark, data_dir),
        "version",
        "obs_value",
        "valid_to",
    ) == [
        (1, None, datetime(2024, 5, 1)),
        (2, 1.5, datetime(2024, 5, 3)),
        (3, 2.0, datetime(2024, 5, 4)),
        (4, 1.5, None),
    ]


@pytest.mark.parametrize("key", [None, "", " "])
def test_missing_access_key_fails_before_any_request(spark, tmp_path, key):
    jobs.init_series_folder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="access key"):
        jobs.fetch_series(spark, str(tmp_path), key)
    assert not (tmp_path / "series_payloads.parquet").exists()


def test_each_series_is_requested_once_across_multiple_actions(spark, tmp_path):
    request_count = spark.sparkContext.accumulator(0)

    def fake_service(request):
        request_count.add(1)
        return 200, ""

    jobs.init_series_folder(spark, str(tmp_path))
    fetched_df = jobs.fetch_series(spark, str(tmp_path), ACCESS_KEY, fake_service)
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(fetched_df)
    assert request_count.value == len(INDICATORS)


def test_reports_can_read_loaded_table_instead_of_responses(
    spark, odd_dir, empty_dir, tmp_path
):
    jobs.load_series(spark, odd_dir, str(tmp_path))
    from_table_df = jobs.series_growth_rates(spark, empty_dir, loaded_in=str(tmp_path))
    assert_same_result(from_table_df, jobs.series_growth_rates(spark, odd_dir))


def test_gap_detection_uses_frequency_and_skips_weekends_for_weekday_series(spark):
    rows = [("Monthly", date(2020, month, 1), 1.0) for month in (1, 2, 3, 4, 7, 8)]
    rows += [
        ("Weekdays", date(2024, 1, day), 1.0) for day in (3, 4, 5, 8, 9, 10, 11, 16)
    ]
    assert collect_sorted_rows(
        analysis.find_gaps(make_raw_df(spark, "series_stored", rows))
    ) == [
        ("Monthly", date(2020, 4, 1), date(2020, 7, 1), 31, 2),
        ("Weekdays", date(2024, 1, 11), date(2024, 1, 16), 1, 2),
    ]


@pytest.mark.parametrize(("months", "missing"), [(1, 36), (3, 12), (12, 3)])
def test_three_year_gap_is_counted_in_calendar_periods(spark, months, missing):
    years = (2008, 2009, 2010, 2011, 2015)
    rows = [
        ("A", date(year, month, 1), 1.0)
        for year in years
        for month in range(1, 13, months)
    ]
    assert collect_sorted_rows(
        analysis.find_gaps(make_raw_df(spark, "series_stored", rows)), "missing_periods"
    ) == [(missing,)]


def test_yoy_growth_requires_exact_date_and_maps_leap_day_to_february_28(spark):
    value_by_date = {
        "2019-02-28": -2.0,
        "2020-02-28": 0.0,
        "2020-02-29": 1.0,
        "2021-02-28": 3.0,
        "2021-03-01": 6.0,
    }
    values_df = make_raw_df(
        spark,
        "series_stored",
        [("A", day, value) for day, value in value_by_date.items()],
    )
    growth_rates = [
        row[3:] for row in collect_sorted_rows(analysis.compute_growth_rates(values_df))
    ]
    assert growth_rates == [
        (None, None),
        (1.0, 1.0),
        (None, 1.5),
        (2.0, None),
        (1.0, None),
    ]


def test_forward_fill_uses_values_before_start_date_and_never_backfills(spark):
    rows = [
        ("A", "2019-01-01", 1.0),
        ("A", "2020-01-03", 2.0),
        ("B", "2020-01-03", 5.0),
        ("C", "2020-01-04", 7.0),
    ]
    daily_df = analysis.forward_fill_daily(
        make_raw_df(spark, "series_stored", rows), date(2020, 1, 2), date(2020, 1, 3)
    )
    assert collect_sorted_rows(daily_df, "series_id", "date_key", "obs_value") == [
        ("A", 20200102, 1.0),
        ("A", 20200103, 2.0),
        ("B", 20200103, 5.0),
    ]


def test_current_versions_match_loaded_table(spark, odd_dir):
    current_df = jobs.series_revision_history(spark, odd_dir).filter("valid_to IS NULL")
    assert_same_result(
        current_df.select("series_id", "obs_date", "obs_value"),
        jobs.load_series(spark, odd_dir),
    )
