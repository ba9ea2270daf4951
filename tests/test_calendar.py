from datetime import date

import pytest

from tallyworks.plans.calendar import jobs
from tallyworks.plans.calendar.dimension import build_date_dimension
from tests.support import collect_sorted_rows


def test_date_dimension_covers_default_range(strict_spark):
    days = collect_sorted_rows(build_date_dimension(strict_spark))
    assert (len(days), sum(day[-1] for day in days)) == (1886, 538)
    assert days[0] == (
        20180101,
        date(2018, 1, 1),
        1,
        1,
        "January",
        1,
        2018,
        2,
        "Monday",
        False,
    )
    assert days[6] == (
        20180107,
        date(2018, 1, 7),
        7,
        1,
        "January",
        1,
        2018,
        1,
        "Sunday",
        True,
    )
    assert (
        20200229,
        date(2020, 2, 29),
        29,
        2,
        "February",
        1,
        2020,
        7,
        "Saturday",
        True,
    ) in days
    assert days[-1] == (
        20230301,
        date(2023, 3, 1),
        1,
        3,
        "March",
        1,
        2023,
        4,
        "Wednesday",
        False,
    )


def test_monday_week_start_changes_only_weekday_numbers(spark):
    dates_df = build_date_dimension(spark, date(2018, 1, 6), date(2018, 1, 8), "monday")
    assert [day[-3:] for day in collect_sorted_rows(dates_df)] == [
        (6, "Saturday", True),
        (7, "Sunday", True),
        (1, "Monday", False),
    ]


def test_rejects_reversed_range_or_unknown_week_start(spark):
    with pytest.raises(ValueError):
        build_date_dimension(spark, date(2020, 1, 2), date(2020, 1, 1))
    with pytest.raises(ValueError):
        build_date_dimension(spark, week_start="friday")


def test_date_dimension_overwrites_existing_table(spark, tmp_path):
    assert jobs.date_dimension(spark, str(tmp_path)).count() == 1886
    assert (
        jobs.date_dimension(
            spark, str(tmp_path), date(2020, 1, 1), date(2020, 1, 1)
        ).count()
        == 1
    )
