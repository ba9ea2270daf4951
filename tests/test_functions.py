"""Tests for the column expressions. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import dates, numbers, text


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_parse_quantity_accepts_only_signed_32_bit_integers(spark):
    valid = {
        "3": 3,
        " +3 ": 3,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2147483648",
        "3.7",
        "2.0",
        "1e3",
        "2 pcs",
        "3\n",
        "\t3",
        "٣",
        "-",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, numbers.parse_quantity(F.col("value")), expected)
        == expected
    )


def test_parse_amount_accepts_only_finite_decimals(spark):
    valid = {
        "5": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        " -1e3 ": -1000.0,
        "+1.25E+01": 12.5,
        "1e-999": 0.0,
    }
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "$5",
        "1,200",
        "5d",
        "0x1p3",
        ".",
        "1e",
        "5\n",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, numbers.parse_amount(F.col("value")), expected)
        == expected
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2019-02-29",
        "2020-13-01",
        "0000-01-01",
        "2020",
        "2020-1-5",
        "2020/01/05",
        "2020-01-05 x",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, " 2020-01-05", "2020-01-05\n", "", None]
    )
    assert (
        evaluate_expression(spark, dates.parse_date(F.col("value")), expected)
        == expected
    )


def test_clean_whitespace_removes_line_breaks_before_trimming_ascii_spaces(spark):
    expected = {
        " \ta\r\nb \n": "ab",
        "\xa0a\xa0": "\xa0a\xa0",
        "a\x0bb": "a\x0bb",
        "\t": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, text.clean_whitespace("value"), expected) == expected
    )


def test_is_dirty_ignores_trailing_spaces(spark):
    expected = {
        "a ": False,
        "   ": False,
        "": False,
        " a": True,
        "a\n": True,
        " \t": True,
        None: None,
    }
    assert evaluate_expression(spark, text.is_dirty("value"), expected) == expected


def test_week_start_returns_sunday_on_or_before_date(spark):
    sunday = date(2022, 1, 2)
    expected = {
        sunday: sunday,
        date(2022, 1, 8): sunday,
        date(2022, 1, 1): date(2021, 12, 26),
    }
    assert (
        evaluate_expression(spark, dates.week_start("value"), expected, "date")
        == expected
    )


@pytest.mark.parametrize(
    "moment", [datetime(2020, 3, 8, 2, 30), datetime(2024, 6, 1, 0, 0, 0, 1)]
)
def test_timestamp_ntz_literal_ignores_session_time_zone(strict_spark, moment):
    assert (
        strict_spark.range(1).select(dates.timestamp_ntz_literal(moment)).first()[0]
        == moment
    )
