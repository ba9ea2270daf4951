"""Date and time expressions that are independent of the system time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format; return null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would shift the value by the system time zone offset."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp` literal. Naive datetimes are interpreted in the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ltz")


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key, an integer in `yyyyMMdd` format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Sunday on or before the given date."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if either is null or `start` > `end`."""
    return F.when(F.datediff(end, start) >= 0, F.sequence(start, end))
