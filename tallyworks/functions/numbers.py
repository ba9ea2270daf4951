"""Strict number parsing.

Spark's casts also accept `NaN`, `inf`, `5d`, `0x1p3` and tab-padded strings, so input is validated
against a regex first. Unparseable values become null, even in ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark sorts above infinity. Propagates nulls."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def parse_quantity(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Decimals such as `3.7` and `2.0` become null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent, such as `5.`, `.5` or `-1e3`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
