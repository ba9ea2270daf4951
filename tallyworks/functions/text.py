"""Text cleaning and normalization. "Space" always means U+0020; non-breaking spaces are preserved.

These run on every string value, so they use Spark's byte-wise functions rather than regular expressions,
which are several times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAB, _LF, _CR = "char(9)", "char(10)", "char(13)"


def clean_whitespace(column: str) -> Column:
    """Remove tabs and line breaks, then trim spaces."""
    return F.expr(f"trim(replace(replace(replace(`{column}`, {_TAB}), {_LF}), {_CR}))")


def has_control_character(column: str) -> Column:
    """Check whether the text contains a tab or line break. Propagates nulls."""
    return F.expr(
        " OR ".join(
            f"contains(`{column}`, {control_char})" for control_char in (_TAB, _LF, _CR)
        )
    )


def is_dirty(column: str) -> Column:
    """Check whether `clean_whitespace` would remove anything besides trailing spaces. Propagates nulls."""
    return has_control_character(column) | F.expr(f"startswith(rtrim(`{column}`), ' ')")


def normalize_text(column: str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(column))
