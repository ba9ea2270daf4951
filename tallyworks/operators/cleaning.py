"""Rule-driven table cleaning: parse numbers, scrub text, fill defaults, recompute columns, deduplicate.

The first four steps are projections, so cleaning a table takes one scan and one shuffle. Columns
without a rule pass through unchanged.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import timestamp_literal, timestamp_ntz_literal
from tallyworks.functions.numbers import finite_or_null, parse_amount, parse_quantity
from tallyworks.functions.text import is_dirty, clean_whitespace
from tallyworks.operators.dedup import Deduplicator
from tallyworks.operators.joins import SkewProbe, skew_safe_join
from tallyworks.operators.sizes import fits_broadcast


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration for one table.

    Attributes:
        table: the name of the raw table.
        id_column: the unique key column.
        forbidden: the text columns to scrub, each mapped to a regex of characters that flag a row.
        defaults: fill values for nulls, by column. Empty strings are left unchanged.
        duplicates: the deduplication rule. It runs last, so rows that are equal only after
            filling defaults are also duplicates.
        quantities: columns parsed as integers; null and unparseable values become 0.
        amounts: columns parsed as doubles; null and unparseable values become 0.
        timestamps: columns whose nulls are filled with the run time.
        recomputed: columns that are overwritten by a SQL expression over the cleaned values.
        scrub_empties_nulls: whether null text in a scrubbed row becomes '' instead of its default.
        scrub_every_row: whether to scrub all rows rather than only flagged ones.
    """

    table: str
    id_column: str
    forbidden: Mapping[str, str]
    defaults: Mapping[str, str | bool]
    duplicates: Deduplicator
    quantities: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    recomputed: Mapping[str, str] = field(default_factory=dict)
    scrub_empties_nulls: bool = False
    scrub_every_row: bool = False

    @property
    def numbers(self) -> tuple[str, ...]:
        return self.quantities + self.amounts

    @property
    def texts(self) -> list[str]:
        """The text columns that cleaning can change."""
        defaulted_columns = [
            name for name, default in self.defaults.items() if isinstance(default, str)
        ]
        return list(dict.fromkeys([*self.forbidden, *defaulted_columns]))

    @property
    def columns(self) -> list[str]:
        """All columns that cleaning can change."""
        affected_columns = [
            *self.forbidden,
            *self.defaults,
            *self.numbers,
            *self.timestamps,
            *self.recomputed,
        ]
        return list(dict.fromkeys(affected_columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return F.ifnull(reduce(or_, conditions, F.lit(False)), F.lit(False))


def forbidden_character_flags(rules: CleaningRules) -> dict[str, Column]:
    """Return a flag per scrubbed column that is true if its value contains a forbidden character."""
    return {
        name: F.rlike(name, F.lit(pattern)) for name, pattern in rules.forbidden.items()
    }


def parse_numeric_columns(rows: DataFrame, rules: CleaningRules) -> dict[str, Column]:
    """Convert each numeric column, string or already typed, to an integer or double. Invalid values become null."""
    is_string = {name.lower(): data_type == "string" for name, data_type in rows.dtypes}

    def parse_column(name: str) -> Column:
        value = F.col(name)
        if name in rules.quantities:
            return parse_quantity(value) if is_string[name] else value.try_cast("int")
        return (
            parse_amount(value)
            if is_string[name]
            else finite_or_null(value.cast("double"))
        )

    return {name: parse_column(name) for name in rules.numbers}


def scrub_text(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Scrub all configured text columns of each flagged row, unless that would only remove trailing spaces."""
    if rules.scrub_every_row:
        should_scrub = F.lit(True)
    else:
        # Run the cheap check first so that the regexes are only evaluated on the few dirty rows.
        should_scrub = any_of(map(is_dirty, rules.forbidden)) & any_of(
            forbidden_character_flags(rules).values()
        )

    def scrub_column(name: str) -> Column:
        text = (
            F.ifnull(clean_whitespace(name), F.lit(""))
            if rules.scrub_empties_nulls
            else clean_whitespace(name)
        )
        return F.when(F.col("_chosen"), text).otherwise(F.col(name))

    flagged_df = rows.withColumn("_chosen", should_scrub)
    return flagged_df.withColumns(
        {name: scrub_column(name) for name in rules.forbidden}
    ).drop("_chosen")


def fill_defaults(
    rows: DataFrame, rules: CleaningRules, run_time: datetime
) -> DataFrame:
    """Fill nulls with defaults, preserving timestamp types. Numeric columns must already be parsed."""
    is_tz_aware = {
        name.lower(): data_type == "timestamp" for name, data_type in rows.dtypes
    }
    timestamp_defaults = {
        name: (
            timestamp_literal(run_time)
            if is_tz_aware[name]
            else timestamp_ntz_literal(run_time)
        )
        for name in rules.timestamps
    }
    defaults = (
        dict(rules.defaults) | dict.fromkeys(rules.numbers, 0) | timestamp_defaults
    )
    return rows.withColumns(
        {name: F.ifnull(name, F.lit(value)) for name, value in defaults.items()}
    )


@dataclass(frozen=True, eq=False)
class CleaningPipeline:
    """The cleaning stages for one table, exposed as lazy DataFrames.

    >>> CleaningPipeline(raw_orders, ORDERS, run_time).cleaned.write.parquet(path)
    """

    raw: DataFrame
    rules: CleaningRules
    run_time: datetime

    @cached_property
    def tracked(self) -> DataFrame:
        """`repaired` plus a `before` struct of the original values, with unparseable numbers as null."""
        return (
            self.raw.withColumns(parse_numeric_columns(self.raw, self.rules))
            .withColumn("before", F.struct(*self.rules.columns))
            .transform(scrub_text, self.rules)
            .transform(fill_defaults, self.rules, self.run_time)
            .withColumns(
                {name: F.expr(sql) for name, sql in self.rules.recomputed.items()}
            )
        )

    @cached_property
    def repaired(self) -> DataFrame:
        """All rows with cleaned values, before deduplication."""
        return self.tracked.drop("before")

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned, deduplicated table."""
        return self.rules.duplicates.apply(self.repaired)

    @cached_property
    def cleaned_with_changes(self) -> DataFrame:
        """`cleaned` plus a `changed` flag. Casting a valid number does not count as a change."""
        changed = F.col("before") != F.struct(*self.rules.columns)
        return self.rules.duplicates.apply(
            self.tracked.withColumn("changed", changed).drop("before")
        )

    @cached_property
    def deleted(self) -> DataFrame:
        """`deleted_id`, `kept_id` and `group_size` for each row that is removed as a duplicate."""
        return self.rules.duplicates.displaced(self.repaired, self.rules.id_column)

    def cleaned_join(
        self,
        other: DataFrame,
        on: str,
        how: str = "inner",
        probe: SkewProbe | None = None,
    ) -> DataFrame:
        """Join `cleaned` with `other`. The join key `on` must be unique in `other` and part of the deduplication key.

        Duplicates share the join key, so a shuffle join co-locates them. In that case deduplication
        runs after the join to avoid a second shuffle.
        """
        if fits_broadcast(other):
            return self.cleaned.join(F.broadcast(other), on, how)
        joined = skew_safe_join(
            self.repaired, other, on, how, spread_by=self.rules.id_column, probe=probe
        )
        return self.rules.duplicates.apply(joined)

    def survivors(self, *columns: str) -> DataFrame:
        """Map each raw id to the `kept_id` and `columns` of the row retained by deduplication."""
        return self.rules.duplicates.keepers(
            self.repaired, self.rules.id_column, *columns
        )
