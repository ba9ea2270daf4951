"""Data quality profiling of the raw retail tables, before cleaning masks the issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import has_control_character, is_dirty
from tallyworks.operators.cleaning import (
    CleaningPipeline,
    any_of,
    forbidden_character_flags,
    parse_numeric_columns,
)

# Differences within this tolerance are treated as floating-point error.
AMOUNT_TOLERANCE = 0.005
# 2^16 registers give a standard error of about 0.4%.
_KEY_SKETCH_BITS = 16


def text_profile(table: CleaningPipeline) -> DataFrame:
    """Count null, flagged and dirty values, and values with control characters, per scrubbed column.

    `missed_rows` counts the dirty values in unflagged rows, which cleaning skips.
    """
    flags = forbidden_character_flags(table.rules)
    check_columns = {}
    for name, flag in flags.items():
        checks = {
            "flagged": flag,
            "control": has_control_character(name),
            "dirty": is_dirty(name),
        }
        check_columns |= {
            f"{name}_{check_name}": condition
            for check_name, condition in checks.items()
        }
    profile_exprs = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            count_if({name} IS NULL) AS null_rows,
            count_if({name}_flagged) AS flagged_rows,
            count_if({name}_control) AS control_rows,
            count_if({name}_dirty) AS dirty_rows,
            count_if({name}_dirty AND NOT row_flagged) AS missed_rows)"""
        for name in flags
    )
    return (
        table.raw.withColumns(check_columns)
        .withColumn("row_flagged", any_of(F.col(f"{name}_flagged") for name in flags))
        .agg(F.expr(f"array({profile_exprs}) AS profiles"))
        .select(F.inline("profiles"))
    )


def preview_flagged_rows(table: CleaningPipeline, limit: int) -> DataFrame:
    """Return the first `limit` flagged rows by ID, with their row number (`place`) and flagged columns."""
    flags = forbidden_character_flags(table.rules)
    flagged_columns = F.concat_ws(
        ",", *(F.when(flag, name) for name, flag in flags.items())
    )
    preview_df = (
        table.raw.filter(any_of(flags.values()))
        .select(
            F.col(table.rules.id_column).alias("row_id"),
            flagged_columns.alias("flagged_columns"),
        )
        .orderBy("row_id")
        .limit(limit)
    )
    sorted_rows = preview_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows").alias("pos", "row")).select(
        "row.row_id", (F.col("pos") + 1).alias("place"), "row.flagged_columns"
    )


def bad_numbers(table: CleaningPipeline) -> DataFrame:
    """Return one row per null (`missing`) or unparseable (`unreadable`) numeric value, with its raw text."""
    parse_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("raw_value"),
            parsed_value.isNull().alias("is_bad"),
        )
        for name, parsed_value in parse_numeric_columns(table.raw, table.rules).items()
    ]
    return (
        table.raw.select(
            F.col(table.rules.id_column).alias("row_id"),
            F.inline(F.array(*parse_results)),
        )
        .filter("is_bad")
        .drop("is_bad")
        .withColumn(
            "reason", F.when(F.isnull("raw_value"), "missing").otherwise("unreadable")
        )
    )


def find_line_total_mismatches(items: CleaningPipeline) -> DataFrame:
    """Return the raw order lines whose stated total is not quantity times unit price, with the cause."""
    cause = (
        F.when(
            F.isnull("before.quantity") | F.isnull("before.unit_price"), "bad_factor"
        )
        .when(F.isnull("before.line_total"), "bad_total")
        .otherwise("mismatch")
    )
    totals = items.tracked.select(
        "order_item_id",
        F.coalesce("before.line_total", F.lit(0.0)).alias("old_total"),
        F.col("line_total").alias("new_total"),
        cause.alias("cause"),
    )
    return totals.filter(
        F.abs(F.col("old_total") - F.col("new_total")) > AMOUNT_TOLERANCE
    )


def estimated_survivors(table: CleaningPipeline) -> DataFrame:
    """Return a single-row estimate of the deduplicated row count. Only HyperLogLog sketches are shuffled."""
    # xxhash64 skips nulls, so include each expression's index to distinguish keys with nulls in different positions.
    key_exprs = [F.expr(expr) for expr in table.rules.duplicates.key]
    key_hash = F.xxhash64(
        *(
            hash_input
            for i, expr in enumerate(key_exprs)
            for hash_input in (F.lit(i), expr)
        )
    )
    counts = table.repaired.select(key_hash.alias("key_hash")).agg(
        F.count("*").alias("rows_in"),
        F.hll_sketch_estimate(F.hll_sketch_agg("key_hash", _KEY_SKETCH_BITS)).alias(
            "keys"
        ),
    )
    rows_out = F.least("keys", "rows_in")
    return counts.select(
        "rows_in",
        rows_out.alias("est_rows_out"),
        (F.col("rows_in") - rows_out).alias("est_duplicates"),
    )
