"""Audits of the changes made by cleaning and of the remaining cross-table inconsistencies."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.operators.joins import skew_safe_join
from tallyworks.plans.retail.profiling import AMOUNT_TOLERANCE
from tallyworks.sources.raw import get_declared_types
from tallyworks.workspace import materialize


def text_changes(table: CleaningPipeline) -> DataFrame:
    """Return the old and new value of each changed text field in the rows retained by cleaning.

    Changes are carried through deduplication as a column, which avoids joining back to the raw
    table and shuffling unchanged text.
    """
    rules = table.rules
    change_structs = [
        F.when(
            ~F.col(name).eqNullSafe(F.col(f"before.{name}")),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"before.{name}").alias("old_value"),
                F.col(name).alias("new_value"),
            ),
        )
        for name in rules.texts
    ]
    cause = (
        F.when(F.isnotnull("old_value"), "scrubbed")
        .when(F.col("new_value") == "", "emptied")
        .otherwise("defaulted")
    )
    return (
        rules.duplicates.apply(
            table.tracked.withColumn("changes", F.array(*change_structs))
        )
        .select(F.col(rules.id_column).alias("row_id"), F.inline("changes"))
        .filter(F.isnotnull("column_name"))
        .withColumn("cause", cause)
    )


def audit_foreign_keys(
    child: CleaningPipeline, parents: Mapping[str, CleaningPipeline]
) -> DataFrame:
    """Count cleaned child rows with a null, matched, deleted or unknown parent for each foreign key.

    Each foreign key column is named after the parent's id column. A union and aggregation replace
    a join, so skewed keys are partially aggregated before the shuffle.
    """
    foreign_keys = [
        F.struct(
            F.lit(fk_name).alias("link"), F.col(parent.rules.id_column).alias("id")
        )
        for fk_name, parent in parents.items()
    ]
    id_sources = [
        child.cleaned.select(
            F.inline(F.array(*foreign_keys)), F.lit("child").alias("seen_in")
        )
    ]
    for fk_name, parent in parents.items():
        for source, df in (("raw", parent.raw), ("cleaned", parent.cleaned)):
            id_sources.append(
                df.select(F.lit(fk_name), parent.rules.id_column, F.lit(source))
            )

    match_status = (
        F.when(F.isnull("id"), "null")
        .when(F.bool_or(F.col("seen_in") == "cleaned"), "matched")
        .when(F.bool_or(F.col("seen_in") == "raw"), "deleted_parent")
        .otherwise("unknown_parent")
    )
    id_stats = (
        reduce(DataFrame.union, id_sources)
        .groupBy("link", "id")
        .agg(
            match_status.alias("fate"),
            F.count_if(F.col("seen_in") == "child").alias("children"),
        )
    )

    def count_child_rows(fk_name: str, status: str) -> Column:
        child_count = F.when(
            (F.col("link") == fk_name) & (F.col("fate") == status), F.col("children")
        )
        return F.coalesce(F.sum(child_count), F.lit(0)).alias(f"{status}_rows")

    statuses = ("null", "matched", "deleted_parent", "unknown_parent")
    summaries = [
        F.struct(F.lit(fk).alias("link"), *(count_child_rows(fk, s) for s in statuses))
        for fk in parents
    ]
    return id_stats.agg(F.array(*summaries).alias("lines")).select(F.inline("lines"))


def find_order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the cleaned orders whose total differs from the sum of their cleaned lines."""
    line_totals = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    return (
        orders.join(line_totals, "order_id", "left")
        .select(
            "order_id",
            "order_total",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            F.coalesce("lines_total", F.lit(0.0)).alias("lines_total"),
        )
        .filter(F.abs(F.col("order_total") - F.col("lines_total")) > AMOUNT_TOLERANCE)
    )


def default_collisions(table: CleaningPipeline) -> DataFrame:
    """Find rows that deduplication drops but would keep if defaulted key values were treated as distinct.

    These are the dropped rows with a defaulted key value and, if the kept row has one, the group's top-ranked
    row without any. `defaulted_columns` lists the key columns defaulted in either the dropped or the kept row.
    """
    rules = table.rules
    key_tokens = set(re.findall(r"\w+", " ".join(rules.duplicates.key)))
    key_columns = [
        name
        for name in get_declared_types(rules.table)
        if name in key_tokens and name in rules.columns
    ]
    defaulted = F.array_compact(
        F.array(*(F.when(F.isnull(f"before.{name}"), name) for name in key_columns))
    )
    keyed_rows = table.tracked.select(
        rules.duplicates.key_struct().alias("key"),
        F.col(rules.id_column).alias("id"),
        F.struct(*rules.duplicates.by).alias("rank"),
        defaulted.alias("defaulted"),
    )
    has_default = F.size("defaulted") > 0
    groups = keyed_rows.groupBy("key").agg(
        F.min(F.struct("rank", "id", "defaulted")).alias("kept"),
        F.min_by("id", F.when(~has_default, F.col("rank"))).alias("best_given"),
        (F.bool_or(has_default) & (F.count("*") > 1)).alias("collides"),
    )
    groups = materialize(groups.filter("collides"), "colliding-groups")
    defaulted_rows = skew_safe_join(
        keyed_rows.filter(has_default), groups, "key", spread_by="id"
    )
    dropped = defaulted_rows.select("id", "kept", "defaulted").union(
        groups.select("best_given", "kept", F.array())
    )
    defaulted_columns = F.array_intersect(
        F.lit(key_columns), F.concat("defaulted", "kept.defaulted")
    )
    dropped = dropped.filter("id != kept.id").select(
        "id", "kept.id", F.array_join(defaulted_columns, ",")
    )
    return dropped.toDF("deleted_id", "kept_id", "defaulted_columns")
