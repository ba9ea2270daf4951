"""Row deduplication by key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_safe_join


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicate rows on `key`, keeping the row with the lowest (or highest) `by`.

    `key` is a list of SQL expressions, compared with null-safe equality. `by` is a list of column names,
    with nulls ordered lowest. Both use strings so that the rule can be stored with a table.
    """

    key: list[str]
    by: list[str]
    highest: bool = False

    def key_struct(self) -> Column:
        """Return the key as a single struct. Null struct fields compare as equal, including in joins."""
        return F.struct(
            *(
                F.expr(key_expr).alias(f"part_{i}")
                for i, key_expr in enumerate(self.key)
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated rows.

        Spark pushes the filter below the shuffle as a window group limit, so each task shuffles at most
        one row per key, regardless of the number of duplicates.
        """
        direction = F.desc if self.highest else F.asc
        window = Window.partitionBy(*map(F.expr, self.key)).orderBy(
            *map(direction, self.by)
        )
        ranked_df = df.withColumn("_place", F.row_number().over(window))
        return ranked_df.filter("_place = 1").drop("_place")

    def keepers(self, df: DataFrame, id_column: str, *columns: str) -> DataFrame:
        """Map each row's id to the `kept_id` and `columns` of the row retained for its key."""
        keyed_df = df.withColumn("_key", self.key_struct())
        retained_df = self.apply(keyed_df).select(
            "_key", F.col(id_column).alias("kept_id"), *columns
        )
        ids_df = keyed_df.select("_key", id_column)
        return skew_safe_join(ids_df, retained_df, "_key", spread_by=id_column).drop(
            "_key"
        )

    def displaced(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return `deleted_id`, `kept_id` and `group_size` for each row that `apply` drops."""
        agg_func = F.max_by if self.highest else F.min_by
        keyed_df = df.withColumn("_key", self.key_struct())
        duplicate_groups = (
            keyed_df.groupBy("_key")
            .agg(
                agg_func(id_column, F.struct(*self.by)).alias("kept_id"),
                F.count("*").alias("group_size"),
            )
            .filter("group_size > 1")
        )
        ids_df = keyed_df.select("_key", F.col(id_column).alias("deleted_id"))
        return (
            skew_safe_join(ids_df, duplicate_groups, "_key", spread_by="deleted_id")
            .filter("deleted_id != kept_id")
            .select("deleted_id", "kept_id", "group_size")
        )
