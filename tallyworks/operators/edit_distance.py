"""Exact similarity self-join on edit distance.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and shift it by
only a few positions (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore serve as blocking
keys: only strings that share one need to be compared.

Frequent segments, such as email domains, produce buckets too large for pairwise comparison. Two similar
strings are still within k edits once their shared segment is removed, so oversized buckets are split
again on the remainders, after stripping the bucket's common prefix and suffix, until all buckets are
small. This never drops a matching pair.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.sizes import repartition_small_input
from tallyworks.workspace import materialize

_BUCKET_COLUMNS = ["bucket", "length"]
# Stop splitting once the oversized buckets together need no more comparisons than this many full buckets.
_EXTRA_PASS_THRESHOLD = 50


def find_similar_texts(
    texts: DataFrame, max_edits: int, bucket_size: int = 200
) -> DataFrame:
    """Return `text_a`, `text_b` and `distance` for each pair of distinct `text` values within `max_edits`.

    Buckets larger than `bucket_size` are split again. This affects performance only, not the result.
    """
    texts = materialize(
        texts.select("text")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id()),
        "texts",
    )
    entries = _build_initial_entries(repartition_small_input(texts, "id"), max_edits)
    return (
        _generate_candidate_pairs(entries, max_edits, bucket_size)
        .join(texts.selectExpr("id AS id_a", "text AS a"), "id_a")
        .join(texts.selectExpr("id AS id_b", "text AS b"), "id_b")
        .select(
            F.least("a", "b").alias("text_a"),
            F.greatest("a", "b").alias("text_b"),
            F.levenshtein("a", "b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _build_initial_entries(texts: DataFrame, max_edits: int) -> DataFrame:
    """Index each string by its own length (the anchor entry) and by every shorter length it could match.

    `rest` holds the string with the segments used so far removed. `length` is the length of `rest`
    for the anchors in the entry's bucket.
    """
    lengths = F.sequence(
        F.greatest(F.length("text") - max_edits, F.lit(0)), F.length("text")
    )
    return texts.withColumn("length", F.explode(lengths)).selectExpr(
        "id",
        "0L AS bucket",
        "length",
        "text AS rest",
        "length = length(text) AS is_anchor",
    )


def _generate_candidate_pairs(
    entries: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return candidate pairs (`id_a`, `id_b`) that include every match, with few false positives."""
    candidate_dfs = []
    while True:
        entries = _explode_segments(entries, max_edits)
        # Remainders of at most k characters can't be split, and their anchors are already within k edits.
        oversized_buckets = (
            entries.filter(F.col("length") > max_edits)
            .groupBy(*_BUCKET_COLUMNS)
            .agg(F.count("*").alias("size"), F.count_if("is_anchor").alias("anchors"))
            .filter(F.col("size") > bucket_size)
        )
        oversized_buckets = materialize(oversized_buckets, "crowded-buckets")
        (num_comparisons,) = oversized_buckets.agg(
            F.expr("coalesce(sum(double(anchors + 1) * size), 0)")
        ).first()
        if num_comparisons <= _EXTRA_PASS_THRESHOLD * bucket_size**2:
            return reduce(
                DataFrame.union,
                candidate_dfs,
                _compare_within_buckets(entries, max_edits),
            ).distinct()

        entries_with_sizes = skew_safe_join(
            entries, oversized_buckets, _BUCKET_COLUMNS, "left", spread_by="id"
        )
        candidate_dfs.append(
            _compare_within_buckets(
                entries_with_sizes.filter(F.isnull("size")), max_edits
            )
        )
        to_split = materialize(
            entries_with_sizes.filter("anchors > 0").select(*entries.columns),
            "crowded-texts",
        )
        entries = materialize(_strip_common_affixes(to_split), "remainders")


def _explode_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one row per segment and candidate start position.

    It is sufficient to check positions where the number of edits on each side of the segment is at
    most the number of segments on that side.
    """
    num_segments = max_edits + 1
    shifts = ", ".join(
        f"({segment}, {shift})"
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )
    start = f"length * segment DIV {num_segments}"
    end = f"length * (segment + 1) DIV {num_segments}"
    return (
        entries.selectExpr("*", f"inline(array({shifts})) AS (segment, shift)")
        .selectExpr(
            "*", f"int({start} + shift + 1) AS place", f"int({end} - {start}) AS width"
        )
        .filter(f"abs(length(rest) - length - shift) <= {max_edits} - segment")
        .filter("place >= 1 AND place + width <= length(rest) + 1")
        .selectExpr(
            "id",
            "xxhash64(bucket, length, segment, substring(rest, place, width)) AS bucket",
            "length - width AS length",
            "overlay(rest, '', place, width) AS rest",
            "is_anchor AND shift = 0 AS is_anchor",
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`. This preserves edit distances."""
    affixes = (
        entries.groupBy(*_BUCKET_COLUMNS)
        .agg(
            _common_prefix_length(F.col("rest")).alias("head"),
            _common_prefix_length(F.reverse("rest")).alias("tail"),
        )
        .withColumn("tail", F.expr("least(tail, length - head)"))
    )
    stripped = {
        "rest": F.expr("substring(rest, head + 1, length(rest) - head - tail)"),
        "length": F.expr("length - head - tail"),
    }
    return (
        skew_safe_join(entries, affixes, _BUCKET_COLUMNS, spread_by="id")
        .withColumns(stripped)
        .drop("head", "tail")
    )


def _common_prefix_length(text: Column) -> Column:
    """Return the length of a group's longest common prefix. Comparing its min and max strings is sufficient."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _compare_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pair each anchor with the entries in its bucket whose remainders are within `max_edits` of its own."""
    anchors = entries.filter("is_anchor").selectExpr(
        *_BUCKET_COLUMNS, "id AS anchor", "rest AS anchor_rest"
    )
    is_new_pair = F.expr("anchor < id OR (anchor > id AND NOT is_anchor)")
    return (
        anchors.join(entries, _BUCKET_COLUMNS)
        .filter(is_new_pair & (F.levenshtein("anchor_rest", "rest", max_edits) >= 0))
        .selectExpr("least(anchor, id) AS id_a", "greatest(anchor, id) AS id_b")
    )
