"""Tests that compare the generic operators with brute-force results on the small- and large-data code paths."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.components import connected_components
from tallyworks.operators.correlation import find_correlated_pairs
from tallyworks.operators.dedup import Deduplicator
from tallyworks.operators.edit_distance import find_similar_texts
from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.numbering import number_rows
from tallyworks.operators.regression import fit_additive_model
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture(params=["spark", "strict_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    return spark.range(6000).withColumn("key", key)


def get_partition_sizes(df):
    return [
        size
        for _, size in df.select(F.spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(session, how):
    left_df = skewed_rows(session)
    right_df = session.range(400).select(
        (F.col("id") % 200).cast("int").alias("key"), F.col("id").alias("tag")
    )
    joined_df = skew_safe_join(left_df, right_df, "key", how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_skew_safe_join_distributes_hot_and_null_keys_across_partitions(strict_spark):
    left_df = skewed_rows(strict_spark)
    right_df = strict_spark.range(6000).toDF("key")
    assert max(get_partition_sizes(left_df.join(right_df, "key", "left"))) > 2000
    assert (
        max(
            get_partition_sizes(
                skew_safe_join(left_df, right_df, "key", "left", spread_by="id")
            )
        )
        < 1200
    )


def test_skew_safe_join_broadcasts_small_table_and_salts_large_table(spark):
    left_df = skewed_rows(spark)
    small_df = spark.range(10).toDF("key")
    large_df = spark.range(2_000_000).toDF("key")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        skew_safe_join(left_df, small_df, "key", spread_by="id")
    )
    assert "_salt" in get_executed_plan(
        skew_safe_join(left_df, large_df, "key", "left", spread_by="id")
    )


def test_deduplicator_treats_nulls_as_equal_and_maps_duplicates_to_retained_rows(
    session,
):
    rows = [
        (1, None, "a", 5),
        (2, None, "A", 3),
        (3, 1, None, 9),
        (4, 1, None, 9),
        (5, 1, "a", 1),
        (6, 1, None, 9),
    ]
    rows = session.createDataFrame(rows, "id int, shop int, name string, rank int")
    deduplicator = Deduplicator(key=["shop", "lower(name)"], by=["rank", "id"])
    assert collect_sorted_rows(deduplicator.apply(rows), "id") == [(2,), (3,), (5,)]
    assert collect_sorted_rows(deduplicator.displaced(rows, "id")) == [
        (1, 2, 2),
        (4, 3, 3),
        (6, 3, 3),
    ]
    assert collect_sorted_rows(deduplicator.keepers(rows, "id")) == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 3),
    ]


def test_row_numbers_are_consecutive_and_ordered_across_partitions(strict_spark):
    df = skewed_rows(strict_spark).select("key")
    numbered_rows = collect_sorted_rows(
        number_rows(df, ["key"], "number", start=2**31 - 10)
    )
    assert [number for number, _ in numbered_rows] == list(
        range(2**31 - 10, 2**31 - 10 + 6000)
    )
    assert [(key,) for _, key in numbered_rows] == collect_sorted_rows(df)


def test_connected_components_finds_chain_star_and_disjoint_pairs(session):
    rng = Random(0)
    nodes = rng.sample(range(-(10**12), 10**12), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    pairs = [nodes[i : i + 2] for i in range(900, 1000, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *map(tuple, pairs),
        (5, 5),
    ]
    edges = session.createDataFrame(edges + edges[:50], "a bigint, b bigint")

    components = {}
    for node, component_id in connected_components(edges, edges_per_task=100).collect():
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(2, 100), (2, 3), (2, 1), (1, 1), (3, 5), (0, 1)]
)
def test_find_similar_texts_matches_brute_force_edit_distance(
    spark, max_edits, bucket_size
):
    rng = Random(max_edits)
    words = ["".join(rng.choices("ab😀é", k=rng.randrange(8))) for _ in range(160)]
    texts = {
        *words[:70],
        *(f"{word}@same.test" for word in words[70:120]),
        *(f"xy{w}z" for w in words[120:]),
    }
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))

    df = spark.createDataFrame([(text,) for text in [*texts, *texts]], "text string")
    assert collect_sorted_rows(find_similar_texts(df, max_edits, bucket_size)) == [
        p for p in distances if p[2] <= max_edits
    ]


def test_find_correlated_pairs_has_no_false_positives_and_high_recall(session):
    rng = np.random.default_rng(0)
    base_profiles = rng.standard_normal((12, 30))
    profiles = np.repeat(base_profiles, 15, axis=0) + 0.33 * rng.standard_normal(
        (180, 30)
    )
    profiles = np.vstack(
        [profiles, np.tile(base_profiles[0], (40, 1)) * 1e6 + 5, -base_profiles]
    )
    corr_matrix = np.corrcoef(profiles)
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(profiles)), 2)
        if corr_matrix[a, b] >= 0.9
    }

    df = session.createDataFrame(
        list(enumerate(profiles.tolist())), "id int, profile array<double>"
    )
    actual = collect_sorted_rows(find_correlated_pairs(df, 30, 0.9))
    assert (
        len({pair[:2] for pair in actual} & expected_pairs)
        == len(actual)
        >= 0.99 * len(expected_pairs)
    )
    assert [value for _, _, value in actual] == pytest.approx(
        [corr_matrix[a, b] for a, b, _ in actual]
    )


def test_additive_model_recovers_effects_and_scores_unseen_levels(spark):
    effects = {"red": 1.0, "blue": 3.0, "small": 0.0, "large": 10.0}
    rows = [
        (c, s, effects[c] + effects[s])
        for c in ("red", "blue")
        for s in ("small", "large")
    ]
    train_df = spark.createDataFrame(rows * 5, "colour string, size string, y double")
    model = fit_additive_model(
        train_df, ["colour", "size"], F.col("y"), "gaussian", 1e-6
    )

    for y, score in model.scored(train_df).select("y", "score").collect():
        assert score == pytest.approx(y, abs=1e-3)
    unseen_df = spark.createDataFrame([("green", None)], "colour string, size string")
    assert model.scored(unseen_df).first().score == pytest.approx(7.0, abs=1e-3)
