import operator
from bisect import bisect_right
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from tallyworks.llm.expressions import search_sorted, prefix_scan
from tallyworks.llm.staging import stage, with_offsets
from tallyworks.llm.union_find import find_roots
from tallyworks.operators.hot_keys import counted_key_splits, compute_hot_key_splits
from tests.llm.corpus import brute_force_components


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    result = spark.createDataFrame([(array,) for array in arrays], "values array<int>")
    result = result.select(prefix_scan(F.col("values"), operator.add)).collect()
    assert [totals for (totals,) in result] == [
        list(accumulate(array)) for array in arrays
    ]


def test_search_sorted_handles_duplicate_and_empty_bounds(spark):
    bounds_cases = [[], [4], [1, 4, 4, 9], [0, 1, 2, 3, 4, 5, 6]]
    result_df = spark.range(-1, 11).select(
        "id", *(search_sorted(bounds, F.col("id")) for bounds in bounds_cases)
    )
    for value, *indices in result_df.collect():
        assert indices == [bisect_right(bounds, value) for bounds in bounds_cases]


def test_offsets_accumulate_across_range_partitions(strict_spark):
    df = strict_spark.range(200).withColumn("weight", F.col("id") % 7)
    offsets = dict(with_offsets(df, ["id"], "weight").select("id", "offset").collect())
    assert offsets == {
        row_id: sum(prior_id % 7 for prior_id in range(row_id)) for row_id in range(200)
    }


def test_stage_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session = spark.newSession()
    assert stage(session.range(5).distinct(), "numbers").count() == 5
    assert session.conf.get(config_key) == "false"


def test_hot_key_splits_from_counts_match_splits_from_rows(spark):
    df = spark.range(1000).select(F.greatest("id", F.lit(400)).alias("key"))
    key_hash = F.xxhash64("key")
    counts_df = df.groupBy("key").count()
    assert (
        counted_key_splits(counts_df, key_hash, "count")
        == compute_hot_key_splits(df, key_hash)
        != {}
    )
    assert counted_key_splits(counts_df.limit(0), key_hash, "count") == {}


def test_union_find_matches_brute_force_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)
    ] * 2
    roots = dict(
        find_roots(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    )
    non_loop_edges = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    expected = brute_force_components(
        {node for edge in non_loop_edges for node in edge},
        lambda *pair: frozenset(pair) in non_loop_edges,
    )
    assert {
        node: {other for other in roots if roots[other] == root}
        for node, root in roots.items()
    } == expected
    assert all(root in expected[node] for node, root in roots.items())
