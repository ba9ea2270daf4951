"""Connected components by iterative graph contraction.

Each iteration merges every node into a leader: the node with the lowest random rank reachable through
one task's edges. The resulting self-loops are dropped, so the graph shrinks by a constant factor per
iteration regardless of chain length (Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions", 2018). No task ever needs all the edges of a node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_safe_join
from tallyworks.workspace import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each `node` to the `leader` of its component, given edges `(a, b)` between bigint nodes.

    The leader is an arbitrary member of the component. Nodes with no edge to another node are omitted.
    `edges_per_task` bounds memory use per task; larger values need fewer iterations.
    """
    contractions = []
    edges = _canonicalize_edges(edges)
    while edge_count := edges.count():
        partitioned_edges = edges.repartition(
            math.ceil(edge_count / edges_per_task), "a", "b"
        )
        mapping = materialize(
            _choose_leaders(partitioned_edges, seed=len(contractions)), "leaders"
        )
        contractions.append(mapping)
        edges = _canonicalize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", mapping, "b"), "b", mapping, "a"
            )
        )

    if not contractions:
        return edges.toDF("node", "leader")
    leaders = contractions.pop()
    while contractions:
        leaders = materialize(
            _replace_with_leaders(contractions.pop(), "leader", leaders, "node"),
            "leaders",
        )
    return leaders


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter("a != b").distinct(), "edges")


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in `column` with their leaders, leaving unmatched nodes unchanged."""
    joined = skew_safe_join(
        df, leaders.toDF(column, "_next"), column, "left", spread_by=spread_by
    )
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    ranked_edges = edges.select(
        "a", "b", rank("a").alias("a_rank"), rank("b").alias("b_rank")
    )
    candidates = ranked_edges.mapInArrow(
        _find_local_leaders, "node bigint, leader bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("leader")
    )


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges of one partition, as a map-side combiner."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices])
    nodes, (a, b) = nodes[rank_order], np.split(
        np.argsort(rank_order)[inverse_indices], 2
    )

    leader = np.arange(len(nodes))
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader != leader[leader]).any():
            leader = leader[leader]
    yield pa.record_batch({"node": nodes, "leader": nodes[leader]})
