"""Union-find implemented with joins and aggregations, without Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.staging import stage
from tallyworks.operators.joins import skew_safe_join


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to the `root` of its set, given edges `(a, b)` between bigint nodes.

    Each iteration hooks every node onto the lowest-ranked of itself and its neighbours, then relabels
    the edges with those parents. Ranks are hashes, so even chains converge in few iterations. Path
    compression then runs in reverse iteration order. No task holds an entire set or all edges of a node.
    The root is an arbitrary member of the set; `replace_with_roots` treats missing nodes as their own root.
    """
    iterations = []
    edges = stage(_canonicalize_links(edges), "links")
    while edge_count := edges.count():
        # Fixed ranks collapse a star in two iterations; periodic reseeding breaks up slowly converging chains.
        parents = stage(
            _hook_nodes(edges, seed=len(iterations) // 4), "parents", edge_count
        )
        iterations.append((parents, edge_count))
        relabelled = replace_with_roots(
            replace_with_roots(edges, "a", parents, spread_by="b"),
            "b",
            parents,
            spread_by="a",
        )
        edges = stage(_canonicalize_links(relabelled), "links", edge_count)

    roots = iterations.pop()[0] if iterations else edges.toDF("node", "root")
    for parents, edge_count in reversed(iterations):
        roots = stage(
            replace_with_roots(parents, "root", roots, spread_by="node"),
            "roots",
            edge_count,
        )
    return roots


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in `column` with their roots. `spread_by` must vary across rows with the same node."""
    joined = skew_safe_join(
        df, roots.toDF(column, "_root"), column, "left", spread_by=spread_by
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a != b").distinct()


def _hook_nodes(edges: DataFrame, seed: int) -> DataFrame:
    a_ranks_lower = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    lower_ranked = F.when(a_ranks_lower, F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_ranked.alias("root")
    )
    return candidates.groupBy("node").agg(
        F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root")
    )
