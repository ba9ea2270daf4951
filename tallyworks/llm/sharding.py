"""Assign documents to size-balanced shards that co-locate linked documents, using balanced label propagation.

Linked documents are initially split into equal-sized ranges of a pseudo-random order. In each iteration, a join
counts every document's neighbours per shard, and documents with more neighbours in another shard become move
candidates. Candidates are aggregated into batches, which are accepted greedily by gain per byte as long as every
shard stays within its size limits (based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning
Massive Graphs", 2013). Unlinked documents can go in any shard, so they are assigned last to balance shard sizes.
"""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.llm.expressions import search_sorted, array_literal
from tallyworks.llm.staging import stage, with_offsets
from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.numbering import number_rows

# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16

_MOVE_BATCH_COLUMNS = ["is_hub", "shard", "target", "lot"]
_MOVE_BATCHES_PER_ROUTE = 64
# Limits the rows collected to the driver per iteration. Remaining candidates are reconsidered in the next one.
_MOVE_BATCHES_PER_ROUND = 100_000


@dataclass(frozen=True)
class _ShardSizeLimits:
    """Size limits in bytes: no shard may exceed `most`, and `unlinked` must be enough to fill all to `least`."""

    least: float
    most: float
    unlinked: int

    def lack(self, load: int) -> float:
        return max(self.least - load, 0)


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    tolerance: float = 0.02,
    max_iterations: int = 12,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (consecutive from 0 per shard, by id).

    `size` is the text's UTF-8 byte length (0 if null) plus `RECORD_OVERHEAD_BYTES`. `links` contains id pairs
    `(a, b)`; by default, identical texts are linked. Moves keep each shard within `tolerance` of the mean shard
    size, so oversized groups are split. Any further imbalance comes only from documents at shard boundaries.
    Duplicate rows and null ids are preserved. Duplicate links, self-loops and links to unknown ids are ignored.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES
    doc_stats = docs.select(
        "doc_id", size, F.crc32(text_bytes), F.xxhash64("text")
    ).toDF("doc_id", "size", "text_crc32", "hash")
    nodes = number_rows(
        stage(doc_stats, "document-sizes"), doc_stats.columns, "node", start=0
    )
    edges = (
        _link_duplicate_texts(nodes)
        if links is None
        else _map_links_to_nodes(links, nodes)
    )
    adjacency = edges.filter("a != b").select(
        F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
    )
    adjacency = stage(adjacency.toDF("node", "neighbour").distinct(), "arcs")

    min_neighbours = adjacency.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    nodes = stage(nodes.join(min_neighbours, "node", "left"), "nodes")
    is_linked = F.col("lowest").isNotNull()
    size_stats = nodes.agg(
        F.sum("size"), F.sum(F.when(is_linked, F.col("size"))), F.avg("size")
    ).first()
    total_bytes, linked_bytes, mean_size = (value or 0 for value in size_stats)
    limits = _ShardSizeLimits(
        (1 - tolerance) * total_bytes / num_shards,
        (1 + tolerance) * total_bytes / num_shards,
        total_bytes - linked_bytes,
    )

    linked = _assign_initial_shards(nodes.filter(is_linked), linked_bytes, num_shards)
    for iteration in range(max_iterations):
        updated = _propagate_labels(
            linked,
            adjacency,
            _compute_shard_loads(linked, num_shards),
            limits,
            iteration,
        )
        if updated is None:
            break
        linked = updated
    assignments = _assign_unlinked_docs(
        linked, nodes.filter(~is_linked), mean_size, num_shards
    )
    numbered = _with_slots(stage(assignments, "placed-documents"), num_shards)
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def _link_duplicate_texts(nodes: DataFrame) -> DataFrame:
    """Link the duplicates of each text in a star graph, which avoids generating all pairs."""
    hubs = nodes.groupBy("hash", "text_crc32").agg(
        F.min("node").alias("b"), F.count("*").alias("copies")
    )
    star_edges = skew_safe_join(
        nodes, hubs.filter("copies > 1"), ["hash", "text_crc32"], spread_by="node"
    )
    return star_edges.select(F.col("node").alias("a"), "b")


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each link endpoint from a document id to the lowest node with that id."""
    first_nodes = nodes.groupBy("doc_id").agg(F.min("node"))
    links = links.select("a", "b")
    for endpoint, other_endpoint in ("ab", "ba"):
        links = skew_safe_join(
            links,
            first_nodes.toDF(endpoint, "node"),
            endpoint,
            spread_by=other_endpoint,
        )
        links = links.select(F.col("node").alias(endpoint), other_endpoint)
    return links


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    bytes_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [bytes_by_shard.get(shard, 0) for shard in range(num_shards)]


def _fill_smallest_shards(
    df: DataFrame, loads: list[int], total_bytes: int, start_offset: int = 0
) -> DataFrame:
    """Assign a `shard` to `total_bytes` of rows with contiguous offsets, filling the smallest shards to equal size."""
    sorted_loads = sorted(loads)
    target_load = min(
        (total_bytes + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted_loads), 1)
    )
    boundaries = accumulate(max(target_load - load, 0) for load in loads[:-1])
    midpoint = F.expr("offset + size div 2") - start_offset
    return df.withColumn(
        "shard", search_sorted([round(boundary) for boundary in boundaries], midpoint)
    ).drop("offset", "range_no")


def _assign_initial_shards(
    linked: DataFrame, linked_bytes: int, num_shards: int
) -> DataFrame:
    """Assign initial shards, co-locating documents with the same lowest neighbour to speed up convergence."""
    ordered = with_offsets(
        linked, [F.xxhash64(F.least("node", "lowest")), "node"], "size"
    )
    return stage(
        _fill_smallest_shards(ordered, [0] * num_shards, linked_bytes), "shard-labels"
    )


def _propagate_labels(
    assignments: DataFrame,
    adjacency: DataFrame,
    loads: list[int],
    limits: _ShardSizeLimits,
    iteration: int,
) -> DataFrame | None:
    """Run one iteration and return the updated assignments, or None if no feasible move improves locality."""
    labels = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        skew_safe_join(adjacency, labels, "neighbour", spread_by="node")
        .groupBy("node", "target")
        .count()
    )
    move_hash = F.xxhash64(F.lit(iteration), "node", "target")
    current_shard_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    candidates = neighbour_counts.join(assignments, "node").groupBy(
        "node", "size", "shard", "lowest"
    )
    best_target = F.max_by("target", F.struct("count", move_hash))
    candidates = candidates.agg(
        best_target.alias("target"),
        (F.max("count") - current_shard_count).alias("gain"),
    )
    candidates = candidates.filter("gain > 0").withColumns(
        {
            "is_hub": F.col("node") < F.col("lowest"),
            "lot": F.pmod(move_hash, F.lit(_MOVE_BATCHES_PER_ROUTE)),
        }
    )
    candidates = stage(candidates, "move-requests")
    batches = candidates.groupBy(*_MOVE_BATCH_COLUMNS).agg(
        F.sum("size").alias("size"), F.sum("gain").alias("gain")
    )
    batches = batches.orderBy(F.col("size") / F.col("gain"), *_MOVE_BATCH_COLUMNS).head(
        _MOVE_BATCHES_PER_ROUND
    )

    # A hub has a lower node id than all its neighbours. Move either hubs or non-hubs, or they would just swap shards.
    move_plans = [
        _select_feasible_moves(
            [batch for batch in batches if batch.is_hub == is_hub], loads, limits
        )
        for is_hub in (False, True)
    ]
    accepted = max(move_plans, key=lambda plan: sum(batch.gain for batch in plan))
    if not accepted:
        return None
    accepted = assignments.sparkSession.createDataFrame(
        pa.table(
            {name: [batch[name] for batch in accepted] for name in _MOVE_BATCH_COLUMNS}
        )
    )
    moves = candidates.join(F.broadcast(accepted), _MOVE_BATCH_COLUMNS).select(
        "node", "target"
    )
    updated = assignments.join(moves, "node", "left").withColumn(
        "shard", F.coalesce("target", "shard")
    )
    return stage(updated.drop("target"), "shard-labels")


def _select_feasible_moves(
    batches: list[Row], loads: list[int], limits: _ShardSizeLimits
) -> list[Row]:
    """Return the move batches that satisfy the size limits, retrying rejected ones as other moves free capacity."""
    loads, accepted = list(loads), []
    deficit = sum(map(limits.lack, loads))
    while True:
        rejected = []
        for batch in batches:
            new_loads = {
                batch.shard: loads[batch.shard] - batch.size,
                batch.target: loads[batch.target] + batch.size,
            }
            deficit_delta = sum(
                limits.lack(load) - limits.lack(loads[shard])
                for shard, load in new_loads.items()
            )
            if new_loads[batch.target] <= limits.most and (
                deficit_delta <= 0 or deficit + deficit_delta <= limits.unlinked
            ):
                loads[batch.shard], loads[batch.target] = (
                    new_loads[batch.shard],
                    new_loads[batch.target],
                )
                deficit += deficit_delta
                accepted.append(batch)
            else:
                rejected.append(batch)
        if len(rejected) == len(batches):
            return accepted
        batches = rejected


def _assign_unlinked_docs(
    linked: DataFrame, unlinked: DataFrame, mean_size: float, num_shards: int
) -> DataFrame:
    """Assign unlinked documents to shards, large ones first so that small ones fill the remaining capacity."""
    is_small = F.col("size") <= mean_size
    ordered = stage(
        with_offsets(unlinked, [is_small, F.xxhash64("node"), "node"], "size"),
        "unlinked-documents",
    )
    bytes_by_size_class = dict(ordered.groupBy(is_small).sum("size").collect())
    assignments, assigned_bytes = linked, 0
    for size_class, class_bytes in sorted(bytes_by_size_class.items()):
        assignments = assignments.unionByName(
            _fill_smallest_shards(
                ordered.filter(is_small == size_class),
                _compute_shard_loads(assignments, num_shards),
                class_bytes,
                assigned_bytes,
            )
        )
        assigned_bytes += class_bytes
    return assignments.select("node", "doc_id", "size", "text_crc32", "shard")


def _with_slots(assignments: DataFrame, num_shards: int) -> DataFrame:
    counts = dict(assignments.groupBy("shard").count().collect())
    shard_offsets = array_literal(
        list(
            accumulate((counts.get(shard, 0) for shard in range(num_shards)), initial=0)
        ),
        "array<bigint>",
    )
    numbered = number_rows(assignments, ["shard", "node"], "slot", start=0)
    return numbered.withColumn("slot", F.col("slot") - shard_offsets[F.col("shard")])
