"""Detect hot keys (keys with too many rows for one task) from a sample or from per-key counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.sizes import (
    UNKNOWN_BYTES,
    input_bytes,
    get_shuffle_partitions,
)

# Target sample size, in input bytes per task.
_SAMPLED_BYTES_PER_TASK = 64 << 10
# A hot key's splits are assigned to tasks at random, so they must be small to balance the load.
_PIECES_PER_TASK = 16


def compute_hot_key_splits(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the split count for each key hash that has more than half the average rows per partition.

    At most two keys per shuffle partition can exceed this threshold, which bounds what the driver collects.
    """
    return compute_multi_key_splits(rows, [key_hash])[0]


def counted_key_splits(
    counts: DataFrame, key_hash: Column, count: str
) -> dict[int, int]:
    """Compute hot key splits without sampling. `counts` has one row per key, with its row count in `count`."""
    rows_per_partition = (
        counts.agg(F.sum(count)).first()[0] or 0
    ) / get_shuffle_partitions(counts)
    hot_keys = (
        counts.filter(F.col(count) > rows_per_partition / 2)
        .select(key_hash, count)
        .collect()
    )
    return {
        value: math.ceil(_PIECES_PER_TASK * row_count / rows_per_partition)
        for value, row_count in hot_keys
    }


def compute_multi_key_splits(
    rows: DataFrame, key_hashes: list[Column]
) -> list[dict[int, int]]:
    """Return the result of `compute_hot_key_splits` for each of several keys, using a single scan."""
    num_partitions = get_shuffle_partitions(rows)
    size_bytes = input_bytes(rows)
    sample_bytes = num_partitions * _SAMPLED_BYTES_PER_TASK
    sample_fraction = (
        sample_bytes / size_bytes if sample_bytes < size_bytes < UNKNOWN_BYTES else 1.0
    )
    key_columns = [f"key_{i}" for i in range(len(key_hashes))]
    counts = (
        rows.sample(sample_fraction, seed=0)
        .select(
            *(key_hash.alias(name) for key_hash, name in zip(key_hashes, key_columns))
        )
        .unpivot([], key_columns, "key", "value")
        .groupingSets([["key", "value"], ["key"]], "key", "value")
        .count()
        .orderBy(F.desc("count"), "key", "value")
        .head(len(key_hashes) * (2 * num_partitions + 1))
    )
    splits = [{} for _ in key_hashes]
    for key, value, count in counts:
        rows_per_partition = counts[0]["count"] / num_partitions
        if value is not None and count > rows_per_partition / 2:
            splits[key_columns.index(key)][value] = math.ceil(
                _PIECES_PER_TASK * count / rows_per_partition
            )
    return splits
