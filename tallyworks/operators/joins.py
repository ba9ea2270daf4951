"""An equi-join that handles key skew on the larger side."""

from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.hot_keys import (
    compute_hot_key_splits,
    compute_multi_key_splits,
)
from tallyworks.operators.numbering import tag_duplicate_rows
from tallyworks.operators.sizes import fits_broadcast

SkewProbe = Callable[[], dict[int, int]]


def make_shared_skew_probes(df: DataFrame, *keys: str) -> list[SkewProbe]:
    """Return one skew probe per join key of `df`. The probes share a single scan, run on first use."""
    get_splits = cache(
        lambda: compute_multi_key_splits(df, [F.xxhash64(key) for key in keys])
    )
    return [partial(lambda i: get_splits()[i], i) for i in range(len(keys))]


def skew_safe_join(
    df: DataFrame,
    other: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
    keys_like: DataFrame | None = None,
    probe: SkewProbe | None = None,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Compute `df.join(other, on, how)` for an inner, left, semi or anti join with a skewed left side.

    If the input size of `other` is within the session's broadcast threshold, it is broadcast and `df` is
    not shuffled, so `other` must not be much larger than its input. Otherwise each hot key, including
    null, is salted with a hash of `spread_by`, and only the rows of `other` with those keys are
    replicated. Both strategies return the same result.

    Args:
        spread_by: a column that varies within a join key, such as a row ID, used to derive the salt.
            If omitted, the rows must be sorted to assign unique tags.
        keys_like: a DataFrame with a similar key distribution to `df` that is cheaper to sample, such
            as the raw table that `df` is derived from.
        probe: a probe for the join key from `make_shared_skew_probes`, used instead of sampling `df`.
        no_larger_than: a DataFrame known to be at least as large as `other`, used in its place for the
            broadcast check. Useful when `other` aggregates a large table to one row per row of a small one.
    """
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(other if no_larger_than is None else no_larger_than):
        return df.join(F.broadcast(other), join_keys, how)

    schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(schema[key].dataType) for key in join_keys)
    )
    splits = (
        probe()
        if probe
        else compute_hot_key_splits(df if keys_like is None else keys_like, key_hash)
    )
    if not splits:
        return df.join(other, join_keys, how)

    hot_keys = pa.table({"_hot_key": list(splits), "_splits": list(splits.values())})
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    split_count = F.coalesce("_splits", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_splits = side.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return with_splits.withColumn("_salt", salt).drop("_hot_key", "_splits")

    if spread_by is None:
        df = tag_duplicate_rows(df, "_salt")
        spread_by = "_salt"
    left = add_salt(df, F.pmod(F.xxhash64(spread_by), split_count))
    right = add_salt(other, F.explode(F.sequence(F.lit(0), split_count - 1)))
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")
