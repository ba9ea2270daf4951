"""Similarity self-join on Pearson correlation using locality-sensitive hashing (LSH).

The correlation of two profiles is the cosine similarity of their centred vectors, and a random hyperplane
separates two vectors with a probability proportional to their angle (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Profiles that fall on the same side of every
hyperplane in at least one band become candidate pairs, which are then verified exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.sizes import get_shuffle_partitions
from tallyworks.workspace import materialize


def find_correlated_pairs(
    profiles: DataFrame, length: int, threshold: float, miss_rate: float = 0.002
) -> DataFrame:
    """Return `id_a`, `id_b` and `correlation` for profile pairs with a correlation of at least `threshold`.

    `profiles` must have a unique `id` and a non-constant `profile` of `length` doubles. There are no
    false positives. The false negative rate is `miss_rate` at the threshold, and lower for more
    strongly correlated pairs.
    """
    profiles = materialize(profiles.select("id", "profile"), "profiles")
    num_planes, num_bands = _choose_lsh_params(profiles.count(), threshold, miss_rate)
    signatures = profiles.select(
        "id", _lsh_signature(length, num_planes, num_bands).alias("signature")
    )
    # Group profiles with identical band keys (e.g. duplicates) by `family`, so that each group is bucketed only once.
    signatures = signatures.select(
        "id", "signature.*", F.xxhash64("signature.keys").alias("family")
    )
    signatures = materialize(signatures, "signatures")

    def select_side(side: str) -> DataFrame:
        return signatures.select(
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in ("family", "id", "vector")
            )
        )

    left = select_side("a").join(_find_candidate_group_pairs(signatures), "family_a")
    # The next join fans out for large groups, so repartition first even if it is a broadcast join.
    left = left.repartition(get_shuffle_partitions(left), "id_a")
    candidates = skew_safe_join(
        left, select_side("b"), "family_b", spread_by="id_a", keys_like=select_side("b")
    )
    products = F.zip_with("vector_a", "vector_b", lambda a, b: a * b)
    dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return (
        candidates.filter("family_a != family_b OR id_a < id_b")
        .select(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
            F.least(F.nanvl(dot_product, F.lit(0.0)), F.lit(1.0)).alias("correlation"),
        )
        .filter(F.col("correlation") >= threshold)
    )


def _find_candidate_group_pairs(signatures: DataFrame) -> DataFrame:
    """Return the pairs of signature groups that share an LSH bucket, including self-pairs."""
    buckets = (
        signatures.select("family", "keys")
        .distinct()
        .select("family", F.explode("keys").alias("key"))
    )
    left = buckets.toDF("family_a", "key")
    right = buckets.toDF("family_b", "key")
    collisions = skew_safe_join(left, right, "key", spread_by="family_a")
    return collisions.filter("family_a <= family_b").drop("key").distinct()


def _choose_lsh_params(
    profile_count: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose enough planes per band that unrelated profiles rarely collide, and enough bands for the target recall."""
    num_planes = max(8, profile_count.bit_length())
    same_side_prob = 1 - math.acos(min(threshold, 0.999)) / math.pi
    return num_planes, math.ceil(
        math.log(miss_rate) / math.log1p(-(same_side_prob**num_planes))
    )


def _lsh_signature(length: int, num_planes: int, num_bands: int) -> Column:
    """Return the profile's centred unit `vector` and its bucket `keys`, built from each band's projection signs."""

    @F.arrow_udf("vector array<double>, keys array<bigint>")
    def compute_signature(profiles: pa.Array) -> pa.Array:
        matrix = profiles.flatten().to_numpy().reshape(-1, length)
        centred = matrix - matrix.mean(axis=1, keepdims=True)
        vectors = centred / np.hypot.reduce(centred, axis=1, keepdims=True)
        normals = np.random.default_rng(0).standard_normal(
            (num_bands, length, num_planes)
        )
        band_hashes = np.stack(
            [(vectors @ band > 0) @ (1 << np.arange(num_planes)) for band in normals],
            axis=1,
        )
        keys = band_hashes * num_bands + np.arange(num_bands)
        return pa.StructArray.from_arrays(
            [list(vectors), list(keys)], ["vector", "keys"]
        )

    return compute_signature("profile")
