"""Near-duplicate document detection using SimHash and a deletion-variant index.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment differs
in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard. Similar fingerprints
therefore share a variant, so an equi-join followed by a Hamming distance filter finds every pair. Oversized
buckets are split again on the remaining bits, limiting each fingerprint to a few hundred comparisons per bucket.
"""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import (
    document_key,
    select_id_and_text,
    wrap_with_document_key,
)
from tallyworks.llm.expressions import array_literal
from tallyworks.llm.staging import stage
from tallyworks.llm.union_find import find_roots, replace_with_roots
from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.sizes import get_shuffle_partitions

_SEED = 42
_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 16
_BUCKET_COLUMNS = ["kept", "rest", "flipped", "value"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a bigint, by strict per-bit majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Duplicate shingles count every time.
    A text shorter than `shingle_words` forms a single shingle; null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (bigint), `component_id` and `component_size` (row count).

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest
    `doc_id` in the connected component. Null and blank texts have fingerprint 0 and are linked as usual.
    Duplicate rows and null ids are preserved; `component_id` is null if every id in the component is null.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "document.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id (nulls last) per `group_near_duplicates` component.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("document = keeper")
        .select("document")
    )
    keyed_docs = wrap_with_document_key(docs).dropDuplicates(["document"])
    return keyed_docs.join(
        stage(representatives, "kept-documents"), "document", "left_semi"
    ).select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = stage(
        select_id_and_text(docs).select(document_key(), fingerprint), "fingerprints"
    )
    roots = find_roots(find_hamming_pairs(fingerprints, max_distance))
    doc_roots = replace_with_roots(
        fingerprints.withColumn("root", F.col("fingerprint")),
        "root",
        roots,
        spread_by="document",
    )
    doc_roots = stage(doc_roots, "fingerprint-roots")
    components = doc_roots.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min_by("document", F.struct(F.isnull("document.doc_id"), "document")).alias(
            "keeper"
        ),
    )
    return skew_safe_join(doc_roots, components, "root", spread_by="document")


def find_hamming_pairs(
    df: DataFrame, max_distance: int, split_threshold: int = 512
) -> DataFrame:
    """Return all pairs `a < b` of distinct `fingerprint` values within `max_distance` bits. Pairs may repeat.

    `split_threshold` only trades comparison cost against indexing cost; it never changes which pairs are found.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    num_segments = max_distance // 2 + 1
    pending = df.select("fingerprint").distinct()
    pending = pending.withColumns(
        {"kept": F.lit(0).cast("bigint"), "rest": F.lit(_ALL_BITS).cast("bigint")}
    )
    pending = stage(pending, "distinct-fingerprints")
    remaining_masks = [_ALL_BITS]
    pairs = None
    while remaining_masks:
        candidates = stage(
            _find_candidate_buckets(
                _explode_variants(pending, remaining_masks, num_segments)
            ),
            "variant-buckets",
        )
        # A bucket with too few bits left to split can contain only a few distinct fingerprints.
        needs_split = (F.col("partners") > split_threshold) & (
            F.bit_count("rest") >= 2 * num_segments
        )
        new_pairs = _verify_pairs(candidates.filter(~needs_split), max_distance)
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        pending = candidates.filter(needs_split).select("fingerprint", "kept", "rest")
        remaining_masks = pending.agg(F.collect_set("rest")).first()[0]
    return pairs


def _explode_variants(
    pending: DataFrame, remaining_masks: list[int], num_segments: int
) -> DataFrame:
    """Segment each fingerprint's `rest` bits and emit a row per wildcard variant, extending the `kept` key mask."""
    mask_lookup = [_variant_masks(mask, num_segments) for mask in remaining_masks]
    mask_lookup = array_literal(
        mask_lookup,
        "array<array<struct<added: bigint, rest: bigint, flipped: bigint>>>",
    )
    mask_position = F.array_position(
        array_literal(remaining_masks, "array<bigint>"), F.col("rest")
    ).cast("int")
    # Repartition first: each 8-byte fingerprint explodes into dozens of rows, so one input split would overload a task.
    repartitioned = pending.repartition(get_shuffle_partitions(pending), "fingerprint")
    variants = repartitioned.select(
        "fingerprint", "kept", F.inline(F.element_at(mask_lookup, mask_position))
    )
    variants = variants.withColumn(
        "kept", F.col("kept").bitwiseOR(F.col("added"))
    ).drop("added")
    return variants.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("kept")))


def _variant_masks(remaining_mask: int, num_segments: int) -> list[dict[str, int]]:
    """Build the bit masks for each wildcard variant of each segment.

    `flipped` is the wildcard bit in which a pair must differ. It is 0 for a segment's first variant,
    so identical segments match only on that variant.
    """

    def build_mask(bits: list[int]) -> int:
        return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)

    remaining_bits = [bit for bit in range(64) if remaining_mask >> bit & 1]
    return [
        {
            "added": build_mask(segment) ^ build_mask([wildcard]),
            "rest": remaining_mask ^ build_mask(segment),
            "flipped": 0 if wildcard == segment[0] else build_mask([wildcard]),
        }
        for segment in (
            part.tolist() for part in np.array_split(remaining_bits, num_segments)
        )
        for wildcard in segment
    ]


def _wildcard_is_set() -> Column:
    return F.col("fingerprint").bitwiseAND(F.col("flipped")) != 0


def _find_candidate_buckets(variants: DataFrame) -> DataFrame:
    """Return the variants in buckets that can produce a pair, with each bucket's `partners` count.

    `partners` counts members with the minority value of the `flipped` bit, or all other members if `flipped` is 0.
    """
    bucket_size = F.count("*")
    set_count = F.count_if(_wildcard_is_set())
    partner_count = F.when(F.col("flipped") == 0, bucket_size - 1).otherwise(
        F.least(set_count, bucket_size - set_count)
    )
    buckets = variants.groupBy(*_BUCKET_COLUMNS).agg(
        partner_count.alias("partners"), (2 * set_count < bucket_size).alias("rarer")
    )
    buckets = stage(buckets.filter("partners > 0"), "shared-variants")
    return skew_safe_join(variants, buckets, _BUCKET_COLUMNS, spread_by="fingerprint")


def _verify_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    compare_all = F.col("flipped") == 0
    is_minority = _wildcard_is_set() == F.col("rarer")
    left = candidates.filter(compare_all | ~is_minority).select(
        *_BUCKET_COLUMNS, F.col("fingerprint").alias("a")
    )
    right = candidates.filter(compare_all | is_minority).select(
        *_BUCKET_COLUMNS, F.col("fingerprint").alias("b")
    )
    candidate_pairs = skew_safe_join(
        left, right, _BUCKET_COLUMNS, spread_by="a"
    ).filter(~compare_all | F.expr("a < b"))
    matches = candidate_pairs.filter(F.expr("bit_count(a ^ b)") <= max_distance)
    return matches.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
