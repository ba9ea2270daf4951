from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyworks.llm.fingerprints import OnePermutationMinHash, fingerprint_documents
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import get_executed_plan


def reference_fingerprint(text, scheme):
    words = (text or "").lower().encode().split()
    min_hashes = {}
    for start in range(max(len(words) - scheme.shingle_words + 1, 1)):
        # Spark hashes multiple values by using each hash as the seed for the next.
        hash_value = 42
        for part in (
            scheme.seed.to_bytes(4, "little"),
            *words[start : start + scheme.shingle_words],
        ):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        bin_index = hash_value * scheme.bins >> 64
        min_hashes[bin_index] = min(min_hashes.get(bin_index, 2**63), hash_value >> 1)
    source_bins = [
        next(
            probe
            for probe in [bin_index, *scheme.probe_order(bin_index)]
            if probe in min_hashes
        )
        for bin_index in range(scheme.bins)
    ]
    bits = "".join(
        f"{min_hashes[source_bin]:064b}"[-scheme.bits :] for source_bin in source_bins
    )
    return int(bits, 2).to_bytes(len(bits) // 8)


@pytest.mark.parametrize(
    "scheme",
    [OnePermutationMinHash(*settings) for settings in [(), (8, 1, 2, 3), (64, 8)]],
)
def test_fingerprints_match_reference_implementation(spark, scheme):
    rows = [
        (num_words, make_random_text(num_words, num_words))
        for num_words in (4, 5, 6, 30, 300)
    ] + make_edge_case_documents()
    result_df = fingerprint_documents(make_documents_df(spark, rows), scheme)
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, reference_fingerprint(text, scheme)) for doc_id, text in rows
    )
    assert not any(
        plan_node in get_executed_plan(result_df)
        for plan_node in ("Python", "Exchange")
    )


@pytest.mark.parametrize(("bits", "shingles"), [(1, 300), (4, 300), (4, 20)])
def test_jaccard_estimate_is_unbiased_even_with_most_bins_empty(spark, bits, shingles):
    scheme = OnePermutationMinHash(bits=bits)
    rows = []
    for seed in range(60):
        words = make_random_text(seed, 3 * shingles).split()
        for shift in (0, shingles // 10, shingles // 2, shingles):
            pair = (
                " ".join(words[start : start + shingles + 4]) for start in (0, shift)
            )
            rows.append(((shingles - shift) / (shingles + shift), *pair))
    pairs_df = spark.createDataFrame(rows, "truth double, a string, b string")
    pairs_df = pairs_df.select(
        "truth", *(scheme.fingerprint(F.col(side)).alias(side) for side in "ab")
    )
    results = pairs_df.select(
        "truth", scheme.likeness(F.col("a"), F.col("b"))
    ).collect()
    assert all(
        0 <= estimate <= 1 and (true_jaccard < 1 or estimate == 1)
        for true_jaccard, estimate in results
    )
    for expected in {true_jaccard for true_jaccard, _ in results}:
        assert mean(
            estimate for true_jaccard, estimate in results if true_jaccard == expected
        ) == pytest.approx(expected, abs=0.035)


def test_handles_empty_input_and_rejects_invalid_bin_count(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        OnePermutationMinHash(bins=100)
