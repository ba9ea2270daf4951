import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tallyworks.llm import jobs
from tallyworks.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    brute_force_components,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = brute_force_components(
        {fingerprint for _, fingerprint in doc_fingerprints},
        lambda a, b: hamming_distance(a, b) <= 2,
    )
    members = {
        cluster: [
            doc_id for doc_id, fingerprint in doc_fingerprints if fingerprint in cluster
        ]
        for cluster in set(clusters.values())
    }
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(set(members[clusters[fingerprint]]) - {None}, default=None),
            len(members[clusters[fingerprint]]),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def test_clusters_match_brute_force(strict_spark):
    words = make_random_text(0, 400).split()
    texts = [" ".join(words[i : 300 + i]) for i in range(40)] + [
        "A\tb\x0bC",
        "a b c",
        "a b c",
        "É b",
        "é b",
    ]
    rows = [*enumerate(texts + texts[:1] * 50), *make_edge_case_documents()]
    actual = group_near_duplicates(make_documents_df(strict_spark, rows)).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual
    ) == brute_force_clusters(rows)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    actual = jobs.near_duplicate_documents(spark, sample_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        sort_rows(
            (doc_id, int(fingerprint, 16), *rest)
            for doc_id, fingerprint, *rest in actual
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_above"), [(1, 512), (2, 512), (2, 6), (3, 20), (5, 40)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, crowded_above
):
    rng = Random(max_distance)
    bit_flips = [rng.sample(range(64), rng.randrange(4)) for _ in range(120)]
    bit_flips += [rng.sample(range(57, 64), rng.randrange(5)) for _ in range(60)]
    fingerprints = sorted(
        {
            (0x5DEECE66D1234567 ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in bit_flips
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints * 2], "fingerprint bigint"
    )
    actual = (
        find_hamming_pairs(fingerprints_df, max_distance, crowded_above)
        .distinct()
        .collect()
    )
    assert set(actual) == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    expected = [
        (1, make_random_text(1, 50)),
        (2, make_random_text(2, 50)),
        (2, make_random_text(3, 50)),
        (None, make_random_text(4, 50)),
        (5, None),
    ]
    duplicates = [
        expected[0],
        (None, expected[0][1]),
        (7, expected[1][1].replace(" ", "\n")),
        expected[3],
        (6, ""),
        (8, " "),
    ]
    result_df = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert sort_rows(result_df.collect()) == sort_rows(
        make_documents_df(spark, expected).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
