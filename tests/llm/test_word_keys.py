from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyworks.llm.term_sums import sort_with_indices
from tallyworks.llm.word_keys import STEM_CHARS, start_marker_key, compute_word_keys
from tests.llm.corpus import make_random_text


def is_one_to_one(terms, keys):
    return len(set(zip(terms, keys, strict=True))) == len(set(terms)) == len(set(keys))


def test_keys_map_one_to_one_to_regex_words_and_stems(spark):
    # The unusual spellings and control characters are synthetic test data.
    texts = [
        "",
        " ?! ",
        "a",
        "it's a_b\x00c 3.14",
        "größe größer été 東京、大阪 𐐨𐐩🙂x ½",
        "",
    ]
    texts += [
        make_random_text(1, 30_000).lower(),
        "x" * 200_000,
        "x" * 200_001,
        "ab,cd;" * 30_000,
    ]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    tokenized_rows = texts_df.select(
        F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    ).collect()
    docs_with_start_marker = [["", *words] for (words,) in tokenized_rows]
    words = list(chain(*docs_with_start_marker))
    keys = compute_word_keys(pa.array(texts))
    assert keys.counts.tolist() == [
        len(doc_words) for doc_words in docs_with_start_marker
    ]
    assert is_one_to_one(words, keys.words) and keys.words[0] == start_marker_key()
    assert is_one_to_one([word[:STEM_CHARS] for word in words], keys.stems)
    assert not set(keys.words) & set(keys.stems)


def test_empty_input_returns_no_keys():
    assert [len(field) for field in compute_word_keys(pa.array([], pa.string()))] == [
        0,
        0,
        0,
    ]


def test_sort_is_stable_even_when_keys_differ_only_in_low_bits():
    rng = np.random.default_rng(0)
    full_range_keys = rng.choice(rng.integers(-(2**63), 2**63 - 1, 300), 1000)
    for keys in (
        full_range_keys,
        rng.integers(-50, 50, 1024),
        full_range_keys[:1],
        full_range_keys[:0],
    ):
        sorted_keys, indices = sort_with_indices(keys)
        assert (
            sorted_keys.tolist() == sorted(keys)
            and indices.tolist() == np.argsort(keys, kind="stable").tolist()
        )
