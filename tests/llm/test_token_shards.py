import base64
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tallyworks.llm import jobs
from tallyworks.llm.documents import get_tokenizer_path
from tallyworks.llm.token_shards import (
    SPLIT_PATTERN,
    feistel_permutation,
    read_sequences,
    write_token_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)

EOS_TOKEN_ID = 50_256
LENGTH, PER_SHARD = 64, 200
DOCUMENT_ROWS = [(i, make_random_text(i, i)) for i in range(80)] + [
    (80, "a  b   c  é   é\n\n d 's <|endoftext|> "),
    *make_edge_case_documents(),
]


def write(spark, rows, output_dir, key="test"):
    ranks_path = get_tokenizer_path(jobs.BYTE_PAIR_RANKS)
    return sorted(
        write_token_shards(
            make_documents_df(spark, rows),
            ranks_path,
            str(output_dir),
            key,
            LENGTH,
            PER_SHARD,
        ).collect()
    )


def read_shard_bytes(output_dir):
    return [path.read_bytes() for path in sorted(output_dir.glob("*/shard-*.bin"))]


@pytest.fixture(scope="module")
def written(strict_spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token shards")
    return output_dir, write(strict_spark, DOCUMENT_ROWS, output_dir)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 1000])
def test_permutation_is_bijective(size):
    assert sorted(feistel_permutation(np.arange(size), size, "key")) == list(
        range(size)
    )


def test_permutation_shuffles_by_key_and_supports_random_access():
    indices = np.arange(5000)
    permuted_a, permuted_b = (feistel_permutation(indices, 5000, key) for key in "ab")
    assert (
        np.abs(np.corrcoef([indices, permuted_a, permuted_b]) - np.eye(3)).max() < 0.06
    )
    assert (feistel_permutation(indices[77:99], 5000, "a") == permuted_a[77:99]).all()
    assert 0 <= feistel_permutation(np.array([10**13 - 1]), 10**13, "a")[0] < 10**13


def test_shards_match_tiktoken_encoding_of_every_document(written):
    output_dir, index = written
    lines = map(
        bytes.split,
        Path(get_tokenizer_path(jobs.BYTE_PAIR_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    in_stream_order = sorted(
        zip(index, read_sequences(str(output_dir)), strict=True),
        key=lambda pair: pair[0].sequence,
    )
    actual, tokens = [], []
    for entry, sequence in in_stream_order:
        assert zlib.crc32(sequence) == entry.crc32 and set(
            sequence[entry.n_tokens :]
        ) <= {EOS_TOKEN_ID}
        doc_ids = iter(entry.doc_ids)
        for token in sequence[: entry.n_tokens].tolist():
            tokens.append(token)
            if token == EOS_TOKEN_ID:
                actual.append((next(doc_ids), tokens))
                tokens = []
    expected = [
        (doc_id, [*encoding.encode_ordinary(text), EOS_TOKEN_ID])
        for doc_id, text in DOCUMENT_ROWS
        if text
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]


def test_slots_are_contiguous_with_fixed_stride_and_reads_resume_from_any_slot(written):
    output_dir, index = written
    stride = 2 * LENGTH
    assert [row[:3] for row in index] == [
        (i, i // PER_SHARD, i % PER_SHARD * stride) for i in range(len(index))
    ]
    sequence_ids = np.array([row.sequence for row in index])
    assert [row.slot for row in index] == feistel_permutation(
        sequence_ids, len(index), "test"
    ).tolist()
    assert {len(data) for data in read_shard_bytes(output_dir)[:-1]} == {
        PER_SHARD * stride
    }
    for slot in (
        1,
        PER_SHARD - 1,
        PER_SHARD,
        len(index) - 1,
        len(index),
        len(index) + 1,
    ):
        assert list(map(zlib.crc32, read_sequences(str(output_dir), slot))) == [
            row.crc32 for row in index[slot:]
        ]


def test_shards_are_independent_of_row_order_and_partitioning_and_never_overwritten(
    spark, written, tmp_path
):
    write(spark, DOCUMENT_ROWS[::-1], tmp_path)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        write(spark, DOCUMENT_ROWS, tmp_path, key="other")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_produces_no_shards(spark, tmp_path, rows):
    assert write(spark, rows, tmp_path) == [] == list(read_sequences(str(tmp_path)))
