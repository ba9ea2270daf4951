"""Write and read token ids as binary shards, pre-shuffled into training order.

Document tokens are concatenated into one stream and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a slot, without a lookup table or a random sort. Each shard holds one range
of slots, stored contiguously as little-endian integers. A trainer can therefore read the files sequentially
and resume from any slot with a single seek.
"""

import base64
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.batches import (
    split_batches_by_size,
    encode_by_word,
    resolve_filesystem,
    remembering,
)
from tallyworks.llm.expressions import array_literal
from tallyworks.llm.staging import compute_range_offsets, stage
from tallyworks.sources import files

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MANIFEST = "manifest.json"

_FEISTEL_ROUNDS = 6
_TEXT_BYTES_PER_BATCH = 8 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "sequence": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "crc32": pa.int64(),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata needed to read the shards. `end_token` is both the end-of-document and padding token."""

    data_folder: str
    token_bytes: int
    end_token: int
    sequence_length: int
    sequences_per_shard: int
    tokens: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    def shard_file(self, shard: int) -> str:
        return f"{self.data_folder}/shard-{shard:07d}.bin"


def feistel_permutation(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indices` through the permutation of `range(size)` determined by `key`.

    The Feistel network's domain is `size` rounded up to a power of four. Out-of-range values are permuted
    again (cycle-walking), which takes fewer than four iterations on average.
    """
    half_width = max(1, math.ceil((size - 1).bit_length() / 2))
    half_mask = (1 << half_width) - 1
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_width
        right = values[pending] & half_mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64_finalize(
                    right ^ xxhash.xxh64_intdigest(key.encode(), round_index)
                )
                & half_mask
            )
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def write_token_shards(
    docs: DataFrame,
    ranks_path: str,
    folder: str,
    permutation_key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    num_passes: int = 4,
) -> DataFrame:
    """Tokenize `docs` using a tiktoken rank file, write the shards and then the manifest, and return the index.

    The index has one row per sequence: `slot`, `shard`, `byte_offset`, `sequence` (position in the stream),
    `n_tokens` (excluding padding), its `doc_ids` and its `crc32` checksum. The stream is ordered by `doc_id`,
    nulls first, so the shard bytes are deterministic for the same rows and arguments. Null and empty texts
    are skipped, duplicate rows are tokenized each time, and empty input produces no shards.

    Shards are written in up to `num_passes` passes, each of which shuffles only the tokens for its own shards.
    Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.glob_paths(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token shards")
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    end_token = max(ranks.values()) + 1
    token_bytes = 2 if end_token < 1 << 16 else 4

    stream = stage(
        _build_token_stream(docs, ranks, end_token, token_bytes),
        "token-stream",
        compression="zstd",
    )
    range_offsets = compute_range_offsets(stream, "length")
    data_folder = f"shards-{uuid.uuid4().hex}"
    total_tokens = range_offsets[-1] // token_bytes
    layout = ShardLayout(
        data_folder,
        token_bytes,
        end_token,
        sequence_length,
        sequences_per_shard,
        total_tokens,
    )
    global_offset = (
        F.col("offset")
        + array_literal(range_offsets, "array<bigint>")[F.col("range_no")]
    )
    chunks = _split_at_sequence_boundaries(
        stream.withColumn("offset", global_offset), layout, permutation_key
    )

    index_dfs = []
    shards_per_pass = max(1, math.ceil(layout.shards / num_passes))
    for first_shard in range(0, max(1, layout.shards), shards_per_pass):
        pass_chunks = chunks.where(
            F.col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        pass_chunks = pass_chunks.repartitionById(
            shards_per_pass, "shard"
        ).sortWithinPartitions("slot", "offset")
        index_df = pass_chunks.mapInArrow(
            partial(_write_shards, folder, layout), from_arrow_schema(_INDEX_SCHEMA)
        )
        index_dfs.append(stage(index_df, "shard-index"))
    files.create_text(
        spark, f"{folder}/{MANIFEST}", json.dumps(asdict(layout), indent=1)
    )
    return reduce(DataFrame.union, index_dfs)


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `start_slot`. Intended for the trainer; requires no Spark session."""
    file_system, root = resolve_filesystem(folder)
    with file_system.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.load(manifest))
    for shard in range(start_slot // layout.sequences_per_shard, layout.shards):
        with file_system.open_input_file(f"{root}/{layout.shard_file(shard)}") as file:
            sequences_to_skip = max(0, start_slot - shard * layout.sequences_per_shard)
            file.seek(min(sequences_to_skip * layout.stride, file.size()))
            while data := file.read(layout.stride):
                yield np.frombuffer(data, f"<u{layout.token_bytes}")


def _build_token_stream(
    docs: DataFrame, ranks: dict[bytes, int], end_token: int, token_bytes: int
) -> DataFrame:
    """Tokenize each document into binary `tokens`, with their byte `length` and `offset` in partition `range_no`."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )

        @remembering
        def encode_words(words: pa.Array) -> pa.ListArray:
            return pa.array(
                map(encoding.encode_ordinary, words.to_pylist()),
                pa.list_(pa.int32()),
                size=len(words),
            )

        batch_offset = 0
        for batch in split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
            token_ids = encode_by_word(
                batch["text"].cast(pa.binary()).to_pylist(),
                _find_word_boundaries,
                encode_words,
            )
            token_offsets = token_ids.offsets.to_numpy()
            data = np.insert(
                token_ids.values.to_numpy().astype(f"<u{token_bytes}"),
                token_offsets[1:],
                end_token,
            )
            byte_offsets = (token_offsets + np.arange(len(token_offsets))) * token_bytes
            buffers = [
                None,
                pa.py_buffer(byte_offsets.astype(np.int32)),
                pa.py_buffer(data),
            ]
            tokens = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tokens": tokens,
                    "length": np.diff(byte_offsets),
                    "offset": batch_offset + byte_offsets[:-1],
                }
            )
            batch_offset += byte_offsets[-1]

    texts = docs.where("text != ''").select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    order_by = "doc_id", F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    stream = sorted_texts.mapInArrow(
        tokenize, "doc_id bigint, tokens binary, length bigint, offset bigint"
    )
    return stream.withColumn("range_no", F.spark_partition_id())


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the indices of spaces adjacent to a visible ASCII character. `SPLIT_PATTERN` always splits before them."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    return (
        np.flatnonzero((data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:]))
        + 1
    )


def _split_at_sequence_boundaries(
    stream: DataFrame, layout: ShardLayout, permutation_key: str
) -> DataFrame:
    """Split documents into chunks at sequence boundaries and assign each chunk its `slot` and `shard`."""

    @F.arrow_udf("bigint")
    def compute_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(
            feistel_permutation(sequences.to_numpy(), layout.sequences, permutation_key)
        )

    sequence_ids = F.expr(
        f"sequence(offset div {layout.stride}, (offset + length - 1) div {layout.stride})"
    )
    sequence_start = (F.col("sequence") * layout.stride - F.col("offset")).cast("int")
    chunk_start = F.greatest(sequence_start, F.lit(0))
    chunks = stream.withColumn("sequence", F.explode(sequence_ids)).select(
        "doc_id",
        "sequence",
        "offset",
        F.substring(
            "tokens", chunk_start + 1, sequence_start + layout.stride - chunk_start
        ).alias("tokens"),
    )
    # Mark the UDF nondeterministic, or the optimizer evaluates it twice: in each pass's filter and in the projection.
    chunks_with_slots = chunks.withColumn(
        "slot", compute_slots.asNondeterministic()("sequence")
    )
    return chunks_with_slots.withColumn(
        "shard", F.expr(f"int(slot div {layout.sequences_per_shard})")
    )


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks to their shard files and yield each shard's index rows.

    Retries are idempotent: every attempt writes the same bytes to a temporary file and then renames it.
    """
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(f"{root}/{layout.data_folder}")
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard, shard_chunks in groupby(chunks, itemgetter("shard")):
        temp_path = f"{root}/{layout.data_folder}/.draft-{uuid.uuid4().hex}"
        index_rows = []
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for (slot, sequence), sequence_chunks in groupby(
                shard_chunks, itemgetter("slot", "sequence")
            ):
                doc_ids, token_buffers = zip(
                    *map(itemgetter("doc_id", "tokens"), sequence_chunks)
                )
                n_tokens = sum(map(len, token_buffers)) // layout.token_bytes
                padding = layout.end_token.to_bytes(layout.token_bytes, "little") * (
                    layout.sequence_length - n_tokens
                )
                data = b"".join([*token_buffers, padding])
                index_rows.append(
                    (
                        slot,
                        shard,
                        file.tell(),
                        sequence,
                        n_tokens,
                        doc_ids,
                        zlib.crc32(data),
                    )
                )
                file.write(data)
        file_system.move(temp_path, f"{root}/{layout.shard_file(shard)}")
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)
