"""Sum term weights per text, using a lookup table that may be far too large for a single task.

The table is sharded by ranges of its hashed keys. Terms from many texts are sorted and sent to each
shard as one block, so a frequent term is looked up only once per block. Weights are summed as fixed-point
integers, which makes the result independent of partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import resolve_filesystem
from tallyworks.llm.staging import shuffle_file_cleanup
from tallyworks.sources import files
from tallyworks.workspace import new_temp_path

PACKED_SCHEMA = "group long, rows binary"

_TERMS_PER_SHARD = 2_000_000
_BYTES_AT_ONCE = 3_000_000
# Overhead added to each text's size when batching, so that text indices within a batch fit in 16 bits.
_BYTES_PER_TEXT = 48
# Each task must load its shard first, and needs roughly this many texts' worth of terms to amortize that cost.
_TEXTS_PER_TASK = 20_000
_BLOCKS_AT_ONCE = 32
_PARTIAL_SUMS_PER_GROUP = 200_000
_UNIT = 2.0**-24
_BLOCK_TYPES = {"keys": np.int64, "repeats": np.int32, "text_numbers": np.uint16}

# Maps texts to their term keys (one row per term type, one column per word) and their word counts.
TermKeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TermTable:
    """Sharded lookup table of term weights by `key`, stored as Parquet in `folder`.

    `names` lists the weight columns, whose values must be between -128 and 128. Missing keys have weight 0.
    """

    folder: str
    shards: int
    names: tuple[str, ...]

    def append(self, terms: DataFrame) -> None:
        """Append terms to the table. Their keys must not already exist in it."""
        shard = F.shiftright(
            (F.shiftright("key", 32) + 2**31) * self.shards, 32
        ).cast("int")
        weights = (
            F.rint(F.col(name) / _UNIT).cast("int").alias(name) for name in self.names
        )
        rows = terms.select(shard.alias("shard"), "key", *weights).repartitionById(
            self.shards, "shard"
        )
        writer = rows.sortWithinPartitions("shard", "key").write.option(
            "parquet.writer.version", "v2"
        )
        with shuffle_file_cleanup(terms.sparkSession):
            writer.parquet(self.folder, "append", partitionBy="shard")

    def sums_in_place(self, text: Column, extract_keys: TermKeyExtractor) -> Column:
        """Return a struct of the word count (`words`) and the weight sums, without a shuffle.

        Each task loads the shards sequentially, so this is best for tables with few shards.
        """

        @F.arrow_udf(f"words int, {self._fields('double')}")
        def compute_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            load_shard = lru_cache(1)(self._load)

            def sum_term_weights(
                keys: np.ndarray, word_counts: np.ndarray
            ) -> np.ndarray:
                partial_sums = (
                    _block_sums(*load_shard(shard), *block, len(word_counts))
                    for shard, block in self._blocks(keys, word_counts)
                )
                return np.vstack([word_counts, sum(partial_sums)])

            for texts in batches:
                word_counts, *fixed_point_sums = np.hstack(
                    [
                        sum_term_weights(*extract_keys(texts[row_slice]))
                        for row_slice in iter_batch_slices(texts)
                    ]
                )
                columns = [
                    word_counts.astype(np.int32),
                    *(sums * _UNIT for sums in fixed_point_sums),
                ]
                yield pa.StructArray.from_arrays(columns, ["words", *self.names])

        return compute_sums(text)

    def sums_by_shuffle(
        self, texts: DataFrame, extract_keys: TermKeyExtractor, estimated_texts: int
    ) -> DataFrame:
        """Return one row per distinct `text_id`, with a `sums` struct matching the output of `sums_in_place`.

        `texts` must contain `text` and its hash, `text_id`. A text produces a partial sum in each shard
        that holds one of its terms. These partial sums are also shuffled in blocks.
        """
        names = ["text_id", "words", "terms", *self.names]
        num_groups = estimated_texts * self.shards // _PARTIAL_SUMS_PER_GROUP + 1
        num_tasks = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            estimated_texts // _TEXTS_PER_TASK,
        )
        tasks_per_shard = math.ceil(num_tasks / self.shards)

        def build_term_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch["text"])
            ):
                term_keys, word_counts = extract_keys(chunk["text"])
                text_metadata = np.array([chunk["text_id"], word_counts], np.int64)
                for shard, (keys, repeats, text_numbers) in self._blocks(
                    term_keys, word_counts
                ):
                    has_terms = np.bincount(text_numbers, minlength=len(chunk)) > 0
                    arrays = (
                        text_metadata[:, has_terms],
                        keys,
                        repeats,
                        (np.cumsum(has_terms) - 1).astype(np.uint16).take(text_numbers),
                    )
                    serialized = ([array.tobytes()] for array in arrays)
                    yield pa.record_batch(
                        [[shard], *serialized], ["shard", "about", *_BLOCK_TYPES]
                    )

        def iter_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            load_shard = lru_cache(1)(self._load)
            for batch, row in (
                (batch, row) for batch in batches for row in range(len(batch))
            ):
                text_ids, word_counts = np.frombuffer(
                    batch["about"][row].as_py(), np.int64
                ).reshape(2, -1)
                block = [
                    np.frombuffer(batch[name][row].as_py(), dtype)
                    for name, dtype in _BLOCK_TYPES.items()
                ]
                sums = _block_sums(
                    *load_shard(batch["shard"][row].as_py()), *block, len(text_ids)
                )
                yield np.array(
                    [
                        text_ids,
                        word_counts,
                        np.bincount(block[-1], minlength=len(text_ids)),
                        *sums,
                    ]
                )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_sums in batched(iter_block_sums(batches), _BLOCKS_AT_ONCE):
                sums = sum_by_keys(
                    pa.table(list(np.hstack(block_sums)), names), names[:2]
                )
                yield pack_blocks(sums, (sums["text_id"].to_numpy() >> 32) % num_groups)

        def merge_partial_sums(blocks: pa.Table) -> pa.Table:
            return sum_by_keys(unpack_blocks(blocks, names), names[:2])

        schema = (
            "shard long, about binary, keys binary, repeats binary, text_numbers binary"
        )
        partition_id = (
            F.col("shard") * tasks_per_shard + F.spark_partition_id() % tasks_per_shard
        ).cast("int")
        blocks = texts.mapInArrow(build_term_blocks, schema).withColumn(
            "task", partition_id
        )
        blocks = blocks.repartitionById(self.shards * tasks_per_shard, "task")
        partial_sums = blocks.mapInArrow(compute_partial_sums, PACKED_SCHEMA).groupBy(
            "group"
        )
        totals = partial_sums.applyInArrow(
            merge_partial_sums,
            f"text_id long, words long, terms long, {self._fields('long')}",
        )
        num_copies = F.col("terms") / (
            len(extract_keys(pa.array([""]))[0]) * F.col("words")
        )
        sums = ((F.col(name) / num_copies * _UNIT).alias(name) for name in self.names)
        return totals.select(
            "text_id",
            F.struct(F.col("words").cast("int").alias("words"), *sums).alias("sums"),
        )

    def _fields(self, data_type: str) -> str:
        return ", ".join(f"{name} {data_type}" for name in self.names)

    def _blocks(
        self, keys: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        """Yield per-shard blocks of distinct keys, their occurrence counts, and the text index of each occurrence."""
        text_numbers = np.tile(
            np.repeat(np.arange(len(word_counts), dtype=np.uint16), word_counts),
            len(keys),
        )
        keys, sort_indices = sort_with_indices(keys.ravel())
        text_numbers = text_numbers.take(sort_indices)
        run_offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        keys = keys[run_offsets[:-1]]
        repeats = np.diff(run_offsets).astype(np.int32)
        shard_offsets = np.searchsorted(
            ((keys >> 32) + 2**31) * self.shards >> 32, np.arange(self.shards + 1)
        )
        for shard, (start, end) in enumerate(pairwise(shard_offsets)):
            if start < end:
                yield shard, (
                    keys[start:end],
                    repeats[start:end],
                    text_numbers[run_offsets[start] : run_offsets[end]],
                )

    def _load(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Load a shard's sorted keys and its weight matrix, which has one row per entry in `names`."""
        file_system, path = resolve_filesystem(f"{self.folder}/shard={shard}")
        read_table = partial(
            pq.read_table, filesystem=file_system, use_threads=False, partitioning=None
        )
        keys, *weights = (
            column.to_numpy()
            for column in read_table(path, columns=["key", *self.names])
        )
        pa.default_memory_pool().release_unused()
        sort_indices = np.argsort(keys, kind="stable")
        return keys[sort_indices], np.array([row[sort_indices] for row in weights])


def create_term_table(
    spark: SparkSession, about_terms: int, names: tuple[str, ...]
) -> TermTable:
    folder = files.qualify_path(spark, new_temp_path(spark, "term-weights"))
    return TermTable(folder, math.ceil(about_terms / _TERMS_PER_SHARD), names)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide `texts` into batches of roughly `_BYTES_AT_ONCE` bytes, without splitting a text."""
    sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT
    _, starts = np.unique(np.cumsum(sizes) // _BYTES_AT_ONCE, return_index=True)
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort hashed keys in ascending order and return them with their original indices.

    Sorting values directly is much faster than `argsort`, so the indices are packed into the keys' low bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    sort_indices = keys & ~index_mask
    sort_indices |= np.arange(len(keys))
    sort_indices.sort()
    sort_indices &= index_mask
    keys = keys.take(sort_indices)
    if (keys[1:] >= keys[:-1]).all():
        return keys, sort_indices
    low_bit_order = np.argsort(keys, kind="stable")
    return keys[low_bit_order], sort_indices[low_bit_order]


def pack_blocks(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """Pack int64 rows into one binary block per `group`, which is much cheaper to shuffle than individual rows."""
    group, sort_indices = sort_with_indices(group << 32)
    group_ids, starts = np.unique(group >> 32, return_index=True)
    matrix = np.column_stack([column.to_numpy() for column in rows]).take(
        sort_indices, axis=0
    )
    blocks = [
        matrix[start:end].tobytes() for start, end in pairwise([*starts, len(matrix)])
    ]
    return pa.record_batch({"group": group_ids, "rows": pa.array(blocks, pa.binary())})


def unpack_blocks(blocks: pa.Table, names: list[str]) -> pa.Table:
    matrix = np.frombuffer(b"".join(blocks["rows"].to_pylist()), np.int64).reshape(
        -1, len(names)
    )
    return pa.table(list(matrix.T), names)


def sum_by_keys(rows: pa.Table, keys: list[str]) -> pa.Table:
    """Group by `keys` and sum all other columns."""
    value_columns = [name for name in rows.column_names if name not in keys]
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.select(keys + [f"{name}_sum" for name in value_columns]).rename_columns(
        keys + value_columns
    )


def _block_sums(
    shard_keys: np.ndarray,
    weights: np.ndarray,
    keys: np.ndarray,
    repeats: np.ndarray,
    text_numbers: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    key_indices, text_numbers = np.searchsorted(
        shard_keys[:-1], keys
    ), text_numbers.astype(np.intp)
    key_weights = np.where(
        shard_keys[key_indices] == keys, weights.take(key_indices, axis=1), 0.0
    )
    return np.array(
        [
            np.bincount(text_numbers, np.repeat(row, repeats), num_texts)
            for row in key_weights
        ],
        np.int64,
    )
