"""Synthetic test documents and brute-force reference implementations."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document row fingerprint root line score spans tokens size shard key _salt".split()
)

Document = tuple[int | None, str | None]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words. Each seed produces different text."""
    rng = Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Build documents with null, empty, blank and very long text; null, negative and duplicate IDs; and a duplicate row."""
    texts = [
        None,
        None,
        "",
        " \n\t ",
        "x",
        "😀 日本語 İ ǅ ﻿\0",
        "y" * 100_000,
        make_random_text(-1000, 20_000),
    ]
    duplicate_row = (first_id + 50, make_random_text(-1001, 30))
    duplicate_id_rows = [
        (first_id + 51, make_random_text(-1002, 30)),
        (first_id + 51, make_random_text(-1003, 30)),
    ]
    edge_case_id_rows = [
        (None, make_random_text(-1004, 30)),
        (None, None),
        (-7, "minus"),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *edge_case_id_rows,
    ]


def make_documents_table(rows: list[Document]) -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )


def make_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def brute_force_components[T: Hashable](
    nodes: Iterable[T], has_edge: Callable[[T, T], bool]
) -> dict[T, frozenset[T]]:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(list(components), 2):
        if b not in components[a] and has_edge(a, b):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
