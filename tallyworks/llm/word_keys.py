"""Vectorized 64-bit word hashing for batches of texts, without allocating a string per word."""

import re
import sys
import unicodedata
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

STEM_CHARS = 5

# Uppercase, so it cannot occur in lowercased text.
_START_MARKER = "A"
# Chunks are sized to fit the CPU cache and end before whitespace, so that no word is split.
_CHUNK_PATTERN = re.compile(r".{1,60000}\S*", re.DOTALL)
_HASH_BASE = 0x9E3779B97F4A7C15


class WordKeys(NamedTuple):
    """Hash keys of all `words` and their `stems` in input order, with the word `counts` per text."""

    words: np.ndarray
    stems: np.ndarray
    counts: np.ndarray


def compute_word_keys(texts: pa.Array) -> WordKeys:
    """Prepend a start marker to each lowercased text and hash its words (runs of letters, numbers and marks)."""
    prefixed_texts = [f" {_START_MARKER} {text}" for text in texts.to_pylist()]
    offsets, words, stems = map(
        np.concatenate,
        zip(
            *map(
                _hash_chunk_words,
                _CHUNK_PATTERN.finditer("".join(prefixed_texts) or " "),
            )
        ),
    )
    return WordKeys(
        words,
        stems,
        np.diff(np.searchsorted(offsets, np.cumsum([0, *map(len, prefixed_texts)]))),
    )


def start_marker_key() -> int:
    return int(compute_word_keys(pa.array([""])).words[0])


def _hash_chunk_words(stretch: re.Match) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset preceding each word and its polynomial word and stem hashes, computed from prefix sums."""
    code_points = np.frombuffer(f"{stretch[0]} ".encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    is_word_char = _word_character_mask().take(code_points)
    offsets, ends = (
        np.flatnonzero(is_word_char[1:] != is_word_char[:-1]).reshape(-1, 2).T
    )
    powers, inverses = _hash_base_powers(max(len(code_points).bit_length(), 16))
    prefix_sums = np.cumsum(code_points.view(np.uint64) * powers[: len(code_points)])
    start_sums = prefix_sums[offsets]
    scale = inverses[offsets]
    words, stems = (
        (prefix_sums[end] - start_sums) * scale
        for end in (ends, np.minimum(ends, offsets + STEM_CHARS))
    )
    return (
        offsets + stretch.start(),
        _splitmix64_finalize(words),
        _splitmix64_finalize(~stems),
    )


def _splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that all bits of a key are uniformly distributed."""
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return (hashes ^ hashes >> 31).view(np.int64)


@cache
def _word_character_mask() -> np.ndarray:
    return np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LNM"
            for code_point in range(sys.maxunicode + 1)
        ),
        bool,
    )


@lru_cache(2)
def _hash_base_powers(bits: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]
