"""Arrow helpers for operators that run Python code on executors."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

_WORD_CACHE_SIZE = 500_000


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a local path or an unescaped URI, the form Spark produces."""
    return FileSystem.from_uri(
        quote(path, safe=":/@") if ":/" in path else Path(path).resolve()
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most `target_bytes` of `text` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts, lengths = np.unique(
            np.cumsum(sizes) // target_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def encode_by_word(
    texts: list[bytes],
    find_word_starts: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return the token ids for each text, encoding each distinct word only once.

    `find_word_starts` takes the concatenated UTF-8 bytes of all texts and returns offsets that no token spans.
    `encode_words` takes the distinct substrings between those offsets and returns the token ids for each.
    """
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        find_word_starts(np.frombuffer(data, np.uint8))
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
    )


def remembering(
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> Callable[[pa.Array], pa.ListArray]:
    """Memoize `encode_words` per word. The bounded cache never evicts, since common words tend to appear first."""
    cached_words, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], pa.list_(pa.int32())
    )

    def encode(words: pa.Array) -> pa.ListArray:
        nonlocal cached_words, cached_ids
        indices = pc.index_in(words, cached_words)
        new_words = words.filter(indices.is_null())
        ids = pa.concat_arrays([cached_ids, encode_words(new_words)])
        indices = pc.replace_with_mask(
            indices,
            indices.is_null(),
            np.arange(len(cached_ids), len(ids), dtype=np.int32),
        )
        if len(ids) <= _WORD_CACHE_SIZE:
            cached_words, cached_ids = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(indices)

    return encode
