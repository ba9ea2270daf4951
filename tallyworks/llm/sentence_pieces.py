"""SentencePiece encoding by a Viterbi search that words with a common prefix share, and decoding.

A task sorts the distinct marked words of a few megabytes of text. Sorted order is a depth-first walk of
their trie, so the forward scores of the prefix that a word shares with the one before are still on the
stack, and only its remaining characters are searched.

In a unigram model a path scores the sum of its pieces. The scores of a BPE model are merge ranks, whose
sum means nothing. There a step is allowed only if merging the two pieces' characters gives back those two
pieces. Exactly one path has only such steps, and it is the one that merging the whole word gives.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.batches import split_batches_by_size, encode_by_word, remembering
from tallyworks.llm.documents import select_id_and_text
from tallyworks.llm.expressions import array_literal, let

SPACE_MARKER = "▁"

_TEXT_BYTES_PER_TRIE = 6 << 20
_STEP_CACHE_SIZE = 1 << 18
# In a unigram model, an unknown character scores this much less than the rarest piece.
_UNKNOWN_PENALTY = 10.0


class Segmenter:
    """The search over a vocabulary `{piece: (id, score)}`.

    An unknown character becomes its `byte_ids` or, without them, a run of such characters one `unknown_id`.
    """

    def __init__(
        self,
        vocabulary: dict[str, tuple[int, float]],
        by_merges: bool,
        unknown_id: int,
        byte_ids: Sequence[int] = (),
    ):
        self.vocabulary = vocabulary
        self.by_merges = by_merges
        self.unknown_id = unknown_id
        self.byte_ids = byte_ids
        self.scores = {piece: score for piece, (_, score) in vocabulary.items()}
        self.beginnings = {
            piece[:cut] for piece in vocabulary for cut in range(len(piece) + 1)
        }
        self._pieces_ending = lru_cache(_STEP_CACHE_SIZE)(self._pieces_ending)
        self._stay_apart = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)
        self._merges = cache(self._merges)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        order = pc.sort_indices(words)
        depths, characters, last_nodes = build_trie(words.take(order))
        pieces, before = self._search(depths.tolist(), characters)
        pieces = pa.array(pieces).dictionary_encode()
        spelled = pa.array(
            list(map(self._ids, pieces.dictionary.to_pylist())), pa.list_(pa.int32())
        )
        paths = _paths(last_nodes, np.array(before)).take(pc.sort_indices(order))
        ids = spelled.take(pieces.indices.take(paths.values))
        encoded = pa.ListArray.from_arrays(ids.offsets.take(paths.offsets), ids.values)
        return (
            encoded if self.byte_ids else _collapse_token_runs(self.unknown_id, encoded)
        )

    def _search(
        self, depths: list[int], characters: str
    ) -> tuple[list[str], list[int]]:
        """For the root and each node, the last piece of its best path and the node at which that piece starts."""
        pieces_ending = self._pieces_ending
        stay_apart = self._stay_apart
        by_merges, scores = self.by_merges, self.scores
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        pieces, before = [""], [0]
        # By depth, the current prefix's nodes, with their forward scores and the tails that a piece could continue.
        stack = [(0, 0.0, "")] * (max(depths, default=0) + 1)
        for node, depth, character in zip(count(1), depths, characters):
            tail, candidates = pieces_ending(stack[depth - 1][2] + character)
            best_score = -math.inf
            for piece in candidates:
                start, score, _ = stack[depth - len(piece)]
                if by_merges:
                    if stay_apart(pieces[start], piece):
                        best_score = score
                        best_piece = piece
                        best_start = start
                        break
                elif (score := score + scores.get(piece, unknown_score)) > best_score:
                    best_score = score
                    best_piece = piece
                    best_start = start
            stack[depth] = node, best_score, tail
            pieces.append(best_piece)
            before.append(best_start)
        return pieces, before

    def _pieces_ending(self, text: str) -> tuple[str, list[str]]:
        """The longest ending that begins a piece, and the endings that are pieces or one character, longest first."""
        endings = [text[cut:] for cut in range(len(text) + 1)]
        tail = next(ending for ending in endings if ending in self.beginnings)
        return tail, [
            ending for ending in endings if ending in self.scores or len(ending) == 1
        ]

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Each stage of merging a piece's characters: the score of its next merge, its first part and its last."""
        parts, stages = list(piece), []
        while not stages or stages[-1][0] > -math.inf:
            ranks = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ] or [-math.inf]
            stages.append((max(ranks), parts[0], parts[-1]))
            first = ranks.index(max(ranks))
            parts[first : first + 2] = ["".join(parts[first : first + 2])]
        return stages

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether `right` merges into one piece, with no merge across its border to `left` ever coming first."""
        of_left = left and self._merges(left)
        of_right = self._merges(right)
        i = 0
        j = 0
        while left:
            (left_score, _, last), (right_score, first, _) = of_left[i], of_right[j]
            across = self.scores.get(last + first, -math.inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return of_right[-1][1] == right

    def _ids(self, piece: str) -> list[int]:
        if piece in self.vocabulary:
            return [self.vocabulary[piece][0]]
        return (
            [self.byte_ids[byte] for byte in piece.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


def build_trie(sorted_words: pa.Array) -> tuple[np.ndarray, str, np.ndarray]:
    """The depth and character of each node, in depth-first order from 1, and the node at which each word ends."""
    lengths = pc.utf8_length(sorted_words).to_numpy()
    points = np.frombuffer(
        "".join(sorted_words.to_numpy(False)).encode("utf-32-le"), "<u4"
    )
    ends = np.cumsum(lengths)
    places = np.arange(len(points))
    starts = np.repeat(ends - lengths, lengths)
    previous_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    differs = (places - starts >= previous_lengths) | (
        points != points[places - previous_lengths]
    )
    is_node = np.maximum.accumulate(np.where(differs, places, -1)) >= starts
    characters = points[is_node].tobytes().decode("utf-32-le")
    return (
        (places - starts + 1)[is_node],
        characters,
        np.append(0, is_node.cumsum())[ends],
    )


def _paths(last_nodes: np.ndarray, before: np.ndarray) -> pa.ListArray:
    """The nodes on the way from the root to each of `last_nodes`, traced back for all at once."""
    steps, words = [], np.flatnonzero(last_nodes)
    nodes = last_nodes[words]
    lengths = np.zeros(len(last_nodes), np.int32)
    while len(words):
        steps.append((words, nodes))
        lengths[words] += 1
        nodes = before[nodes]
        words, nodes = words[nodes > 0], nodes[nodes > 0]
    ends = np.cumsum(lengths)
    path_nodes = np.empty(lengths.sum(), np.int32)
    for back, (words, nodes) in enumerate(steps, 1):
        path_nodes[ends[words] - back] = nodes
    return pa.ListArray.from_arrays(np.append(0, ends), path_nodes)


def _collapse_token_runs(token_id: int, encoded: pa.ListArray) -> pa.ListArray:
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    kept = (
        (ids != token_id)
        | (np.roll(ids, 1) != token_id)
        | np.isin(np.arange(len(ids)), offsets)
    )
    return pa.ListArray.from_arrays(np.append(0, kept.cumsum())[offsets], ids[kept])


class SentencePieceCodec:
    """A unigram or BPE model without user-defined symbols, read from a file where the job is launched.

    The `sentencepiece` package only reads the file and normalises text as the model prescribes.
    """

    def __init__(self, model_path: str):
        self._model = Path(model_path).read_bytes()
        self._processor = processor = SentencePieceProcessor(model_proto=self._model)
        special = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._vocabulary = {
            processor.id_to_piece(i): (i, processor.get_score(i))
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special)
        }
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._vocabulary
        ):
            raise ValueError(f"{model_path} has pieces that span words")

    def encode(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """For each row, repeated or not, the columns in `keep` and the `token_ids` of its whole `text`.

        An empty text has no ids and a null text null. No start or end token is added.
        """
        processor = self._processor
        search = {
            "vocabulary": self._vocabulary,
            # The package doesn't tell a model's type, but merge ranks are whole numbers and log-probabilities aren't.
            "by_merges": all(
                score.is_integer() for _, score in self._vocabulary.values()
            ),
            "unknown_id": processor.unk_id(),
            "byte_ids": [i for i in range(len(processor)) if processor.is_byte(i)],
        }
        shipped = docs.sparkSession.sparkContext.broadcast((self._model, search))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model, settings = shipped.value
            normalize = SentencePieceProcessor(model_proto=model).normalize
            encode_words = remembering(Segmenter(**settings).encode_words)
            for batch in split_batches_by_size(batches, _TEXT_BYTES_PER_TRIE):
                marked = [
                    normalize(text.as_py() or "").encode() for text in batch["text"]
                ]
                ids = encode_by_word(marked, _find_marker_run_starts, encode_words)
                ids = pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=batch["text"].is_null()
                )
                yield pa.record_batch({"kept": batch["kept"], "token_ids": ids})

        texts = docs.select(
            F.struct(*keep).alias("kept"), F.make_valid_utf8("text").alias("text")
        )
        schema = StructType(
            [texts.schema["kept"], StructField("token_ids", ArrayType(IntegerType()))]
        )
        return texts.mapInArrow(encode_partition, schema).select("kept.*", "token_ids")

    def decode(self, token_ids: Column) -> Column:
        """The text of an array of ids, as an expression without Python. Null gives null; a foreign id raises.

        It restores the normalised text, except that a literal U+2581 comes back as a space.
        Control ids give nothing, and bytes that aren't UTF-8 give U+FFFD.
        """
        spellings = [
            base64.b64encode(self._spelling(i)).decode()
            for i in range(len(self._processor))
        ]
        spellings = array_literal(spellings, "array<binary>").cast("array<string>")
        marked = F.make_valid_utf8(
            F.array_join(
                F.transform(token_ids, lambda token_id: spellings[token_id]), ""
            )
        )
        if self._processor.normalize("a").startswith(SPACE_MARKER):
            marked = let(
                marked,
                lambda text: F.substr(
                    text, text.startswith(SPACE_MARKER).cast("int") + 1
                ),
            )
        return F.replace(marked, F.lit(SPACE_MARKER), F.lit(" "))

    def encode_and_check(self, docs: DataFrame) -> DataFrame:
        """For each row: `doc_id`, `token_ids`, `n_tokens`, and as `round_trip` whether they decode to the text."""
        encoded = self.encode(
            select_id_and_text(docs),
            keep=["doc_id", F.xxhash64("text").alias("text_hash")],
        )
        round_trip = F.xxhash64(self.decode(F.col("token_ids"))) == F.col("text_hash")
        return encoded.withColumns(
            {"n_tokens": F.array_size("token_ids"), "round_trip": round_trip}
        ).drop("text_hash")

    def _spelling(self, token_id: int) -> bytes:
        processor = self._processor
        piece = self._processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        if processor.is_control(token_id) or processor.is_unknown(token_id):
            return processor.decode([token_id]).encode()
        return piece.encode()


def _find_marker_run_starts(data: np.ndarray) -> np.ndarray:
    """Where each run of marks starts."""
    first, second, third = SPACE_MARKER.encode()
    marks = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marks[np.diff(marks, prepend=-4) != 3]
