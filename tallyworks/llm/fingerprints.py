"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' word shingles.

Each shingle is hashed once, and each bin of the hash range keeps its minimum (Li, Owen and Zhang, "One
Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only each bin's lowest bits
are stored, and the estimate corrects for random collisions (Li and König, "b-Bit Minwise Hashing", 2010).
The implementation uses only column expressions, so it needs no shuffle or Python UDF.
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import select_id_and_text
from tallyworks.llm.expressions import array_literal, let

# Number of initial probes evaluated lazily, one at a time. These are enough to fill nearly every empty bin.
_LAZY_PROBES = 16
# Largest chunk size, in bytes, that always fits in a signed bigint.
_BYTES_AT_ONCE = 7


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash scheme with `bins` values of `bits` bits each. Fingerprints are only comparable within a scheme."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bins not in {2**power for power in range(3, 11)} or self.bits not in (
            1,
            2,
            4,
            8,
        ):
            raise ValueError(
                "bins must be a power of two from 8 to 1024, and bits 1, 2, 4 or 8"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the packed binary fingerprint. Text is lowercased and split on whitespace.

        Text shorter than a shingle forms a single shingle, so null, empty and blank texts share a fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        minima = self._bin_minima(let(words, self._shingle_hashes))
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprint columns. Returns null if either is null."""

        low_bit_mask = sum(
            1 << offset for offset in range(0, 8 * _BYTES_AT_ONCE, self.bits)
        )

        def count_mismatches(xor_bits: Column) -> Column:
            shifted = (F.shiftright(xor_bits, shift) for shift in range(self.bits))
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        def subtract_mismatches(acc: Column, start: Column) -> Column:
            chunks = (
                F.substring(side, start, _BYTES_AT_ONCE) for side in (left, right)
            )
            a, b = (F.conv(F.hex(chunk), 16, 10).cast("bigint") for chunk in chunks)
            return acc - let(a.bitwiseXOR(b), count_mismatches)

        chunk_starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(_BYTES_AT_ONCE)
        )
        match_count = F.aggregate(chunk_starts, F.lit(self.bins), subtract_mismatches)
        collision_prob = 0.5**self.bits
        similarity = (match_count / self.bins - collision_prob) / (1 - collision_prob)
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(similarity, F.lit(0.0))
        )

    def probe_order(self, empty_bin: int) -> list[int]:
        """Return the probe sequence used to fill `empty_bin`. The sequence is the same for every text."""
        salt = f"{self.seed} {empty_bin}"
        return sorted(
            range(self.bins),
            key=lambda source: hashlib.sha256(f"{salt} {source}".encode()).digest(),
        )

    @property
    def _value_bits(self) -> int:
        """Number of low-order value bits in a 63-bit hash. The remaining high bits hold the bin index."""
        return 64 - self.bins.bit_length()

    def _low_bits(self, value: Column) -> Column:
        return value.bitwiseAND((1 << self.bits) - 1)

    def _is_filled(self, minimum: Column) -> Column:
        value_mask = (1 << self._value_bits) - 1
        return minimum.bitwiseAND(value_mask) != value_mask

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(words, start + i) for i in range(self.shingle_words))
            return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *shingle), 1)

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            hash_shingle,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash per bin, using each bin's largest possible value as its empty-bin sentinel."""
        sentinels = array_literal(
            [(i + 1 << self._value_bits) - 1 for i in range(self.bins)], "array<bigint>"
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, i: Column) -> Column:
                return (i == 0) | (
                    value.bitwiseXOR(F.get(sorted_hashes, i - 1))
                    >= 1 << self._value_bits
                )

            return F.filter(sorted_hashes, is_bin_start)

        return let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)

    def _densified(self, minima: Column) -> Column:
        probe_orders = array_literal(
            [self.probe_order(i) for i in range(self.bins)], "array<array<int>>"
        )
        values = F.transform(
            minima, lambda minimum: F.when(self._is_filled(minimum), minimum)
        )
        filled = F.filter(minima, lambda minimum: self._is_filled(minimum))
        filled = F.transform(
            filled, lambda minimum: F.shiftright(minimum, self._value_bits).cast("int")
        )

        def fill_empty_bins(bin_values: Column, filled_bins: Column) -> Column:
            def fill_bin(value: Column, order: Column) -> Column:
                probes = [
                    bin_values[order[attempt]]
                    for attempt in range(min(_LAZY_PROBES, self.bins))
                ]
                return F.coalesce(
                    value, *probes, bin_values[F.array_intersect(order, filled_bins)[0]]
                )

            return F.zip_with(bin_values, probe_orders, fill_bin)

        return let(
            values,
            lambda bin_values: let(
                filled, lambda filled_bins: fill_empty_bins(bin_values, filled_bins)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_byte = 8 // self.bits

        def pack_byte(start: Column) -> Column:
            fields = (self._low_bits(values[start + i]) for i in range(bins_per_byte))
            return F.lpad(
                F.hex(
                    reduce(lambda high, low: F.shiftleft(high, self.bits) + low, fields)
                ),
                2,
                "0",
            )

        starts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_byte))
        return F.unhex(F.array_join(F.transform(starts, pack_byte), ""))


def fingerprint_documents(
    docs: DataFrame, minhash: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Return `doc_id` and `fingerprint` per row, including duplicates and null ids. Null text is treated as empty."""
    return select_id_and_text(docs).select(
        "doc_id", minhash.fingerprint(F.col("text")).alias("fingerprint")
    )
