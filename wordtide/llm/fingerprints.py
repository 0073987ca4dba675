"""Document fingerprints using densified, b-bit, one-permutation MinHash.

Each word shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang 2012). An empty bin is filled from the first non-empty bin in its own random
probe sequence (optimal densification, Shrivastava 2017). Only the low-order bits of each bin are
stored, and estimates are corrected for the resulting random collisions (Li and König 2010).

Everything is built from column expressions, which run row by row in the JVM without a shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.constants import typed_literal

_WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 62
_LISTED_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if their configurations match.

    The defaults give 128-byte fingerprints and estimates with a standard error of at most 0.035.
    """

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be 1, 2, 4, 8, 16 or 32")
        if self.n_bins < 64 or self.n_bins.bit_count() != 1:
            raise ValueError("n_bins must be a power of two, and at least 64")
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a non-null `array<long>`.

        Case and whitespace differences are ignored. A text shorter than one shingle is treated as
        a single shingle, so null, empty and blank texts all have the same fingerprint.
        """
        minima = self._bin_minima(self._shingle_hashes(F.coalesce(text, F.lit(""))))
        return _let(_let(minima, self._densify), self._pack)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        per_word = F.zip_with(left, right, self._differing)
        n_mismatches = F.aggregate(
            per_word, F.lit(0), lambda total, count: total + count
        )
        collision_prob = 2.0**-self.bits
        estimate = (1 - n_mismatches / self.n_bins - collision_prob) / (
            1 - collision_prob
        )
        return _let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.n_bins.bit_length() - 1)

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                shingle = (
                    F.get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(
                    F.xxhash64(F.lit(self.seed), *shingle), 64 - _HASH_BITS
                )

            last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

        words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
        return _let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin in bin order, with null for empty bins.

        Each bin's maximum possible value is added as a sentinel, so after sorting every bin has a
        first element.
        """
        max_value = 2**self._value_bits - 1
        sentinels = [
            (bin_index << self._value_bits) + max_value
            for bin_index in range(self.n_bins)
        ]

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value.bitwiseXOR(F.get(sorted_hashes, index - 1)) > max_value
                )

            return F.filter(sorted_hashes, is_bin_start)

        minima = _let(
            F.sort_array(F.concat(hashes, typed_literal(sentinels, "array<long>"))),
            take_first_per_bin,
        )
        return F.transform(
            minima, lambda h: F.when(h.bitwiseAND(max_value) != max_value, h)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        Column expressions cannot loop until a hit, so the first probes are precomputed. The rest of
        the sequence is a random permutation of all bins, whose first hit is the non-empty bin with
        the lowest rank. A copied hash is rehashed with its new bin index to keep random collisions
        independent.
        """
        rng = random.Random(self.seed)
        probes = [
            typed_literal(
                [int(rng.random() * self.n_bins) for _ in range(self.n_bins)],
                "array<int>",
            )
            for _ in range(_LISTED_PROBES)
        ]

        def fill_empty_bins(non_empty: Column) -> Column:
            def fill_bin(bin_min: Column, bin_index: Column) -> Column:
                def rank_source(value: Column) -> Column:
                    source_bin = F.shiftright(value, self._value_bits)
                    rank = F.xxhash64(F.lit(self.seed), bin_index, source_bin)
                    return rank.bitwiseAND(-self.n_bins).bitwiseOR(source_bin)

                fallback = F.array_min(F.transform(non_empty, rank_source)).bitwiseAND(
                    self.n_bins - 1
                )
                source_bins = [
                    *(probe[bin_index] for probe in probes),
                    fallback.cast("int"),
                ]
                source_hash = F.coalesce(
                    *(minima[source_bin] for source_bin in source_bins)
                )
                return F.coalesce(bin_min, F.xxhash64(source_hash, bin_index))

            return F.transform(minima, fill_bin)

        return _let(F.array_compact(minima), fill_empty_bins)

    def _pack(self, bins: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_word(start: Column) -> Column:
            return F.aggregate(
                F.slice(bins, start, bins_per_word), F.lit(0).cast("long"), append_bits
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.n_bins), F.lit(bins_per_word)), pack_word
        )

    def _differing(self, left: Column, right: Column) -> Column:
        """Count the bins that differ between two packed 64-bit words."""
        diff_bits = left.bitwiseXOR(right)
        shifted = (F.shiftrightunsigned(diff_bits, shift) for shift in range(self.bits))
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        signed_mask = F.lit((low_bit_mask + 2**63) % 2**64 - 2**63).cast("long")
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(signed_mask)
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
