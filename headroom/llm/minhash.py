"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' shingle sets.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
value per bin. Optimal densification (Shrivastava, 2017) fills the empty bins. Only a few low bits
of each bin are stored (b-bit MinHash; Li and König, 2010), and ``similarity`` corrects for the
resulting random collisions. Both methods return column expressions and need no shuffle.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    lit,
    reduce,
    shiftrightunsigned,
    when,
    zip_with,
)

from headroom.llm.texts import map_texts, mix64, shingle_hashes

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Defaults give 128-byte fingerprints with standard error below 0.035."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 2
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "The bins, of 1 to 32 bits each, must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The packed bins of the whole text, as ``array<bigint>``; equal for equal texts.

        A text shorter than a shingle is one shingle. Null, empty and blank texts all have the same
        fingerprint, which is unlike any other.
        """
        return map_texts(text, self._fingerprints, "array<bigint>")

    def similarity(self, a: Column | str, b: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints with this configuration.

        Returns null if either fingerprint is null.
        """
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).view(
            np.int64
        )

        def count_mismatched_bins(x: Column, y: Column) -> Column:
            folded = diff_bits = x.bitwiseXOR(y)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            return bit_count(folded.bitwiseAND(int(low_bit_mask)))

        mismatches = reduce(
            zip_with(a, b, count_mismatched_bins), lit(0), lambda acc, n: acc + n
        )
        # Bins with different minima still collide with probability 1 / 2 ** bits.
        estimate = 1 - mismatches / self.bins / (1 - 0.5**self.bits)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(texts, self.shingle_words)
        bin_offsets = np.arange(len(texts)) * self.bins
        values, bin_ids = np.divmod(hashes, self.bins)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY, np.uint64)
        np.minimum.at(
            min_hashes,
            np.repeat(bin_offsets, counts) + bin_ids.astype(np.int64),
            values,
        )
        min_hashes.reshape(-1, self.bins)[counts == 0] = 0
        packed = self._pack(self._densify(min_hashes))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(packed) // len(texts), packed
        )

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        The sequence depends only on the bin index, so similar texts copy from the same bins.
        """
        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY)
        for attempt in count():
            if not len(empty_indices):
                return densified
            probes = (
                mix64(attempt * self.bins + np.arange(self.bins)) % self.bins
            ).astype(np.int64)
            bin_ids = empty_indices % self.bins
            densified[empty_indices] = probed_values = min_hashes[
                empty_indices - bin_ids + probes[bin_ids]
            ]
            empty_indices = empty_indices[probed_values == _EMPTY]

    def _pack(self, densified: np.ndarray) -> np.ndarray:
        """Pack the low bits of every bin into 64-bit words.

        Each value is first rehashed with its bin index. Otherwise all copies of a densified value
        would collide together, and two short unrelated texts could appear identical.
        """
        bin_ids = np.arange(self.bins, dtype=np.uint64)
        low_bits = mix64(densified.reshape(-1, self.bins) * self.bins + bin_ids) & (
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        ).view(np.int64)
