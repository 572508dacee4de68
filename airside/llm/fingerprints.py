"""Compute document fingerprints with one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
2012). Optimal densification fills each empty bin from the first non-empty bin in its own random
probe sequence (Shrivastava, 2017). Only the lowest bits of each bin are stored, and the similarity
estimate corrects for chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import splitmix64, pack, row_indices
from airside.llm.tasks import make_text_udf, sanitize_text
from airside.llm.words import Words

_EMPTY_BIN = ~np.uint64(0)
_LANE_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints of ``bins * bits / 8`` bytes from lowercased word shingles."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _LANE_BITS
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 32"
            )

    def add_fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a binary fingerprint of the full text as ``output_col``, replacing it if it exists.

        Rows are processed independently: there is no shuffle, IDs are ignored and duplicates are
        preserved. Null, empty and blank texts share a fingerprint that is dissimilar to all others.
        """
        fingerprint_udf = make_text_udf(df.sparkSession, self._fingerprints, "binary")
        return df.withColumn(output_col, fingerprint_udf(sanitize_text(text_col)))

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        lane_bytes = _LANE_BITS // 8
        low_bit_mask = sum(1 << bit for bit in range(0, _LANE_BITS, self.bits))

        def count_mismatched_bins(start: Column) -> Column:
            left_lane, right_lane = (
                F.conv(F.hex(F.substring(fingerprint, start, lane_bytes)), 16, 10).cast(
                    "bigint"
                )
                for fingerprint in (left, right)
            )
            shifts = F.lit([1 << step for step in range(self.bits.bit_length() - 1)])
            mismatch_bits = F.aggregate(
                shifts.cast("array<int>"),
                left_lane.bitwiseXOR(right_lane),
                lambda acc, shift: acc.bitwiseOR(
                    F.call_function("shiftright", acc, shift)
                ),
            )
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        lane_starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(lane_bytes)
        )
        mismatches = F.aggregate(
            lane_starts, F.lit(0), lambda acc, start: acc + count_mismatched_bins(start)
        )
        expected_if_unrelated = self.bins * (1 - 2.0**-self.bits)
        estimate = 1 - mismatches / expected_if_unrelated
        return F.when(
            F.isnotnull(left) & F.isnotnull(right), F.greatest(estimate, F.lit(0.0))
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = Words.lower_cased(texts).shingles(self.shingle_words)
        bins = ((shingles >> np.uint64(32)).view(np.int64) * self.bins) >> 32
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, row_indices(offsets) * self.bins + bins, shingles)
        dense = self._densified(min_hashes.reshape(-1, self.bins))
        # Rehash with the bin index so bins copied from the same source bin collide independently.
        low_bytes = splitmix64(dense + np.arange(self.bins, dtype=np.uint64)).astype(
            np.uint8
        )
        packed = np.packbits(
            np.unpackbits(low_bytes.reshape(-1, 1), axis=1)[:, -self.bits :]
        )
        return pack(packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 8))

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        is_filled = min_hashes != _EMPTY_BIN
        dense = min_hashes.copy()
        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for probes in self._probe_order:
            if not len(rows):
                break
            source_bins = probes[empty_bins]
            found = is_filled[rows, source_bins]
            dense[rows[found], empty_bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return dense

    @cached_property
    def _probe_order(self) -> np.ndarray:
        """Probe sequences shared by all texts, with one row per attempt and one column per bin."""
        return (
            splitmix64(np.arange(self.bins**2))
            .reshape(self.bins, self.bins)
            .argsort(axis=0)
        )
