"""Circulant MinHash (Li and Li, "C-MinHash", 2022) with locality-sensitive hashing (LSH) bands."""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airside.llm.arrays import splitmix64

UNIVERSE_BITS = 20

# Target per-band collision probability for a pair at the similarity threshold. Sets the band size.
_BAND_HIT_RATE = 0.35
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """A MinHash variant that derives the whole signature from two permutations.

    The first permutes the set's elements over the universe. Signature value ``k`` is the minimum
    over that set of the second permutation, circularly shifted by ``k``. A shingle's values for all
    shifts are contiguous in memory, so no signature value needs a separate hash computation.
    """

    bands: int
    band_size: int

    @classmethod
    def for_similarity(
        cls, threshold: float, false_negative_rate: float = 1e-6
    ) -> "CirculantMinHash":
        """Choose LSH bands that bound the false negative rate at the similarity ``threshold``."""
        threshold = min(threshold, 0.95)
        band_size = max(1, round(math.log(_BAND_HIT_RATE, threshold)))
        return cls(
            math.ceil(math.log(false_negative_rate, 1 - threshold**band_size)),
            band_size,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of 64-bit hashes, ordered by shift starting at 1."""
        length = self.bands * self.band_size
        shifted = _all_shifts(length)
        indices = permutations()[0][shingles >> np.uint64(64 - UNIVERSE_BITS)]
        min_hashes = np.full(length, 1 << UNIVERSE_BITS, np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            values = shifted[indices[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes[::-1]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per signature (row) and band (column)."""
        indexed_signatures = signatures + (np.arange(signatures.shape[1]) << 32)
        return (
            splitmix64(indexed_signatures)
            .reshape(-1, self.bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )


@cache
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """Return the two permutations of the universe, which are deterministic across processes."""
    sort_keys = splitmix64(np.arange(2 << UNIVERSE_BITS)).reshape(2, -1)
    return tuple(sort_keys.argsort().astype(np.int32))


@cache
def _all_shifts(length: int) -> np.ndarray:
    """Return a view whose row ``i`` is the second permutation from ``i - length`` to ``i - 1``."""
    permutation = permutations()[1]
    return sliding_window_view(
        np.concatenate([permutation[-length:], permutation]), length
    )
