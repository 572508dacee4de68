"""SimHash (Charikar, 2002) and exact Hamming search by multi-index hashing (Norouzi et al.)."""

from itertools import pairwise

import numpy as np

from airside.llm.arrays import concat_ranges

_BLOCK_EDGES = (0, 13, 26, 39, 52, 64)


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit SimHash fingerprint for each range of weighted shingle hashes.

    Per-bit votes are prefix-summed once over all covered shingles, so each range needs only one
    subtraction.
    """
    length = len(shingles) + 1
    deltas = np.bincount(starts, minlength=length) - np.bincount(ends, minlength=length)
    covered = np.flatnonzero(np.cumsum(deltas))
    bits = np.unpackbits(shingles[covered].view(np.uint8)).reshape(-1, 64).view(np.int8)
    votes = np.zeros((len(covered) + 1, 64), np.int32)
    np.multiply(2 * bits - 1, weights[covered, None], out=votes[1:], dtype=np.int32)
    np.cumsum(votes, axis=0, dtype=np.int32, out=votes)
    majority_bits = (
        votes[np.searchsorted(covered, ends)] > votes[np.searchsorted(covered, starts)]
    )
    return np.packbits(majority_bits).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints in a query's group that are within Hamming distance ``radius``.

    Fingerprints are split into bit blocks. By the pigeonhole principle, two fingerprints within the
    radius differ by at most ``radius // n_blocks`` bits in at least one block. Each fingerprint is
    therefore indexed under every value within that distance of each of its blocks.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = {}
        for low, high in pairwise(_BLOCK_EDGES):
            flip_masks = np.arange(1 << (high - low), dtype=np.int32)
            flip_masks = flip_masks[
                np.bitwise_count(flip_masks) <= radius // (len(_BLOCK_EDGES) - 1)
            ]
            keys = (
                _block_keys(fingerprints, groups, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = keys.argsort()
            self._blocks[low, high] = keys[order], (order // len(flip_masks)).astype(
                np.int32
            )

    def search(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matches, by ascending distance."""
        matches = []
        for (low, high), (keys, fingerprint_indices) in self._blocks.items():
            query_keys = _block_keys(queries, groups, low, high)
            starts, ends = (
                np.searchsorted(keys, query_keys, side) for side in ("left", "right")
            )
            query_indices = np.repeat(np.arange(len(queries)), ends - starts)
            match_indices = fingerprint_indices[concat_ranges(starts, ends - starts)]
            distances = np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[match_indices]
            )
            matches.append(
                np.column_stack([distances, query_indices, match_indices])[
                    distances <= self._radius
                ]
            )
        _, query_indices, match_indices = np.unique(np.concatenate(matches), axis=0).T
        return query_indices, match_indices


def _block_keys(
    fingerprints: np.ndarray, groups: np.ndarray, low: int, high: int
) -> np.ndarray:
    values = (fingerprints.view(np.int64) >> low) % (1 << (high - low))
    return ((groups << (high - low)) | values).astype(np.int32)
