"""NumPy array utilities.

A *ragged* array is a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Arrow uses the same layout for strings and lists.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a pseudo-random permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, end)`` ranges with a total weight of about ``limit`` each.

    A range may exceed ``limit``, but by less than the weight of its last item.
    """
    return pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())


def unpack(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of an Arrow string or binary array."""
    large_binary = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array with one element per row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class SortedHashIndex:
    """A sorted array of distinct 64-bit hashes, indexed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._hashes = np.append(hashes.astype(np.uint64), ~np.uint64(0))
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or ``len(self)`` if it is not found."""
        indices = self._directory.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        candidates = self._hashes.take(indices)
        pending = np.flatnonzero(candidates < keys)
        while len(pending):
            indices[pending] += 1
            candidates[pending] = self._hashes.take(indices[pending])
            pending = pending[candidates[pending] < keys[pending]]
        return np.where(candidates == keys, indices, len(self))
