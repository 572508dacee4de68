"""Segment cache that avoids re-encoding repeated words with a byte-level tokenizer.

The standard byte-level BPE pre-tokenizer always splits before a space that is followed by a
non-whitespace character. Splitting a text at those boundaries and encoding each segment therefore
gives the same token ids as encoding the whole text, and most segments in a corpus are duplicates.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.arrays import pack, unpack

# Token ids are serialized to binary columns with this dtype, readable with ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")

MAX_CACHED_SEGMENTS = 1_500_000
ENCODING_SLICE_BYTES = 2 << 20

# The UTF-8 encoding of every whitespace character starts with one of these bytes.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries by UTF-8 byte offset, including the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_WHITESPACE[data[1:]]
    return is_boundary


class SegmentCache:
    """Encodes texts segment by segment, calling ``encode`` only on cache misses.

    When over capacity, it keeps the oldest ``capacity // 2`` entries, since frequent words tend to
    be seen first.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_SEGMENTS,
    ):
        self._encode = encode
        self._capacity = capacity
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = unpack(texts)
        boundaries = find_safe_boundaries(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = pack(data, boundaries).view(pa.string()).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)
        token_ids = self._ids.take(cache_indices[segments.indices.to_numpy()])
        offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        return token_ids.values.to_numpy().astype(ID_TYPE, copy=False), offsets.astype(
            np.int64
        )

    def _remember(self, unique_segments: pa.Array) -> np.ndarray:
        """Encode and cache any missing segments, then return the cache index of every segment."""
        if len(self._segments) > self._capacity:
            n_retained = self._capacity // 2
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )
        matches = pc.index_in(self._segments, unique_segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(unique_segments), -1, np.int32)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._segments) + np.arange(len(misses))
            new_segments = unique_segments.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_segments)])
            self._segments = pa.concat_arrays([self._segments, new_segments])
        return cache_indices
