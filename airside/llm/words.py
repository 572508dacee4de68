"""Vectorized whitespace tokenization and hashing of words and shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airside.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    splitmix64,
    pack,
    concat_ranges,
    unpack,
)

_LONG_WORD_BYTES = 64
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of ``data``; ``bounds`` holds per-text offsets.

    Words are delimited by ASCII whitespace (space, and tab through carriage return).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        delimited_bytes, text_offsets = unpack(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        data = np.concatenate([delimited_bytes, np.full(8, ord(" "), np.uint8)])
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "Words":
        """Split texts into words, lowercasing ASCII letters only."""
        return cls.of(pc.ascii_lower(texts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_view[
                self.starts[pending] + offset
            ] & _LEADING_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = splitmix64(splitmix64(hashes[pending]) ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` into one space-separated string per text."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        indices = np.flatnonzero(mask)
        words = pack(self.data, boundaries).take(2 * indices).view(pa.string())
        return pc.binary_join(
            to_list_array(words, np.searchsorted(indices, self.bounds)), " "
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and per-text offsets of ``size``-word shingles, in order, with duplicates.

        A text with fewer words yields one shingle of all its words; a text with no words yields none.
        """
        counts = self.counts
        padded_offsets = lengths_to_offsets(counts + size)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        shingle_counts = np.maximum(counts - size + 1, counts > 0)
        return hash_shingles(
            padded_hashes, concat_ranges(padded_offsets[:-1], shingle_counts), size
        ), lengths_to_offsets(shingle_counts)


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Combine ``size`` word hashes from each start. Each seed gives an independent hash function."""
    multipliers = splitmix64(np.arange(size) + (seed << 32)) | np.uint64(1)
    combined = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        combined += hashes[offset:][starts] * multiplier
    return splitmix64(combined)
