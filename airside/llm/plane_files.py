"""File format that stores token ids as compressed bit or byte planes.

The token ids of all documents are concatenated and split into fixed-size chunks. Each chunk is
transposed so that a plane holds the same bit or byte of every id. High-order planes are nearly
constant and compress very well. All integers are little-endian::

    planes           one checksummed zstandard frame per chunk and plane
    chunk index      int64 start offset of each frame, then the end offset of the last frame
    document index   int64 doc_id of each document, then int64 token count of each document
    footer           int64 chunk count, document count, ids per chunk, bits per plane, then MAGIC
"""

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from airside.llm.arrays import lengths_to_offsets
from airside.llm.segments import ID_TYPE

MAGIC = b"IDPLANE1"

_FOOTER = struct.Struct("<4q8s")
_INDEX_TYPE = np.dtype("<i8")


@dataclass(frozen=True)
class Layout:
    """Chunk size and plane width. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and chunks at least one id")

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def to_planes(self, token_ids: np.ndarray) -> np.ndarray:
        planes = np.ascontiguousarray(
            token_ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return planes

    def from_planes(self, planes: list[np.ndarray]) -> np.ndarray:
        """Reconstruct a chunk's token ids, zero-padded to a multiple of eight for bit planes."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(np.stack(planes), axis=1), axis=0, bitorder="little"
            )
        return np.stack(list(planes), axis=1).view(ID_TYPE).ravel()


class PlaneWriter:
    """Writes tokenized documents to a stream, buffering less than one chunk between calls."""

    def __init__(self, stream: BinaryIO, layout: Layout):
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._offsets = [0]
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.doc_ids += doc_ids.tolist()
        self.lengths += np.diff(offsets).tolist()
        self._pending = np.concatenate([self._pending, token_ids], dtype=ID_TYPE)
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        layout = self._layout
        n_chunks = (len(self._offsets) - 1) // layout.planes
        index = np.array(self._offsets + self.doc_ids + self.lengths, _INDEX_TYPE)
        footer = _FOOTER.pack(
            n_chunks, len(self.doc_ids), layout.chunk_ids, layout.plane_bits, MAGIC
        )
        self._stream.write(index.tobytes() + footer)

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader that loads only the chunks overlapping the requested token range."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        n_chunks, n_docs, *layout_args, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_start)
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of token id planes")
        self._file = file
        self._layout = Layout(*layout_args)
        self._decompressor = zstandard.ZstdDecompressor()
        n_offsets = n_chunks * self._layout.planes + 1
        index_size = (n_offsets + 2 * n_docs) * _INDEX_TYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_size, footer_start - index_size), _INDEX_TYPE
        )
        self._offsets, self.doc_ids, lengths = np.split(
            index, [n_offsets, n_offsets + n_docs]
        )
        self.bounds = lengths_to_offsets(lengths)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` in this file."""
        if start >= end:
            return np.empty(0, ID_TYPE)
        first_chunk, offset_in_chunk = divmod(start, self._layout.chunk_ids)
        last_chunk = (end - 1) // self._layout.chunk_ids
        token_ids = np.concatenate(
            [self._chunk(i) for i in range(first_chunk, last_chunk + 1)]
        )
        return token_ids[offset_in_chunk : offset_in_chunk + end - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = self._layout.planes
        offsets = self._offsets[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            np.frombuffer(self._decompressor.decompress(frames[start:end]), np.uint8)
            for start, end in pairwise(offsets - offsets[0])
        ]
        return self._layout.from_planes(planes)[: self._layout.chunk_ids]
