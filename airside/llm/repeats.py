"""Distributed detection of corpus positions with duplicate hashes.

There is roughly one position per word, too many to shuffle as individual rows, so positions are
packed into one binary block per input slice and hash bucket. Each slice is deduplicated map-side to
one position per hash, and each bucket is reduced incrementally as its blocks are read, so a hot key
cannot exhaust a task's memory.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airside.llm.arrays import (
    to_list_array,
    splitmix64,
    pack,
    row_indices,
    run_offsets,
    unpack,
)
from airside.llm.tasks import (
    BatchIterator,
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
)

_BLOCK_SCHEMA = "bucket bigint, doc_ids binary, places binary, keys binary"
_SLICE_BYTES = 4 << 20
_POSITIONS_PER_BATCH = 1_000_000


class Occurrences(NamedTuple):
    """Parallel arrays of document ids, word positions and the content hash at each position."""

    doc_ids: np.ndarray
    places: np.ndarray
    keys: np.ndarray

    def at(self, indices: np.ndarray) -> "Occurrences":
        return Occurrences(*(column[indices] for column in self))


def repeated_places(
    texts: DataFrame,
    find: Callable[[pa.RecordBatch], tuple[Occurrences, np.ndarray]],
    buckets: int,
    key_type: type,
    with_first: bool,
) -> DataFrame:
    """Return the ``doc_id`` and positions (``places``) of duplicate occurrences.

    ``find`` returns the occurrences in a slice of ``texts``, plus a second hash per occurrence that
    determines its bucket. Within a bucket, keys are compared as ``key_type``. The first occurrence
    of a duplicated key is included only if ``with_first`` is true.

    An occurrence's target bucket depends on the other occurrences in its slice. A retried task must
    therefore receive its rows in the same order, which holds for materialized or sorted input.
    """

    def map_to_buckets(batches: BatchIterator) -> Iterator[Columns]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            occurrences, bucket_hashes = find(batch)
            first_rows, repeat_rows = _split_first_and_repeats(occurrences, with_first)
            downcast = occurrences._replace(keys=occurrences.keys.astype(key_type))
            yield _blocks(downcast.at(first_rows), bucket_hashes[first_rows], buckets)
            yield _build_confirmed_repeat_blocks(occurrences.at(repeat_rows), buckets)

    def reduce_bucket(batches: BatchIterator) -> Iterator[Columns]:
        buffer: list[Occurrences] = []

        def deduplicate_buffer() -> Columns:
            merged = _concatenate(buffer)
            first_rows, repeat_rows = _split_first_and_repeats(merged, with_first)
            buffer[:] = [merged.at(first_rows)]
            return _build_confirmed_repeat_blocks(merged.at(repeat_rows), buckets)

        for batch in slice_batches(batches, _SLICE_BYTES, "doc_ids"):
            yield batch.filter(batch["keys"].is_null()).columns
            blocks = batch.filter(batch["keys"].is_valid())
            buffer.append(
                Occurrences(*_places(blocks), unpack(blocks["keys"], key_type)[0])
            )
            if sum(len(part.keys) for part in buffer[1:]) > _POSITIONS_PER_BATCH:
                yield deduplicate_buffer()
        yield deduplicate_buffer()

    blocks_df = map_partitions(texts, map_to_buckets, _BLOCK_SCHEMA)
    repeats_df = map_groups(blocks_df, "bucket", reduce_bucket, _BLOCK_SCHEMA)
    return map_groups(
        repeats_df, "bucket", _collect_positions, "doc_id bigint, places array<int>"
    )


def _collect_positions(batches: BatchIterator) -> Iterator[Columns]:
    """Aggregate blocks into one list of distinct positions per document."""
    buffer = []
    for batch in batches:
        buffer.append(_places(batch))
        if sum(len(positions) for _, positions in buffer[1:]) > _POSITIONS_PER_BATCH:
            buffer = [_deduplicate_positions(*map(np.concatenate, zip(*buffer)))]
    doc_ids, positions = _deduplicate_positions(*map(np.concatenate, zip(*buffer)))
    offsets = run_offsets(doc_ids)
    yield doc_ids[offsets[:-1]], to_list_array(positions, offsets)


def _deduplicate_positions(
    doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (document, position) pairs, grouped by document and sorted by position."""
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    pairs = np.sort(encoded_ids.indices.to_numpy().astype(np.int64) << 32 | positions)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return encoded_ids.dictionary.to_numpy()[pairs >> 32], pairs.astype(np.int32)


def _split_first_and_repeats(
    occurrences: Occurrences, with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each key's first occurrence and those of the duplicates."""
    order = np.argsort(occurrences.keys)
    doc_ids, positions, keys = occurrences.at(order)
    offsets = run_offsets(keys)
    group_ids = row_indices(offsets)
    is_first = doc_ids == np.minimum.reduceat(doc_ids, offsets[:-1])[group_ids]
    masked_positions = np.where(is_first, positions, np.iinfo(positions.dtype).max)
    is_first &= (
        positions == np.minimum.reduceat(masked_positions, offsets[:-1])[group_ids]
    )
    first_rows = order[is_first][run_offsets(group_ids[is_first])[:-1]]
    repeat_rows = order[np.diff(offsets)[group_ids] > 1 if with_first else ~is_first]
    return np.sort(first_rows), np.sort(repeat_rows)


def _blocks(
    columns: Iterable[np.ndarray], bucket_hashes: np.ndarray, buckets: int
) -> Columns:
    row_buckets = (bucket_hashes % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(row_buckets, kind="stable")
    offsets = run_offsets(row_buckets[order])
    block_buckets = row_buckets[order[offsets[:-1]]].astype(np.int64)
    return block_buckets, *(pack(column[order], offsets) for column in columns)


def _build_confirmed_repeat_blocks(repeats: Occurrences, buckets: int) -> Columns:
    """Pack confirmed duplicates into blocks bucketed by document. Keys are unused and left null."""
    doc_ids, positions = _deduplicate_positions(repeats.doc_ids, repeats.places)
    blocks = _blocks((doc_ids, positions), splitmix64(doc_ids), buckets)
    return *blocks, pa.nulls(len(blocks[0]), pa.binary())


def _places(blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack(blocks["doc_ids"], np.int64)[0], unpack(blocks["places"], np.int32)[0]


def _concatenate(parts: Iterable[Occurrences]) -> Occurrences:
    return Occurrences(*map(np.concatenate, zip(*parts)))
