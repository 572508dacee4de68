"""Detect benchmark items in documents, including reformatted or lightly edited copies.

Each item-length window of a document gets a SimHash fingerprint. A multi-index retrieves all items
of that length within a Hamming radius, and these candidates are verified by exact weighted shingle
similarity. Similar texts can fall outside the radius, so any other pair with enough weighted
overlap to score higher is also verified. A window or item is pruned only when its shingle overlap
is too small to affect the result.

The benchmark is broadcast in blocks of bounded size, each of which costs one scan of the documents.
The multi-index uses far more memory than the items, so it is not broadcast: each batch of documents
builds its own from the few items it could contain.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    unpack,
)
from airside.llm.simhash import HammingIndex, compute_simhashes
from airside.llm.tables import prepare_id_filter
from airside.llm.tasks import (
    BatchIterator,
    Columns,
    map_partitions,
    slice_batches,
    select_id_and_text,
    sanitize_text,
)
from airside.llm.words import Words

ITEMS_PER_BLOCK = 500_000
BYTES_PER_BLOCK = 16 << 20
ITEMS_PER_INDEX = 1_000

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word bigint"
_WINDOWS_PER_BATCH = 50_000
_MAX_WORD_WEIGHT = 12
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items by similarity.

    Case and punctuation are ignored. Shingles are weighted by the byte length of their words, since
    long words are rare, and similarity is the weighted Jaccard index of the two multisets. Windows
    within ``radius`` are verified first; it affects neither the matches nor their similarity.
    """

    shingle_words: int = 3
    least_similarity: float = 0.5
    radius: int = 19


def find_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the best window for each matching pair of document row and benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``similarity`` and ``first_word``.

    Texts and items that are null or have no words never match. An item shorter than a shingle must
    match the entire text. A text shorter than an item is treated as a single window. Benchmark
    items are deduplicated.
    """
    texts_df = select_id_and_text(documents_df)
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    num_items, total_bytes = items_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_blocks = max(
        1,
        math.ceil(num_items / items_per_block),
        math.ceil((total_bytes or 0) / BYTES_PER_BLOCK),
    )

    def match_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        broadcast_block = documents_df.sparkSession.sparkContext.broadcast(
            _ItemBlock(block_items, config)
        )
        return map_partitions(
            texts_df,
            lambda batches: broadcast_block.value.match(batches),
            _MATCH_SCHEMA,
        )

    return reduce(lambda acc, df: acc.union(df), map(match_block, range(num_blocks)))


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest ``similarity`` (or 0) per row.

    Rows with the same ID get the same result. Null IDs are treated as equal.
    """
    match_stats_df = (
        find_benchmark_items(documents_df, benchmark_df, config)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n"),
            F.max("similarity").alias("best"),
        )
    )
    ids_df = documents_df.select(F.col("doc_id").cast("bigint"))
    return ids_df.join(
        match_stats_df, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    ).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.zeroifnull("n").alias("n_items"),
        F.zeroifnull("best").alias("similarity"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    matched_ids_df = prepare_id_filter(
        find_benchmark_items(documents_df, benchmark_df, config)
    )
    return documents_df.join(
        matched_ids_df,
        documents_df["doc_id"].eqNullSafe(matched_ids_df["doc_id"]),
        "anti",
    )


class _Shingles(NamedTuple):
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "_Shingles":
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        data, text_offsets = unpack(
            pc.replace_substring_regex(casefolded, r"[^\0-\x7f\pL\pM\pN]", " ")
        )
        normalized = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        words = Words.of(pack(normalized, text_offsets).view(pa.string()))
        hashes, offsets = words.shingles(shingle_words)
        cum_weights = lengths_to_offsets(
            np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT)
        )
        starts = concat_ranges(words.bounds[:-1], np.diff(offsets))
        ends = np.minimum(
            starts + shingle_words, np.repeat(words.bounds[1:], np.diff(offsets))
        )
        return cls(hashes, cum_weights[ends] - cum_weights[starts], offsets)

    def take(self, rows: np.ndarray) -> "_Shingles":
        counts = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], counts)
        return _Shingles(
            self.hashes[indices], self.weights[indices], lengths_to_offsets(counts)
        )

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in ``[start, end)``."""
        totals, span = Counter(), slice(start, end)
        for shingle, weight in zip(
            self.hashes[span].tolist(), self.weights[span].tolist()
        ):
            totals[shingle] += weight
        return totals


class _ItemBlock:
    """Shingles for a block of benchmark items small enough to broadcast."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].combine_chunks()
        self._items = _Shingles.of(items["text"].combine_chunks(), config.shingle_words)
        unique_hashes, hash_indices = np.unique(self._items.hashes, return_inverse=True)
        self._known = SortedHashIndex(unique_hashes)
        self._places = hash_indices.astype(np.int32)
        self._weights = row_sums(self._items.weights, self._items.bounds)

    def match(self, batches: BatchIterator) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            doc_shingles = _Shingles.of(batch["text"], self._matching.shingle_words)
            candidates = self._possible_items(doc_shingles)
            for start in range(0, len(candidates), ITEMS_PER_INDEX):
                chunk = candidates[start : start + ITEMS_PER_INDEX]
                index = _ItemIndex(self._items.take(chunk), self._matching)
                rows, items, *match_columns = index.match(doc_shingles)
                yield batch["doc_id"].take(rows), self._ids.take(
                    chunk[items]
                ), *match_columns

    def _possible_items(self, doc_shingles: _Shingles) -> np.ndarray:
        """Return the indices of items with enough weighted overlap with the whole batch to match."""
        is_present = np.zeros(len(self._known) + 1, bool)
        is_present[self._known.find(doc_shingles.hashes)] = True
        _, weights, offsets = self._items
        overlap = row_sums(weights * is_present[self._places], offsets, np.int64)
        meets_threshold = overlap >= self._matching.least_similarity * self._weights
        return np.flatnonzero(meets_threshold & (overlap > 0))


class _ItemIndex:
    """SimHash index of benchmark items, grouped by length. Each item must have at least one word."""

    def __init__(self, item_shingles: _Shingles, config: MatchConfig):
        self._matching = config
        self._items = item_shingles
        hashes, weights, offsets = item_shingles
        self._known = SortedHashIndex(np.unique(hashes))
        self._sizes, size_classes = np.unique(np.diff(offsets), return_inverse=True)
        self._size_of = size_classes
        self._weights = row_sums(weights, offsets)
        self._places = self._known.find(hashes)
        self._lightest = np.full(len(self._sizes), np.inf)
        np.minimum.at(self._lightest, size_classes, self._weights)
        fingerprints = compute_simhashes(hashes, weights, offsets[:-1], offsets[1:])
        self._index = HammingIndex(fingerprints, size_classes, config.radius)

    def match(self, doc_shingles: _Shingles) -> Columns:
        """Return the row, item, similarity and word offset of each matching pair's best window."""
        best_scores, word_offsets = {}, {}
        for rows, starts, ends, size_classes in self._windows(doc_shingles):
            fingerprints = compute_simhashes(
                doc_shingles.hashes, doc_shingles.weights, starts, ends
            )
            neighbors = zip(*self._index.search(fingerprints, size_classes), repeat(1))
            for window, item, upper_bound in chain(
                neighbors, self._sharing(doc_shingles, starts, ends, size_classes)
            ):
                row, start = rows[window], starts[window]
                if (best_score := best_scores.get((row, item), 0)) >= upper_bound:
                    continue
                similarity = self._similarity(
                    doc_shingles.bag(start, ends[window]), item
                )
                if (
                    similarity > best_score
                    and similarity >= self._matching.least_similarity
                ):
                    best_scores[row, item], word_offsets[row, item] = (
                        similarity,
                        start - doc_shingles.bounds[row],
                    )
        rows, items = np.array(list(best_scores), np.int64).reshape(-1, 2).T
        return rows, items, list(best_scores.values()), list(word_offsets.values())

    def _windows(self, doc_shingles: _Shingles) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate windows as row, start, end and size class arrays."""
        threshold = self._matching.least_similarity
        offsets = doc_shingles.bounds
        is_indexed = self._known.find(doc_shingles.hashes) < len(self._known)
        cum_weights = lengths_to_offsets(doc_shingles.weights)
        cum_overlap = lengths_to_offsets(doc_shingles.weights * is_indexed)
        max_size = self._sizes.max()
        lookahead_overlap = (
            np.pad(cum_overlap, (0, max_size), "edge")[max_size:] - cum_overlap
        )
        candidate_starts = np.flatnonzero(
            lookahead_overlap[:-1] >= threshold * self._lightest.min()
        )

        step = max(1, _WINDOWS_PER_BATCH // len(self._sizes))
        for batch_start in range(0, len(candidate_starts), step):
            starts = candidate_starts[batch_start : batch_start + step, None]
            rows = np.searchsorted(offsets, starts, "right") - 1
            ends = np.minimum(starts + self._sizes, offsets[rows + 1])
            is_complete = (ends - starts == self._sizes) | (starts == offsets[rows])
            min_union = np.maximum(
                cum_weights[ends] - cum_weights[starts], self._lightest
            )
            max_overlap = cum_overlap[ends] - cum_overlap[starts]
            indices, size_classes = np.nonzero(
                is_complete & (max_overlap >= threshold * min_union)
            )
            yield rows[indices, 0], starts[indices, 0], ends[
                indices, size_classes
            ], size_classes

    def _sharing(
        self,
        doc_shingles: _Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        size_classes: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each candidate window-item pair with an upper bound on its similarity."""
        in_item = np.zeros(len(self._known) + 1, bool)
        for size_class in np.unique(size_classes):
            windows = np.flatnonzero(size_classes == size_class)
            # Starts and ends are sorted, so each window only adds positions past the previous end.
            disjoint_starts = np.maximum(
                starts[windows], np.append(0, ends[windows[:-1]])
            )
            covered = concat_ranges(disjoint_starts, ends[windows] - disjoint_starts)
            local_starts, local_ends = np.searchsorted(
                covered, [starts[windows], ends[windows]]
            )
            hash_indices = self._known.find(doc_shingles.hashes[covered])
            weights = doc_shingles.weights[covered]
            cum_weights = lengths_to_offsets(weights)
            window_weights = cum_weights[local_ends] - cum_weights[local_starts]
            for item in np.flatnonzero(self._size_of == size_class):
                item_hash_indices = self._places[
                    slice(*self._items.bounds[item : item + 2])
                ]
                in_item[item_hash_indices] = True
                cum_overlap = lengths_to_offsets(weights * in_item[hash_indices])
                in_item[item_hash_indices] = False
                overlap = np.minimum(
                    cum_overlap[local_ends] - cum_overlap[local_starts],
                    self._weights[item],
                )
                upper_bounds = overlap / (
                    window_weights + self._weights[item] - overlap
                )
                candidates = np.flatnonzero(
                    upper_bounds >= self._matching.least_similarity
                )
                ranked = candidates[
                    np.argsort(-upper_bounds[candidates], kind="stable")
                ]
                yield from zip(windows[ranked], repeat(item), upper_bounds[ranked])

    def _similarity(self, window_bag: Counter, item: int) -> float:
        item_bag = self._items.bag(*self._items.bounds[item : item + 2])
        return (window_bag & item_bag).total() / (window_bag | item_bag).total()
