"""Passage-level deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo a
period. For any two positions, a common shift smaller than the period moves both onto the cover.
Two identical windows therefore share an *anchor*: an n-gram that starts on the cover and is
``period - 1`` words shorter than the window. Only anchors are compared across the whole corpus.
Matching anchors are expanded to their enclosing windows, which are compared to confirm duplicates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import concat_ranges, row_indices, row_sums
from airside.llm.repeats import Occurrences, repeated_places
from airside.llm.tasks import Columns, map_slices, select_id_and_text
from airside.llm.words import Words, hash_shingles

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

# Shorter anchors would produce too many chance matches.
MIN_ANCHOR_WORDS = 8
TEXT_BYTES_PER_BUCKET = 16 << 20


def remove_repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    A word is removed if it is in a window of ``window_words`` words that also occurs earlier, in a
    document with a smaller id or in the same document. Words are compared without normalization,
    using 64-bit hashes within size-bounded buckets. Remaining words are joined with single spaces.

    Null text counts as zero words. Rows with a null id are excluded from duplicate matching.
    Rows that share an id are treated as one document: matches at the same position do not count as
    duplicates, and the same positions are removed from each row.

    The input should be a materialized table. It is scanned several times, and row order must be
    deterministic when tasks are retried after executor loss.
    """
    texts_df = select_id_and_text(documents)
    cover = _DifferenceCover(window_words)
    with_id_df = texts_df.filter(F.col("doc_id").isNotNull())
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallelism, math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET))

    # An anchor hash collision only adds verification work, so 32-bit keys are enough.
    anchors_df = repeated_places(
        with_id_df, cover.anchors, buckets, np.uint32, with_first=True
    )
    candidates_df = with_id_df.join(anchors_df, "doc_id").sortWithinPartitions("doc_id")
    windows_df = repeated_places(
        candidates_df, cover.windows, buckets, np.uint64, with_first=False
    )
    # This ordering lets both joins reuse a single shuffle of the texts.
    marked_df = texts_df.filter(F.col("doc_id").isNull()).unionByName(
        with_id_df.join(windows_df, "doc_id", "left"), allowMissingColumns=True
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return map_slices(marked_df, cover.cut, schema)


@dataclass(frozen=True)
class _DifferenceCover:
    window_words: int

    def __post_init__(self):
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")

    @property
    def period(self) -> int:
        max_period = max(1, self.window_words - MIN_ANCHOR_WORDS + 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    def anchors(self, batch: pa.RecordBatch) -> tuple[Occurrences, np.ndarray]:
        words = Words.of(batch["text"])
        anchor_size = self.window_words - self.period + 1
        rows = row_indices(words.bounds)
        positions = concat_ranges(0, words.counts).astype(np.int32)
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]
        starts = np.flatnonzero(
            on_cover & (positions + anchor_size <= words.counts[rows])
        )
        keys = hash_shingles(words.hashes(), starts, anchor_size)
        doc_ids = batch["doc_id"].to_numpy()[rows[starts]]
        return Occurrences(doc_ids, positions[starts], keys), keys >> np.uint64(32)

    def windows(self, batch: pa.RecordBatch) -> tuple[Occurrences, np.ndarray]:
        """Hash every window that contains an anchor listed in the ``places`` column."""
        words = Words.of(batch["text"])
        window_size = self.window_words
        rows, anchors = _locate_marked_words(batch, words)
        range_starts = np.maximum(anchors - self.period + 1, words.bounds[rows])
        range_ends = np.minimum(anchors, words.bounds[rows + 1] - window_size) + 1
        starts = np.flatnonzero(_coverage_mask(range_starts, range_ends, words))
        rows = row_indices(words.bounds)[starts]
        hashes = words.hashes()
        occurrences = Occurrences(
            batch["doc_id"].to_numpy()[rows],
            (starts - words.bounds[rows]).astype(np.int32),
            hash_shingles(hashes, starts, window_size),
        )
        return occurrences, hash_shingles(hashes, starts, window_size, seed=1)

    def cut(self, batch: pa.RecordBatch) -> Columns:
        """Remove the windows whose start positions are listed in the ``places`` column."""
        words = Words.of(batch["text"])
        rows, starts = _locate_marked_words(batch, words)
        ends = np.minimum(starts + self.window_words, words.bounds[rows + 1])
        is_removed = _coverage_mask(starts, ends, words)
        n_removed = row_sums(is_removed, words.bounds, np.int64)
        return batch["doc_id"], words.counts, n_removed, words.joined(~is_removed)


def _locate_marked_words(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and batch-wide word index of each position in ``places``."""
    rows = batch["places"].value_parent_indices().to_numpy()
    return rows, words.bounds[rows] + batch["places"].flatten().to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, words: Words) -> np.ndarray:
    """Return a boolean mask of the words covered by any ``[start, end)`` range."""
    non_empty = starts < ends
    length = len(words.starts) + 1
    deltas = np.bincount(starts[non_empty], minlength=length) - np.bincount(
        ends[non_empty], minlength=length
    )
    return np.cumsum(deltas[:-1]) > 0
