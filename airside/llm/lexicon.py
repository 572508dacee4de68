"""Distributed lookup of word counts and classes for tokenized texts.

The vocabulary stays in a DataFrame, so it can be any size. Only the most frequent words are
broadcast, and the rest are looked up with a join. Those words are rare, so none is a hot key.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import (
    SortedHashIndex,
    to_list_array,
    pack,
    row_indices,
    row_sums,
    unpack,
)
from airside.llm.tables import most_frequent, materialize
from airside.llm.tasks import Columns, map_slices
from airside.llm.word_classes import END_CLASS, RARE_CLASS
from airside.llm.words import Words

# Words are identified by their 64-bit hashes. This sentinel marks the end of a text.
END_TOKEN = 0


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes, with an end token after each text, and text offsets."""
    words = Words.lower_cased(texts)
    tokens = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary split into a broadcast ``head`` of frequent words and a distributed ``tail``."""

    head: "Broadcast[_Head]"
    tail: DataFrame

    @classmethod
    def of(cls, words: DataFrame, max_broadcast_words: int) -> "Lexicon":
        """Build a lexicon from a materialized table of ``word``, count ``n`` and ``word_class``."""
        is_end = F.col("word") == END_TOKEN
        frequent_words = most_frequent(words.filter(~is_end), max_broadcast_words)
        head = words.filter(is_end).unionByName(frequent_words).toArrow()
        counts = head.filter(pc.field("word") != END_TOKEN)["n"].to_numpy()
        is_below_cutoff = F.col("n") < int(counts.min(initial=np.iinfo(np.int64).max))
        broadcast_head = words.sparkSession.sparkContext.broadcast(
            _FrequentWordTable(head)
        )
        return cls(broadcast_head, words.filter(~is_end & is_below_cutoff))

    def for_classes_only(self) -> "Lexicon":
        """Drop rare-class tail words to shrink the join, as unknown words default to that class."""
        return replace(self, tail=self.tail.filter(F.col("word_class") != RARE_CLASS))

    def look_up(self, texts: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_known`` and ``log_counts``, the sum of log10(n + 1).

        Use :func:`token_classes` to decode the other two columns, ``classes`` and ``corrections``.
        """
        head = self.head
        head_results = map_slices(
            texts,
            lambda batch: (batch["doc_id"], *head.value.look_up(batch["text"])),
            "doc_id bigint, n_known bigint, log_counts double, classes binary,"
            " others array<struct<place int, word bigint>>",
        )
        indexed_df = materialize(
            head_results.withColumn("row", F.monotonically_increasing_id())
        )
        correction = F.when(
            F.col("word_class") != RARE_CLASS, F.struct("place", "word_class")
        )
        tail_results = (
            indexed_df.select("row", F.inline("others"))
            .join(self.tail, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_joined"),
                # Sum as decimals so the result does not depend on row order.
                F.sum(F.log10(F.col("n") + 1).cast("decimal(18,14)"))
                .cast("double")
                .alias("gain"),
                F.collect_list(correction).alias("corrections"),
            )
        )
        return indexed_df.join(tail_results, "row", "left").select(
            "doc_id",
            (F.col("n_known") + F.zeroifnull("n_joined")).alias("n_known"),
            (F.col("log_counts") + F.zeroifnull("gain")).alias("log_counts"),
            "classes",
            "corrections",
        )


def token_classes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch of :meth:`Lexicon.look_up` results into token classes and row offsets."""
    classes, offsets = unpack(batch["classes"])
    rows = batch["corrections"].value_parent_indices().to_numpy()
    positions, corrected_classes = (
        field.to_numpy() for field in batch["corrections"].flatten().flatten()
    )
    classes = classes.copy()
    classes[offsets[rows] + positions] = corrected_classes
    return classes, offsets


class _FrequentWordTable:
    """In-memory word lookup table. Each value array ends with a default for unmatched words."""

    def __init__(self, words: pa.Table):
        hashes = words["word"].to_numpy().view(np.uint64)
        order = hashes.argsort()
        self._words = SortedHashIndex(hashes[order])
        self._log_counts = np.log10(np.append(words["n"].to_numpy()[order], 0) + 1)
        self._classes = np.append(
            words["word_class"].to_numpy()[order], RARE_CLASS
        ).astype("u1")

    def look_up(self, texts: pa.Array) -> Columns:
        hashes, offsets = tokenize(texts)
        word_indices = self._words.find(hashes)
        unmatched_indices = np.flatnonzero(word_indices == len(self._words))
        unmatched_offsets = np.searchsorted(unmatched_indices, offsets)
        positions = (
            unmatched_indices - offsets[row_indices(unmatched_offsets)]
        ).astype(np.int32)
        unmatched_tokens = pa.record_batch(
            {"place": positions, "word": hashes[unmatched_indices].view(np.int64)}
        )
        return (
            np.diff(offsets) - np.diff(unmatched_offsets),
            row_sums(self._log_counts[word_indices], offsets),
            pack(self._classes[word_indices], offsets),
            to_list_array(unmatched_tokens.to_struct_array(), unmatched_offsets),
        )
