"""Perplexity under a class-based n-gram model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(token | class). Each text is tokenized
into ASCII-lowercased words followed by an end-of-text token.

Counts are computed over the full training set. The vocabulary size is unbounded, and every
sufficiently frequent word is assigned a class based on its own neighbours.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm import word_classes
from airside.llm.arrays import SortedHashIndex, row_sums, run_offsets
from airside.llm.lexicon import END_TOKEN, Lexicon, token_classes, tokenize
from airside.llm.tables import materialize
from airside.llm.tasks import (
    BATCH_BYTES,
    BatchIterator,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    select_id_and_text,
)
from airside.llm.word_classes import END_CLASS, NUM_FIXED_CLASSES, RARE_CLASS

# The low byte of a word's hash is replaced by its neighbour's side (left or right) and class.
_NEIGHBOUR_BITS = 0xFF
_MAX_CLASSES = 128

_TOKENS_PER_SLICE = 1 << 18
_PRIOR_WEIGHTS = 2.0 ** np.arange(-2, 17)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Parameters that control the model size.

    Classes are learned by full exchange clustering passes over the ``seed_words`` most frequent
    words. All other words are then assigned in one parallel exchange step. Words seen fewer than
    ``least_count`` times stay in the rare class, where each still has its own probability.
    ``broadcast_words`` trades memory against shuffle volume and does not affect results.
    """

    order: int = 3
    classes: int = 48
    seed_words: int = 600
    least_count: int = 20
    broadcast_words: int = 500_000

    def __post_init__(self):
        if not NUM_FIXED_CLASSES < self.classes <= _MAX_CLASSES:
            raise ValueError(
                f"there must be {NUM_FIXED_CLASSES + 1} to {_MAX_CLASSES} classes"
            )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Its ``words`` table is valid for the lifetime of the Spark application.

    A word seen ``n`` times has the probability ``(n + 1) / masses[word_class]`` within its class.
    """

    train_tokens: int
    distinct_tokens: int
    words: DataFrame
    lexicon: Lexicon
    masses: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
    ) -> "ClassModel":
        """Train on every ``text``, including duplicates. Empty input gives an empty vocabulary."""
        order, num_classes = config.order, config.classes
        texts = select_id_and_text(documents.withColumn("doc_id", F.lit(None)))
        vocabulary = materialize(
            _count_keys(texts, lambda words: words).toDF("word", "n")
        )
        words = materialize(_assign_word_classes(vocabulary, texts, config))
        lexicon = Lexicon.of(words, config.broadcast_words)

        token_counts, class_sizes = np.zeros((2, num_classes), np.int64)
        for class_id, *totals in (
            words.groupBy("word_class").agg(F.sum("n"), F.count("*")).collect()
        ):
            token_counts[class_id], class_sizes[class_id] = totals
        # Reserve mass for the unknown word in the rare class, and for the end token even if unseen.
        masses = token_counts + class_sizes
        masses[RARE_CLASS] += 1
        masses[END_CLASS] = token_counts[END_CLASS] + 1

        def extract_class_ngrams(batches: BatchIterator) -> Iterator[np.ndarray]:
            for batch in slice_batches(batches, _TOKENS_PER_SLICE, "classes"):
                yield _encode_ngrams(token_classes(batch)[0], order, num_classes)

        classes_df = (
            lexicon.for_classes_only().look_up(texts).select("classes", "corrections")
        )
        ngram_counts = _count_cells(
            classes_df, extract_class_ngrams, (num_classes,) * order
        )
        transitions = _estimate_transition_probabilities(
            ngram_counts, masses / masses.sum()
        )
        return cls(
            int(token_counts.sum()),
            int(class_sizes.sum()),
            words,
            lexicon,
            masses,
            transitions,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row independently, regardless of its id. A null text has only the end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        probability), ``base_score`` (the same under an add-one unigram model) and ``perplexity``.
        """
        log_factors = self.transitions / np.maximum(self.masses, 1)
        np.log10(log_factors, out=log_factors, where=self.masses > 0)
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            classes, offsets = token_classes(batch)
            ngram_indices = _encode_ngrams(classes, log_factors.ndim, len(log_factors))
            n_tokens = np.diff(offsets)
            log_counts = batch["log_counts"].to_numpy()
            return (
                batch["doc_id"],
                n_tokens,
                batch["n_known"],
                log_counts - n_tokens * log_total,
                log_counts + row_sums(log_factors.take(ngram_indices), offsets),
            )

        encoded_df = self.lexicon.look_up(select_id_and_text(documents))
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        scored_df = map_slices(
            encoded_df, score_batch, schema, _TOKENS_PER_SLICE, "classes"
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


class _SeedVocabulary:
    """Maps seed words to ids by frequency rank, after reserved ids for end and non-seed tokens."""

    def __init__(self, ranked_words: np.ndarray):
        self.count = NUM_FIXED_CLASSES + len(ranked_words)
        self.words = np.append(END_TOKEN, ranked_words).view(np.uint64)
        word_ids = np.append(END_CLASS, np.arange(NUM_FIXED_CLASSES, self.count))
        self._sorted = SortedHashIndex(np.sort(self.words))
        self._numbers = np.append(word_ids[self.words.argsort()], RARE_CLASS)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        return self._numbers[self._sorted.find(words)]

    def bigram_cells(self, batches: BatchIterator) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            yield _encode_ngrams(
                self.numbers(tokenize(batch["text"])[0]), 2, self.count
            )


def _assign_word_classes(
    vocabulary: DataFrame, texts: DataFrame, config: LanguageModelConfig
) -> DataFrame:
    """Add a ``word_class`` column to the vocabulary."""
    num_classes = config.classes
    eligible_words = vocabulary.filter(
        (F.col("word") != END_TOKEN) & (F.col("n") >= config.least_count)
    )
    ranked_words = (
        eligible_words.orderBy(F.desc("n"), "word").limit(config.seed_words).toArrow()
    )
    seeds = _SeedVocabulary(ranked_words["word"].to_numpy())
    bigram_counts = _count_cells(texts, seeds.bigram_cells, (seeds.count, seeds.count))
    seed_classes = word_classes.run_exchange_clustering(bigram_counts, num_classes)

    def build_neighbour_keys(words: np.ndarray) -> np.ndarray:
        # Every text ends with the end token, so np.roll gives the first word the correct neighbour.
        class_ids = seed_classes[seeds.numbers(words)]
        hash_prefixes = words.view(np.int64) & ~_NEIGHBOUR_BITS
        is_unassigned = class_ids == RARE_CLASS
        left_keys = hash_prefixes + np.roll(class_ids, 1)
        right_keys = hash_prefixes + num_classes + np.roll(class_ids, -1)
        return np.append(left_keys[is_unassigned], right_keys[is_unassigned])

    class_bigram_counts = word_classes.count_class_bigrams(
        bigram_counts, seed_classes, num_classes
    )
    non_seed_assignments = _exchange_step(
        eligible_words, _count_keys(texts, build_neighbour_keys), class_bigram_counts
    )
    seed_assignments = [
        seeds.words.view(np.int64),
        seed_classes[seeds.numbers(seeds.words)],
    ]
    assignments = non_seed_assignments.union(
        texts.sparkSession.createDataFrame(
            pa.table(seed_assignments, non_seed_assignments.columns)
        )
    )
    return vocabulary.join(assignments, "word", "left").fillna(
        {"word_class": RARE_CLASS}
    )


def _exchange_step(
    words: DataFrame, neighbour_counts: DataFrame, class_bigram_counts: np.ndarray
) -> DataFrame:
    """Return the best ``word_class`` for each ``word`` that has neighbour counts."""

    def assign_best_classes(batches: BatchIterator) -> Iterator[Columns]:
        for batch in batches:
            rows = batch["neighbours"].value_parent_indices().to_numpy()
            cols, values = (
                field.to_numpy() for field in batch["neighbours"].flatten().flatten()
            )
            counts = np.zeros((len(batch), 2 * len(class_bigram_counts)))
            counts[rows, cols] = values
            yield batch["word"], word_classes.find_best_classes(
                *np.hsplit(counts, 2), class_bigram_counts
            )

    # The collected list is bounded: each word has at most one entry per side and class.
    entry = F.struct(F.col("key").bitwiseAND(_NEIGHBOUR_BITS), "n")
    hash_prefixes = words.select(
        "word", F.col("word").bitwiseAND(~_NEIGHBOUR_BITS).alias("stem")
    )
    neighbours_by_word = (
        neighbour_counts.withColumn("stem", F.col("key").bitwiseAND(~_NEIGHBOUR_BITS))
        .join(hash_prefixes, "stem")
        .groupBy("stem", "word")
        .agg(F.collect_list(entry).alias("neighbours"))
    )
    return map_partitions(
        neighbours_by_word, assign_best_classes, "word bigint, word_class bigint"
    )


def _count_keys(
    texts: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each 64-bit ``key`` that ``key_fn`` derives from the tokens, with its count ``n``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        key_chunks = [
            key_fn(tokenize(chunk["text"])[0]) for chunk in slice_batches([batch])
        ]
        keys = np.sort(np.concatenate(key_chunks))
        offsets = run_offsets(keys)
        return keys[offsets[:-1]].view(np.int64), np.diff(offsets)

    partial_counts = map_slices(texts, count_batch, "key bigint, n bigint", BATCH_BYTES)
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _count_cells(
    df: DataFrame,
    index_fn: Callable[[BatchIterator], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count the flat indices yielded by ``index_fn`` into a dense array of fixed ``shape``."""
    size = math.prod(shape)

    def count_partition(batches: BatchIterator) -> Iterator[Columns]:
        counts = np.zeros(size, np.int64)
        for indices in index_fn(batches):
            np.add.at(counts, indices, 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(df, count_partition, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    dense_counts = np.zeros(size)
    dense_counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return dense_counts.reshape(shape)


def _encode_ngrams(symbols: np.ndarray, order: int, base: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer, left-padding texts with end tokens."""
    encoded = symbols.astype(np.int64)
    previous = np.roll(symbols, 1)
    for lag in range(1, order):
        encoded += previous * np.int64(base**lag)
        previous = np.where(previous == END_CLASS, END_CLASS, np.roll(symbols, lag + 1))
    return encoded


def _estimate_transition_probabilities(
    ngram_counts: np.ndarray, unigram_probs: np.ndarray
) -> np.ndarray:
    """Estimate P(class | history), smoothed by interpolating with the next lower-order model.

    The weight of the lower-order prior is chosen to maximize the leave-one-out likelihood.
    """
    if ngram_counts.ndim == 1:
        return unigram_probs
    lower_order_probs = _estimate_transition_probabilities(
        ngram_counts.sum(axis=0), unigram_probs
    )
    totals = ngram_counts.sum(axis=-1, keepdims=True)
    is_observed = ngram_counts > 0
    count, prior, total = (
        array[is_observed]
        for array in np.broadcast_arrays(ngram_counts, lower_order_probs, totals)
    )

    def log_likelihood(weight: float) -> float:
        return count @ np.log((count - 1 + weight * prior) / (total - 1 + weight))

    weight = max(_PRIOR_WEIGHTS, key=log_likelihood)
    return (ngram_counts + weight * lower_order_probs) / (totals + weight)
