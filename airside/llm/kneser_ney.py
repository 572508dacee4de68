"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to
one space. Symbols are 16 bits wide, so an n-gram packs into a 64-bit integer with its last symbol
in the most significant bits.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    row_sums,
    unpack,
)
from airside.llm.tables import most_frequent, materialize

ORDER = 4

_SYMBOL_BITS = 16
_SPACE = ord(" ")
_PADDING = ORDER - 1
_SURROGATES = range(0xD800, 0xE000)


def extract_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each symbol (including a trailing space) and per-text offsets."""
    padded = pc.binary_join_element_wise(
        " " * _PADDING, texts.cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        unpack(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbols = _build_symbol_table()[code_points]
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    counts = row_sums(keep_mask, offsets, np.int64)
    keep_mask[offsets[:-1, None] + np.arange(_PADDING)] = True
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(
        len(symbols) - _PADDING, "<u8", symbols, strides=symbols.itemsize
    )
    return ngrams[
        concat_ranges(lengths_to_offsets(counts + _PADDING)[:-1], counts)
    ], lengths_to_offsets(counts)


class CharacterModel:
    """A character model for one language, built from the counts of its distinct n-grams.

    ``counts`` may have multiple columns, one per model variant. All variants share the same keys.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders: dict[int, tuple[_HashLookup, _HashLookup]] = {}
        counts = np.column_stack([counts])
        self.is_trained = counts.any(axis=0)
        for order in range(ORDER, 0, -1):
            discounts = _discount(
                np.sum(counts == 1, axis=0), np.sum(counts == 2, axis=0)
            )
            _, context_ids = np.unique(_contexts(ngrams, order), return_inverse=True)
            discounted_probs = np.maximum(counts - discounts, 0)
            discounted_probs /= np.maximum(_group_sums(context_ids, counts), 1)[
                context_ids
            ]
            self._set_order(order, ngrams, discounted_probs)
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, suffix_ids = np.unique(
                ngrams >> np.uint64(_SYMBOL_BITS), return_inverse=True
            )
            counts = _group_sums(suffix_ids, counts > 0)

    def probabilities(
        self, ngrams: np.ndarray, variants: int | slice = 0
    ) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context.

        If ``variants`` is a slice, the result has one column per variant.
        """
        probabilities = np.float64(2.0**-_SYMBOL_BITS)
        for order, (prob_lookup, backoff_lookup) in sorted(self._orders.items()):
            suffixes = ngrams >> np.uint64(_SYMBOL_BITS * (ORDER - order))
            probabilities *= backoff_lookup.find(_contexts(suffixes, order), variants)
            probabilities += prob_lookup.find(suffixes, variants)
        return probabilities

    def _set_order(
        self, order: int, ngrams: np.ndarray, discounted_probs: np.ndarray
    ) -> None:
        contexts, context_ids = np.unique(_contexts(ngrams, order), return_inverse=True)
        backoff_weights = np.maximum(
            1 - _group_sums(context_ids, discounted_probs), np.finfo(float).eps
        )
        prob_lookup = _HashLookup(ngrams, discounted_probs, absent=0)
        self._orders[order] = prob_lookup, _HashLookup(
            contexts, backoff_weights, absent=1
        )


def build_character_models(
    counts_df: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Build one model per ``lang`` from a materialized table with a count ``n`` for each ``ngram``.

    Extra count columns define additional variants. If the table exceeds ``max_ngrams`` rows, the
    rarest n-grams of the largest languages are pruned. Discounts, context totals and continuation
    counts still use all rows, and pruned probability mass goes to the next lower order.
    """
    count_cols = counts_df.drop("lang", "ngram").columns
    lang_totals = sorted(
        counts_df.groupBy("lang").agg(F.count("*"), *map(F.sum, count_cols)).collect()
    )
    lang_sizes = {lang: size for lang, size, *_ in lang_totals}
    if sum(lang_sizes.values()) <= max_ngrams:
        table = counts_df.toArrow()
        return {
            lang: CharacterModel(*_get_language_arrays(table, lang, count_cols))
            for lang in lang_sizes
        }

    models = {}
    for lang, _, *variant_totals in lang_totals:
        models[lang] = CharacterModel(
            np.zeros(0, np.uint64), np.zeros((0, len(count_cols)))
        )
        models[lang].is_trained = np.array(variant_totals) > 0
    max_per_lang = _max_ngrams_per_language(list(lang_sizes.values()), max_ngrams)
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            suffix = F.shiftrightunsigned("ngram", _SYMBOL_BITS).alias("ngram")
            continuation_counts = (
                F.count_if(F.col(name) > 0).alias(name) for name in count_cols
            )
            counts_df = materialize(
                counts_df.groupBy("lang", suffix).agg(*continuation_counts)
            )
        table = _top_ngram_probabilities(
            counts_df, order, count_cols, max_per_lang
        ).toArrow()
        for lang, model in models.items():
            model._set_order(order, *_get_language_arrays(table, lang, count_cols))
    return models


def _max_ngrams_per_language(sizes: Sequence[int], budget: int) -> int:
    """Return the highest per-language cap within the budget, reallocating small languages' unused quota."""
    cum_sizes = lengths_to_offsets(np.sort(sizes))[:-1]
    return int(np.max((budget - cum_sizes) // np.arange(len(sizes), 0, -1)))


def _top_ngram_probabilities(
    counts_df: DataFrame, order: int, count_cols: Sequence[str], max_per_lang: int
) -> DataFrame:
    """Return each language's most frequent n-grams of one order with discounted conditional probabilities."""
    context = F.col("ngram").bitwiseAND((1 << _SYMBOL_BITS * (order - 1)) - 1)
    with_context_df = counts_df.withColumn("context", context)
    totals_df = with_context_df.groupBy("lang", "context").agg(
        F.array(*map(F.sum, count_cols)).alias("totals")
    )
    discount_exprs = (
        _discount(F.count_if(F.col(name) == 1), F.count_if(F.col(name) == 2))
        for name in count_cols
    )
    discounts_df = counts_df.groupBy("lang").agg(
        F.array(*discount_exprs).alias("discounts")
    )
    prob_exprs = {
        name: F.greatest(F.col(name) - F.col("discounts")[i], F.lit(0))
        / F.greatest(F.col("totals")[i], F.lit(1))
        for i, name in enumerate(count_cols)
    }
    top_ngrams_df = most_frequent(with_context_df, max_per_lang, by=["lang"]).join(
        totals_df, ["lang", "context"]
    )
    return (
        top_ngrams_df.join(discounts_df, "lang")
        .withColumns(prob_exprs)
        .select("lang", "ngram", *count_cols)
    )


def _get_language_arrays(
    table: pa.Table, lang: str, value_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    lang_table = table.filter(pc.field("lang") == lang)
    columns = [lang_table[name].to_numpy() for name in value_cols]
    return lang_table["ngram"].to_numpy().view(np.uint64), np.column_stack(columns)


class _HashLookup:
    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: float):
        hashes = splitmix64(keys)
        self._hashes = SortedHashIndex(np.sort(hashes))
        self._values = np.full((len(keys) + 1, values.shape[1]), absent, np.float32)
        self._values[self._hashes.find(hashes)] = values

    def find(self, keys: np.ndarray, columns: int | slice) -> np.ndarray:
        return self._values[self._hashes.find(splitmix64(keys)), columns]


def _discount(num_singletons, num_doubletons):
    return (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)


def _group_sums(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_ids, column) for column in values.T])


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * (order - 1)) - 1)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters and marks beyond 16 bits share the unused surrogate range."""
    table = np.full(sys.maxunicode + 1, _SPACE, "<u2")
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                _SURROGATES[lower % len(_SURROGATES)]
                if lower >> _SYMBOL_BITS
                else lower
            )
    return table
