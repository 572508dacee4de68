"""Language identification using the cross-entropy of per-language character models.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per
character. It is rejected if that value exceeds a threshold calibrated on held-out texts of the
language, as happens for gibberish or an unknown language.

Models memorize their training data, including gibberish. Texts are therefore hashed into folds by
their letters, and each model has one leave-one-fold-out variant per fold to score training texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm.arrays import splitmix64, row_sums
from airside.llm.kneser_ney import (
    CharacterModel,
    build_character_models,
    extract_character_ngrams,
)
from airside.llm.tables import materialize
from airside.llm.tasks import (
    BatchIterator,
    Columns,
    map_partitions,
    slice_batches,
    make_text_udf,
    sanitize_text,
)
from airside.operators.filters import filter_without_pushdown

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang_pred string, score double, cross_entropy double, rejected boolean>"
)
_FOLDS = 10
_COUNT_COLUMNS = ["n", *(f"n_without_{fold}" for fold in range(_FOLDS))]
_OUTLIER_FACTOR = 2
# Three standard deviations of a normal distribution, in median absolute deviations.
_NOISE_DEVIATIONS = 3 * 1.4826
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Limit:
    """A language's rejection threshold in bits per character, which decreases with text length.

    Long texts may exceed the ``median`` by ``margin``, and short texts by ``spread / sqrt(length)``.
    Both are extreme sample quantiles, so ``noise`` adds a tolerance for normal score variation.
    """

    median: float = np.inf
    margin: float = 0
    spread: float = 0
    noise: float = 0

    @classmethod
    def of(cls, scores: pa.Table, false_rejection_rate: float) -> "Limit":
        """Fit a threshold that rejects at most the given fraction of non-outlier held-out texts.

        Outliers score over twice the median plus the noise tolerance and are treated as mislabelled.
        """
        bits, lengths, counts = (
            scores[name].to_numpy() for name in ("bits", "length", "count")
        )
        median = _weighted_quantile(bits, counts, 0.5)
        sqrt_lengths = np.sqrt(lengths)
        residuals = bits - median
        noise = _NOISE_DEVIATIONS * _weighted_quantile(
            np.abs(residuals) * sqrt_lengths, counts, 0.5
        )
        counts = counts * (bits <= _OUTLIER_FACTOR * median + noise / sqrt_lengths)
        margin = _weighted_quantile(
            residuals, counts * lengths, 1 - false_rejection_rate
        )
        return cls(
            median,
            margin,
            _weighted_quantile(
                residuals * sqrt_lengths, counts, 1 - false_rejection_rate
            ),
            noise,
        )

    def at(self, lengths: np.ndarray) -> np.ndarray:
        sqrt_lengths = np.sqrt(lengths)
        return (
            self.median
            + np.maximum(self.margin, self.spread / sqrt_lengths)
            + self.noise / sqrt_lengths
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one character model and rejection threshold per language."""

    models: Mapping[str, CharacterModel]
    limits: Mapping[str, Limit]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        false_rejection_rate: float = 0.001,
        max_ngrams: int = 2_000_000,
    ) -> "LanguageIdentifier":
        """Train on all rows with non-null ``text`` and ``lang``.

        N-grams are counted over all texts, and the ``max_ngrams`` most frequent are kept across all
        models. Each text is then scored with its fold held out, to calibrate a :class:`Limit` per
        language that rejects at most ``false_rejection_rate`` of its texts.
        """
        labelled_df = documents.dropna(subset=["text", "lang"]).select(
            sanitize_text().alias("text"), F.col("lang").cast("string")
        )
        schema = ", ".join(
            ["lang string", *(f"{name} bigint" for name in ["ngram", *_COUNT_COLUMNS])]
        )
        ngram_counts = materialize(
            map_partitions(labelled_df, _count_ngrams, schema)
            .groupBy("lang", "ngram")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        models = build_character_models(ngram_counts, max_ngrams)
        scores = cls(models, {})._held_out_scores(labelled_df)
        return cls(
            models,
            _compute_rejection_thresholds(scores, list(models), false_rejection_rate),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        Each row is classified independently, using only ``text``. The score, from 0 to 1, is the
        confidence in the prediction relative to other languages and to rejection. Ties are broken
        by language name. Texts that are null or have no letters are rejected as ``und``, with a
        score of 0 and a null cross-entropy. If there are no trained models, all other texts are
        also ``und`` but are not rejected.
        """
        prediction = self._verdict(documents.sparkSession)
        output_columns = "lang_pred", "score", "cross_entropy", "rejected"
        return documents.withColumns(
            {name: prediction[name] for name in output_columns}
        )

    def drop_rejected(
        self, documents: DataFrame, learned_from: bool = False
    ) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the rest unchanged.

        Set ``learned_from`` if the models were trained on these rows. Each row is then scored with
        its fold held out, which excludes the row itself and any duplicate that differs only in
        case, digits and punctuation.
        """
        prediction = self._verdict(documents.sparkSession, learned_from)
        return filter_without_pushdown(documents, ~prediction["rejected"])

    def _verdict(self, spark: SparkSession, held_out: bool = False) -> Column:
        broadcast_identifier = spark.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            spark,
            lambda texts: broadcast_identifier.value._judge(texts, held_out),
            _PREDICTION_SCHEMA,
        )
        return predict_udf(sanitize_text())

    def _held_out_scores(self, labelled_df: DataFrame) -> pa.Table:
        """Return the ``count`` of texts grouped by ``lang``, ``length`` and out-of-fold ``bits``."""
        broadcast_identifier = labelled_df.sparkSession.sparkContext.broadcast(self)

        def score_partition(batches: BatchIterator) -> Iterator[Columns]:
            for batch in slice_batches(batches, _SLICE_BYTES):
                entropies, lengths = broadcast_identifier.value._entropies(
                    batch["text"], held_out=True
                )
                bits = pa.array(entropies.min(axis=0), mask=~_has_letter(batch["text"]))
                yield batch["lang"], lengths, bits

        # Skip languages whose texts are all in one fold: holding it out leaves no trained model.
        eligible_languages = [
            lang for lang, model in self.models.items() if model.is_trained.all()
        ]
        texts = labelled_df.filter(F.col("lang").isin(eligible_languages))
        scores = map_partitions(
            texts, score_partition, "lang string, length bigint, bits double"
        ).dropna()
        # Rounding keeps the cardinality low enough for exact percentiles over any number of texts.
        length_bucket = F.pow(2, F.round(F.log2("length"), 1)).alias("length")
        return (
            scores.groupBy("lang", length_bucket, F.round("bits", 2).alias("bits"))
            .count()
            .toArrow()
        )

    def _entropies(
        self, texts: pa.Array, held_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text (inf if untrained), and text lengths."""
        ngrams, offsets = extract_character_ngrams(texts)
        lengths = np.maximum(np.diff(offsets), 1)
        unique_ngrams, indices = _dictionary_encode(ngrams)
        variants = text_variants = 0
        if held_out:
            folds = _assign_folds(ngrams, offsets)
            variants = slice(1, None)
            text_variants = folds + 1
            indices = indices * _FOLDS + np.repeat(folds, np.diff(offsets))
        entropies = np.full((max(1, len(self.models)), len(texts)), np.inf)
        for row, model in zip(entropies, self.models.values()):
            log_probs = row_sums(
                np.log2(model.probabilities(unique_ngrams, variants)).take(indices),
                offsets,
            )
            np.divide(
                log_probs, -lengths, out=row, where=model.is_trained[text_variants]
            )
        return entropies, lengths

    def _judge(self, texts: pa.Array, held_out: bool) -> pa.StructArray:
        entropies, lengths = self._entropies(texts, held_out)
        languages = list(self.models) or [UNDETERMINED]
        has_model = np.isfinite(entropies).any(axis=0)
        entropies[:, ~has_model] = 0

        best_indices = entropies.argmin(axis=0)
        min_entropies = entropies.min(axis=0)
        language_thresholds = np.array(
            [self.limits.get(lang, Limit()).at(lengths) for lang in languages]
        )
        thresholds = language_thresholds[best_indices, np.arange(len(texts))]
        # Characters are not independent, so scale the log-odds by sqrt(length) instead of length.
        log_odds = (min_entropies - np.vstack([entropies, thresholds])) * np.sqrt(
            lengths
        )
        scores = np.exp2(-np.logaddexp2.reduce(log_odds))
        has_letter = _has_letter(texts)
        is_undetermined = ~(has_letter & has_model)
        return pa.record_batch(
            {
                "lang_pred": pc.if_else(
                    is_undetermined,
                    UNDETERMINED,
                    pa.array(languages).take(best_indices),
                ),
                "score": np.where(is_undetermined, 0.0, scores),
                "cross_entropy": pa.array(min_entropies, mask=is_undetermined),
                "rejected": ~has_letter | (min_entropies > thresholds),
            }
        ).to_struct_array()


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and each input n-gram's index into them."""
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _assign_folds(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each text to a fold, so that texts with identical n-grams share a fold."""
    return (
        splitmix64(row_sums(ngrams, offsets, np.uint64)) % np.uint64(_FOLDS)
    ).astype(np.int8)


def _count_ngrams(batches: BatchIterator) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _SLICE_BYTES
            ):
                ngrams, offsets = extract_character_ngrams(chunk["text"])
                unique_ngrams, indices = _dictionary_encode(ngrams)
                flat_indices = indices * _FOLDS + np.repeat(
                    _assign_folds(ngrams, offsets), np.diff(offsets)
                )
                fold_counts = np.bincount(
                    flat_indices, minlength=len(unique_ngrams) * _FOLDS
                ).reshape(-1, _FOLDS)
                totals = fold_counts.sum(axis=1)
                yield pa.repeat(lang, len(totals)), unique_ngrams.view(
                    np.int64
                ), totals, *(totals - fold_counts.T)


def _compute_rejection_thresholds(
    scores: pa.Table, languages: list[str], false_rejection_rate: float
) -> dict[str, Limit]:
    if not len(scores):
        return {}
    labels = scores["lang"].unique().to_pylist()
    scores_by_lang = {lang: scores.filter(pc.field("lang") == lang) for lang in labels}
    thresholds = {
        lang: Limit.of(lang_scores, false_rejection_rate)
        for lang, lang_scores in scores_by_lang.items()
    }
    # Shift all languages to one median so their differences do not inflate the pooled threshold.
    medians = np.array([thresholds[lang].median for lang in scores["lang"].to_pylist()])
    shifted_bits = (
        scores["bits"].to_numpy()
        - medians
        + Limit.of(scores, false_rejection_rate).median
    )
    pooled = Limit.of(
        scores.drop_columns("bits").append_column("bits", [shifted_bits]),
        false_rejection_rate,
    )
    for lang, threshold in thresholds.items():
        # With too few texts to estimate this quantile, use the pooled estimate as a lower bound.
        if pc.sum(scores_by_lang[lang]["count"]).as_py() * false_rejection_rate < 1:
            margin = max(threshold.margin, pooled.margin)
            spread = max(threshold.spread, pooled.spread)
            thresholds[lang] = replace(threshold, margin=margin, spread=spread)
    return dict.fromkeys(languages, pooled) | thresholds


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))
