"""Tests for language identification, using synthetic languages with different letter frequencies."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airside.llm import queries
from airside.llm.kneser_ney import CharacterModel, extract_character_ngrams
from airside.llm.language_id import LanguageIdentifier
from tests.builders import make_dataframe
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    read_sample_rows,
    with_clashing_columns,
)

ALPHABETS = {"soft": "aaeelmno", "hard": "aokkrrtt", "east": "абвгдежз"}
SCHEMA = "text string, lang string"


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    return [
        (" ".join(generate_random_words(rng, rng.randint(4, 60), alphabet)), lang)
        for lang, alphabet in [*ALPHABETS.items()] * count
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        *generate_labelled_texts(0, 150),
        (None, "ghost"),
        ("123", "ghost"),
        ("qqq www", None),
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(make_dataframe(spark, rows * 2, SCHEMA))
    )


def reference_kneser_ney(counts, ngram):
    if not ngram:
        return 2.0**-16
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    backoff_prob = reference_kneser_ney(Counter(seen[1:] for seen in counts), ngram[1:])
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_and_sum_to_one():
    def extract_ngrams(text):
        return [text[start : start + 4] for start in range(len(text) - 3)]

    ngrams, _ = extract_character_ngrams(pa.array(["", "Abra, cadabra: 12 ÄBRA!", "?"]))
    model = CharacterModel(*np.unique(ngrams, return_counts=True))
    query_ngrams, _ = extract_character_ngrams(pa.array(["cobra abra"]))

    counts = Counter(extract_ngrams("   abra cadabra äbra "))
    expected = [
        reference_kneser_ney(counts, ngram)
        for ngram in extract_ngrams("   cobra abra ")
    ]
    np.testing.assert_allclose(model.probabilities(query_ngrams), expected, rtol=1e-5)
    for context in query_ngrams % np.uint64(2**48):
        continuations = context + (np.arange(2**16, dtype=np.uint64) << np.uint64(48))
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_each_variant_matches_standalone_model_of_its_counts():
    ngrams = np.unique(
        extract_character_ngrams(
            pa.array([text for text, _ in generate_labelled_texts(0, 2)])
        )[0]
    )
    counts = np.random.default_rng(0).integers(0, 4, (len(ngrams), 3))

    actual = CharacterModel(ngrams, counts).probabilities(ngrams, slice(None))

    for probabilities, variant_counts in zip(actual.T, counts.T):
        standalone_model = CharacterModel(
            ngrams[variant_counts > 0], variant_counts[variant_counts > 0]
        )
        np.testing.assert_allclose(
            probabilities, standalone_model.probabilities(ngrams)
        )


def test_held_out_texts_are_classified_correctly_and_accepted(spark, identifier):
    predictions_df = identifier.identify(
        make_dataframe(spark, generate_labelled_texts(1, 100), SCHEMA)
    )

    assert predictions_df.filter(
        "lang != lang_pred OR rejected OR score < 0.5 OR score > 1"
    ).isEmpty()


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    texts = [
        "quick brown foxes jump swiftly",
        "漢字だけの文章です",
        None,
        "",
        "12 -- 34 ́",
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), *[(None, "ALLE MELONE, ANNO 1999")] * 2]
    )

    actual = values(
        identifier.identify(docs_df), "doc_id", "rejected", "lang_pred", "score"
    )

    assert [row[1:3] for row in actual[:2]] == [(False, "soft")] * 2
    for _, rejected, lang, score in actual[2:4]:
        assert rejected and lang in ALPHABETS and score < 0.5
    assert [row[1:] for row in actual[4:]] == [(True, "und", 0)] * 3
    assert values(identifier.drop_rejected(docs_df)) == values(
        docs_df.filter("doc_id IS NULL")
    )


def test_rejects_long_texts_in_similar_language_and_accepts_short_valid_texts(
    spark, identifier
):
    rng = random.Random(2)
    extended_alphabet = ALPHABETS["soft"] * 2 + "s"
    similar_rows = [
        (" ".join(generate_random_words(rng, 300, extended_alphabet)), "relative")
        for _ in range(20)
    ]
    short_rows = [
        (" ".join(generate_random_words(rng, 2, ALPHABETS["soft"])), "soft")
        for _ in range(200)
    ]

    predictions_df = identifier.identify(
        make_dataframe(spark, similar_rows + short_rows, SCHEMA)
    )

    assert set(values(predictions_df, "lang", "rejected")) == {
        ("relative", True),
        ("soft", False),
    }
    accepted_entropies = values(predictions_df.filter("NOT rejected"), "cross_entropy")
    assert identifier.limits["soft"].at(len(similar_rows[0][0])) < max(
        accepted_entropies
    )


def test_edge_case_texts_score_between_zero_and_one(spark, identifier):
    scores = values(
        identifier.identify(make_documents(spark, enumerate(EDGE_CASE_TEXTS))), "score"
    )

    assert len(scores) == len(EDGE_CASE_TEXTS) and 0 <= min(scores) <= max(scores) <= 1


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    docs_df = make_dataframe(spark, [("same words", "b"), ("same words", "a")], SCHEMA)

    for training_df, lang in ((docs_df, "a"), (docs_df.limit(0), "und")):
        predictions_df = LanguageIdentifier.fit(training_df).identify(docs_df)
        assert values(predictions_df, "lang_pred", "rejected") == [(lang, False)] * 2


def test_pruned_models_classify_languages_correctly(spark):
    pruned = LanguageIdentifier.fit(
        make_dataframe(spark, generate_labelled_texts(0, 150), SCHEMA), max_ngrams=900
    )

    predictions_df = pruned.identify(
        make_dataframe(spark, generate_labelled_texts(1, 100), SCHEMA)
    )

    assert predictions_df.filter("lang != lang_pred").isEmpty()


def test_prunes_only_above_max_ngrams_and_preserves_retained_counts(spark):
    large_text = " ".join(
        generate_random_words(random.Random(0), 3_000, ALPHABETS["soft"])
    )
    rows = [(large_text, "large"), ("tiny little text", "small")]
    counts = {
        lang: np.unique(
            extract_character_ngrams(pa.array([text]))[0], return_counts=True
        )
        for text, lang in rows
    }
    total_ngrams = sum(len(ngrams) for ngrams, _ in counts.values())

    def compute_ratios_to_unpruned(max_ngrams):
        models = LanguageIdentifier.fit(
            make_dataframe(spark, rows, SCHEMA), max_ngrams=max_ngrams
        ).models
        for lang, (ngrams, n) in counts.items():
            backoff_ngrams = ngrams | np.uint64(0xFFFF)
            query_ngrams = np.append(ngrams, backoff_ngrams)
            unpruned_probs = CharacterModel(ngrams, n).probabilities(query_ngrams)
            yield np.split(models[lang].probabilities(query_ngrams) / unpruned_probs, 2)

    for ratios in compute_ratios_to_unpruned(total_ngrams):
        np.testing.assert_allclose(ratios, 1, rtol=1e-5)
    (top_order_ratios, backoff_ratios), small_lang_ratios = compute_ratios_to_unpruned(
        total_ngrams // 2
    )
    np.testing.assert_allclose(
        np.append(small_lang_ratios, backoff_ratios), 1, rtol=1e-5
    )
    assert (
        top_order_ratios.min() < 0.9
        and top_order_ratios[counts["large"][1].argsort()[-100:]].min() > 0.9999
    )


def test_predictions_match_labels_on_held_out_sample_documents(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "documents", "doc_id", "lang"))

    held_out_df = queries.predict_languages(spark, medium_data).filter("held_out")

    actual = values(held_out_df, "doc_id", "lang_pred", "rejected")
    assert np.mean([labels[doc_id] == lang for doc_id, lang, _ in actual]) > 0.98
    assert not any(rejected for *_, rejected in actual)
