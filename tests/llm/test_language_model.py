import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from airside.llm import queries, word_classes
from airside.llm.language_model import ClassModel, LanguageModelConfig
from airside.llm.lexicon import tokenize
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    read_sample_rows,
)

# A synthetic language whose sentences cycle through these word classes in order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(15)] for prefix in ("the", "big", "dog", "ran")
]
SETTINGS = LanguageModelConfig(classes=8, seed_words=40, least_count=10)


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(words, range(5, 20))[0] for words in WORD_CLASSES * 3)
        for _ in range(count)
    ]


def reference_counts_and_base_scores(training_texts, rows):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = pytest.approx(
            sum(math.log10((count + 1) / total) for count in token_counts)
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


TRAINING_TEXTS = [
    *generate_sentences(0, 400),
    *EDGE_CASE_TEXTS[:-1],
    "once twice twice",
]


@pytest.fixture(scope="module")
def model(spark):
    return ClassModel.fit(make_documents(spark, enumerate(TRAINING_TEXTS)), SETTINGS)


def test_exchange_clustering_converges_to_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.4, 3000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def log_likelihood(word_to_class):
        class_bigrams = word_classes.count_class_bigrams(bigrams, word_to_class, 6)
        classes = word_to_class[tokens]
        return np.log(
            class_bigrams[np.roll(classes, 1), classes]
            / class_bigrams.sum(axis=0)[classes] ** 2
        ).sum()

    assignments = word_classes.run_exchange_clustering(bigrams, 6, sweeps=50)

    for word in range(2, 20):
        for target_class in range(2, 6):
            reassigned = np.where(np.arange(20) == word, target_class, assignments)
            assert log_likelihood(reassigned) <= log_likelihood(assignments) + 1e-5


def test_held_out_perplexity_is_close_to_true_grammar(spark, model):
    texts = generate_sentences(1, 50)
    reversed_texts = [" ".join(reversed(text.split())) for text in texts]

    scores_df = model.score(make_documents(spark, enumerate(texts + reversed_texts)))

    forward_ppl, reversed_ppl = np.array(values(scores_df, "doc_id", "perplexity"))[
        :, 1
    ].reshape(2, -1)
    assert forward_ppl.mean() < 15 ** (12 / 13) * 1.1
    assert reversed_ppl.min() > 10 * forward_ppl.max()


def test_transition_and_emission_probabilities_sum_to_one(model):
    unknown_word = word_classes.RARE_CLASS, 0
    classes, counts = np.array(
        [*values(model.words, "word_class", "n"), unknown_word]
    ).T

    np.testing.assert_allclose(model.transitions.sum(axis=-1), 1)
    emission_sums = np.bincount(classes, (counts + 1) / model.masses[classes])
    np.testing.assert_allclose(emission_sums[classes], 1)


def test_non_seed_words_are_clustered_by_true_class(model):
    word_to_class = dict(values(model.words, "word", "word_class"))

    hashes = [
        tokenize(pa.array([" ".join(words)]))[0][:-1].view(np.int64)
        for words in WORD_CLASSES
    ]
    classes = [
        {word_to_class[word] for word in class_hashes} for class_hashes in hashes
    ]

    assert sum(map(len, WORD_CLASSES)) > SETTINGS.seed_words
    assert sum(map(len, classes)) == len(
        set().union(*classes) - {word_classes.RARE_CLASS}
    )


@pytest.mark.parametrize("broadcast_words", [0, 30, 61])
def test_scores_match_whether_words_are_broadcast_or_joined(
    spark, model, broadcast_words
):
    texts = [*EDGE_CASE_TEXTS, "twice dog3", *generate_sentences(2, 5)]
    rows = [(None, "ONCE never"), *enumerate(texts), *[(99, "twice")] * 2]
    join_model = ClassModel.fit(
        make_documents(spark, enumerate(TRAINING_TEXTS)),
        replace(SETTINGS, broadcast_words=broadcast_words),
    )

    scores_df = join_model.score(make_documents(spark, rows))

    assert model.lexicon.tail.isEmpty() and not join_model.lexicon.tail.isEmpty()
    actual = values(scores_df)
    assert [row[:4] for row in actual] == list(
        reference_counts_and_base_scores(TRAINING_TEXTS, rows)
    )
    assert actual == list(
        map(pytest.approx, values(model.score(make_documents(spark, rows))))
    )


@pytest.mark.parametrize("training", [[], [None]])
def test_model_with_empty_vocabulary_returns_finite_scores(spark, training):
    model = ClassModel.fit(make_documents(spark, enumerate(training)))
    rows = [(1, "any words"), (2, None)]

    actual = values(model.score(make_documents(spark, rows)))

    assert [row[:4] for row in actual] == list(
        reference_counts_and_base_scores(training, rows)
    )
    assert all(-math.inf < row[4] < 0 for row in actual)
    assert model.score(make_documents(spark, [])).isEmpty()


def test_class_model_outperforms_unigrams_on_held_out_sample_documents(
    spark, medium_data
):
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]

    scores_df = queries.score_with_class_model(spark, medium_data)

    actual = values(scores_df, "doc_id", "n_tokens", "n_known", "base_score")
    assert actual == list(reference_counts_and_base_scores(training_texts, rows))
    training_totals, held_out_totals = values(
        scores_df.groupBy("held_out").sum("n_tokens", "base_score", "score")
    )
    assert set(values(scores_df, "train_tokens")) == {training_totals[1]}
    assert held_out_totals[2] < held_out_totals[3] < 0
