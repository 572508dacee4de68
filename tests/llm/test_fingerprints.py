import random

import numpy as np
import pytest

from airside.llm.fingerprints import Fingerprinter
from tests.builders import make_dataframe
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    extract_shingles,
)


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = make_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = fingerprinter.add_fingerprint(
        fingerprinter.add_fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    return np.array(
        values(
            fingerprints_df.select(
                "n", fingerprinter.likeness("a", "b").alias("likeness")
            )
        )
    )[:, 1]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("words", [14, 2000])
def test_jaccard_estimate_is_unbiased_even_if_most_bins_are_empty(spark, bits, words):
    rng, n_trimmed = random.Random(words), words // 7
    texts = (generate_random_words(rng, words) for _ in range(100))
    pairs = [
        (" ".join(text[n_trimmed:]), " ".join(text[:-n_trimmed])) for text in texts
    ]
    left, right = (extract_shingles(text, 5) for text in pairs[0])

    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)

    assert estimates.mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.02
    )
    assert estimates.std() < 0.08


def test_similarity_is_one_only_for_identical_normalized_texts(spark):
    same = [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, " "), ("A  b", "a\nB")]
    different = [
        ("", "one"),
        ("one", "two"),
        ("a b", "b a"),
        ("x" * 9999 + "y", "x" * 10_000),
    ]

    estimates = estimate_similarities(spark, Fingerprinter(), same + different)

    assert (estimates[: len(same)] == 1).all()
    assert ((estimates[len(same) :] >= 0) & (estimates[len(same) :] < 0.1)).all()


def test_preserves_columns_and_adds_fixed_size_fingerprint_to_every_row(spark):
    docs_df = make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])

    result_df = Fingerprinter(bins=64, bits=2).add_fingerprint(docs_df)

    assert result_df.columns == [*docs_df.columns, "fingerprint"]
    assert [len(value) for value in values(result_df, "fingerprint")] == [16] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert Fingerprinter().add_fingerprint(docs_df.limit(0)).collect() == []
