import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from airside.llm import near_duplicates, queries
from airside.llm.arrays import splitmix64
from airside.llm.minhash import UNIVERSE_BITS, CirculantMinHash, permutations
from airside.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from airside.operators.lookup import BROADCAST_SETTING
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_random_words,
    read_sample_rows,
    extract_shingles,
)


def reference_duplicate_groups(rows, shingle_size, threshold_percent):
    shingles = {doc_id: extract_shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return [
        (id, len(shingles[id]), min(groups[id]), id == min(groups[id]))
        for id in sorted(shingles)
    ]


def make_edge_case_corpus():
    rng = random.Random(1)
    base = generate_random_words(rng, 150)
    chain = [generate_random_words(rng, 120)]
    boilerplate = generate_random_words(rng, 60)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(250)]
    variants = [
        apply_random_edits(rng, rng.choice(cluster), rng.randint(1, 4))
        for _ in range(80)
    ]
    templated = [
        boilerplate + generate_random_words(rng, rng.randint(3, 25)) for _ in range(100)
    ]
    prefixes = [
        generate_random_words(random.Random(size // 9), 40)[:size]
        for size in range(1, 40)
    ]
    texts = [
        " ".join(words)
        for words in (*chain, *cluster, *variants, *templated, *prefixes)
    ]
    texts += [texts[0].upper()] * 200 + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-50))


def test_signature_holds_minimum_for_each_circular_shift():
    shingles = splitmix64(np.arange(5000))
    initial_perm, circulant_perm = permutations()
    positions = initial_perm[shingles >> np.uint64(64 - UNIVERSE_BITS)]

    signature = CirculantMinHash(bands=3, band_size=4).signature(shingles)

    assert signature.tolist() == [
        np.roll(circulant_perm, shift)[positions].min() for shift in range(1, 13)
    ]


def test_band_collision_rate_at_threshold_matches_expected_probability():
    minhash = CirculantMinHash.for_similarity(0.85)
    unions = splitmix64(np.arange(400 * 200)).reshape(400, 200)

    left_keys, right_keys = (
        minhash.band_keys(
            np.stack([minhash.signature(shingles) for shingles in shingle_sets])
        )
        for shingle_sets in (unions[:, :185], unions[:, 15:])
    )

    assert (left_keys == right_keys).mean() == pytest.approx(
        0.85**minhash.band_size, abs=0.02
    )
    assert (left_keys == right_keys).any(axis=1).all()


@pytest.mark.parametrize("size, percent, broadcast_bytes", [(3, 85, 10**7), (5, 80, 0)])
def test_groups_match_all_pairs_reference(
    spark, settings, size, percent, broadcast_bytes
):
    config_keys = BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    settings(dict.fromkeys(config_keys, broadcast_bytes))
    rows = make_edge_case_corpus()

    groups_df = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(size, percent)
    )

    assert values(groups_df) == reference_duplicate_groups(rows, size, percent)


def test_verifies_few_candidate_pairs_for_cluster_just_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(2)
    base = generate_random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, 5))) for doc_id in range(700)
    ]
    monkeypatch.setattr(
        near_duplicates, "_verified", spy := Mock(wraps=near_duplicates._verified)
    )

    groups_df = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(3, 85)
    )

    assert values(groups_df) == reference_duplicate_groups(rows, 3, 85)
    assert spy.call_args.args[0].distinct().count() < 2 * len(rows)


def test_sample_document_groups_match_all_pairs_reference(spark, medium_data):
    expected = reference_duplicate_groups(
        read_sample_rows(medium_data, "documents", "doc_id", "text"), 3, 85
    )

    assert values(queries.find_near_duplicates(spark, medium_data)) == expected


def test_deduplication_keeps_one_row_per_group_and_rows_without_id_or_words(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A b"), (2, "A b"), (3, None), (4, None)]
    docs_df = make_documents(spark, [*rows, (None, "a b"), (None, "a b")]).select(
        "text", "doc_id", "row"
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, None, 1, 3, 4]
