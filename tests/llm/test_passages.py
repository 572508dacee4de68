import hashlib
import random
import re
from unittest.mock import Mock

import pytest

from airside.llm import passages, queries
from airside.llm.passages import remove_repeated_passages
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_random_words,
    read_sample_rows,
    split_words,
)


def reference_passage_removals(rows, window_size):
    seen = set()
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        remaining_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), remaining_text


@pytest.mark.parametrize("period", passages.DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = passages.DIFFERENCE_COVERS[period]

    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("size", [1, 12, 20, 50])
def test_removes_repeated_windows_at_any_offset_and_keeps_shorter_repeats(spark, size):
    rng, word_lists = random.Random(size), []
    for first_offset in range(14):
        for second_offset in range(14):
            for length in (size - 1, size):
                passage = generate_random_words(rng, length)
                for offset in (first_offset, second_offset):
                    word_lists.append(
                        generate_random_words(rng, offset)
                        + passage
                        + generate_random_words(rng, rng.randrange(2))
                    )
    frequent_passage = generate_random_words(rng, 200)
    word_lists += [
        apply_random_edits(rng, frequent_passage, rng.randrange(5)) for _ in range(400)
    ]
    word_lists += [
        rng.choices("ab", k=3000),
        generate_random_words(rng, 33) * 3,
        [word.upper() for word in frequent_passage],
    ]
    texts = [rng.choice(" \n").join(words) for words in word_lists] + list(
        EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-100))

    result_df = remove_repeated_passages(make_documents(spark, rows), size)

    assert values(result_df) == list(reference_passage_removals(rows, size))


def test_matching_ignores_null_ids_and_copies_of_the_same_row(spark):
    rows = [
        (None, "a  b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x y z a b c d"),
        (2, "short"),
    ]

    assert values(remove_repeated_passages(make_documents(spark, rows), 3)) == [
        (None, 3, 0, "a b c"),
        (1, 3, 0, "a b c"),
        (1, 3, 0, "a b c"),
        (2, 1, 0, "short"),
        (2, 7, 3, "x y z d"),
    ]
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, small_data, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = queries.deduplicate_passages(spark, small_data)

    result_df.collect()
    result_df.explain()

    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", capsys.readouterr().out)


def test_sample_document_removals_match_full_scan_reference(spark, medium_data):
    reference_rows = reference_passage_removals(
        read_sample_rows(medium_data, "documents", "doc_id", "text"), 20
    )

    actual = values(queries.deduplicate_passages(spark, medium_data))

    assert actual == [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    ]


def test_positions_are_unique_for_heavily_duplicated_row(spark, monkeypatch):
    text = " ".join(generate_random_words(random.Random(5), 60))
    monkeypatch.setattr(
        passages, "repeated_places", spy := Mock(wraps=passages.repeated_places)
    )

    result_df = remove_repeated_passages(
        make_documents(spark, [(1, text), *[(2, text)] * 900])
    )

    assert values(result_df, "doc_id", "n_removed") == [(1, 0), *[(2, 60)] * 900]
    (positions,) = values(spy.call_args.args[0].select("places").distinct())
    assert positions == sorted(set(positions))
