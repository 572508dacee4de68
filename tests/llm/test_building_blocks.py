import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm.arrays import SortedHashIndex, splitmix64, row_sums, split_by_weight
from airside.llm.tables import most_frequent
from airside.llm.tasks import select_id_and_text
from airside.llm.words import Words
from tests.builders import make_dataframe
from tests.compare import values
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x00\x0eé"), min_size=1))
def test_word_split_and_join_match_reference(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])

    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    joined = words.joined(np.ones(len(words.starts), bool)).to_pylist()
    assert joined == [" ".join(split_words(text)) for text in texts]


def test_word_hash_depends_on_every_byte_and_length():
    words = {"a" * size + "\0" * zeros for size in range(1, 80) for zeros in range(10)}
    words |= {
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(80)
        for pos in range(size)
    }

    hashes = (
        Words.of(pa.array([" ".join(words), "\n".join(words)])).hashes().reshape(2, -1)
    )

    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def test_sorted_hash_index_finds_only_indexed_hashes():
    for count in (0, 1, 5000):
        indexed = np.sort(splitmix64(np.arange(count)))
        missing = splitmix64(np.arange(count, count + 5000))

        assert SortedHashIndex(indexed).find(indexed).tolist() == list(range(count))
        assert set(
            SortedHashIndex(indexed).find(np.append(missing, ~np.uint64(0)))
        ) == {count}


def test_empty_rows_sum_to_zero_and_oversized_item_ends_its_chunk():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(split_by_weight(np.array([4, 4, 99, 1, 1]), 10)) == [(0, 3), (3, 5)]
    assert list(split_by_weight(np.array([], int), 10)) == []


def test_most_frequent_keeps_or_drops_ties_together(spark):
    counts = [("a", n) for n in (900, 50, 7, 7)] + [("b", 1), ("b", 2)]

    top_df = most_frequent(
        make_dataframe(spark, counts, "lang string, n bigint"), 3, by=["lang"]
    )

    assert values(top_df) == [("a", 50), ("a", 900), ("b", 1), ("b", 2)]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")

    assert values(select_id_and_text(invalid_df)) == [(1, "a\N{REPLACEMENT CHARACTER}")]
