"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO",
    "a\x00b \x1c c\xa0d e",
    "ÉCOLE école Straße İ \U0001f6eb 漢字",
    "it's 2,500 $ ...  isn't it ?\n\n  end ",
    "x" * 70_000,
    "la " * 30_000,
)

# Fragments that exercise the boundaries of a tokenizer's split pattern.
TOKENIZER_EDGE_CASES = (
    *"   \n\t\r\x0b\x1c\x1f\x85\xa0\u1680\u2003\u2028\u200b\u3000",
    *"a7.'sé²—。漢\x00\u0301\U0001f6eb",
    *("the", "'ll", "'S", " of", "<|endoftext|>"),
)

# Internal and output column names of the operators that could collide with a caller's columns.
CLASHING_COLUMNS = (
    "a b bands bucket component_id count found group groups host kept keys left level n n_tokens"
    " node places rejected row rows score set_id shingles size spans star start withheld word"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_CASE))


def extract_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "aeioubdfgklmnprst"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [
                generate_random_words(rng, 1),
                [],
                [words[i], *generate_random_words(rng, 1)],
            ]
        )
    return words


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows and add ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)
