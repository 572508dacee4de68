"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

import random
import string

import pytest

import corpus_pipeline
from airside.llm.tables import materialize
from tests.builders import make_dataframe
from tests.compare import values
from tests.llm.corpus import generate_random_words, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(seed, words=100):
    return " ".join(generate_random_words(random.Random(seed), words, "aelmno"))


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_dataframe(
        spark, [(1, text("item", 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_expected_rows_and_preserves_schema(spark, data_dir):
    clean_texts = {doc_id: text(doc_id) for doc_id in range(80)} | {
        80: text(80, 40_000),
        None: text(81),
    }
    expected_drops = {
        "language_id": {
            100: None,
            101: "",
            102: "12 34",
            103: "qwxz vvk jjy ztqp " * 2,
        },
        "near_dedup": {200: clean_texts[1].upper(), 201: clean_texts[2] + " lemon"},
        "decontamination": {300: f"{text(300)} {text('item', 30)} {text(301)}"},
        "pii": {},
    }
    texts = clean_texts | {400: f"{text(400)} anna@mail.example"}
    for stage_drops in expected_drops.values():
        texts |= stage_drops
    rows = [
        (doc_id, body, "xx" if doc_id in clean_texts else None, None, None)
        for doc_id, body in texts.items()
    ]
    docs_df = input_df = with_clashing_columns(
        make_dataframe(spark, [*rows, rows[3]], SCHEMA)
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert (
            set(values(previous_df, "doc_id")) - set(values(docs_df, "doc_id"))
            == expected_drops[name].keys()
        )

    expected_texts = clean_texts | {400: f"{text(400)} [EMAIL]"}
    assert values(docs_df, "text", "n_chars") == sorted(
        (body, len(body)) for body in expected_texts.values()
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert values(encoded_df, "doc_id", "text") == values(docs_df, "doc_id", "text")


def test_drops_gibberish_and_other_scripts_despite_language_label(spark, data_dir):
    rng = random.Random(0)
    # Synthetic gibberish in Latin, Cyrillic and Han scripts.
    alphabets = string.ascii_lowercase, "абвгдежз", "漢字文章語"
    outliers = [
        " ".join(generate_random_words(rng, 200, alphabet)) for alphabet in alphabets
    ]
    duplicates = [outliers[0], outliers[1].upper() + " 42!"]
    texts = [*map(text, range(80)), *outliers, *duplicates]
    docs_df = make_dataframe(
        spark,
        [(doc_id, body, "xx", None, None) for doc_id, body in enumerate(texts)],
        SCHEMA,
    )

    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, data_dir)

    assert values(filtered_df, "doc_id") == list(range(80))


def test_empty_input_passes_through_all_stages(spark, data_dir):
    make_dataframe(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")

    result_df = corpus_pipeline.run(spark, data_dir)

    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "text"]
    assert result_df.isEmpty()
