"""From raw documents to token ids: language, near duplicates, benchmarks, personal data, BPE.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
except the last preserve their input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm import bpe
from airside.llm.decontamination import drop_contaminated
from airside.llm.language_id import LanguageIdentifier
from airside.llm.near_duplicates import drop_near_duplicates
from airside.llm.pii import default_detector
from airside.llm.queries import RANK_FILE, read_table
from airside.llm.segments import resolve_tokenizer_path
from airside.llm.tables import materialize
from airside.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``; drop texts in unknown languages or with no letters."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs, learned_from=True)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster at 80% five-word shingle similarity and keep one row per cluster, with the lowest ID."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Null texts stay null."""
    return (
        default_detector()
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and decoded ``text``, treating null as empty."""
    encoded_df = bpe.encode_and_decode(
        docs, bpe.load_ranks(resolve_tokenizer_path(RANK_FILE))
    )
    return encoded_df.withColumn("text", F.col("decoded").cast("string")).drop(
        "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
