"""Table-level corpus queries. Each takes a SparkSession and a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm import bpe, token_store
from airside.llm.decontamination import flag_contaminated
from airside.llm.extraction import extract_main_text
from airside.llm.language_id import LanguageIdentifier
from airside.llm.language_model import ClassModel
from airside.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from airside.llm.passages import remove_repeated_passages
from airside.llm.pii import default_detector
from airside.llm.pii_spans import BASE_KINDS
from airside.llm.segments import resolve_tokenizer_path
from airside.sources.scratch import scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% three-word shingle similarity and select one to keep per group."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def score_with_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    model = ClassModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks = bpe.load_ranks(resolve_tokenizer_path(RANK_FILE))
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read it back, returning each document's offset and checksum."""
    path = scratch_folder(spark).path
    tokenizer = token_store.LibraryTokenizer(resolve_tokenizer_path(TOKENIZER_FILE))
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer
    )
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    predictions_df = LanguageIdentifier.fit(documents.filter(~is_held_out)).identify(
        documents
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and return a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and count the items in each."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""
    spans_df = default_detector().add_spans(
        read_table(spark, data_dir, "documents"), "found"
    )
    base_spans = F.filter("found", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return spans_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
