"""Command-line interface: each subcommand runs one operator on Parquet input and writes a new directory."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airside.llm import bpe
from airside.llm.decontamination import drop_contaminated
from airside.llm.extraction import extract_main_text
from airside.llm.fingerprints import Fingerprinter
from airside.llm.language_id import LanguageIdentifier
from airside.llm.language_model import ClassModel
from airside.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from airside.llm.passages import remove_repeated_passages
from airside.llm.pii import default_detector
from airside.llm.token_store import LibraryTokenizer, write_token_store
from airside.session import build_session


def _load_training_data(rows: DataFrame, args: Namespace) -> DataFrame:
    return rows.sparkSession.read.parquet(args.learn_from) if args.learn_from else rows


def _extract(rows: DataFrame, args: Namespace) -> DataFrame:
    """Turn web pages into documents that hold their main text."""
    return extract_main_text(rows).withColumnRenamed("page_id", "doc_id")


def _identify_language(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's language, and whether it is rejected."""
    return LanguageIdentifier.fit(_load_training_data(rows, args)).identify(rows)


def _score(rows: DataFrame, args: Namespace) -> DataFrame:
    """Give each document's perplexity under a class-based model."""
    return ClassModel.fit(_load_training_data(rows, args)).score(rows)


def _fingerprint(rows: DataFrame, args: Namespace) -> DataFrame:
    """Give each document's fingerprint."""
    return Fingerprinter().add_fingerprint(rows).select("doc_id", "fingerprint")


def _dedup(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(
        rows, SimilarityConfig(args.shingle_words, args.percent)
    )


def _remove_repeats(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove the passages that occurred earlier in the corpus."""
    return remove_repeated_passages(rows, args.window_words)


def _decontaminate(rows: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(rows, rows.sparkSession.read.parquet(args.benchmark))


def _redact(rows: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by its kind."""
    return default_detector().redact(rows)


def _encode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode(rows, bpe.load_ranks(args.ranks))


def _decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Turn token ids back into bytes."""
    return bpe.decode(rows, bpe.load_ranks(args.ranks))


def _pack(rows: DataFrame, args: Namespace) -> None:
    """Write the documents as binary shards of token ids."""
    write_token_store(rows, args.output, LibraryTokenizer(args.tokenizer), args.end_id)


# Maps each subcommand to (handler, *options). The handler's docstring is used as its help text.
_COMMANDS = {
    "extract": (_extract,),
    "identify": (_identify_language, "--learn-from"),
    "score": (_score, "--learn-from"),
    "fingerprint": (_fingerprint,),
    "dedup": (_dedup, "--shingle-words", "--percent"),
    "cut-repeats": (_remove_repeats, "--window-words"),
    "decontaminate": (_decontaminate, "--benchmark"),
    "redact": (_redact,),
    "encode": (_encode, "--ranks"),
    "decode": (_decode, "--ranks"),
    "pack": (_pack, "--tokenizer", "--end-id"),
}

_OPTIONS = {
    "--learn-from": {"help": "a table to learn from instead of the input"},
    "--shingle-words": {"type": int, "default": SimilarityConfig.shingle_words},
    "--percent": {
        "type": int,
        "default": SimilarityConfig.percent,
        "help": "the least similarity",
    },
    "--window-words": {
        "type": int,
        "default": 20,
        "help": "the shortest passage to remove",
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--ranks": {"required": True, "help": "a .tiktoken rank file"},
    "--tokenizer": {"required": True, "help": "a file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "default": 0,
        "help": "the id that follows each document",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="airside.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    result_df = args.run((spark or build_session()).read.parquet(args.input), args)
    if result_df is not None:
        result_df.write.parquet(args.output)
