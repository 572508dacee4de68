"""End-to-end CLI test. The pages and email addresses are synthetic."""

from airside.llm.cli import main
from airside.llm.queries import RANK_FILE, TOKENIZER_FILE
from airside.llm.segments import resolve_tokenizer_path
from airside.llm.token_store import read_token_store
from tests.builders import make_dataframe
from tests.compare import values


def test_commands_chain_from_pages_to_shards(spark, tmp_path):
    def run_command(command, source, target, *options):
        main([command, str(tmp_path / source), str(tmp_path / target), *options], spark)

    pages = [
        (1, None, "<p>Ask ann@mail.example</p>"),
        (2, None, "<p>Ask bo@mail.example too</p>"),
    ]
    make_dataframe(
        spark, pages, "page_id bigint, url string, html string"
    ).write.parquet(f"{tmp_path}/html")
    rank_options = "--ranks", resolve_tokenizer_path(RANK_FILE)

    run_command("extract", "html", "texts")
    run_command("redact", "texts", "redacted")
    run_command("cut-repeats", "redacted", "cut", "--window-words", "2")
    run_command("encode", "cut", "ids", *rank_options)
    run_command("decode", "ids", "bytes", *rank_options)
    run_command(
        "pack", "cut", "shards", "--tokenizer", resolve_tokenizer_path(TOKENIZER_FILE)
    )

    assert values(spark.read.parquet(f"{tmp_path}/bytes")) == [
        (1, b"Ask [EMAIL]"),
        (2, b"too"),
    ]
    encoded = values(spark.read.parquet(f"{tmp_path}/ids"), "token_ids")
    packed = values(read_token_store(spark, f"{tmp_path}/shards"), "token_ids")
    assert packed == [token_ids + bytes(4) for token_ids in encoded]
