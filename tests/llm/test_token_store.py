import io
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from airside.llm import queries
from airside.llm.plane_files import Layout, PlaneReader, PlaneWriter
from airside.llm.segments import resolve_tokenizer_path
from airside.llm.token_store import (
    LibraryTokenizer,
    read_token_store,
    write_token_store,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_EDGE_CASES,
    make_documents,
    pack_token_ids,
    read_sample_rows,
)


def reference_token_rows(rows, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(token_ids), pack_token_ids(token_ids)
        offset += len(token_ids)


def serialize_token_ids(token_ids, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, chunk in enumerate(np.array_split(token_ids, 7)):
        writer.add(np.array([doc_id]), chunk, np.array([0, len(chunk)]))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(
    "layout", [Layout(1, 8), Layout(13, 1), Layout(100, 8), Layout(4096, 1)]
)
def test_token_id_ranges_round_trip(layout):
    token_ids = np.random.default_rng(0).integers(0, 2**32, 1000, dtype=np.uint32)

    reader = PlaneReader(pa.BufferReader(serialize_token_ids(token_ids, layout)))

    assert reader.doc_ids.tolist() == list(range(7))
    for start, end in ((0, 1000), (0, 0), (99, 101), (100, 200), (999, 1000)):
        assert reader.read(start, end).tolist() == token_ids[start:end].tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_bits_are_compressed_and_corruption_is_detected(plane_bits):
    token_ids = np.random.default_rng(0).integers(0, 2**16, 50_000, dtype=np.uint32)

    content = bytearray(serialize_token_ids(token_ids, Layout(plane_bits=plane_bits)))

    assert len(content) < 2.05 * len(token_ids)
    content[500] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(content)).read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_library_encoding_of_full_text(name):
    rng = random.Random(0)
    tokenizer = LibraryTokenizer(resolve_tokenizer_path(name))

    for _ in range(30):
        texts = [
            "".join(rng.choices(TOKENIZER_EDGE_CASES, k=rng.randrange(12)))
            for _ in range(200)
        ]
        token_ids, offsets = tokenizer.encode(pa.array(texts))
        actual = [
            pack_token_ids([*token_ids[start:end], 0])
            for start, end in pairwise(offsets)
        ]
        assert actual == [
            row[-1] for row in reference_token_rows(enumerate(texts), name)
        ]


def test_stores_edge_case_rows_in_order_and_ignores_files_from_failed_tasks(
    spark, tmp_path
):
    duplicate_id_rows = [(2**40, "again"), (2**40, "again"), (2**40, "other")]
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS, start=-3), *duplicate_id_rows]
    tokenizer = LibraryTokenizer(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    docs_df = make_documents(spark, rows[::-1])
    path = tmp_path / "a store"

    write_token_store(
        docs_df, str(path), tokenizer, layout=Layout(1000, plane_bits=1), shards=3
    )
    (path / "shard-000001-lost.bin").write_bytes(b"cut off")

    assert values(read_token_store(spark, str(path))) == list(
        reference_token_rows(rows)
    )
    assert len(list(path.glob("*.bin"))) == 4
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(path), tokenizer)


def test_empty_input_writes_empty_store(spark, tmp_path):
    tokenizer = LibraryTokenizer(resolve_tokenizer_path(queries.TOKENIZER_FILE))

    write_token_store(make_documents(spark, []), str(tmp_path), tokenizer)

    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_sample_documents_round_trip_with_correct_offsets_and_checksums(
    spark, medium_data
):
    reference_rows = reference_token_rows(
        read_sample_rows(medium_data, "documents", "doc_id", "text")
    )

    actual = values(queries.token_store_round_trip(spark, medium_data))

    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in reference_rows]
