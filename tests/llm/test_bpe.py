import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm import bpe, queries
from airside.llm.segments import SegmentCache, resolve_tokenizer_path
from tests.builders import make_dataframe
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_EDGE_CASES,
    make_documents,
    pack_token_ids,
    read_sample_rows,
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return bpe.load_ranks(resolve_tokenizer_path(request.param))


def make_reference_encoder(ranks):
    pattern = bpe.SPLIT_PATTERN.pattern
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_codec_matches_tiktoken_and_round_trips(ranks):
    codec = bpe.Codec(ranks)
    reference_encoder = make_reference_encoder(ranks)

    @settings(deadline=None, database=None, derandomize=True, max_examples=60)
    @given(
        st.lists(
            st.lists(st.sampled_from(TOKENIZER_EDGE_CASES)).map("".join), min_size=10
        )
    )
    def check(texts):
        ids, offsets = codec.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
            map(reference_encoder, texts)
        )
        assert codec.decode(ids, offsets) == [text.encode() for text in texts]

    check()


def test_merges_break_ties_leftmost_and_can_enable_lower_rank_merges():
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aab",
        b"aa",
        b"ba",
        b"aaaa",
        b"cab",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = random.Random(0)
    sizes = [
        *range(1, 40),
        *range(bpe.LONG_WORD_BYTES - 1, bpe.LONG_WORD_BYTES + 2),
        5000,
    ]
    texts = ["cab", *("".join(rng.choices("aaab", k=size)) for size in sizes)]

    ids, offsets = bpe.Codec(ranks).encode(pa.array(texts))

    expected = list(map(make_reference_encoder(ranks), texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_segment_cache_returns_correct_ids_at_capacity():
    def encode_as_lengths(segments):
        return pa.array(
            [[len(text)] for text in segments.to_pylist()], pa.list_(pa.uint32())
        )

    cache = SegmentCache(encode_as_lengths, capacity=4)

    for sizes in np.random.default_rng(0).integers(2, 12, (30, 5)).tolist():
        text = "".join(" " + "x" * (size - 1) for size in sizes)
        assert cache.encode(pa.array([text]))[0].tolist() == sizes


def test_edge_case_rows_round_trip_through_separate_encode_and_decode(spark, ranks):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "\x01é" * 150_000]),
        *[(99, "twice")] * 2,
    ]
    reference_encoder = make_reference_encoder(ranks)

    encoded_df = bpe.encode(make_documents(spark, rows), ranks)

    expected_ids = [
        (doc_id, pack_token_ids(reference_encoder(text or ""))) for doc_id, text in rows
    ]
    assert values(encoded_df, "doc_id", "token_ids") == expected_ids
    assert values(bpe.decode(encoded_df, ranks)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks):
    schema = "doc_id bigint, token_ids binary"

    assert values(bpe.decode(make_dataframe(spark, [(1, None)], schema), ranks)) == [
        (1, b"")
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.Codec(ranks).decode(np.array([5, 99_999]), np.array([0, 2]))


def test_sample_document_digests_match_tiktoken(spark, medium_data):
    reference_encoder = make_reference_encoder(
        bpe.load_ranks(resolve_tokenizer_path(queries.RANK_FILE))
    )

    def make_expected_row(doc_id, text):
        ids = reference_encoder(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert values(queries.bpe_round_trip(spark, medium_data)) == [
        make_expected_row(*row) for row in rows
    ]
