"""Byte-level BPE encoding and decoding in SQL, run on each partition by an in-process DuckDB.

Each word is represented as (token, position) rows. A recursive query joins them to the merge table
and merges the leftmost lowest-rank pair in every word until no mergeable pairs remain. Decoding is
an ordered aggregation. Token ids match tiktoken's output for ordinary text.

Rows are processed independently, with no shuffle, and null or duplicate document ids pass through.
Token ids are packed into a binary column as little-endian uint32; null or empty text has no tokens.
"""

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    pack,
    concat_ranges,
    row_indices,
    split_by_weight,
    unpack,
)
from airside.llm.segments import ENCODING_SLICE_BYTES, ID_TYPE, SegmentCache
from airside.llm.tasks import Columns, map_slices, select_id_and_text

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query is quadratic in word length. Longer words use an equivalent heap-based merge.
LONG_WORD_BYTES = 256

# Together, these limits keep the tokenizer's memory usage at around 100 MB per worker.
ROWS_PER_QUERY = 100_000
MAX_CACHED_SEGMENTS = 500_000

MERGE_UNTIL_FIXPOINT = f"""
WITH RECURSIVE symbols AS (
    SELECT word, place, token, next_token, false AS settled FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN place > merge_place THEN place - 1 ELSE place END,
           CASE WHEN place = merge_place + 1 THEN merged ELSE token END,
           CASE WHEN place = merge_place - 1 THEN merged ELSE next_token END,
           merged IS NULL
    FROM symbols
    LEFT JOIN (
        SELECT word,
               min(merged) AS merged,
               min(merged * {LONG_WORD_BYTES} + place) % {LONG_WORD_BYTES} AS merge_place
        FROM symbols JOIN merges USING (token, next_token)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM merge_place
)
SELECT word, token FROM symbols WHERE settled ORDER BY word, place
"""

CONCATENATE_TOKENS = """
SELECT text, count(*) AS n_tokens, unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one base64-encoded token and its rank (also its id) per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(documents_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    codec = documents_df.sparkSession.sparkContext.broadcast(Codec(ranks))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec.value.encode(batch["text"])
        return batch["doc_id"], np.diff(offsets), pack(ids, offsets)

    schema = "doc_id bigint, n_tokens bigint, token_ids binary"
    return map_slices(
        select_id_and_text(documents_df), encode_batch, schema, ENCODING_SLICE_BYTES
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes (empty for null input).

    An out-of-vocabulary id fails the job, since it indicates that the wrong ranks were supplied.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(Codec(ranks))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], codec.value.decode(*unpack(batch["token_ids"], ID_TYPE))

    ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    tokens_df = encoded_df.select(F.col("doc_id").cast("bigint"), ids)
    return map_slices(
        tokens_df, decode_batch, "doc_id bigint, decoded binary", column="token_ids"
    )


def encode_and_decode(documents_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode and decode in one pass, returning the :func:`encode` columns plus ``decoded``."""
    codec = documents_df.sparkSession.sparkContext.broadcast(Codec(ranks))

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec.value.encode(batch["text"])
        return (
            batch["doc_id"],
            np.diff(offsets),
            pack(ids, offsets),
            codec.value.decode(ids, offsets),
        )

    schema = "doc_id bigint, n_tokens bigint, token_ids binary, decoded binary"
    return map_slices(
        select_id_and_text(documents_df), round_trip_batch, schema, ENCODING_SLICE_BYTES
    )


class Codec:
    """BPE encoder and decoder. Lazily loads its vocabulary into DuckDB once per worker process."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and its row offsets."""
        return self._cache.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each row of token ids into bytes."""
        text_indices = row_indices(offsets).astype(np.int32)
        parts = [[] for _ in offsets[1:]]
        for start in range(0, len(ids), ROWS_PER_QUERY):
            tokens = ids[start : start + ROWS_PER_QUERY].astype(np.int32)
            result = self._query(
                CONCATENATE_TOKENS,
                "text_tokens",
                text=text_indices[start : start + ROWS_PER_QUERY],
                place=np.arange(len(tokens), dtype=np.int32),
                token=tokens,
            )
            if pc.sum(result["n_tokens"]).as_py() != len(tokens):
                raise ValueError("some token ids are not in the vocabulary")
            for text_idx, content in zip(
                result["text"].to_pylist(), result["content"].to_pylist()
            ):
                parts[text_idx].append(content)
        return [b"".join(contents) for contents in parts]

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        matches = map(SPLIT_PATTERN.findall, segments.to_numpy(zero_copy_only=False))
        pieces = pa.array(matches, pa.list_(pa.binary()), size=len(segments))
        words = pieces.values.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack(words)
        lengths = np.diff(offsets)
        word_bytes = words.to_numpy(zero_copy_only=False)
        vocab_ids = np.array([self._ranks.get(word, -1) for word in word_bytes])
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]

        short_indices = np.flatnonzero((vocab_ids < 0) & (lengths <= LONG_WORD_BYTES))
        for start, end in split_by_weight(lengths[short_indices], ROWS_PER_QUERY):
            batch_indices = short_indices[start:end]
            batch_bytes = data[
                concat_ranges(offsets[batch_indices], lengths[batch_indices])
            ]
            results.append(
                self._merge(batch_indices, batch_bytes, lengths[batch_indices])
            )
        for word_idx in np.flatnonzero((vocab_ids < 0) & (lengths > LONG_WORD_BYTES)):
            tokens = _merge_long_word(word_bytes[word_idx], self._ranks)
            results.append((np.full(len(tokens), word_idx), tokens))

        word_indices, ids = map(np.concatenate, zip(*results))
        ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.uint32)
        return to_list_array(ordered_ids, lengths_to_offsets(np.bincount(word_indices)))

    def _merge(
        self, word_indices: np.ndarray, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        merged = self._query(
            MERGE_UNTIL_FIXPOINT,
            "word_bytes",
            word=np.repeat(word_indices, lengths).astype(np.int32),
            place=concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32),
            token=tokens,
            next_token=next_tokens,
        )
        return merged["word"].to_numpy(), merged["token"].to_numpy()

    def _query(
        self, statement: str, table_name: str, **columns: np.ndarray
    ) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._encode_segments, MAX_CACHED_SEGMENTS)

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        ranks = self._ranks
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        merge_columns = np.array(merges, np.int32).reshape(-1, 3).T
        tables = {
            "merges": dict(zip(("token", "next_token", "merged"), merge_columns)),
            "vocabulary": {
                "token": pa.array(ranks.values(), pa.int32()),
                "digits": [token.hex() for token in ranks],
            },
        }
        # Use one thread, as a Spark task has one core. Query size is bounded, so disable spilling.
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, columns in tables.items():
            connection.from_arrow(pa.table(columns)).create(name)
        return connection


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until none remain, in ``O(n log n)`` time."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
