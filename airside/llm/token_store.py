"""On-disk storage for a tokenized corpus: shards in the ``plane_files`` format plus a manifest.

Each task writes the shard for one ``doc_id`` range, using a file name unique to the task attempt.
A shard becomes visible only after Spark commits the manifest that lists it, so failed and retried
tasks are safe. Executors access the folder through Arrow file systems (shared disks, HDFS, S3, GCS).
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from airside.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    pack,
    split_by_weight,
    unpack,
)
from airside.llm.plane_files import Layout, PlaneReader, PlaneWriter
from airside.llm.segments import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    SegmentCache,
    find_safe_boundaries,
)
from airside.llm.tables import materialize
from airside.llm.tasks import (
    BatchIterator,
    Columns,
    map_partitions,
    get_shuffle_partitions,
    slice_batches,
    select_id_and_text,
)
from airside.sources.folders import Folder

MANIFEST = "manifest.parquet"

_SHARD_SCHEMA = (
    "shard int, file string, first_doc_id bigint, last_doc_id bigint, n_ids bigint"
)
_NO_ID = -(2**63)
_IDS_PER_READ = 1 << 20
_SEGMENTS_PER_CALL = 128


class LibraryTokenizer:
    """A Hugging Face tokenizer loaded from a file, with truncation and padding disabled."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, without adding special tokens."""
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets([len(row) for row in ids])

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode concatenated segments, then split the ids by segment using token byte lengths."""
        data, offsets = unpack(segments)
        split_mask = ~find_safe_boundaries(data)[offsets]
        split_mask[:-1] |= np.diff(offsets) == 1
        split_mask[::_SEGMENTS_PER_CALL] = True
        ids, _ = self._encode_each(pack(data, offsets[split_mask]).view(pa.string()))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> SegmentCache | None:
        """The segment cache, or None if per-segment and whole-text encoding could differ."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_cacheable = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or " " in token.content
                or not token.content.isascii()
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        return SegmentCache(self._encode_segments) if is_cacheable else None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: LibraryTokenizer,
    eos_id: int = 0,
    layout: Layout = Layout(),
    shards: int | None = None,
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the ids in ``doc_id`` order.

    A null or empty text produces only the EOS token. Rows with duplicate ``doc_id`` values are all
    written, ordered by text. A null ``doc_id`` is stored as the minimum int64 and sorts first.
    ``shards`` defaults to the number of shuffle partitions. Raises ``FileExistsError`` if the store
    already exists.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{path} holds a token store already")
    folder.create()
    uri = folder.uri()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_shard(batches: BatchIterator) -> Iterator[Columns]:
        slices = slice_batches(batches, ENCODING_SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid4().hex}.bin"
        fs, root = FileSystem.from_uri(uri)
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_slice], slices):
                ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                writer.add(
                    batch["doc_id"].to_numpy(),
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                )
            writer.finish()
        yield [shard_id], [file_name], writer.doc_ids[:1], writer.doc_ids[-1:], [
            sum(writer.lengths)
        ]

    sorted_df = (
        select_id_and_text(documents)
        .withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
        .repartitionByRange(
            shards or get_shuffle_partitions(spark), "doc_id", F.left("text", F.lit(9))
        )
        .sortWithinPartitions("doc_id", "text")
    )
    shards_df = materialize(map_partitions(sorted_df, write_shard, _SHARD_SCHEMA))
    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards_df.withColumn("start", start_offset).write.parquet((folder / MANIFEST).path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` per document.

    ``token_ids`` is a binary column of little-endian uint32 values and includes the EOS token.
    """
    folder = Folder(spark, path)
    uri = folder.uri()

    def read_shards(batches: BatchIterator) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{shard['file']}") as file:
                reader = PlaneReader(file)
                for start_doc, end_doc in split_by_weight(
                    np.diff(reader.bounds), _IDS_PER_READ
                ):
                    offsets = reader.bounds[start_doc : end_doc + 1]
                    ids = pack(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    global_offsets = shard["start"] + offsets[:-1]
                    yield reader.doc_ids[start_doc:end_doc], global_offsets, np.diff(
                        offsets
                    ), ids

    manifest_df = spark.read.parquet((folder / MANIFEST).path)
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    tokens_df = map_partitions(
        manifest_df.repartition(get_shuffle_partitions(spark)), read_shards, schema
    )
    return tokens_df.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
