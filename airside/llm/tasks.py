"""Helpers for running NumPy code on DataFrame rows in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from airside.llm.arrays import split_by_weight
from airside.sources.scratch import scratch_folder

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

BatchIterator = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]
PartitionFunction = Callable[[BatchIterator], Iterable[Columns]]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_contexts_with_library = WeakSet()


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` to prune other columns and avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def slice_batches(
    batches: BatchIterator, max_bytes: int = SLICE_BYTES, column: str = "text"
) -> BatchIterator:
    """Split batches on row boundaries. A slice may exceed ``max_bytes`` by less than one row."""
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_weight(row_bytes, max_bytes):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and allocators would otherwise retain peak memory.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_partitions(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    return df.mapInArrow(_make_task(df.sparkSession, func, schema), schema)


def map_groups(
    df: DataFrame, key: str, func: PartitionFunction, schema: str
) -> DataFrame:
    """Like ``map_partitions``, but per group. Groups are streamed and need not fit in memory."""
    return df.groupBy(key).applyInArrow(
        _make_task(df.sparkSession, func, schema), schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each batch slice. It must return columns matching ``schema``."""

    def apply_to_slices(batches: BatchIterator) -> Iterable[Columns]:
        return map(func, slice_batches(batches, max_bytes, column))

    return map_partitions(df, apply_to_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF of type ``return_type`` that applies ``func`` to text column slices."""
    _prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})], 2 * SLICE_BYTES)
        return pa.concat_arrays(
            [pa.array(func(batch["text"]), arrow_type) for batch in slices]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _prepare_session(spark: SparkSession) -> None:
    # The JVM and the worker each hold several copies of a batch, and keep that memory afterwards.
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        archive_path = scratch_folder(spark) / "airside-tasks.zip"
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _contexts_with_library.add(spark.sparkContext)


def _make_task(
    spark: SparkSession, func: PartitionFunction, schema: str
) -> Callable[[BatchIterator], BatchIterator]:
    _prepare_session(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return process_batches
