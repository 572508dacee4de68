"""Helpers for starting streaming queries that can restart without losing or duplicating input.

Each query's checkpoint is stored next to its output table. Without an ``interval``, a query
processes the available data and then stops, which suits scheduled runs. With one, such as
``"12 minutes"``, it keeps running.

Aggregations have no watermark because the feed corrects flights days later and late rows must not
be dropped. State is therefore stored on executor disks rather than on the heap.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airside.session import is_local
from airside.sources.folders import Folder
from airside.sources.lake import Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SINK_LOG = "_spark_metadata"

_settings_lock = threading.Lock()


def checkpoint_folder(output: Folder) -> Folder:
    return Folder(output.spark, f"{output.path}.checkpoint")


def start_append_stream(
    stream_df: DataFrame, output: Folder, interval: str | None
) -> StreamingQuery:
    """Append a stateless stream to a table through Spark's transactional file sink.

    Readers see only the files in the sink's metadata log. Tables written by a batch job are
    rejected: they have no such log, and creating one would hide their existing rows.
    """
    require_checkpoint(output)
    if output.exists() and not (output / _SINK_LOG).exists():
        raise FileExistsError(
            f"{output.path} has been replaced since its stream last ran"
        )
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", output.path),
        output,
        interval,
    )


def start_foreach_batch_stream(
    stream_df: DataFrame,
    output: Folder,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of a stateless stream and its ID to an idempotent ``write_batch``."""
    return _start_query(
        stream_df.writeStream.foreachBatch(write_batch), output, interval
    )


def start_update_stream(
    aggregated_df: DataFrame,
    output: Folder,
    write_updates: Callable[[DataFrame, int], bool],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's updated aggregate rows and batch ID to ``write_updates``.

    ``write_updates`` returns False for a batch that it already wrote before a restart.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not write_updates(updates_df, batch_id):
            # Force evaluation, since Spark updates its state only when the batch is computed.
            updates_df.write.format("noop").mode("append").save()

    require_checkpoint(output)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    with _state_defaults(output.spark):
        return _start_query(writer, output, interval)


def start_overwrite_stream(
    aggregated_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to a small, complete aggregate and overwrite the table on each batch."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite(transform(batch_df))

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    with _state_defaults(table.spark):
        return _start_query(writer, table.folder, interval)


def require_checkpoint(output: Folder) -> None:
    """Raise if the output exists without a checkpoint, as batch IDs would be reused from 0."""
    if output.exists() and not checkpoint_folder(output).exists():
        raise FileExistsError(
            f"{output.path} exists without the checkpoint of its stream"
        )


def _start_query(
    writer: DataStreamWriter, output: Folder, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=checkpoint_folder(output).path
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
