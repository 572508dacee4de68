"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airside.session import is_local
from airside.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_folder_lock = threading.Lock()


def _shared_root(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if is_local(spark):
        return Folder(spark, tempfile.gettempdir())
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def scratch_folder(spark: SparkSession) -> Folder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting out; it then uses the temporary folder.
    """
    folder = _shared_root(spark) / f"airside-{uuid4().hex}"
    folder.create_for_this_run()
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    spark = rows.sparkSession
    with _checkpoint_folder_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(scratch_folder(spark).path)
    return rows.checkpoint()


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of the DataFrame backed by temporary Parquet files, deleted on block exit."""
    folder = scratch_folder(rows.sparkSession)
    try:
        rows.write.mode("append").parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
