"""Helpers for creating a Spark session and sharing it between independent jobs."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and decoding full rows can generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Successive jobs and micro-batches generate the same code; these two settings enable reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_IN_MEMORY_SETTING = "spark.airside.rowsInMemory"
ROWS_IN_MEMORY = 400_000

_SPREAD_FACTOR = 4

# Columnar-to-row conversion of wide rows is faster when batches fit in the CPU cache.
_WIDE_BATCH_ROWS = 512

_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``.

    Results do not depend on these settings, so any other session works as well.
    """
    builder = SparkSession.builder.appName("airside")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def spread(df: DataFrame, by: str = "_metadata.row_index") -> DataFrame:
    """Repartition a scan before expensive parsing if it would leave most cores idle.

    The partition key defaults to the Parquet row index; ``by`` can name another non-skewed
    column. Large tables already have enough input partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if not 0 < num_partitions <= cores // _SPREAD_FACTOR:
        return df
    return df.repartition(num_partitions * _SPREAD_FACTOR, by)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the config, so a job can change settings in isolation."""
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Application-wide settings cannot be set at runtime and already apply to every session.
        with suppress(AnalysisException):
            cloned_session.conf.set(name, value)
    return cloned_session


def max_rows_in_memory(spark: SparkSession) -> int:
    """Return the target maximum number of full rows per task."""
    return int(spark.conf.get(ROWS_IN_MEMORY_SETTING, str(ROWS_IN_MEMORY)))


def scan_in_small_tasks(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return a Parquet scan with partitions sized for sorting, grouping or rewriting full rows.

    Spark sizes tasks by compressed bytes, but a flight record is twenty times larger in memory.
    The scan and downstream shuffles therefore get at least one task per
    ``spark.airside.rowsInMemory`` rows. Row groups are never split.
    """
    df = scan(clone_session(spark))
    file_size = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_size"))
    row_count, total_bytes = df.agg(F.count("*"), F.sum(file_size)).first()
    conf = df.sparkSession.conf
    conf.set(
        _BATCH_SIZE_SETTING, min(int(conf.get(_BATCH_SIZE_SETTING)), _WIDE_BATCH_ROWS)
    )
    num_tasks = row_count / max_rows_in_memory(spark)
    if num_tasks > 1:
        # Scale both settings equally, so the same number of small files can share a task.
        scale = min(
            1.0,
            total_bytes
            / num_tasks
            / _parse_byte_size(conf.get(_MAX_PARTITION_BYTES_SETTING)),
        )
        for name in (_MAX_PARTITION_BYTES_SETTING, _OPEN_COST_SETTING):
            conf.set(name, math.ceil(_parse_byte_size(conf.get(name)) * scale))
        configured_partitions = int(
            conf.get(_AQE_INITIAL_PARTITIONS_SETTING, None)
            or conf.get(_SHUFFLE_PARTITIONS_SETTING)
        )
        for name in (_SHUFFLE_PARTITIONS_SETTING, _AQE_INITIAL_PARTITIONS_SETTING):
            conf.set(name, max(configured_partitions, math.ceil(num_tasks)))
    return df


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, which avoids starting Python workers."""
    structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
