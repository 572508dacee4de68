"""Data lake storage: four namespaces of Parquet tables.

Each table supports one writer at a time. Appends commit by renaming a folder, so the file system
must support atomic renames, which Structured Streaming checkpoints also require.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from airside.session import scan_in_small_tasks, max_rows_in_memory
from airside.sources.folders import Folder
from airside.sources.replacing import replace_partitions
from airside.sources.scratch import materialise

LOAD_COLUMN = "load"
_SINGLE_LOAD_ID = 0

FILES_PER_BATCH = 10_000

# By default a stream skips a file that is over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# The leading underscore makes Spark ignore lineage markers when reading the table.
_LINEAGE_PREFIX = "_built-from-"

# Large dictionaries (IDs, timestamps) are slow to build. Light compression saves as much space.
_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 16 * 1024,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
_ROW_GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class Table:
    """A Parquet table that is fully overwritten or appended to in numbered, immutable loads."""

    folder: Folder

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def read(
        self, schema: str | None = None, folders: Iterable[Folder] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given folders.

        Without an explicit schema, file schemas are merged, so columns added later
        are null in older rows.
        """
        reader = self.spark.read.option("recursiveFileLookup", True)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.parquet(
            *(folder.path for folder in ([self.folder] if folders is None else folders))
        )

    def read_in_small_tasks(
        self, schema: str | None = None, folders: Iterable[Folder] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but with partitions sized to fit in memory at any table size."""
        return scan_in_small_tasks(
            self.spark,
            lambda spark: Table(Folder(spark, self.folder.path)).read(schema, folders),
        )

    def read_stream(
        self, schema: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
        return reader.parquet(self.folder.stream_path())

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with a single load and return the new contents.

        Existing data stays readable while the new data is computed, and is preserved if that fails.
        """
        load_df = df.withColumn(LOAD_COLUMN, F.lit(_SINGLE_LOAD_ID))
        if self.folder.glob("part-*") or self.loads(after=_SINGLE_LOAD_ID):
            # Appended files are outside the target load, so checkpoint before deleting them.
            writer = materialise(load_df).write.option(
                "partitionOverwriteMode", "static"
            )
            self.save(
                writer.mode("overwrite").partitionBy(LOAD_COLUMN), self.folder.path
            )
        elif self.loads():
            self.overwrite_loads(load_df, [_SINGLE_LOAD_ID])
        else:
            # Nothing to replace, so append to avoid the partitioned writer's per-row copy.
            self.append(load_df.drop(LOAD_COLUMN), _SINGLE_LOAD_ID)
        return self.read(df.schema.toDDL())

    def overwrite_loads(self, df: DataFrame, load_ids: Iterable[int]) -> None:
        """Overwrite the given loads with ``df``, partitioned by its ``load`` column."""
        replace_partitions(df, self.folder, LOAD_COLUMN, load_ids, self.save)

    def overwrite_partitions(self, df: DataFrame, *columns: str) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        self.save(writer.partitionBy(*columns), self.folder.path)

    def save(self, writer: DataFrameWriter, path: str) -> None:
        """Write Parquet files with row groups small enough to distribute evenly across tasks."""
        rows_per_group = math.ceil(
            max_rows_in_memory(self.spark) / _ROW_GROUPS_PER_TASK
        )
        options = {**_PARQUET_OPTIONS, "parquet.block.row.count.limit": rows_per_group}
        writer.options(**options).parquet(path)

    def mark_built_from(self, *source_ids: str | int) -> None:
        """Write a lineage marker for each source. A full overwrite clears the markers."""
        lineage_folder = self._notes()
        for source_id in source_ids:
            (lineage_folder / f"{_LINEAGE_PREFIX}{source_id}").create()

    def origins(self) -> set[str]:
        """Return the source IDs recorded in the table's lineage markers."""
        return set(self._notes().names_after(_LINEAGE_PREFIX))

    def missing_loads_of(self, source: "Table") -> list[int]:
        """Return the load IDs of ``source`` not yet recorded in this table's lineage."""
        processed_ids = self.origins()
        return [load for load in source.loads() if str(load) not in processed_ids]

    def load_folder(self, load: int) -> Folder:
        return self.folder / f"{LOAD_COLUMN}={load}"

    def find_in_loads(self, pattern: str) -> list[Folder]:
        """Return the paths that match a glob pattern in any committed load."""
        return self.folder.glob(f"{LOAD_COLUMN}=*/{pattern}")

    def partition_folders(self, column: str, values: Iterable[str]) -> list[Folder]:
        """Return the folders for the given partition values across all loads."""
        return self.find_in_loads(f"{column}={{{','.join(values)}}}")

    def loads(self, after: int | None = None) -> list[int]:
        """Return committed load IDs in ascending order, optionally only those above ``after``."""
        load_ids = map(int, self.folder.partition_values(LOAD_COLUMN))
        return sorted(load for load in load_ids if after is None or load > after)

    def read_loads(
        self, load_ids: Iterable[int], schema: str | None = None
    ) -> DataFrame:
        return self.read(schema, map(self.load_folder, load_ids))

    def append(
        self, df: DataFrame, load: int, partition_by: Sequence[str] = ()
    ) -> bool:
        """Atomically append ``df`` as a single load.

        Skips the write and returns False if the load already exists, so rerunning an interrupted
        job is idempotent. ``df`` may have columns that earlier loads lack.
        """
        if self.load_folder(load).exists():
            return False
        with self.new_load(load) as folder:
            self.save(df.write.partitionBy(*partition_by), folder.path)
        return True

    @contextmanager
    def new_load(self, load: int) -> Iterator[Folder]:
        """Yield a hidden staging folder and commit it as the load if the block succeeds."""
        with self.folder.staging() as staging:
            yield staging
            staging.rename(self.load_folder(load))

    def _notes(self) -> Folder:
        single_load_folder = self.load_folder(_SINGLE_LOAD_ID)
        return single_load_folder if single_load_folder.exists() else self.folder


@dataclass(frozen=True)
class Namespace:
    """The tables in one layer: ``namespace["flights"]`` maps to ``<layer>_flights.parquet``."""

    layer: str
    folder: Folder

    def __getitem__(self, name: str) -> Table:
        return Table(self.folder / f"{self.layer}_{name}.parquet")

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.folder.create()


class Lake:
    """The data lake's layers, each stored under ``root`` unless its location is overridden."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        raw: str | None = None,
        enriched: str | None = None,
        curated: str | None = None,
        insights: str | None = None,
    ):
        def build_namespace(layer: str, location: str | None) -> Namespace:
            folder = (
                Folder(spark, location) if location else Folder(spark, root) / layer
            )
            return Namespace(layer, folder)

        self.spark = spark
        self.raw = build_namespace("raw", raw)
        self.enriched = build_namespace("enriched", enriched)
        self.curated = build_namespace("curated", curated)
        self.insights = build_namespace("insights", insights)
