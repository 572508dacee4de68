"""Merge-on-read upserts on plain Parquet, using a snapshot plus incremental changes."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.lookup import Lookup
from airside.sources.folders import Folder
from airside.sources.lake import LOAD_COLUMN, Table

_VERSION = "_version"


class KeyedTable:
    """A table with one row per non-null key.

    Each upsert writes only the changed rows as a new version. After ``fold_after`` such
    versions, they are compacted into a new snapshot to keep reads cheap.
    Committed files are immutable, so the last version stays readable after any interruption.
    A long-running writer, such as a stream, cleans up its own obsolete versions.
    """

    def __init__(self, table: Table, key: Sequence[str], fold_after: int = 50):
        self.folder = table.folder
        self.key = list(key)
        self._fold_after = fold_after
        self._snapshots = Table(table.folder / "snapshots")
        self._changes = Table(table.folder / "changes")
        self._written: deque[tuple[int, Folder]] = deque()

    def version(self) -> int | None:
        """Return the latest version number, or None before the first write."""
        return max(self._snapshots.loads() + self._changes.loads(), default=None)

    def next_version(self) -> int:
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_version, change_versions = self._live_versions()
        snapshot_df = self._snapshots.read_loads([snapshot_version])
        if not change_versions:
            return snapshot_df
        changes_df = self._changes.read_loads(change_versions)
        changed_keys = Lookup.of_stored(changes_df.select(*self.key))
        unchanged_df = snapshot_df.join(
            changed_keys.join_side(), self.key, "left_anti"
        ).select(snapshot_df.columns)
        if len(change_versions) > 1:
            latest_row = F.max_by(F.struct(*changes_df.columns), _VERSION)
            changes_df = (
                changes_df.groupBy(*self.key)
                .agg(latest_row.alias("row"))
                .select("row.*")
            )
        return unchanged_df.unionByName(
            changes_df.drop(_VERSION), allowMissingColumns=True
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Insert or replace rows, which must be unique by key.

        Skips the write and returns False if the table has already reached ``version``, so
        retries after an interruption are idempotent.
        """
        latest_version = self.version()
        if latest_version is None:
            self._write(self._snapshots, df, version)
            return True
        if version <= latest_version:
            return False
        self._write(
            self._changes, df.withColumn(_VERSION, F.lit(version).cast("long")), version
        )
        snapshot_version, change_versions = self._live_versions()
        if len(change_versions) >= self._fold_after:
            self._write(self._snapshots, self.read(), version)
            # Readers may still be using the previous snapshot, so only delete older versions.
            while self._written[0][0] < snapshot_version:
                self._written.popleft()[1].remove()
        return True

    def select_statement(self) -> str:
        """Return the SQL equivalent of :meth:`read`, for use in a catalog view."""
        snapshot_version, _ = self._live_versions()
        columns = ", ".join(f"`{name}`" for name in self.read().columns)
        sources = (self._snapshots, f"= {snapshot_version}"), (
            self._changes,
            f"> {snapshot_version}",
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {columns}, {LOAD_COLUMN} FROM parquet.`{table.folder.path}` WHERE {LOAD_COLUMN} {predicate}"
            for table, predicate in sources
            if table.loads()
        )
        latest_sql = f"SELECT max_by(struct({columns}), {LOAD_COLUMN}) AS newest FROM ({union_sql})"
        return f"SELECT newest.* FROM ({latest_sql} GROUP BY {', '.join(self.key)})"

    def superseded(self) -> list[Folder]:
        """Return the folders of versions superseded by the latest snapshot."""
        *older_snapshots, latest_snapshot = self._snapshots.loads() or [-1]
        compacted_changes = (
            load for load in self._changes.loads() if load <= latest_snapshot
        )
        return [
            *map(self._snapshots.load_folder, older_snapshots),
            *map(self._changes.load_folder, compacted_changes),
        ]

    def _write(self, target: Table, df: DataFrame, version: int) -> None:
        if target.append(df, version):
            self._written.append((version, target.load_folder(version)))

    def _live_versions(self) -> tuple[int, list[int]]:
        snapshot_versions = self._snapshots.loads()
        if not snapshot_versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return snapshot_versions[-1], self._changes.loads(after=snapshot_versions[-1])
