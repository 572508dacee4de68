"""Archive past flights to keep the raw table from growing indefinitely.

Rows are first committed to the archive as a single load. The raw loads that contained them are
then rewritten. The rewrite is idempotent, so the next run completes an interrupted one.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.times import valid_date
from airside.operators.lookup import Lookup
from airside.plans.ingestion import compact_ledgers
from airside.schemas import FLIGHTS
from airside.sources.lake import LOAD_COLUMN, Lake, Table

ARCHIVED_FLIGHTS = "archived_flights"

# Markers in an archive load: the latest raw load it read, and whether the move completed.
_DREW_ON, _MOVED = "_drew-on-", "_moved"


@dataclass(frozen=True)
class _Move:
    """Flags the rows to archive without grouping full rows by flight.

    Each row is classified by its own date unless its flight is ``mixed``, meaning only some of its
    rows are dated before the cutoff. Only those flights are looked up by id.
    """

    before: Column
    mixed: Lookup

    @classmethod
    def of(cls, df: DataFrame, before: Column) -> "_Move":
        flights_df = (
            df.filter(F.col("id").isNotNull())
            .select("id", (_schedule_date() < before).alias("is_before"))
            .groupBy("id")
            .agg(
                F.bool_and("is_before").alias("_is_past"),
                F.count_if("is_before").between(1, F.count("*") - 1).alias("is_mixed"),
            )
        )
        return cls(before, Lookup.of(flights_df.filter("is_mixed").drop("is_mixed")))

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``_is_past`` flag."""
        if self.mixed.fits_broadcast():
            joined_df = self.mixed.attach(df, ["id"])
        else:
            # A valid date is overridden only if the flight was rescheduled across the cutoff.
            rescheduled = Lookup.of_stored(self.mixed.rows.filter("NOT _is_past"))
            dated_df = rescheduled.attach(
                df.filter(_schedule_date().isNotNull()), ["id"]
            )
            joined_df = dated_df.union(
                self.mixed.attach(df.filter(_schedule_date().isNull()), ["id"])
            )
        is_past = F.coalesce("_is_past", _schedule_date() < self.before, F.lit(False))
        return joined_df.withColumn("_is_past", is_past)


def archive_flights(lake: Lake, before: date) -> None:
    """Archive all rows of flights whose latest valid schedule date is earlier than ``before``.

    Each row with a null id is treated as a separate flight. Raises if a stream consumes the raw
    flights, because it would reprocess the rewritten files as new rows.
    """
    for layer in (lake.enriched, lake.curated, lake.insights):
        if checkpoints := layer.folder.glob("*.checkpoint"):
            raise RuntimeError(
                f"a stream follows the raw flights: {checkpoints[0].path}"
            )
    raw_table = lake.raw[FLIGHTS.table]
    archive_table = lake.raw[ARCHIVED_FLIGHTS]
    if not (load_ids := raw_table.loads()):
        raise FileNotFoundError(f"{raw_table.folder.path} has no loads")
    for load_id in archive_table.loads()[-1:]:
        _finish_move(raw_table, archive_table, load_id)

    raw_df = raw_table.read_loads(load_ids)
    move = _Move.of(raw_df, F.lit(before))
    load_id = max(archive_table.loads(), default=0) + 1
    with archive_table.new_load(load_id) as folder:
        move.marked(raw_df).filter("_is_past").drop("_is_past").write.parquet(
            folder.path
        )
        (folder / f"{_DREW_ON}{load_ids[-1]}").create()
    _finish_move(raw_table, archive_table, load_id, move)


def _finish_move(
    raw_table: Table, archive_table: Table, load_id: int, move: _Move | None = None
) -> None:
    folder = archive_table.load_folder(load_id)
    if (folder / _MOVED).exists():
        return
    (max_raw_id,) = map(int, folder.names_after(_DREW_ON))
    raw_df = raw_table.read_loads(
        raw_id for raw_id in raw_table.loads() if raw_id <= max_raw_id
    )
    move = move or _recover_interrupted_move(
        raw_df, archive_table.read_loads([load_id])
    )
    flagged_df = move.marked(raw_df.withColumn(LOAD_COLUMN, _load_id_from_path()))
    if affected_load_ids := [
        row[0]
        for row in flagged_df.filter("_is_past")
        .select(LOAD_COLUMN)
        .distinct()
        .collect()
    ]:
        # Compact first, because overwriting a load deletes its ledger.
        compact_ledgers(raw_table)
        # Use small tasks, because each one sorts its rows by load before writing.
        affected_df = raw_table.read_in_small_tasks(
            raw_df.schema.toDDL(), map(raw_table.load_folder, affected_load_ids)
        )
        retained_df = move.marked(
            affected_df.withColumn(LOAD_COLUMN, _load_id_from_path())
        ).filter("NOT _is_past")
        raw_table.overwrite_loads(retained_df.drop("_is_past"), affected_load_ids)
    (folder / _MOVED).create()


def _recover_interrupted_move(remaining_df: DataFrame, archived_df: DataFrame) -> _Move:
    """Reconstruct a move from its archived rows, regardless of how many remain in the raw table.

    The move covered exactly the flights whose latest date is on or before the latest archived date.
    """
    max_archived_day = archived_df.agg(F.unix_date(F.max(_schedule_date()))).first()[0]
    combined_df = remaining_df.select("id", "scheduleDate").union(
        archived_df.select("id", "scheduleDate")
    )
    return _Move.of(
        combined_df, F.date_from_unix_date(F.lit(max_archived_day).cast("int") + 1)
    )


def _schedule_date() -> Column:
    return valid_date(F.col("scheduleDate"))


def _load_id_from_path() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", rf"/{LOAD_COLUMN}=(\d+)/[^/]*$", 1
    ).cast("int")
