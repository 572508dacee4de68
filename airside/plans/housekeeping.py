"""Lake maintenance jobs: quarantine invalid rows, deduplicate rows and list obsolete folders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from airside.functions.times import clock_minute, is_iso_time, valid_date
from airside.schemas import TIME_COLUMNS
from airside.session import run_in_parallel
from airside.sources.folders import STAGING_PREFIX, Folder
from airside.sources.keyed import KeyedTable
from airside.sources.lake import Lake, Table

QUARANTINED_FLIGHTS = "quarantined_flights"
VALID_FLIGHTS = "valid_flights"
COMPACTED_FLIGHTS = "compacted_flights"


def invalid_flight_columns() -> Column:
    """Return a sorted array of the column names that fail validation for a raw flight.

    ``id`` is required. The date and time columns are nullable, but non-null values must be
    parseable.
    """
    is_parseable = {
        **{name: is_iso_time(F.col(name)) for name in TIME_COLUMNS},
        "scheduleDate": valid_date(F.col("scheduleDate")).isNotNull(),
        "scheduleTime": clock_minute(F.col("scheduleTime")).isNotNull(),
    }
    is_invalid = {
        name: F.col(name).isNotNull() & ~check for name, check in is_parseable.items()
    }
    is_invalid["id"] = F.col("id").isNull()
    placeholder = ""
    names = (
        F.when(is_invalid[name], name).otherwise(placeholder)
        for name in sorted(is_invalid)
    )
    return F.array_remove(F.array(*names), placeholder)


def quarantine_flights(lake: Lake) -> DataFrame:
    """Split the raw flights into a valid and a quarantined table, and return the latter."""
    checked_df = (
        lake.raw["flights"].read().withColumn("faults", invalid_flight_columns())
    )
    is_valid = F.size("faults") == 0
    quarantined_df, _ = run_in_parallel(
        lake.spark,
        lambda: lake.enriched[QUARANTINED_FLIGHTS].overwrite(
            checked_df.filter(~is_valid)
        ),
        lambda: lake.enriched[VALID_FLIGHTS].overwrite(
            checked_df.filter(is_valid).drop("faults")
        ),
    )
    return quarantined_df


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in ``copies``. Map entry order is ignored."""
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    return (
        df.withColumns(
            {name: F.sort_array(F.map_entries(name)) for name in map_columns}
        )
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns({name: F.map_from_entries(name) for name in map_columns})
    )


def compact_flights(lake: Lake) -> DataFrame:
    """Overwrite the deduplicated copy of the raw flights, and return the stored rows."""
    raw_df = lake.raw["flights"].read_in_small_tasks()
    return lake.enriched[COMPACTED_FLIGHTS].overwrite(deduplicate_with_counts(raw_df))


def list_cleanup_candidates(lake: Lake) -> list[Folder]:
    """List superseded versions of keyed tables and the staging folders of killed or running jobs.

    Nothing is deleted, because a concurrent job may still be reading or writing them.
    """
    candidates = []
    for layer in (lake.raw, lake.enriched, lake.curated, lake.insights):
        for table_folder in layer.folder.glob(f"{layer.layer}_*.parquet"):
            candidates += KeyedTable(Table(table_folder), key=()).superseded()
            for pattern in (
                f"{STAGING_PREFIX}*",
                f"*/{STAGING_PREFIX}*",
                ".spark-staging-*",
            ):
                candidates += table_folder.glob(pattern)
    return candidates
