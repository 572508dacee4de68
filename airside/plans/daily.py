"""Incrementally refresh curated flights, partitioned by schedule date.

Terminal loads and congestion are aggregated within a schedule date, so only affected days need
rebuilding. Enriched rows are appended by day and are the only input to that day's curated
partition. A load is marked as processed once its days are rebuilt, so the next run completes an
interrupted one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.times import valid_date
from airside.operators.curation import (
    TERMINAL_HOUR_KEY,
    curate_flights,
    build_flight_snapshots,
    with_punctuality,
)
from airside.operators.dimensions import with_first_stop
from airside.operators.enrichment import decode_flights, with_minutes_as_text
from airside.operators.lookup import Lookup
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import CURATED_COLUMNS, ENRICHED_COLUMNS, FLIGHTS, to_ddl
from airside.sources.lake import Lake

FLIGHTS_BY_DAY = "flights_by_day"
DAY = "day"

# Both tables also store the route's first airport, the export's join key for airport names.
_FIRST_STOP = {"first_stop": "string"}


def day_partition() -> Column:
    """Return a row's partition value: its schedule date, or a hash if the date is invalid.

    Raw strings are unsafe: null and '' would share a folder, and some are not valid folder names.
    """
    date_str = F.col("scheduleDate")
    return (
        F.when(date_str.isNull(), "undated")
        .when(valid_date(date_str).isNotNull(), date_str)
        .otherwise(F.concat(F.lit("invalid-"), F.sha2(date_str, 256)))
    )


def refresh_days(
    raw_flights_df: DataFrame, load_id: int, lake: Lake, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Append one load of raw flights, rebuild the affected days, and return their partition values.

    The append is idempotent: replaying a load does not duplicate its rows.
    """
    decoded_df = with_first_stop(decode_flights(raw_flights_df, rules)).withColumn(
        DAY, day_partition()
    )
    new_df = with_minutes_as_text(
        decoded_df.select(*ENRICHED_COLUMNS, *_FIRST_STOP, DAY)
    )
    # Rebalance to write few files per day and split days that are too large for one task.
    lake.enriched[FLIGHTS_BY_DAY].append(
        new_df.hint("rebalance", DAY), load_id, partition_by=[DAY]
    )
    return _rebuild_stale_days(lake, rules)


def refresh_days_from_raw(lake: Lake, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Rebuild the days that have new raw flight rows, and return their partition values."""
    raw_table = lake.raw[FLIGHTS.table]
    enriched_table = lake.enriched[FLIGHTS_BY_DAY]
    load_ids = raw_table.loads(after=max(enriched_table.loads(), default=None))
    if not load_ids:
        return _rebuild_stale_days(lake, rules)
    return refresh_days(
        raw_table.read_loads(load_ids, FLIGHTS.raw_schema), load_ids[-1], lake, rules
    )


def _rebuild_stale_days(lake: Lake, rules: Rules) -> list[str]:
    enriched_table = lake.enriched[FLIGHTS_BY_DAY]
    curated_table = lake.curated[FLIGHTS_BY_DAY]
    load_ids = curated_table.missing_loads_of(enriched_table)
    folders = map(enriched_table.load_folder, load_ids)
    stale_days = sorted(
        {day for folder in folders for day in folder.partition_values(DAY)}
    )
    if stale_days:
        schema = to_ddl(ENRICHED_COLUMNS | _FIRST_STOP)
        # Use small tasks, because each one sorts its rows by day before writing.
        enriched_df = enriched_table.read_in_small_tasks(
            schema, enriched_table.partition_folders(DAY, stale_days)
        )
        curated_df = curate_flights(enriched_df, rules, keep=_FIRST_STOP).withColumn(
            DAY, day_partition()
        )
        curated_table.overwrite_partitions(curated_df, DAY)
    curated_table.mark_built_from(*load_ids)
    return stale_days


def read_snapshots_for_dates(
    dates_df: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the schedule date, traffic hour and terminal of raw flight rows on the given dates.

    Loads already partitioned by day are read from the matching partitions only. Other loads are
    filtered to the requested dates before decoding.
    """
    raw_table = lake.raw[FLIGHTS.table]
    daily_table = lake.enriched[FLIGHTS_BY_DAY]
    date_lookup = Lookup.of(
        dates_df.select("scheduleDate", day_partition()).toDF("date", DAY).distinct()
    )
    daily_load_ids, folders = daily_table.loads(), []
    if daily_load_ids:
        pending_df = raw_table.read_loads(
            raw_table.loads(after=daily_load_ids[-1]), FLIGHTS.raw_schema
        )
        folders = daily_table.partition_folders(
            DAY, [day for _, day in date_lookup.rows.collect()]
        )
    else:
        pending_df = raw_table.read(FLIGHTS.raw_schema)
    pending_df = pending_df.join(
        date_lookup.join_side(), F.col("scheduleDate").eqNullSafe(F.col("date")), "semi"
    )
    daily_df = with_punctuality(
        daily_table.read(to_ddl(ENRICHED_COLUMNS), folders), rules
    )
    decoded_df = build_flight_snapshots(pending_df, rules)
    return decoded_df.select(*TERMINAL_HOUR_KEY).union(
        daily_df.select(*TERMINAL_HOUR_KEY)
    )


def read_curated_days(lake: Lake, first_stop: bool = False) -> DataFrame:
    """Read the curated flights for all days. Filtering on ``day`` enables partition pruning."""
    schema = to_ddl(
        {**CURATED_COLUMNS, **(_FIRST_STOP if first_stop else {}), DAY: "string"}
    )
    return lake.spark.read.schema(schema).parquet(
        lake.curated[FLIGHTS_BY_DAY].folder.path
    )
