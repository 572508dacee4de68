"""Stateful flight streams: the live board, disruption alerts and deduplicated updates.

All three are aggregations, so rows are partially aggregated by key before the shuffle and a hot
key costs only one state update per micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airside.functions.punctuality import CANCELLED, LATE, has_status
from airside.operators.curation import build_flight_snapshots, with_punctuality
from airside.operators.enrichment import decode_flights, with_minutes_as_text
from airside.operators.filters import filter_without_pushdown
from airside.operators.snapshots import latest_versions, filter_timestamped_snapshots
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import STATUS_COLUMN
from airside.sources.keyed import KeyedTable
from airside.sources.lake import Lake
from airside.streaming.runner import start_update_stream

FLIGHT_UPDATES = "flight_updates"

BOARD_COLUMNS = (
    "id",
    "lastUpdatedAt",
    "flightName",
    "flightDirection",
    "destination_route",
    "scheduleDateTime",
    "PublicFlightStates_exp",
    "terminal",
    "baggageClaim",
    "delay_minutes",
    STATUS_COLUMN,
    "sightings",
)


def board_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.curated["flight_board"], ["id"])


def alerts_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.insights["disruption_alerts"], ["id", "alert"])


def start_board(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each flight's latest state, handling out-of-order records."""
    latest_df = latest_versions(
        decode_flights(raw_flights, rules), rules, sightings=F.count("*")
    )
    board_df = with_minutes_as_text(
        with_punctuality(latest_df, rules).select(*BOARD_COLUMNS)
    )
    table = board_table(lake)
    return start_update_stream(board_df, table.folder, table.upsert, interval)


def start_alerts(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts one alert per flight and reported status (late or cancelled)."""
    alerts_df = (
        filter_without_pushdown(
            build_flight_snapshots(raw_flights, rules), has_status(LATE, CANCELLED)
        )
        .filter(F.col("id").isNotNull())
        .groupBy("id", F.col(STATUS_COLUMN).alias("alert"))
        .agg(
            F.min("updated_at").alias("first_reported"),
            F.max("updated_at").alias("last_reported"),
            F.max("delay_minutes").alias("max_delay_min"),
        )
    )
    table = alerts_table(lake)
    return start_update_stream(alerts_df, table.folder, table.upsert, interval)


def start_distinct_updates(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each update once, however often or late duplicates arrive.

    ``dropDuplicates`` would shuffle all copies of an update to one task. Instead, an update
    counts as new only while its earliest and latest micro-batch timestamps are equal.
    """
    table = lake.enriched[FLIGHT_UPDATES]
    is_new = F.min("batch_time") == F.max("batch_time")
    updates_df = (
        filter_timestamped_snapshots(decode_flights(raw_flights, rules))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            "id", "updated_at", F.col("PublicFlightStates_abbrev").alias("flight_state")
        )
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_update_stream(updates_df, table.folder, table.append, interval)
