"""Streams that maintain summary tables: congestion, airline punctuality and feed activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airside.functions.measures import mean_delay, row_count
from airside.functions.times import slot_index, slot_start, utc_date
from airside.operators.curation import (
    hourly_counts,
    build_flight_snapshots,
    with_congestion_index,
)
from airside.operators.dimensions import build_airline_dimension
from airside.operators.enrichment import decode_flights
from airside.operators.filters import filter_without_pushdown
from airside.operators.lookup import Lookup
from airside.reports.feed import POLL_SECONDS
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import AIRLINES, STATUS_COLUMN
from airside.sources.keyed import KeyedTable
from airside.sources.lake import LOAD_COLUMN, Lake, Table
from airside.sources.scratch import materialise
from airside.streaming.runner import (
    require_checkpoint,
    start_foreach_batch_stream,
    start_overwrite_stream,
)

HOURLY_CONGESTION = "hourly_congestion"
AIRLINE_PUNCTUALITY = "airline_punctuality"

# Activity metrics use a sliding window (span) of five polling slots, or one hour.
SLOTS_PER_SPAN = 5

_ACTIVITY_SCHEMA = "slot bigint, id string, rows bigint"


def update_rate_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.insights["update_rate"], ["span_start"])


def start_congestion(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the hourly traffic load and congestion index.

    A new peak also lowers the index of hours with no new rows, so each batch overwrites the whole
    table. It has at most 25 rows per date.
    """
    counts_df = hourly_counts(build_flight_snapshots(raw_flights, rules))
    table = lake.insights[HOURLY_CONGESTION]
    return start_overwrite_stream(counts_df, table, with_congestion_index, interval)


def start_airline_punctuality(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain row count and mean delay per airline and status, with airline names as of startup."""
    airlines_df = materialise(
        build_airline_dimension(lake.raw["airlines"].read(AIRLINES.raw_schema))
    )

    def with_airline_names(df: DataFrame) -> DataFrame:
        joined_df = df.join(airlines_df, "airlineCode", "left")
        return joined_df.select(
            "airlineCode",
            STATUS_COLUMN,
            "airline_name",
            "flight_count",
            "avg_delay_min",
        )

    metrics_df = (
        build_flight_snapshots(raw_flights, rules)
        .groupBy("airlineCode", STATUS_COLUMN)
        .agg(row_count("flight_count"), mean_delay())
    )
    return start_overwrite_stream(
        metrics_df, lake.insights[AIRLINE_PUNCTUALITY], with_airline_names, interval
    )


def start_update_rate(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain row and distinct flight counts over one-hour windows that slide by one polling slot.

    Rows can arrive arbitrarily late, so an exact distinct count must retain every window's flights
    indefinitely. They are stored in a table of flights per slot rather than in executor state.
    The table is partitioned by day, and each batch reads only the days of the windows it affects.
    """
    activity_table = lake.enriched["flight_activity"]
    metrics_table = update_rate_table(lake)
    require_checkpoint(activity_table.folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialise(batch_df.groupBy("slot", "id").agg(row_count("rows")))
        output_df = updates_df.withColumns(
            {"day": _day_of_slot(), LOAD_COLUMN: F.lit(batch_id)}
        )
        activity_table.overwrite_partitions(
            output_df.hint("rebalance", "day"), "day", LOAD_COLUMN
        )
        metrics_table.upsert(
            _recompute_affected_spans(activity_table, updates_df), batch_id
        )

    slots_df = decode_flights(raw_flights, rules).select(
        "id", slot_index(F.col("updated_at"), POLL_SECONDS).alias("slot")
    )
    valid_slots_df = filter_without_pushdown(slots_df, F.col("slot").isNotNull())
    return start_foreach_batch_stream(
        valid_slots_df, activity_table.folder, write_batch, interval
    )


def _day_of_slot() -> Column:
    return utc_date(slot_start(F.col("slot"), POLL_SECONDS)).cast("string")


def _recompute_affected_spans(
    activity_table: Table, updates_df: DataFrame
) -> DataFrame:
    """Recompute metrics from stored activity for windows containing a slot in ``updates_df``."""
    max_offset = SLOTS_PER_SPAN - 1
    slot = F.col("slot")
    offset = F.col("step")
    slot_lookup = Lookup.of(
        updates_df.select(slot)
        .distinct()
        .withColumn("step", F.explode(F.lit(list(range(-max_offset, max_offset + 1)))))
        .groupBy((slot + offset).alias("slot"))
        .agg(F.bool_or(offset <= 0).alias("starts_changed_span"))
    )
    range_exprs = F.min(slot), F.max(slot), F.collect_set(_day_of_slot())
    min_slot, max_slot, days = slot_lookup.rows.agg(*range_exprs).first()
    partition_folders = (activity_table.folder / f"day={day}" for day in days)
    activity_df = activity_table.read(
        _ACTIVITY_SCHEMA, [folder for folder in partition_folders if folder.exists()]
    )
    flagged_df = slot_lookup.attach(
        activity_df.filter(slot.between(min_slot, max_slot)), ["slot"]
    )
    matched_df = flagged_df.filter(F.col("starts_changed_span").isNotNull())
    return (
        slot_lookup.attach(_count_activity_per_span(matched_df), ["slot"])
        .filter("starts_changed_span")
        .select(
            slot_start(slot, POLL_SECONDS).alias("span_start"),
            slot_start(slot + SLOTS_PER_SPAN, POLL_SECONDS).alias("span_end"),
            "row_count",
            "flights",
        )
    )


def _count_activity_per_span(activity_df: DataFrame) -> DataFrame:
    """Count rows and distinct flights per sliding window, keyed by the window's first ``slot``.

    A flight is counted only at its first slot in each window, that is, in windows that start after
    its previous slot. This lets us explode pre-aggregated counts across the overlapping windows
    instead of individual flights.
    """
    slot = F.col("slot")
    slot_gap = slot - F.lag(slot).over(Window.partitionBy("id").orderBy(slot))
    lookback = F.col("back")
    new_flight_count = F.when(
        lookback < F.col("new_in_spans"), F.col("flights")
    ).otherwise(0)
    return (
        activity_df.withColumn("new_in_spans", F.least(slot_gap, F.lit(SLOTS_PER_SPAN)))
        .groupBy(slot, "new_in_spans")
        .agg(F.sum("rows").alias("rows"), F.count("id").alias("flights"))
        .withColumn("back", F.explode(F.lit(list(range(SLOTS_PER_SPAN)))))
        .groupBy((slot - lookback).alias("slot"))
        .agg(F.sum("rows").alias("row_count"), F.sum(new_flight_count).alias("flights"))
    )
