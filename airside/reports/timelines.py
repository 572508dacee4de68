"""Change history reports built from successive flight snapshots and catalog polls.

Snapshots are pre-aggregated by flight and minute before any window or join. This limits skew:
a flight contributes at most one row per minute on the feed, however many snapshots it has.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.decoding import has_any_state
from airside.functions.measures import row_count, share_of_total
from airside.functions.punctuality import (
    CANCELLED,
    has_status,
    is_arrival,
    is_departure,
)
from airside.functions.times import MINUTES_PER_DAY, epoch_minute, minutes_between
from airside.operators.curation import build_flight_snapshots
from airside.operators.enrichment import raw_entry, with_minutes_as_text
from airside.operators.lookup import disable_broadcast
from airside.operators.ordered import collapse_into_intervals
from airside.operators.snapshots import latest_values, build_state_intervals
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import AIRLINES, STATUS_COLUMN
from airside.sources.responses import FETCH_ORDER, landed_records
from airside.sources.scratch import materialise


def state_timelines(flights: DataFrame) -> DataFrame:
    """Return the state history of each decoded flight, with a validity interval per state."""
    return (
        build_state_intervals(flights)
        .drop("next_value")
        .withColumnRenamed("length", "updates")
    )


def transition_counts(flights: DataFrame) -> DataFrame:
    """Count the state transitions of decoded flights, with the mean time in the source state."""
    minutes_in_state = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / 60e6
    return (
        build_state_intervals(flights)
        .filter(F.col("valid_to").isNotNull())
        .groupBy(
            F.col("flight_state").alias("from_state"),
            F.col("next_value").alias("to_state"),
        )
        .agg(row_count("transitions"), F.avg(minutes_in_state).alias("avg_minutes"))
        .withColumn("share", share_of_total("transitions", "from_state"))
        .select("from_state", "to_state", "transitions", "share", "avg_minutes")
    )


def airline_versions(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 airline dimension, starting a new version when polled values change."""
    time_col, *tiebreakers = FETCH_ORDER
    records = (
        landed_records(responses, AIRLINES, keep=FETCH_ORDER)
        .filter(F.col("nvls").isNotNull())
        .withColumn("airline", F.struct("iata", "icao", "publicName"))
    )
    projected = materialise(records.select("nvls", *FETCH_ORDER, "airline"))
    return collapse_into_intervals(
        projected, ["nvls"], time_col, "airline", tiebreakers
    ).select(
        "nvls",
        F.col("spell_no").alias("version_no"),
        "airline.*",
        "valid_from",
        "valid_to",
        F.col("length").alias("sightings"),
    )


def plan_changes(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count flights per airline that changed schedule, terminal or aircraft, or were reinstated.

    A value that is null in some snapshots does not count as a change. Each flight is attributed
    to the airline in its latest snapshot.
    """

    def has_changed(column: str) -> Column:
        return F.min(column) != F.max(column)

    change_flags = {
        "rescheduled": has_changed("scheduleDateTime"),
        "moved_terminal": has_changed("terminal"),
        "swapped_aircraft": has_changed("iataMain") | has_changed("iataSub"),
    }
    is_cancelled = F.col("PublicFlightStates_abbrev").contains(rules.cancelled_state)
    latest_cols = ["airlineCode", "PublicFlightStates_abbrev"]
    return (
        latest_values(
            flights, latest_cols, was_cancelled=F.bool_or(is_cancelled), **change_flags
        )
        .groupBy("airlineCode")
        .agg(
            row_count("flights"),
            *(F.count_if(name).alias(name) for name in change_flags),
            F.count_if(F.col("was_cancelled") & ~is_cancelled).alias("reinstated"),
        )
    )


def overdue_flights(
    raw_flights: DataFrame,
    rules: Rules = DEFAULT_RULES,
    as_of: datetime | None = None,
    grace_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Find flights more than ``grace_minutes`` past schedule that have not reached a final state.

    Final states are landed, departed, diverted and cancelled. No final update was received for
    these flights, so reports rely on their scheduled or estimated times. ``as_of`` defaults to
    the start of the feed's last active day, which is robust to an outlier timestamp.
    """
    final_states = rules.departed_state, rules.cancelled_state, rules.diverted_state
    # Check the raw states, because decoding drops the undocumented diversion code.
    is_final = has_any_state(
        raw_entry("flightStates"), (*rules.inbound_states, *final_states)
    )
    snapshots = build_flight_snapshots(
        raw_flights.withColumn("is_over", is_final), rules, ["is_over"]
    )
    is_open = F.col("actualLandingTime").isNull() & ~F.col("is_over")
    time_cols = "scheduleDateTime", "lastUpdatedAt"
    output_cols = (
        "flightName",
        "flightDirection",
        *time_cols,
        STATUS_COLUMN,
        "PublicFlightStates_abbrev",
    )
    latest = latest_values(
        snapshots.withColumn("is_open", is_open), [*output_cols, "is_open"]
    )
    flights = materialise(latest)

    as_of_minute = (
        int(as_of.timestamp() // 60) if as_of else _last_active_day_start(flights)
    )
    overdue_minutes = F.lit(as_of_minute).cast("bigint") - epoch_minute(
        F.col("scheduleDateTime")
    )
    overdue = flights.filter(F.col("is_open") & (overdue_minutes > grace_minutes))
    return with_minutes_as_text(
        overdue.select("id", *output_cols, overdue_minutes.alias("overdue_minutes"))
    )


def _last_active_day_start(flights: DataFrame) -> int | None:
    """Return the start of the last active day in epoch minutes, or None if there is none.

    A day is active if the number of flights last updated on it is at least two and at least 10%
    of the peak daily count.
    """
    day = F.floor(epoch_minute(F.col("lastUpdatedAt")) / MINUTES_PER_DAY)
    daily_counts = materialise(flights.groupBy(day.alias("day")).count().dropna())
    peak_count = daily_counts.agg(F.max("count")).first()[0] or 0
    active_days = daily_counts.filter(F.col("count") >= max(2, peak_count / 10))
    return active_days.agg(F.max("day") * MINUTES_PER_DAY).first()[0]


def estimate_accuracy(
    flights: DataFrame,
    latest_flights: DataFrame,
    lead_minutes: Sequence[int] = (15, 30, 60, 120),
) -> DataFrame:
    """Compute the error per airline of landing estimates as of ``lead_minutes`` before landing."""
    estimates = (
        flights.groupBy("id", "lastUpdatedAt")
        .agg(F.max("estimatedLandingTime").alias("estimate"))
        .filter(F.col("estimate").isNotNull())
    )
    landed_at = F.col("actualLandingTime")
    arrivals = latest_flights.filter(is_arrival() & landed_at.isNotNull()).select(
        "id", "airlineCode", landed_at
    )
    lead_time = minutes_between(F.col("lastUpdatedAt"), landed_at)
    errors = (
        arrivals.join(disable_broadcast(estimates), "id")
        .withColumns(
            {
                "notice": lead_time,
                "error": minutes_between(landed_at, F.col("estimate")),
            }
        )
        .withColumn("lead_minutes", F.explode(F.lit(list(lead_minutes))))
        .filter(F.col("notice") >= F.col("lead_minutes"))
        .groupBy("id", "airlineCode", "lead_minutes")
        .agg(F.min_by("error", "notice").alias("error"))
    )
    return errors.groupBy("airlineCode", "lead_minutes").agg(
        row_count("flights"),
        F.avg("error").alias("mean_error_min"),
        F.avg(F.abs("error")).alias("mean_abs_error_min"),
        F.max(F.abs("error")).alias("max_abs_error_min"),
    )


def departure_bounds(
    flights: DataFrame, latest_flights: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer bounds on each flight's actual departure time, which the feed does not provide.

    The upper bound is the first update in the departed state, and the lower bound is the update
    before it.
    """
    updated_at = F.col("lastUpdatedAt")
    scheduled_at = F.col("scheduleDateTime")
    has_departed = F.bool_or(
        F.col("PublicFlightStates_abbrev").contains(rules.departed_state)
    )
    departed_by = F.min(F.when(F.col("is_gone"), updated_at)).over(
        Window.partitionBy("id")
    )
    bounds = (
        flights.groupBy("id", updated_at)
        .agg(has_departed.alias("is_gone"))
        .withColumn("departed_by", departed_by)
        .filter(F.col("departed_by").isNotNull())
        .groupBy("id", "departed_by")
        .agg(
            F.max(F.when(updated_at < F.col("departed_by"), updated_at)).alias(
                "last_seen_waiting"
            )
        )
    )
    departures = latest_flights.filter(is_departure() & ~has_status(CANCELLED))
    return with_minutes_as_text(
        departures.join(disable_broadcast(bounds), "id").select(
            "id",
            "flightName",
            scheduled_at,
            "last_seen_waiting",
            "departed_by",
            minutes_between(scheduled_at, F.col("last_seen_waiting")).alias(
                "min_delay_min"
            ),
            minutes_between(scheduled_at, F.col("departed_by")).alias("max_delay_min"),
        )
    )
