"""Curate enriched flights by adding delay, punctuality, load and congestion.

These operators accept time columns as timestamps or as the strings stored in the enriched table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.functions import punctuality
from airside.functions.measures import row_count, share_of_peak
from airside.functions.times import as_minute
from airside.operators.enrichment import decode_flights, with_minutes_as_text
from airside.operators.lookup import Lookup
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import CURATED_COLUMNS, STATUS_COLUMN

HOUR_KEY = ("scheduleDate", "traffic_hour")
TERMINAL_HOUR_KEY = (*HOUR_KEY, "terminal")


def with_punctuality(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the row-level curated columns: times, delay and punctuality status."""
    with_times = flights.withColumns(
        {
            "traffic_time": punctuality.traffic_time(),
            "flight_event_time": punctuality.event_time(),
            "delay_minutes": punctuality.delay_minutes(),
        }
    )
    states = F.col("PublicFlightStates_abbrev")
    delay = F.col("delay_minutes")
    return with_times.withColumns(
        {
            "traffic_hour": F.hour(as_minute(F.col("traffic_time"))),
            STATUS_COLUMN: punctuality.punctuality_status(states, delay, rules),
        }
    )


def build_flight_snapshots(
    raw_flights: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each raw row and add its punctuality. The same flight appears in many polls."""
    return with_punctuality(decode_flights(raw_flights, rules, keep), rules)


def hourly_counts(flights: DataFrame) -> DataFrame:
    """Count rows per schedule date and traffic hour, including groups with null keys."""
    return flights.groupBy(*HOUR_KEY).agg(row_count("no_flights_in_airport"))


def with_congestion_index(counts: DataFrame) -> DataFrame:
    """Add each hour's load as a fraction of the busiest hour of its schedule date."""
    return counts.withColumn(
        "congestion_index", share_of_peak("no_flights_in_airport", "scheduleDate")
    )


def terminal_loads(flights: DataFrame) -> DataFrame:
    """Compute terminal load, airport load and congestion per schedule date, hour and terminal.

    Flights are pre-aggregated before the shuffle, so the windows process only a few rows per
    traffic hour regardless of flight volume.
    """
    counts = flights.groupBy(*TERMINAL_HOUR_KEY).agg(
        row_count("no_flights_in_terminal")
    )
    airport_load = F.sum("no_flights_in_terminal").over(Window.partitionBy(*HOUR_KEY))
    by_day = counts.repartition("scheduleDate")
    return with_congestion_index(
        by_day.withColumn("no_flights_in_airport", airport_load)
    )


def with_loads(flights: DataFrame, loads: Lookup | None = None) -> DataFrame:
    """Join hourly loads to each flight, computing them from ``flights`` if not provided."""
    if loads is None:
        loads = Lookup.of(terminal_loads(flights))
    return loads.attach(flights, TERMINAL_HOUR_KEY, null_safe=True)


def curate_flights(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES, keep: Iterable[str] = ()
) -> DataFrame:
    """Build the curated flights table, with one row per enriched row."""
    curated = with_loads(with_punctuality(enriched, rules))
    return with_minutes_as_text(curated.select(*CURATED_COLUMNS, *keep))
