"""Hub operations reports: gate occupancy and at-risk connections.

Flights are pre-aggregated by minute, so window partition size depends on the time range rather
than on flight volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.measures import row_count
from airside.functions.punctuality import (
    CANCELLED,
    has_status,
    is_arrival,
    is_departure,
)
from airside.functions.times import MINUTES_PER_DAY, epoch_minute
from airside.operators.curation import with_punctuality
from airside.operators.enrichment import decode_flights
from airside.operators.lookup import Lookup
from airside.operators.snapshots import latest_versions, filter_movements, version
from airside.rules import DEFAULT_RULES, Rules
from airside.sources.scratch import materialise

SCHEDULED_PASSENGER_SERVICE = "J"


def gate_occupancy(
    raw_flights: DataFrame, occupancy_minutes: int = 45, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute occupied minutes, conflict minutes and longest idle interval per gate and UTC day.

    ``raw_flights`` must include a ``gate`` column. The latest version of each flight occupies
    its gate for ``occupancy_minutes`` after arrival or before departure.
    """
    gate = F.max(F.struct(version(), "gate"))["gate"]
    latest = latest_versions(
        decode_flights(raw_flights, rules, keep=["gate"]), rules, gate=gate
    )
    movements = filter_movements(with_punctuality(latest, rules))
    start = (
        epoch_minute(F.col("traffic_time"))
        - is_departure().cast("int") * occupancy_minutes
    )
    occupancies = movements.filter(
        (F.col("gate") != "") & (is_arrival() | is_departure())
    ).select("gate", start.alias("start"), (start + occupancy_minutes).alias("end"))

    def build_event(time_col: str, delta: int) -> Column:
        minute = F.col(time_col) - F.col("day") * MINUTES_PER_DAY
        clamped_minute = F.least(F.greatest(minute, F.lit(0)), F.lit(MINUTES_PER_DAY))
        return F.struct(clamped_minute.alias("minute"), F.lit(delta).alias("change"))

    days = F.sequence(_minute_to_day(F.col("start")), _minute_to_day(F.col("end") - 1))
    window = Window.partitionBy("gate", "day").orderBy("minute")
    intervals = (
        occupancies.withColumn("day", F.explode(days))
        .select(
            "gate",
            "day",
            F.inline(F.array(build_event("start", 1), build_event("end", -1))),
        )
        .groupBy("gate", "day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("begun"),
        )
        .withColumn("holders", F.sum("change").over(window))
        .withColumn(
            "length",
            F.lead("minute", 1, MINUTES_PER_DAY).over(window) - F.col("minute"),
        )
    )

    def duration_if(condition: Column) -> Column:
        return F.when(condition, F.col("length")).otherwise(0)

    flights_at_gate = F.col("holders")
    max_idle_minutes = F.greatest(
        F.min("minute"), F.max(duration_if(flights_at_gate == 0))
    )
    daily_occupancy = intervals.groupBy("gate", "day").agg(
        F.date_from_unix_date(F.col("day").cast("int")).alias("gate_date"),
        F.sum("begun").alias("flights"),
        F.sum(duration_if(flights_at_gate > 0)).cast("int").alias("busy_minutes"),
        F.sum(duration_if(flights_at_gate > 1)).cast("int").alias("conflict_minutes"),
        max_idle_minutes.cast("int").alias("longest_free_minutes"),
    )
    return daily_occupancy.drop("day")


def connections_at_risk(
    latest_flights: DataFrame,
    min_layover_minutes: int = 45,
    max_layover_minutes: int = 180,
) -> DataFrame:
    """Count planned, cancelled and missed same-airline connections per landed passenger flight.

    A connection is a departure scheduled ``min_layover_minutes`` to ``max_layover_minutes`` after
    the scheduled arrival. It is missed if it departs less than ``min_layover_minutes`` after the
    actual landing. Each count is the difference between a running total at two boundary minutes,
    which avoids a range join between arrivals and departures.
    """
    scheduled = latest_flights.filter(
        F.col("serviceType") == SCHEDULED_PASSENGER_SERVICE
    ).withColumns(
        {
            "due": epoch_minute(F.col("scheduleDateTime")),
            "landed": epoch_minute(F.col("actualLandingTime")),
        }
    )
    flights = materialise(scheduled.dropna(subset=["airlineCode", "due"]))
    arrivals = flights.filter(
        is_arrival() & F.col("landed").isNotNull() & ~has_status(CANCELLED)
    )

    # Replicate each departure to every day on which a connecting arrival could be scheduled.
    due = F.col("due")
    arrival_key = ["airlineCode", "due", "landed"]
    days = F.sequence(
        _minute_to_day(due - max_layover_minutes),
        _minute_to_day(due - min_layover_minutes),
    )
    departures = (
        flights.filter(is_departure())
        .groupBy("airlineCode", "due")
        .agg(row_count("planned"), F.count_if(has_status(CANCELLED)).alias("cancelled"))
        .withColumn("day", F.explode(days))
        .withColumnRenamed("due", "minute")
    )
    lower_bound = due + min_layover_minutes - 1
    upper_bound = due + max_layover_minutes
    missed_cutoff = F.least(
        F.greatest(F.col("landed") + min_layover_minutes - 1, lower_bound), upper_bound
    )
    distinct_arrivals = arrivals.select(*arrival_key).distinct()
    boundaries = distinct_arrivals.select(
        *arrival_key,
        _minute_to_day(due).alias("day"),
        F.posexplode(F.array(lower_bound, missed_cutoff, upper_bound)).alias(
            "probe", "minute"
        ),
    )
    running_window = Window.partitionBy("airlineCode", "day").orderBy("minute")
    running_totals = boundaries.unionByName(
        departures, allowMissingColumns=True
    ).withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(running_window))
            for name in ("planned", "cancelled")
        }
    )

    def count_up_to(boundary_index: int, total: Column) -> Column:
        return F.sum(
            F.when(F.col("probe") == boundary_index, total).when(
                F.col("probe") == 0, -total
            )
        )

    boundary_totals = running_totals.dropna(subset=["probe"])
    connection_counts = boundary_totals.groupBy(*arrival_key).agg(
        count_up_to(2, F.col("planned")).alias("connections"),
        count_up_to(2, F.col("cancelled")).alias("cancelled"),
        count_up_to(1, F.col("planned") - F.col("cancelled")).alias("missed"),
    )
    output_cols = (
        "id",
        "airlineCode",
        "delay_minutes",
        "connections",
        "cancelled",
        "missed",
    )
    return (
        Lookup.of(connection_counts).attach(arrivals, arrival_key).select(*output_cols)
    )


def _minute_to_day(minute: Column) -> Column:
    return F.floor(minute / MINUTES_PER_DAY)
