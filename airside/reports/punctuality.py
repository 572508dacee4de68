"""Flight punctuality and delay reports.

Reports that take ``flights`` run on the curated table and count every snapshot. Reports that
take ``latest_flights`` run on the latest-state table and count each flight once.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.decoding import state_codes
from airside.functions.measures import fraction, mean_delay, row_count, share_of_total
from airside.functions.punctuality import (
    CANCELLED,
    DIVERTED,
    EARLY,
    LATE,
    has_status,
    is_arrival,
    is_behind_schedule,
    has_valid_delay,
    punctuality_status,
)
from airside.functions.times import valid_date, week_start
from airside.operators.curation import build_flight_snapshots
from airside.operators.filters import filter_without_pushdown
from airside.operators.percentiles import cumulative_histogram, percentile
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import STATUS_COLUMN

CUBE_DIMENSIONS = ("airlineCode", "flightDirection", "terminal", "serviceType")


def _filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Parse the schedule date into ``flight_date`` and drop rows where it is invalid."""
    parsed = flights.withColumn("flight_date", valid_date(F.col("scheduleDate")))
    return parsed.filter(F.col("flight_date").isNotNull())


def status_summary(flights: DataFrame) -> DataFrame:
    """Return the row count and mean delay per punctuality status."""
    return flights.groupBy(STATUS_COLUMN).agg(row_count("flight_count"), mean_delay())


def status_shares_by_weekday(flights: DataFrame) -> DataFrame:
    """Return the share of each status per weekday (1 = Monday, 7 = Sunday)."""
    return (
        _filter_valid_dates(flights)
        .groupBy((F.weekday("flight_date") + 1).alias("weekday"), STATUS_COLUMN)
        .agg(row_count("flight_count"))
        .withColumn("share", share_of_total("flight_count", "weekday"))
    )


def weekday_extremes(flights: DataFrame) -> DataFrame:
    """Return the weekdays with the highest share of delayed ('worst') and early ('best') flights."""

    def build_candidate(label: str, condition: Column) -> Column:
        share = F.sum(F.when(condition, F.col("flight_count")).otherwise(0)) / F.sum(
            "flight_count"
        )
        return F.struct(F.lit(label).alias("verdict"), share.alias("share"))

    candidates = F.array(
        build_candidate("worst", is_behind_schedule()),
        build_candidate("best", has_status(EARLY)),
    )
    rank_window = Window.partitionBy("verdict").orderBy(F.desc("share"), "weekday")
    return (
        status_shares_by_weekday(flights)
        .groupBy("weekday")
        .agg(
            candidates.alias("candidates"), F.sum("flight_count").alias("flight_count")
        )
        .select("weekday", "flight_count", F.inline("candidates"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select("verdict", "weekday", "flight_count", "share")
    )


def diversion_effect(raw_flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare punctuality statuses without and with the diversion code as a known state."""
    extended_rules = replace(
        rules, state_labels={**rules.state_labels, rules.diverted_state: DIVERTED}
    )
    known_states = state_codes(F.col("PublicFlightStates_abbrev"), rules.state_labels)
    default_status = punctuality_status(known_states, F.col("delay_minutes"), rules)
    return (
        build_flight_snapshots(raw_flights, extended_rules)
        .withColumn("default_status", default_status)
        .groupBy("default_status", STATUS_COLUMN)
        .agg(
            row_count("flight_count"),
            F.count_distinct("id").alias("flights"),
            mean_delay(),
        )
    )


def status_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of punctuality metrics over airline, direction, terminal and service type.

    ``rolled_up`` is the grouping id: a bitmask of the rolled-up dimensions, with airline as the
    highest bit (8). Rows are pre-aggregated at the finest grain, so the cube expands only the
    aggregates.
    """
    count_exprs = {
        "flight_count": F.count("*"),
        "delayed_rows": F.count_if(is_behind_schedule()),
        "early_rows": F.count_if(has_status(EARLY)),
        "cancelled_rows": F.count_if(has_status(CANCELLED)),
    }
    pre_aggregated = flights.groupBy(*CUBE_DIMENSIONS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum("delay_minutes").alias("delay_sum"),
        F.count("delay_minutes").alias("delay_count"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_exprs),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias("avg_delay_min"),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *count_exprs, "avg_delay_min")


def delays_by_congestion_band(flights: DataFrame, n_bands: int = 10) -> DataFrame:
    """Aggregate delays per direction and congestion band.

    Band k has an inclusive upper bound of k / ``n_bands``.
    """
    # Equal fractions evaluate to the same double, so comparing with k / n_bands is exact.
    # Multiplying the index by n_bands could cross a band boundary through floating-point error.
    band = 1 + sum(
        (F.col("congestion_index") > k / n_bands).cast("int") for k in range(1, n_bands)
    )
    return (
        filter_without_pushdown(flights, has_valid_delay())
        .groupBy("flightDirection", F.lit(band).alias("congestion_band"))
        .agg(
            row_count("flight_count"),
            fraction(is_behind_schedule()).alias("delayed_share"),
            fraction(has_status(LATE)).alias("late_share"),
            mean_delay(),
        )
    )


def arrival_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 arrival delay per airline.

    Delays are whole minutes, so a histogram is as compact as a quantile sketch and is exact.
    """
    delay = F.when(has_valid_delay(), F.col("delay_minutes"))
    return (
        cumulative_histogram(flights.filter(is_arrival()), ["airlineCode"], delay)
        .groupBy("airlineCode")
        .agg(
            F.max("measured").alias("flight_count"),
            *(
                percentile(percent).alias(f"p{percent}_delay_min")
                for percent in (50, 90, 99)
            ),
        )
        .filter(F.col("flight_count") > 0)
    )


def airline_ranking(latest_flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank airlines by their share of delayed arrivals, with rank 1 the most punctual."""
    valid_delay_count = F.count_if(has_valid_delay())
    stats = (
        latest_flights.filter(is_arrival() & F.col("airlineCode").isNotNull())
        .groupBy("airlineCode")
        .agg(
            row_count("flights"),
            F.count_if(has_status(CANCELLED)).alias("cancelled"),
            valid_delay_count.alias("measured"),
            F.try_divide(F.count_if(is_behind_schedule()), valid_delay_count).alias(
                "delayed_share"
            ),
            F.avg(F.when(has_valid_delay(), F.col("delay_minutes"))).alias(
                "avg_delay_min"
            ),
        )
    )
    is_ranked = F.col("measured") > 0
    rank = F.rank().over(Window.partitionBy(is_ranked).orderBy("delayed_share"))
    enriched = airlines.select("airlineCode", "airline_name").join(
        stats, "airlineCode", "right"
    )
    return enriched.withColumn("punctuality_rank", F.when(is_ranked, rank))


def weekly_worst_routes(latest_flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by total delay minutes for each week."""
    route = F.col("destination_route")
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("lost_minutes"), route
    )
    return (
        _filter_valid_dates(latest_flights)
        .groupBy(week_start(F.col("flight_date")).alias("week_start"), route)
        .agg(
            row_count("flights"),
            F.count_if(is_behind_schedule()).alias("delayed_flights"),
            F.sum(F.when(is_behind_schedule(), F.col("delay_minutes"))).alias(
                "lost_minutes"
            ),
        )
        .filter(F.col("lost_minutes") > 0)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select(
            "week_start",
            "route_rank",
            route,
            "flights",
            "delayed_flights",
            "lost_minutes",
        )
    )


def daily_trend(latest_flights: DataFrame) -> DataFrame:
    """Compute daily arrival punctuality, with 7-day rolling and 7-day lagged delay shares."""
    daily_counts = (
        _filter_valid_dates(latest_flights.filter(is_arrival()))
        .groupBy("flight_date")
        .agg(
            row_count("flights"),
            F.count_if(is_behind_schedule()).alias("delayed_flights"),
            F.count_if(has_status(CANCELLED)).alias("cancelled"),
        )
    )
    # Replicate each day's counts to the eight dates they contribute to (offsets 0 to 7).
    day_offset = F.col("age")
    exploded = daily_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)))

    def delayed_share(condition: Column) -> Column:
        return sum_if("delayed_flights", condition) / sum_if("flights", condition)

    return (
        exploded.groupBy(F.date_add("flight_date", day_offset).alias("flight_date"))
        .agg(
            *(
                sum_if(name, day_offset == 0).alias(name)
                for name in daily_counts.columns[1:]
            ),
            delayed_share(day_offset == 0).alias("delayed_share"),
            delayed_share(day_offset < 7).alias("delayed_share_7d"),
            delayed_share(day_offset == 7).alias("share_week_before"),
        )
        .filter(F.col("flights").isNotNull())
    )


def delay_streaks(latest_flights: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive operating days on which a flight arrived behind schedule.

    Flights are pre-aggregated by name and date, so window partition size does not depend on how
    many flights share a name.
    """
    daily_delays = (
        _filter_valid_dates(
            latest_flights.filter(
                is_arrival() & has_valid_delay() & F.col("flightName").isNotNull()
            )
        )
        .groupBy("flightName", "flight_date")
        .agg(
            F.max("delay_minutes").alias("delay"),
            F.bool_or(is_behind_schedule()).alias("behind"),
        )
    )
    running_window = Window.partitionBy("flightName").orderBy("flight_date")
    return (
        daily_delays.withColumn(
            "punctual_days", F.count_if(~F.col("behind")).over(running_window)
        )
        .filter("behind")
        .groupBy("flightName", "punctual_days")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            row_count("streak_days"),
            F.sum("delay").alias("total_delay_min"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("punctual_days")
    )
