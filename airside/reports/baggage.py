"""Baggage handling reports: belt occupancy and passenger wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.decoding import labelled_belts
from airside.functions.measures import row_count
from airside.functions.punctuality import CANCELLED, is_operating_flight, has_status
from airside.functions.times import (
    MINUTES_PER_DAY,
    as_minute,
    epoch_minute,
    format_minute,
    minutes_between,
)
from airside.operators.ordered import with_sliding_sums
from airside.operators.percentiles import cumulative_histogram, percentile


def belt_load(current_flights: DataFrame, occupied_minutes: int = 30) -> DataFrame:
    """Compute total and peak concurrent flights per belt and day.

    Occupancy only increases when a flight starts on a belt, so it is evaluated only at start
    times, as the number of flights that started within the last ``occupied_minutes``.
    """
    start = as_minute(F.col("expectedTimeOnBelt"))
    belts = labelled_belts(F.col("baggageClaim"))
    start_counts = (
        current_flights.filter(
            start.isNotNull() & ~has_status(CANCELLED) & is_operating_flight()
        )
        .select(start.alias("start"), F.explode(belts).alias("belt"))
        .groupBy("belt", "start")
        .agg(row_count("flights"))
    )
    occupancy = with_sliding_sums(
        start_counts,
        position=epoch_minute(F.col("start")),
        amount="flights",
        sums={"occupants": ["belt"]},
        before=occupied_minutes - 1,
        after=0,
        chunk_size=MINUTES_PER_DAY,
    )
    first_peak_time = F.min_by("start", F.struct(-F.col("occupants"), "start"))
    return occupancy.groupBy(
        "belt", F.col("start").cast("date").alias("belt_date")
    ).agg(
        F.sum("flights").alias("flights"),
        F.max("occupants").alias("peak_flights"),
        format_minute(first_peak_time).alias("peak_time"),
    )


def baggage_waits_by_terminal(current_flights: DataFrame) -> DataFrame:
    """Summarise expected landing-to-belt wait minutes per terminal, with exact percentiles.

    Negative waits are feed errors. They are counted separately and excluded from the statistics.
    """
    wait = minutes_between(F.col("actualLandingTime"), F.col("expectedTimeOnBelt"))
    histogram = cumulative_histogram(
        current_flights.filter(wait.isNotNull() & is_operating_flight()),
        ["terminal"],
        F.when(wait >= 0, wait),
    )
    valid_count = F.max("measured")
    return histogram.groupBy("terminal").agg(
        valid_count.alias("flights"),
        (F.sum("rows") - valid_count).alias("negative_waits"),
        F.try_divide(F.sum(F.col("value") * F.col("rows")), valid_count).alias(
            "avg_wait_min"
        ),
        percentile(50).alias("median_wait_min"),
        percentile(90).alias("p90_wait_min"),
    )
