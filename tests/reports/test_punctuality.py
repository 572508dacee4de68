from datetime import date

from pyspark.sql import functions as F

from airside.operators.curation import build_flight_snapshots
from airside.operators.snapshots import current_flights
from airside.reports import punctuality
from airside.schemas import STATUS_COLUMN
from tests.builders import raw_flights, make_flight_record
from tests.compare import values


def test_best_and_worst_ties_both_resolve_to_earliest_weekday(spark):
    records = [
        make_flight_record(day=day, delay=delay) for day in (0, 3) for delay in (-5, 50)
    ]

    extremes_df = punctuality.weekday_extremes(
        build_flight_snapshots(raw_flights(spark, *records))
    )

    assert values(extremes_df) == [("best", 2, 2, 0.5), ("worst", 2, 2, 0.5)]


def test_congestion_index_on_boundary_falls_in_lower_band(spark):
    flights_df = spark.range(1, 71).select(
        (F.col("id") / 70).alias("congestion_index"),
        F.lit("A").alias("flightDirection"),
        F.lit(0).alias("delay_minutes"),
        F.lit("OnTime").alias(STATUS_COLUMN),
    )

    bands_df = punctuality.delays_by_congestion_band(flights_df)

    assert values(bands_df, "congestion_band", "flight_count") == [
        (band, 7) for band in range(1, 11)
    ]


def test_delay_streak_skips_days_without_flights_and_ends_at_on_time_day(spark):
    delays = {0: 5, 1: 10, 6: 45, 7: 0, 8: 5, 9: 5}
    records = [
        make_flight_record(str(day), day, delay) for day, delay in delays.items()
    ]
    records += [
        make_flight_record("also that day", 1, -5),
        make_flight_record("cancelled", 3, states=["CNX"]),
    ]

    streaks_df = punctuality.delay_streaks(
        current_flights(raw_flights(spark, *records))
    )

    assert values(streaks_df) == [
        ("XA0100", date(2025, 11, 18), date(2025, 11, 24), 3, 60)
    ]


def test_seven_day_rolling_window_uses_calendar_days(spark):
    records = [
        make_flight_record(str(day), day, delay)
        for day, delay in {0: 5, 6: 0, 7: 0}.items()
    ]

    trend_df = punctuality.daily_trend(current_flights(raw_flights(spark, *records)))

    assert values(trend_df, "flight_date", "delayed_share_7d", "share_week_before") == [
        (date(2025, 11, 18), 1.0, None),
        (date(2025, 11, 24), 0.5, None),
        (date(2025, 11, 25), 0.0, 1.0),
    ]
