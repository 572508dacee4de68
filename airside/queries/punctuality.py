"""Queries for delays and punctuality."""

from pyspark.sql import DataFrame, SparkSession

from airside.queries.dataset import Dataset
from airside.reports import punctuality
from airside.schemas import FLIGHTS, OUTCOME_COLUMNS


def weekday_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each punctuality status by day of the week."""
    return punctuality.status_shares_by_weekday(Dataset(spark, data_dir).sightings())


def best_and_worst_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday with the most delays and the one with the most early flights."""
    return punctuality.weekday_extremes(Dataset(spark, data_dir).sightings())


def punctuality_with_diversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statuses assigned to diverted flights when their state code is not decoded."""
    return punctuality.diversion_effect(Dataset(spark, data_dir).raw(FLIGHTS))


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality by airline, direction, terminal and service type, with all subtotals."""
    return punctuality.status_cube(Dataset(spark, data_dir).sightings())


def delay_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rate and duration by hourly congestion band."""
    return punctuality.delays_by_congestion_band(
        Dataset(spark, data_dir).sightings_with_loads()
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of arrival delay per airline."""
    return punctuality.arrival_delay_percentiles(Dataset(spark, data_dir).sightings())


def airline_punctuality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by arrival delay rate, lowest first."""
    data = Dataset(spark, data_dir)
    return punctuality.airline_ranking(
        data.current("airlineCode", *OUTCOME_COLUMNS), data.airlines()
    )


def worst_routes_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by total delay minutes for each week."""
    current = Dataset(spark, data_dir).current(
        "scheduleDate", "destination_route", *OUTCOME_COLUMNS
    )
    return punctuality.weekly_worst_routes(current)


def daily_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival punctuality with rolling seven-day and prior-week values."""
    current = Dataset(spark, data_dir).current("scheduleDate", *OUTCOME_COLUMNS)
    return punctuality.daily_trend(current)


def chronic_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring arrivals delayed on at least three consecutive operating days."""
    current = Dataset(spark, data_dir).current(
        "scheduleDate", "flightName", *OUTCOME_COLUMNS
    )
    return punctuality.delay_streaks(current)
