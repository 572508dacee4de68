"""Queries that track changes to flights and airlines across polls."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators.enrichment import decode_flights
from airside.queries.dataset import Dataset
from airside.reports import timelines
from airside.schemas import STATUS_COLUMN


def flight_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state history of each flight."""
    return timelines.state_timelines(Dataset(spark, data_dir).sightings())


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight state transitions and measure the time spent in the preceding state."""
    return timelines.transition_counts(Dataset(spark, data_dir).sightings())


def airline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an airline's name and codes with its validity period (SCD Type 2)."""
    return timelines.airline_versions(Dataset(spark, data_dir).responses())


def landing_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of each airline's landing estimates at fixed lead times."""
    data = Dataset(spark, data_dir)
    current = data.current("airlineCode", "flightDirection", "actualLandingTime")
    return timelines.estimate_accuracy(data.sightings(), current)


def inferred_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer lower and upper bounds on each departure's delay."""
    data = Dataset(spark, data_dir)
    current = data.current(
        "flightName", "flightDirection", "scheduleDateTime", STATUS_COLUMN
    )
    return timelines.departure_bounds(data.sightings(), current)


def plan_changes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline that changed schedule, location or aircraft, or were reinstated."""
    return timelines.plan_changes(
        decode_flights(Dataset(spark, data_dir).spread_flights())
    )


def unfinished_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights more than a day overdue with no final state in the feed."""
    return timelines.overdue_flights(Dataset(spark, data_dir).spread_flights())
