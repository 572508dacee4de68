"""Queries for gate occupancy and flight connections."""

from pyspark.sql import DataFrame, SparkSession

from airside.queries.dataset import Dataset
from airside.reports import hub
from airside.schemas import FLIGHTS, OUTCOME_COLUMNS
from airside.sources.responses import landed_records


def gate_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupied, double-booked and free time per gate and day from the landed records."""
    responses = Dataset(spark, data_dir).spread_responses()
    return hub.gate_occupancy(landed_records(responses, FLIGHTS.widened(gate="string")))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival's same-airline connections and those missed due to a late landing."""
    time_columns = "scheduleDateTime", "actualLandingTime"
    current = Dataset(spark, data_dir).current(
        "airlineCode", "serviceType", *time_columns, *OUTCOME_COLUMNS
    )
    return hub.connections_at_risk(current)
