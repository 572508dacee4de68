"""Queries that join flights to the airline, aircraft type and airport dimensions."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators.dimensions import (
    AIRCRAFT_KEY,
    AIRLINE_KEY,
    stops_with_airports,
    with_dimension,
)
from airside.operators.enrichment import decode_flights
from airside.plans.publishing import export_star, read_star
from airside.queries.dataset import Dataset
from airside.reports.dashboards import measures_by_breakdown
from airside.schemas import FLIGHTS
from airside.sources.scratch import scratch_folder


def _decoded_with_published_time(data: Dataset) -> DataFrame:
    """Decode flights, preserving the original ``lastUpdatedAt`` for tracing back to raw rows."""
    raw = data.raw(FLIGHTS)
    decoded = decode_flights(
        raw.withColumn("published", raw["lastUpdatedAt"]), keep=["published"]
    )
    return decoded.withColumn("lastUpdatedAt", decoded["published"])


def flights_with_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight row to its airline's name and codes."""
    data = Dataset(spark, data_dir)
    flights = data.raw(FLIGHTS).select(
        "id", "lastUpdatedAt", "flightName", *AIRLINE_KEY
    )
    return with_dimension(flights, data.airlines(), AIRLINE_KEY)


def flights_with_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight row to its aircraft type descriptions."""
    data = Dataset(spark, data_dir)
    flights = _decoded_with_published_time(data).select(
        "id", "lastUpdatedAt", *AIRCRAFT_KEY
    )
    return with_dimension(flights, data.aircraft(), AIRCRAFT_KEY)


def flight_stops_with_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stop of each flight row to its airport's country and names."""
    data = Dataset(spark, data_dir)
    flights = _decoded_with_published_time(data)
    routes = flights.select("id", "lastUpdatedAt", "flightDirection", "stops")
    return stops_with_airports(routes, data.airports())


def flights_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalised dashboard table: curated flights with names from the dimensions."""
    return read_star(Dataset(spark, data_dir).lake_over_history())


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard traffic and punctuality by time, terminal, carrier and destination."""
    return measures_by_breakdown(
        read_star(Dataset(spark, data_dir).lake_over_history())
    )


def export_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalised flights table to CSV and read it back."""
    return export_star(
        Dataset(spark, data_dir).lake_over_history(), scratch_folder(spark).path
    )
