"""Queries that ingest landed responses into the raw layer and return the result."""

from pyspark.sql import DataFrame, SparkSession

from airside.operators.enrichment import parse_destinations, parse_flights
from airside.plans.ingestion import ingest_endpoint, ingest_responses
from airside.queries.dataset import Dataset
from airside.schemas import AIRCRAFT_TYPES, AIRLINES, DESTINATIONS, FLIGHTS, Endpoint


def _ingest_and_read(data: Dataset, endpoint: Endpoint) -> DataFrame:
    raw = data.empty_lake().raw
    ingest_endpoint(data.responses(), raw, endpoint)
    return raw[endpoint.table].read(endpoint.raw_schema)


def ingest_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed responses to a copy of the raw layer and report rows added per table."""
    data = Dataset(spark, data_dir)
    return ingest_responses(data.responses(), data.lake_with_copied_history().raw)


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest flight records into a new raw table and return them with nested fields parsed."""
    return parse_flights(_ingest_and_read(Dataset(spark, data_dir), FLIGHTS))


def ingest_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest airline records into a new raw table and return them."""
    return _ingest_and_read(Dataset(spark, data_dir), AIRLINES)


def ingest_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest aircraft type records into a new raw table and return them."""
    return _ingest_and_read(Dataset(spark, data_dir), AIRCRAFT_TYPES)


def ingest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest destination records into a new raw table and return them with both names parsed."""
    return parse_destinations(_ingest_and_read(Dataset(spark, data_dir), DESTINATIONS))


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema with ``pier`` and ``gate`` on append, then read old and new flight rows."""
    data = Dataset(spark, data_dir)
    raw = data.lake_with_copied_history([FLIGHTS]).raw
    ingest_endpoint(
        data.responses(), raw, FLIGHTS.widened(pier="string", gate="string")
    )
    flights = raw[FLIGHTS.table].read()
    return flights.select(
        "id", "lastUpdatedAt", "schemaVersion", "terminal", "pier", "gate"
    )
