"""Input data for the named queries: the four raw tables and the landed API responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airside.operators import dimensions
from airside.operators.curation import build_flight_snapshots, with_loads
from airside.operators.snapshots import latest_values
from airside.plans.ingestion import import_history
from airside.plans.layers import build_curated_flights, build_enriched_flights
from airside.schemas import (
    AIRCRAFT_TYPES,
    AIRLINES,
    DESTINATIONS,
    ENDPOINTS,
    FLIGHTS,
    Endpoint,
)
from airside.session import spread
from airside.sources.folders import Folder
from airside.sources.lake import Lake, Namespace
from airside.sources.responses import read_responses
from airside.sources.scratch import scratch_folder


@dataclass(frozen=True)
class Dataset:
    """A folder that holds ``raw_<table>.parquet`` for each table and ``api_responses.parquet``.

    The folder is only read. Queries that write tables do so in a new lake in scratch space.
    """

    spark: SparkSession
    path: str

    @property
    def history(self) -> Namespace:
        return Namespace("raw", Folder(self.spark, self.path))

    @property
    def landing(self) -> str:
        return (Folder(self.spark, self.path) / "api_responses.parquet").path

    def raw(self, endpoint: Endpoint) -> DataFrame:
        return self.history[endpoint.table].read(endpoint.raw_schema)

    def responses(self) -> DataFrame:
        return read_responses(self.spark, self.landing)

    def spread_flights(self) -> DataFrame:
        """Return raw flights, partitioned for decoding or writing full rows in parallel."""
        return spread(self.raw(FLIGHTS))

    def spread_responses(self) -> DataFrame:
        """Return landed responses, partitioned for parsing all records in parallel."""
        return spread(self.responses(), by="response_id")

    def sightings(self) -> DataFrame:
        return build_flight_snapshots(self.raw(FLIGHTS))

    def sightings_with_loads(self) -> DataFrame:
        return with_loads(self.sightings())

    def current(self, *columns: str) -> DataFrame:
        """Return the id and the given columns from each flight's latest snapshot."""
        return latest_values(build_flight_snapshots(self.spread_flights()), columns)

    def airlines(self) -> DataFrame:
        return dimensions.build_airline_dimension(self.raw(AIRLINES))

    def aircraft(self) -> DataFrame:
        return dimensions.build_aircraft_dimension(self.raw(AIRCRAFT_TYPES))

    def airports(self) -> DataFrame:
        return dimensions.build_airport_dimension(self.raw(DESTINATIONS))

    def catalogs(self) -> dict[str, DataFrame]:
        """Return the three raw reference tables, including duplicates, keyed by table name."""
        endpoints = AIRLINES, AIRCRAFT_TYPES, DESTINATIONS
        return {endpoint.table: self.raw(endpoint) for endpoint in endpoints}

    def empty_lake(self) -> Lake:
        """Create an empty lake in scratch space."""
        return Lake(self.spark, scratch_folder(self.spark).path)

    def lake_over_history(self) -> Lake:
        """Create a lake whose raw layer is this directory, for jobs that only read that layer."""
        return Lake(self.spark, scratch_folder(self.spark).path, raw=self.path)

    def lake_with_copied_history(
        self, endpoints: Sequence[Endpoint] = ENDPOINTS
    ) -> Lake:
        """Create a lake with copies of the raw tables, for jobs that append to them."""
        lake = self.empty_lake()
        history = {endpoint.table: self.raw(endpoint) for endpoint in endpoints}
        if FLIGHTS in endpoints:
            history["flights"] = self.history["flights"].read_in_small_tasks(
                FLIGHTS.raw_schema
            )
        import_history(history, lake.raw)
        return lake

    def lake_with_curated_flights(self) -> Lake:
        """Create a lake over this directory and build the enriched and curated flights tables."""
        lake = self.lake_over_history()
        build_enriched_flights(lake)
        build_curated_flights(lake)
        return lake
