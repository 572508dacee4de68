"""Queries for routes, countries, fleets and codeshares."""

from pyspark.sql import DataFrame, SparkSession

from airside.queries.dataset import Dataset
from airside.reports import network
from airside.schemas import MOVEMENT_COLUMNS

_CODESHARE_LINK = ("scheduleDate", "flightName", "mainFlight")


def directional_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight rows by direction and route to or from the hub."""
    return network.route_counts(Dataset(spark, data_dir).sightings())


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights to and from each country, including all stops on their routes."""
    data = Dataset(spark, data_dir)
    return network.traffic_by_country(data.sightings(), data.airports())


def airline_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft type's share of an airline's movements at the hub."""
    data = Dataset(spark, data_dir)
    current = data.current("airlineCode", "iataMain", "iataSub", *MOVEMENT_COLUMNS)
    return network.fleet_mix(current, data.airlines(), data.aircraft())


def codeshare_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airlines sell seats on which other airlines' flights."""
    current = Dataset(spark, data_dir).current("airlineCode", *_CODESHARE_LINK)
    return network.codeshares_by_airline(current)


def codeshare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flights that share an aircraft, following transitive and cyclic codeshare links."""
    current = Dataset(spark, data_dir).current(*_CODESHARE_LINK)
    return network.shared_aircraft_groups(current)
