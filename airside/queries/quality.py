"""Data quality queries for the API feed and the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from airside.queries.dataset import Dataset
from airside.reports import feed, quality
from airside.schemas import ENDPOINTS, FLIGHTS


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, padding, distinct values and lengths."""
    data = Dataset(spark, data_dir)
    tables = {f"raw_{endpoint.table}": data.raw(endpoint) for endpoint in ENDPOINTS}
    tables["raw_flights"] = quality.flatten_map_columns(tables["raw_flights"])
    return quality.column_profile(tables)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys with conflicting attribute values."""
    return quality.key_conflicts(Dataset(spark, data_dir).catalogs())


def unmatched_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline, aircraft type and airport keys in flights with no matching dimension row."""
    data = Dataset(spark, data_dir)
    return quality.find_orphan_keys(data.sightings(), data.catalogs())


def state_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state code in the feed and whether enrichment retains it."""
    return quality.profile_state_codes(Dataset(spark, data_dir).raw(FLIGHTS))


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed responses that produced no records, with the reason for each."""
    return feed.empty_responses(Dataset(spark, data_dir).responses())


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each feed field, when it was first seen and whether it is declared."""
    return feed.field_drift(Dataset(spark, data_dir).spread_responses())


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which polling an endpoint returned no usable data."""
    return feed.polling_gaps(Dataset(spark, data_dir).responses())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's landed flight records were new, and their latency."""
    data = Dataset(spark, data_dir)
    return feed.daily_freshness(data.responses(), data.raw(FLIGHTS))
