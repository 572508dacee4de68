"""Queries for current-state tables, upserts and incremental refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.measures import row_count
from airside.functions.punctuality import is_behind_schedule
from airside.operators import snapshots
from airside.operators.curation import HOUR_KEY
from airside.operators.enrichment import with_minutes_as_text
from airside.plans import daily, merges
from airside.queries.dataset import Dataset
from airside.schemas import CURRENT_COLUMNS, DESTINATIONS, FLIGHTS
from airside.sources.responses import landed_records


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each flight."""
    current = snapshots.current_flights(Dataset(spark, data_dir).spread_flights())
    return with_minutes_as_text(current.select(*CURRENT_COLUMNS))


def upsert_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records into the current flights and return each row with its merge action."""
    data = Dataset(spark, data_dir)
    lake = data.empty_lake()
    merges.merge_flights(data.spread_flights(), lake)
    merges.merge_flights(landed_records(data.spread_responses(), FLIGHTS), lake)
    merged = merges.current_flights_table(lake).read()
    return merged.select(*CURRENT_COLUMNS, "merge_action")


def upsert_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records into the airport table and return each row with its merge action."""
    data = Dataset(spark, data_dir)
    lake = data.empty_lake()
    merges.initialize_destinations(data.raw(DESTINATIONS), lake)
    merges.merge_destinations(data.responses(), lake)
    merged = merges.current_destinations_table(lake).read()
    return merged.select("iata", *merges.AIRPORT_VALUES, "merge_action")


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the date partitions with landed records, then summarise the table by hour."""
    data = Dataset(spark, data_dir)
    lake = data.empty_lake()
    daily.refresh_days(data.spread_flights(), 0, lake)
    rewritten_days = daily.refresh_days(
        landed_records(data.spread_responses(), FLIGHTS), 1, lake
    )
    return (
        daily.read_curated_days(lake)
        .groupBy(*HOUR_KEY)
        .agg(
            row_count("row_count"),
            F.count_if(is_behind_schedule()).alias("delayed_rows"),
            F.max("no_flights_in_airport").alias("no_flights_in_airport"),
            F.max("congestion_index").alias("congestion_index"),
            F.bool_or(F.col(daily.DAY).isin(rewritten_days)).alias("is_rewritten"),
        )
    )
