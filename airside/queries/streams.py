"""Queries that run a stream over all available input and return its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airside.operators.enrichment import parse_flights
from airside.plans.layers import build_ground_traffic, train_on_curated_flights
from airside.queries.dataset import Dataset
from airside.schemas import ENRICHED_COLUMNS, FLIGHTS, to_ddl
from airside.session import run_in_parallel
from airside.sources.lake import Lake
from airside.sources.responses import stream_responses
from airside.streaming import flights, layers, summaries


def _run_stream_to_completion(
    start: Callable[[DataFrame, Lake], StreamingQuery], lake: Lake
) -> Lake:
    """Run a streaming query over the raw flights until it terminates, then return the lake."""
    start(
        lake.raw[FLIGHTS.table].read_stream(FLIGHTS.raw_schema), lake
    ).awaitTermination()
    return lake


def stream_ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses into the raw flights table and return parsed rows with lineage."""
    data = Dataset(spark, data_dir)
    lake = data.empty_lake()
    layers.start_ingestion(
        stream_responses(spark, data.landing), lake
    ).awaitTermination()
    return parse_flights(lake.raw[FLIGHTS.table].read())


def stream_enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched flights table with streaming appends instead of a full rebuild."""
    lake = _run_stream_to_completion(
        layers.start_enrichment, Dataset(spark, data_dir).lake_over_history()
    )
    return lake.enriched[FLIGHTS.table].read(to_ddl(ENRICHED_COLUMNS))


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed flight row using a saved model and precomputed load features."""
    lake = Dataset(spark, data_dir).lake_with_curated_flights()
    run_in_parallel(
        spark,
        lambda: train_on_curated_flights(lake).model.save(lake.insights),
        lambda: build_ground_traffic(lake),
    )
    return (
        _run_stream_to_completion(layers.start_scoring, lake)
        .insights[layers.LIVE_PREDICTIONS]
        .read()
    )


def stream_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flight updates that are repeated across polls."""
    lake = _run_stream_to_completion(
        flights.start_distinct_updates, Dataset(spark, data_dir).lake_over_history()
    )
    return lake.enriched[flights.FLIGHT_UPDATES].read()


def stream_flight_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live flight board with each flight's latest state and snapshot count."""
    lake = _run_stream_to_completion(
        flights.start_board, Dataset(spark, data_dir).lake_over_history()
    )
    return flights.board_table(lake).read()


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per flight ever reported late or cancelled, with its current values."""
    lake = _run_stream_to_completion(
        flights.start_alerts, Dataset(spark, data_dir).lake_over_history()
    )
    return flights.alerts_table(lake).read()


def stream_hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running load and congestion index per hour."""
    lake = _run_stream_to_completion(
        summaries.start_congestion, Dataset(spark, data_dir).lake_over_history()
    )
    return lake.insights[summaries.HOURLY_CONGESTION].read()


def stream_airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running punctuality summary per airline."""
    lake = Dataset(spark, data_dir).lake_over_history()
    _run_stream_to_completion(summaries.start_airline_punctuality, lake)
    return lake.insights[summaries.AIRLINE_PUNCTUALITY].read()


def stream_update_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updated rows and flights in one-hour sliding windows starting at each poll."""
    lake = _run_stream_to_completion(
        summaries.start_update_rate, Dataset(spark, data_dir).lake_over_history()
    )
    return summaries.update_rate_table(lake).read()
