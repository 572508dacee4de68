"""Rebuild the enriched, curated and insights layers, each from its upstream layer."""

import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from airside.ml.classifier import DelayModel, TrainingResult, train_delay_model
from airside.ml.evaluation import compute_holdout_metrics
from airside.operators.curation import curate_flights, terminal_loads
from airside.operators.enrichment import enrich_destinations, enrich_flights
from airside.plans.daily import read_curated_days
from airside.plans.ingestion import ingest_endpoint
from airside.reports.punctuality import status_summary
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import (
    CURATED_COLUMNS,
    DESTINATIONS,
    ENDPOINTS,
    ENRICHED_COLUMNS,
    FLIGHTS,
    Endpoint,
    to_ddl,
)
from airside.session import run_in_parallel, spread
from airside.sources.lake import Lake, Namespace

log = logging.getLogger(__name__)

# Dimensions that need no cleaning and pass through the layers unchanged.
CLEAN_DIMENSIONS = ("airlines", "aircraft_types")
DIMENSIONS = (*CLEAN_DIMENSIONS, "destinations")
STAR_TABLES = ("flights", *DIMENSIONS)

PREDICTIONS = "delay_predictions"
METRICS = "delay_metrics"
SUMMARY = "punctuality_summary"
GROUND_TRAFFIC = "ground_traffic"
INSIGHT_TABLES = (PREDICTIONS, METRICS, SUMMARY, GROUND_TRAFFIC)


def build_enriched_flights(lake: Lake, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overwrite the enriched flights from the raw table and return the stored rows."""
    raw_df = lake.raw["flights"].read_in_small_tasks(FLIGHTS.raw_schema)
    return lake.enriched["flights"].overwrite(enrich_flights(spread(raw_df), rules))


def build_enriched_destinations(lake: Lake, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overwrite the enriched destinations from the raw table and return the stored rows."""
    raw_df = lake.raw["destinations"].read(DESTINATIONS.raw_schema)
    return lake.enriched["destinations"].overwrite(
        enrich_destinations(spread(raw_df), rules)
    )


def build_curated_flights(lake: Lake, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overwrite the curated flights from the enriched table and return the stored rows."""
    enriched_df = lake.enriched["flights"].read_in_small_tasks(to_ddl(ENRICHED_COLUMNS))
    return lake.curated["flights"].overwrite(curate_flights(enriched_df, rules))


def read_curated_flights(lake: Lake, by_day: bool = False) -> DataFrame:
    """Read curated flights from the last full refresh, or the incremental table if ``by_day``."""
    if by_day:
        return read_curated_days(lake).select(*CURATED_COLUMNS)
    return lake.curated["flights"].read(to_ddl(CURATED_COLUMNS))


def promote(table: str, source: Namespace, target: Namespace) -> DataFrame:
    """Copy a table to the next layer, preserving its current schema."""
    return target[table].overwrite(source[table].read())


def promote_dimension(
    lake: Lake, table: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Promote one dimension from raw through enriched to curated, and return its curated rows."""
    if table in CLEAN_DIMENSIONS:
        promote(table, lake.raw, lake.enriched)
    else:
        build_enriched_destinations(lake, rules)
    return promote(table, lake.enriched, lake.curated)


def build_punctuality_summary(lake: Lake, by_day: bool = False) -> DataFrame:
    """Overwrite the count and mean delay per status, and return the stored rows."""
    lake.insights.create()
    return lake.insights[SUMMARY].overwrite(
        status_summary(read_curated_flights(lake, by_day))
    )


def build_ground_traffic(lake: Lake, by_day: bool = False) -> DataFrame:
    """Overwrite the traffic loads per date, hour and terminal, and return the stored rows."""
    lake.insights.create()
    traffic_df = terminal_loads(read_curated_flights(lake, by_day))
    return lake.insights[GROUND_TRAFFIC].overwrite(traffic_df)


def train_on_curated_flights(lake: Lake, by_day: bool = False) -> TrainingResult:
    if by_day:
        return train_delay_model(read_curated_flights(lake, by_day))
    return train_delay_model(
        lake.curated["flights"].read_in_small_tasks(to_ddl(CURATED_COLUMNS))
    )


def build_metrics(lake: Lake, training_result: TrainingResult) -> DataFrame:
    """Overwrite the model's holdout metrics, and return the stored row."""
    lake.insights.create()
    return lake.insights[METRICS].overwrite(
        compute_holdout_metrics(training_result.scored_holdout())
    )


def build_enriched_layer(lake: Lake, rules: Rules = DEFAULT_RULES) -> None:
    """Overwrite the four enriched tables."""
    lake.enriched.create()
    run_in_parallel(
        lake.spark,
        partial(build_enriched_flights, lake, rules),
        partial(build_enriched_destinations, lake, rules),
        *(
            partial(promote, table, lake.raw, lake.enriched)
            for table in CLEAN_DIMENSIONS
        ),
    )


def build_curated_layer(lake: Lake, rules: Rules = DEFAULT_RULES) -> None:
    """Overwrite the four curated tables."""
    lake.curated.create()
    run_in_parallel(
        lake.spark,
        partial(build_curated_flights, lake, rules),
        *(partial(promote, table, lake.enriched, lake.curated) for table in DIMENSIONS),
    )


def build_insights_layer(lake: Lake, by_day: bool = False) -> DelayModel:
    """Train and save the delay model, and overwrite predictions, metrics, summary and traffic."""
    lake.insights.create()
    training_result = train_on_curated_flights(lake, by_day)
    run_in_parallel(
        lake.spark,
        lambda: lake.insights[PREDICTIONS].overwrite(training_result.scored_rows()),
        lambda: build_metrics(lake, training_result),
        lambda: training_result.model.save(lake.insights),
        lambda: build_punctuality_summary(lake, by_day),
        lambda: build_ground_traffic(lake, by_day),
    )
    return training_result.model


def refresh_lake(
    responses: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
) -> None:
    """Ingest landed responses and refresh all downstream layers.

    A completed layer's tables are marked with a fingerprint of the raw loads and rules used to
    build them, so an interrupted run resumes at the first stale layer.
    """
    ingest_tasks = (
        partial(ingest_endpoint, responses, lake.raw, endpoint)
        for endpoint in endpoints
    )
    run_in_parallel(lake.spark, *ingest_tasks)
    raw_load_ids = [lake.raw[endpoint.table].loads() for endpoint in endpoints]
    fingerprint = hashlib.sha256(repr((raw_load_ids, rules)).encode()).hexdigest()

    for namespace, table_names, build_layer in (
        (lake.enriched, STAR_TABLES, partial(build_enriched_layer, lake, rules)),
        (lake.curated, STAR_TABLES, partial(build_curated_layer, lake, rules)),
        (lake.insights, INSIGHT_TABLES, partial(build_insights_layer, lake)),
    ):
        if all(fingerprint in namespace[name].origins() for name in table_names):
            log.info("the %s layer is up to date", namespace.layer)
            continue
        build_layer()
        for name in table_names:
            namespace[name].mark_built_from(fingerprint)
