"""Queries that build the enriched, curated and insights tables and return the result."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.measures import mean_delay, row_count
from airside.ml.features import LABEL
from airside.operators.enrichment import ENTRY_MAPS, raw_entry, parse_flights
from airside.plans import archiving, housekeeping, layers, publishing
from airside.queries.dataset import Dataset
from airside.reports.quality import distinct_rows_with_counts, null_counts
from airside.schemas import CURATED_COLUMNS, FLIGHTS, STATUS_COLUMN
from airside.session import run_in_parallel


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nested values of each raw flight into typed arrays and fields."""
    typed = parse_flights(Dataset(spark, data_dir).raw(FLIGHTS))
    return typed.select("id", "lastUpdatedAt", "iataMain", "iataSub", *ENTRY_MAPS)


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with UTC times, decoded states, aircraft, belt, border class and route."""
    return layers.build_enriched_flights(Dataset(spark, data_dir).lake_over_history())


def enrich_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich destinations with cleaned countries, normalised codes and both names."""
    return layers.build_enriched_destinations(
        Dataset(spark, data_dir).lake_over_history()
    )


def curate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build curated flights by adding load, congestion, delay and punctuality to enriched rows."""
    lake = Dataset(spark, data_dir).lake_over_history()
    layers.build_enriched_flights(lake)
    return layers.build_curated_flights(lake)


def promote_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the three dimensions to the curated layer and count occurrences of each row."""
    lake = Dataset(spark, data_dir).lake_over_history()
    tasks = (
        partial(layers.promote_dimension, lake, table) for table in layers.DIMENSIONS
    )
    return distinct_rows_with_counts(
        dict(zip(layers.DIMENSIONS, run_in_parallel(spark, *tasks)))
    )


def punctuality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of curated flights: row count and mean delay per status."""
    lake = Dataset(spark, data_dir).lake_with_curated_flights()
    return layers.build_punctuality_summary(lake)


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a copy of the raw layer and reconcile curated and scored rows."""
    data = Dataset(spark, data_dir)
    lake = data.lake_with_copied_history()
    layers.refresh_lake(data.responses(), lake)

    group_keys = ("scheduleDate", STATUS_COLUMN)
    curated = layers.read_curated_flights(lake).withColumn("is_scored", F.lit(False))
    scored = (
        lake.insights[layers.PREDICTIONS]
        .read()
        .select(*group_keys, F.lit(True).alias("is_scored"))
    )
    combined = curated.unionByName(scored, allowMissingColumns=True)
    return combined.groupBy(*group_keys).agg(
        F.count_if(~F.col("is_scored")).alias("flight_count"),
        mean_delay(),
        F.avg("congestion_index").alias("avg_congestion"),
        F.count_if("is_scored").alias("scored_rows"),
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all layers to the catalog, then count rows and nulls per table."""
    prefix = f"scratch_{uuid4().hex[:8]}_"
    publishing.rebuild_and_publish(
        Dataset(spark, data_dir).lake_with_copied_history(), prefix
    )
    table_names = [
        name for layer in publishing.LAYER_NAMES.values() for name in layer.values()
    ]
    tables = {name: spark.table(prefix + name) for name in table_names}
    predictions_name = publishing.LAYER_NAMES["insights"][layers.PREDICTIONS]
    tables[predictions_name] = tables[predictions_name].select(
        *CURATED_COLUMNS, LABEL, "probability", "prediction"
    )
    return null_counts(tables)


def quarantine_bad_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw flights with an invalid id, time or date and return the validation errors."""
    quarantined = housekeeping.quarantine_flights(
        Dataset(spark, data_dir).lake_over_history()
    )
    return quarantined.select("id", "lastUpdatedAt", "faults")


def compact_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw flights without exact duplicates and return each row with its occurrence count."""
    compacted = housekeeping.compact_flights(
        Dataset(spark, data_dir).lake_over_history()
    )
    states = raw_entry("flightStates").alias("flightStates")
    return compacted.select(
        "id", "lastUpdatedAt", "scheduleDate", "aircraftType", states, "copies"
    )


def archive_old_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flights before December 2025, then count live and archived flights by date."""
    lake = Dataset(spark, data_dir).lake_with_copied_history([FLIGHTS])
    archiving.archive_flights(lake, before=date(2025, 12, 1))
    live, archive = (
        lake.raw[table].read(FLIGHTS.raw_schema).withColumn("store", F.lit(store))
        for store, table in (
            ("live", FLIGHTS.table),
            ("archive", archiving.ARCHIVED_FLIGHTS),
        )
    )
    counts = row_count("row_count"), F.count_distinct("id").alias("flights")
    return live.union(archive).groupBy("store", "scheduleDate").agg(*counts)
