"""Publish the lake to downstream consumers as catalog tables and a denormalized CSV export."""

from copy import copy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside.operators import dimensions
from airside.operators.curation import build_flight_snapshots, with_loads
from airside.plans import layers, merges
from airside.plans.daily import FLIGHTS_BY_DAY, read_curated_days
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import (
    AIRCRAFT_TYPES,
    AIRLINES,
    DESTINATIONS,
    ENDPOINTS,
    FLIGHTS,
    Endpoint,
)
from airside.session import run_in_parallel, scan_in_small_tasks, spread
from airside.sources.catalog import create_database, register, register_view
from airside.sources.csv_files import read_csv, write_csv
from airside.sources.lake import Lake, Namespace, Table
from airside.streaming import flights, summaries

STAR_EXPORT = "flights_star.csv"

_STAR_NAMES = {table: table for table in layers.STAR_TABLES} | {
    "aircraft_types": "aircrafttype"
}

# The catalog names of each layer's main tables. Dashboards depend on these.
LAYER_NAMES = {
    "raw": {
        endpoint.table: f"{endpoint.name}_raw.{endpoint.name}" for endpoint in ENDPOINTS
    },
    "enriched": {
        table: f"enriched_data.{name}_enriched" for table, name in _STAR_NAMES.items()
    },
    "curated": {
        table: f"curated_data.{name}_curated" for table, name in _STAR_NAMES.items()
    },
    "insights": {
        layers.PREDICTIONS: "ml_insights.flight_delay_predictions",
        layers.METRICS: "ml_insights.flight_ml_metrics",
        layers.SUMMARY: "ml_insights.flight_eda_summary",
    },
}


def publish_tables(lake: Lake, prefix: str = "") -> list[str]:
    """Register all existing tables in the catalog, and return their names.

    ``prefix`` is prepended to each database name and may include a catalog, as in ``main.`` or
    ``main.test_``. Republishing makes newly added files and columns visible to readers.
    """
    published = [
        name for layer in LAYER_NAMES for name in _publish_layer(lake, layer, prefix)
    ]
    live_table_names = (
        layers.GROUND_TRAFFIC,
        summaries.HOURLY_CONGESTION,
        summaries.AIRLINE_PUNCTUALITY,
    )
    for name, table in {
        f"curated_data.{FLIGHTS_BY_DAY}": lake.curated[FLIGHTS_BY_DAY],
        **{f"ml_insights.{name}": lake.insights[name] for name in live_table_names},
    }.items():
        if table.folder.glob("*=*"):
            register(table, prefix + name)
            published.append(prefix + name)
    for name, keyed_table in {
        "curated_data.current_flights": merges.current_flights_table(lake),
        "curated_data.current_destinations": merges.current_destinations_table(lake),
        "curated_data.flight_board": flights.board_table(lake),
        "ml_insights.disruption_alerts": flights.alerts_table(lake),
        "ml_insights.update_rate": summaries.update_rate_table(lake),
    }.items():
        if keyed_table.version() is not None:
            register_view(keyed_table, prefix + name)
            published.append(prefix + name)
    return published


def rebuild_and_publish(
    lake: Lake, prefix: str = "", rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Rebuild each layer from its upstream layer's catalog tables, and publish all tables."""

    def with_published_layer(layer: str) -> Lake:
        _publish_layer(lake, layer, prefix)
        catalog_lake = copy(lake)
        setattr(
            catalog_lake,
            layer,
            _PublishedLayer(layer, getattr(lake, layer).folder, prefix),
        )
        return catalog_lake

    layers.build_enriched_layer(with_published_layer("raw"), rules)
    layers.build_curated_layer(with_published_layer("enriched"), rules)
    layers.build_insights_layer(with_published_layer("curated"))
    return publish_tables(lake, prefix)


def read_star(
    lake: Lake, rules: Rules = DEFAULT_RULES, by_day: bool = False
) -> DataFrame:
    """Return curated flights joined with their airline, aircraft type and first stop names.

    Flights are computed from the raw rows, or read from the day-partitioned table if ``by_day``.
    """

    def read_raw(endpoint: Endpoint) -> DataFrame:
        return lake.raw[endpoint.table].read(endpoint.raw_schema)

    def get_curated_flights() -> DataFrame:
        if by_day:
            return read_curated_days(lake, first_stop=True)
        return with_loads(
            dimensions.with_first_stop(
                build_flight_snapshots(spread(read_raw(FLIGHTS)), rules)
            )
        )

    build_lookups = partial(
        dimensions.name_lookups,
        dimensions.build_airline_dimension(read_raw(AIRLINES)),
        dimensions.build_aircraft_dimension(read_raw(AIRCRAFT_TYPES)),
        dimensions.build_airport_dimension(read_raw(DESTINATIONS), rules),
    )
    return dimensions.flights_star(
        *run_in_parallel(lake.spark, get_curated_flights, build_lookups)
    )


def export_star(
    lake: Lake, export_dir: str, rules: Rules = DEFAULT_RULES, by_day: bool = False
) -> DataFrame:
    """Overwrite the CSV export of the denormalized flights table, and return the rows read back.

    Files are written to a dedicated subfolder of ``export_dir``; its other contents are untouched.
    """
    star_df = read_star(lake, rules, by_day)
    output_path = f"{export_dir.rstrip('/')}/{STAR_EXPORT}"
    write_csv(star_df, output_path)
    return read_csv(star_df.sparkSession, output_path, star_df.schema)


def _publish_layer(lake: Lake, layer: str, prefix: str) -> list[str]:
    published = []
    for table_name, qualified_name in LAYER_NAMES[layer].items():
        create_database(lake.spark, prefix + qualified_name.partition(".")[0])
        if (table := getattr(lake, layer)[table_name]).folder.exists():
            register(table, prefix + qualified_name)
            published.append(prefix + qualified_name)
    return published


@dataclass(frozen=True)
class _PublishedTable(Table):
    """A table whose rows are read through the catalog."""

    name: str

    def read(self, schema: str | None = None) -> DataFrame:
        return self._read_in(self.spark, schema)

    def read_in_small_tasks(self, schema: str | None = None) -> DataFrame:
        return scan_in_small_tasks(self.spark, partial(self._read_in, schema=schema))

    def _read_in(self, spark: SparkSession, schema: str | None) -> DataFrame:
        df = spark.table(self.name)
        return df.select(*StructType.fromDDL(schema).names) if schema else df


@dataclass(frozen=True)
class _PublishedLayer(Namespace):
    prefix: str

    def __getitem__(self, name: str) -> Table:
        folder = super().__getitem__(name).folder
        return _PublishedTable(folder, self.prefix + LAYER_NAMES[self.layer][name])
