"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import re
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from airside.plans import (
    archiving,
    daily,
    housekeeping,
    ingestion,
    layers,
    merges,
    publishing,
    retraining,
    scoring,
)
from airside.queries.catalog import named_queries
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import DESTINATIONS, ENDPOINTS, FLIGHTS, Endpoint
from airside.session import build_session
from airside.sources.lake import Lake
from airside.sources.responses import read_page_files, read_responses, stream_responses
from airside.streaming.flights import start_alerts, start_board, start_distinct_updates
from airside.streaming.layers import start_enrichment, start_ingestion, start_scoring
from airside.streaming.summaries import (
    start_airline_punctuality,
    start_congestion,
    start_update_rate,
)

# Streaming queries that read from the raw flights table.
STREAMS = {
    "enrichment": start_enrichment,
    "scoring": start_scoring,
    "board": start_board,
    "alerts": start_alerts,
    "updates": start_distinct_updates,
    "congestion": start_congestion,
    "punctuality": start_airline_punctuality,
    "activity": start_update_rate,
}

_ENDPOINTS_BY_TABLE = {endpoint.table: endpoint for endpoint in ENDPOINTS}


def _parse_added_field(text: str) -> tuple[str, str, str]:
    match = re.fullmatch(rf"({'|'.join(_ENDPOINTS_BY_TABLE)})\.(\w+)(?::(.+))?", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text} is not TABLE.FIELD or TABLE.FIELD:TYPE"
        )
    return match[1], match[2], match[3] or "string"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _resolve_endpoints(args: Namespace) -> dict[str, Endpoint]:
    """Return the endpoints keyed by table name, extended with any ``--add-field`` fields."""
    endpoints = dict(_ENDPOINTS_BY_TABLE)
    for table, field_name, sql_type in args.add_field:
        endpoints[table] = endpoints[table].widened(**{field_name: sql_type})
    return endpoints


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    reader = read_page_files if args.page_files else read_responses
    return reader(spark, args.landing)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a raw table from a catalog table or Parquet files."""
    df = (
        spark.read.parquet(args.source)
        if "/" in args.source
        else spark.table(args.source)
    )
    ingestion.import_history({args.table: df}, Lake(spark, args.lake).raw)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append new responses from the landing zone to the raw tables."""
    raw = Lake(spark, args.lake).raw
    endpoints = list(_resolve_endpoints(args).values())
    ingestion.ingest_responses(_read_responses(spark, args), raw, endpoints).show()


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the enriched tables from the raw ones."""
    layers.build_enriched_layer(Lake(spark, args.lake), args.rules)


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the curated tables from the enriched ones."""
    layers.build_curated_layer(Lake(spark, args.lake), args.rules)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the delay model and rebuild the insights tables."""
    lake = Lake(spark, args.lake)
    layers.build_insights_layer(lake, args.by_day)
    lake.insights[layers.METRICS].read().show()


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Ingest flights from the landing zone, retrain, and promote the new model if it is better."""
    lake = Lake(spark, args.lake)
    retraining.retrain(
        _read_responses(spark, args), lake, args.test_from, args.rules
    ).show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest, enrich, curate and train, skipping the layers that are up to date."""
    endpoints = list(_resolve_endpoints(args).values())
    layers.refresh_lake(
        _read_responses(spark, args), Lake(spark, args.lake), args.rules, endpoints
    )


def _update_flights(spark: SparkSession, args: Namespace) -> None:
    """Merge new raw flights into the latest-state table and refresh the affected curated days."""
    lake = Lake(spark, args.lake)
    merges.merge_new_loads(lake, args.rules)
    daily.refresh_days_from_raw(lake, args.rules)


def _update_airports(spark: SparkSession, args: Namespace) -> None:
    """Upsert destinations from the landing zone, keeping one row per airport."""
    lake = Lake(spark, args.lake)
    if merges.current_destinations_table(lake).version() is None:
        history_df = lake.raw[DESTINATIONS.table].read(DESTINATIONS.raw_schema)
        merges.initialize_destinations(history_df, lake, args.rules)
    merges.merge_destinations(_read_responses(spark, args), lake, args.rules)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Use the saved model to score flights in the landing zone that are not yet ingested."""
    scoring.score_responses(
        _read_responses(spark, args), Lake(spark, args.lake), args.rules
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the raw flights into a valid and a quarantined table."""
    housekeeping.quarantine_flights(Lake(spark, args.lake))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write the raw flights with exact duplicates removed."""
    housekeeping.compact_flights(Lake(spark, args.lake))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move past flights, with all their rows, from the raw table to its archive."""
    archiving.archive_flights(Lake(spark, args.lake), args.before)


def _list_stale_paths(spark: SparkSession, args: Namespace) -> None:
    """List superseded versions and staging directories, safe to delete when no job is running."""
    for directory in housekeeping.list_cleanup_candidates(Lake(spark, args.lake)):
        print(directory.path)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the lake's tables in Spark's catalog."""
    lake = Lake(spark, args.lake)
    if args.rebuild:
        table_names = publishing.rebuild_and_publish(lake, args.prefix, args.rules)
    else:
        table_names = publishing.publish_tables(lake, args.prefix)
    print(*table_names, sep="\n")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the curated flights to CSV, including the names from their dimension tables."""
    publishing.export_star(
        Lake(spark, args.lake), args.exports, args.rules, args.by_day
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream one endpoint's responses from the landing zone into its raw table."""
    responses_df = stream_responses(spark, args.landing)
    endpoint = _resolve_endpoints(args)[args.table]
    start_ingestion(
        responses_df, Lake(spark, args.lake), endpoint, args.interval
    ).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as raw flights are appended."""
    lake = Lake(spark, args.lake)
    raw_flights_df = lake.raw[FLIGHTS.table].read_stream(FLIGHTS.raw_schema)
    STREAMS[args.stream](
        raw_flights_df, lake, args.rules, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of raw tables."""
    result_df = named_queries()[args.query](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


_LANDING_OPTIONS = ("--landing", "--page-files")

# Command name -> (handler, *arguments). The handler's docstring is used as the help text.
_COMMANDS = {
    "import": (_import, "table", "--source", "--lake"),
    "ingest": (_ingest, "--lake", *_LANDING_OPTIONS, "--add-field"),
    "enrich": (_enrich, "--lake", "--rules"),
    "curate": (_curate, "--lake", "--rules"),
    "train": (_train, "--lake", "--by-day"),
    "retrain": (_retrain, "--lake", *_LANDING_OPTIONS, "--test-from", "--rules"),
    "refresh": (_refresh, "--lake", *_LANDING_OPTIONS, "--add-field", "--rules"),
    "update-flights": (_update_flights, "--lake", "--rules"),
    "update-airports": (_update_airports, "--lake", *_LANDING_OPTIONS, "--rules"),
    "score": (_score, "--lake", *_LANDING_OPTIONS, "--rules"),
    "quarantine": (_quarantine, "--lake"),
    "compact": (_compact, "--lake"),
    "archive": (_archive, "--lake", "--before"),
    "leftovers": (_list_stale_paths, "--lake"),
    "publish": (_publish, "--lake", "--prefix", "--rebuild", "--rules"),
    "export": (_export, "--lake", "--exports", "--by-day", "--rules"),
    "stream-ingest": (
        _stream_ingest,
        "table",
        "--lake",
        "--landing",
        "--add-field",
        "--interval",
    ),
    "stream": (_stream, "stream", "--lake", "--interval", "--rules"),
    "query": (_query, "query", "--data", "--output"),
}

_ARGUMENTS = {
    "table": {"choices": _ENDPOINTS_BY_TABLE},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--lake": {"required": True, "help": "the folder that holds the layers"},
    "--landing": {"required": True, "help": "the Parquet table of landed responses"},
    "--page-files": {
        "action": "store_true",
        "help": "the landing holds <endpoint>/<name>.json files instead",
    },
    "--source": {
        "required": True,
        "help": "a table's name, or a path with a slash in it",
    },
    "--rules": {
        "type": Rules.from_file,
        "default": DEFAULT_RULES,
        "help": "a TOML file with the rules that differ from the defaults",
    },
    "--add-field": {
        "type": _parse_added_field,
        "action": "append",
        "default": [],
        "metavar": "TABLE.FIELD[:TYPE]",
        "help": "also keep an undeclared field, such as flights.gate; may be repeated",
    },
    "--by-day": {
        "action": "store_true",
        "help": "read the flights that update-flights keeps",
    },
    "--test-from": {
        "type": _parse_timestamp,
        "required": True,
        "help": "test on what was fetched since",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first date to stay",
    },
    "--prefix": {
        "default": "",
        "help": "goes before each database, such as main. or test_",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "first build each layer from the one below",
    },
    "--exports": {"required": True, "help": "the folder to keep the export in"},
    "--interval": {
        "help": "keep running with a batch this often, such as '12 minutes'"
    },
    "--data": {
        "required": True,
        "help": "a folder of raw tables, such as a lake's raw layer",
    },
    "--output": {
        "help": "a new folder for the whole result; without it the first rows are shown"
    },
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting ``run`` to the selected command's handler."""
    parser = argparse.ArgumentParser(
        prog="airside", description="Flight-operations analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    args.run(build_session(), args)
