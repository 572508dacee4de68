"""Ingest landed responses into the raw layer exactly once.

Each load of a raw table includes a ledger recording the verdict for each source response.
Records and ledger are committed atomically, so a response appears in both or in neither, and an
interrupted run is safe to retry.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.lookup import Lookup, disable_broadcast
from airside.schemas import ENDPOINTS, Endpoint
from airside.session import run_in_parallel, create_literal_df, spread
from airside.sources.folders import Folder
from airside.sources.lake import Namespace, Table
from airside.sources.responses import (
    ACCEPTED,
    HAS_DATA,
    parse_responses,
    extract_records,
)
from airside.sources.scratch import materialise

log = logging.getLogger(__name__)

# Load 0 of a raw table is reserved for imported historical data.
HISTORY_LOAD = 0

LEDGERS_PER_BUNDLE = 120

# The leading underscore makes Spark skip the ledger when reading the table.
_LEDGER = "_ledger/responses"
_COMPACTED_LEDGERS = "_ledgers"
_LEDGER_SCHEMA = (
    "response_id bigint, endpoint string, page int, file_name string, verdict string, "
    "records bigint"
)

_REPORT_SCHEMA = (
    "endpoint string, responses bigint, accepted bigint, "
    "rows_before bigint, rows_appended bigint, rows_after bigint"
)


@dataclass(frozen=True)
class IngestionResult:
    """Counts for one endpoint in one run: new responses by verdict, and records ingested."""

    verdicts: Counter[str] = field(default_factory=Counter)
    records: int = 0


def import_history(history: Mapping[str, DataFrame], raw: Namespace) -> None:
    """Seed raw tables with historical rows, keyed by table name. Importing again is a no-op.

    Declared columns are cast to their declared types to keep the schema compatible with later loads.
    """
    declared_types = {endpoint.table: endpoint.raw_columns for endpoint in ENDPOINTS}

    def import_table(table: str) -> None:
        casts = {
            name: F.col(name).cast(sql_type)
            for name, sql_type in declared_types[table].items()
        }
        raw[table].append(history[table].withColumns(casts), HISTORY_LOAD)

    raw.create()
    run_in_parallel(
        raw.folder.spark, *(partial(import_table, table) for table in history)
    )


def ingest_endpoint(
    responses: DataFrame, raw: Namespace, endpoint: Endpoint, keep: Sequence[str] = ()
) -> IngestionResult:
    """Append the records from an endpoint's unprocessed responses.

    Responses without records are skipped and logged. The table always exists afterwards.
    ``keep`` lists optional lineage columns that link each record to its source response.
    """
    raw.create()
    new_df = find_new_responses(responses, raw, endpoint)
    result = (
        IngestionResult()
        if new_df is None
        else _append_load(new_df, raw[endpoint.table], endpoint, keep)
    )

    skipped = {
        reason: count for reason, count in result.verdicts.items() if reason != HAS_DATA
    }
    if skipped:
        log.warning("%s: skipped responses: %s", endpoint.name, skipped)
    if not result.records:
        log.warning("%s: no new data found", endpoint.name)
    return result


def ingest_responses(
    responses: DataFrame,
    raw: Namespace,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Ingest all endpoints in parallel, and report this run's response and row counts for each."""

    def ingest(endpoint: Endpoint) -> tuple:
        result = ingest_endpoint(responses, raw, endpoint, keep)
        accepted_count = sum(result.verdicts[name] for name in ACCEPTED)
        row_count = raw[endpoint.table].read(endpoint.raw_schema).count()
        return (
            endpoint.name,
            result.verdicts.total(),
            accepted_count,
            row_count - result.records,
            result.records,
            row_count,
        )

    spark = responses.sparkSession
    report_rows = run_in_parallel(
        spark, *(partial(ingest, endpoint) for endpoint in endpoints)
    )
    return create_literal_df(spark, report_rows, _REPORT_SCHEMA)


def find_new_responses(
    responses: DataFrame, raw: Namespace, endpoint: Endpoint
) -> DataFrame | None:
    """Return an endpoint's responses missing from its ledgers, or None if all are recorded.

    Matching uses ids only, so the bodies of processed responses are not read again.
    """
    landed_df = responses.filter(F.col("endpoint") == endpoint.name)
    ledger_df = read_ledger(raw[endpoint.table])
    if ledger_df is None:
        return landed_df
    processed_df = disable_broadcast(_filter_to_id_range(ledger_df, landed_df))
    new_ids = Lookup.of(
        landed_df.select("response_id").join(processed_df, "response_id", "left_anti")
    )
    if not new_ids.size_in_bytes:
        return None
    return _filter_to_id_range(landed_df, new_ids.rows).join(
        new_ids.join_side(), "response_id", "left_semi"
    )


def _filter_to_id_range(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter rows to the id range of ``reference_df``, so Parquet statistics can skip older files."""
    min_id, max_id = reference_df.agg(
        F.min("response_id"), F.max("response_id")
    ).first()
    return rows.filter(F.col("response_id").between(min_id, max_id))


def _append_load(
    new_df: DataFrame, table: Table, endpoint: Endpoint, keep: Sequence[str]
) -> IngestionResult:
    load_id = max(table.loads(), default=HISTORY_LOAD) + 1
    parsed_df = materialise(parse_responses(spread(new_df, by="response_id"), endpoint))
    records_df = extract_records(parsed_df, F.col("items"), endpoint, keep)
    record_count = F.zeroifnull(F.array_size(F.array_compact("items"))).cast("bigint")
    entries_df = (
        parsed_df.withColumn("records", record_count).drop("items").hint("rebalance")
    )
    with table.new_load(load_id) as folder:
        run_in_parallel(
            table.spark,
            lambda: table.save(records_df.write.mode("append"), folder.path),
            lambda: entries_df.write.parquet((folder / _LEDGER).path),
        )
    ledger_df = table.read(_LEDGER_SCHEMA, [table.load_folder(load_id) / _LEDGER])
    totals = ledger_df.groupBy("verdict").agg(F.count("*"), F.sum("records")).collect()
    compact_ledgers(table, at_least=LEDGERS_PER_BUNDLE)
    return IngestionResult(
        Counter({row[0]: row[1] for row in totals}), sum(row[2] for row in totals)
    )


def read_ledger(table: Table) -> DataFrame | None:
    """Read the verdict and record count of every response processed for a raw table."""
    compacted_table = Table(table.folder / _COMPACTED_LEDGERS)
    folders = [
        *map(compacted_table.load_folder, compacted_table.loads()),
        *_uncompacted_ledgers(table).values(),
    ]
    return table.read(_LEDGER_SCHEMA, folders) if folders else None


def compact_ledgers(table: Table, at_least: int = 1) -> None:
    """Copy the uncompacted ledgers into a single ledger, so later runs open fewer folders."""
    uncompacted = _uncompacted_ledgers(table)
    if len(uncompacted) >= at_least:
        entries_df = table.read(_LEDGER_SCHEMA, uncompacted.values()).hint("rebalance")
        Table(table.folder / _COMPACTED_LEDGERS).append(entries_df, max(uncompacted))


def _uncompacted_ledgers(table: Table) -> dict[int, Folder]:
    """Return uncompacted ledger folders by load id. A compacted ledger uses its last load's id."""
    last_compacted_id = max(
        Table(table.folder / _COMPACTED_LEDGERS).loads(), default=None
    )
    ledgers = {
        load_id: table.load_folder(load_id) / _LEDGER
        for load_id in table.loads(after=last_compacted_id)
    }
    return {load_id: folder for load_id, folder in ledgers.items() if folder.exists()}
