"""Maintain one current row per flight and per airport by upserting incoming records.

Each stored row includes its ordering columns and is replaced only by a strictly newer record. The
tables therefore converge to the same values however records are batched, ordered or replayed.
This includes ``merge_action``, which compares each row with the table's initial state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.operators.dimensions import build_airport_dimension
from airside.operators.enrichment import enrich_destinations, with_minutes_as_text
from airside.operators.lookup import Lookup, disable_broadcast
from airside.operators.snapshots import current_flights, version
from airside.plans.ingestion import HISTORY_LOAD
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import CURRENT_COLUMNS, DESTINATIONS, FLIGHTS
from airside.sources.keyed import KeyedTable
from airside.sources.lake import Lake
from airside.sources.responses import FETCH_ORDER, landed_records
from airside.sources.scratch import materialise

CURRENT_FLIGHTS = "current_flights"
CURRENT_DESTINATIONS = "current_destinations"

AIRPORT_VALUES = ("country", "publicName_dutch", "publicName_english")

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def current_flights_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.curated[CURRENT_FLIGHTS], ["id"])


def current_destinations_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.curated[CURRENT_DESTINATIONS], ["iata"])


def merge_flights(
    raw_flights_df: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES
) -> None:
    """Upsert raw flight rows into the current flights table. The first batch initializes it."""
    latest_df = current_flights(raw_flights_df, rules).select(
        *CURRENT_COLUMNS, "updated_at"
    )
    table = current_flights_table(lake)
    _upsert_if_newer(with_minutes_as_text(latest_df), table, age=version())


def merge_new_loads(lake: Lake, rules: Rules = DEFAULT_RULES) -> None:
    """Upsert unprocessed raw flight loads into the current flights table."""
    raw_table = lake.raw[FLIGHTS.table]
    target_table = lake.curated[CURRENT_FLIGHTS]
    load_ids = pending_load_ids = target_table.missing_loads_of(raw_table)
    if load_ids and current_flights_table(lake).version() is None:
        # Initialize the table from the imported history only, even if later loads exist.
        history_load_ids = [load_id for load_id in load_ids if load_id == HISTORY_LOAD]
        merge_flights(
            raw_table.read_loads(history_load_ids, FLIGHTS.raw_schema), lake, rules
        )
        pending_load_ids = load_ids[len(history_load_ids) :]
    if pending_load_ids:
        merge_flights(
            raw_table.read_loads(pending_load_ids, FLIGHTS.raw_schema), lake, rules
        )
    target_table.mark_built_from(*load_ids)


def initialize_destinations(
    raw_destinations_df: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES
) -> None:
    """Seed the airport table from raw history.

    Historical rows have no fetch time, so any fetched record supersedes them.
    """
    null_fetch = F.lit(None).cast(
        "struct<fetched_at:timestamp,response_id:bigint,record_no:int>"
    )
    _merge_airports(
        build_airport_dimension(raw_destinations_df, rules).withColumn(
            "fetch", null_fetch
        ),
        lake,
    )


def merge_destinations(
    responses: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES
) -> None:
    """Upsert the most recently fetched record for each destination into the airport table."""
    records_df = landed_records(responses, DESTINATIONS, keep=FETCH_ORDER)
    latest_record = F.max(
        F.struct(F.struct(*FETCH_ORDER).alias("fetch"), *AIRPORT_VALUES)
    )
    latest_df = (
        enrich_destinations(records_df, rules, keep=FETCH_ORDER)
        .filter(F.col("iata").isNotNull())
        .groupBy("iata")
        .agg(latest_record.alias("last"))
        .select("iata", "last.*")
    )
    _merge_airports(latest_df, lake)


def _merge_airports(airports_df: DataFrame, lake: Lake) -> None:
    table = current_destinations_table(lake)
    # Wrap in a struct so a null fetch sorts first instead of making the comparison null.
    _upsert_if_newer(
        airports_df, table, age=F.struct("fetch"), revertible=F.struct(*AIRPORT_VALUES)
    )


def _upsert_if_newer(
    candidates_df: DataFrame,
    table: KeyedTable,
    age: Column,
    revertible: Column | None = None,
) -> None:
    """Upsert candidates whose key is new or whose ordering value ``age`` exceeds the stored row's.

    ``revertible`` selects the values that a newer record may revert. If set, each row also stores
    its initial values. No new version is written if there is nothing to insert or update.
    """
    source_df = (
        candidates_df
        if revertible is None
        else candidates_df.withColumn("starting", revertible)
    )
    if table.version() is None:
        table.upsert(source_df.withColumn("merge_action", F.lit(UNCHANGED)), version=0)
        return

    source_df = materialise(source_df)
    # A typical batch's keys are small enough to broadcast, so the table is scanned but not shuffled.
    source_keys = Lookup.of_stored(source_df.select(*table.key))
    tracking_columns = (
        ["merge_action"] if revertible is None else ["merge_action", "starting"]
    )
    target_df = (
        table.read()
        .join(source_keys.join_side(), table.key, "left_semi")
        .select(
            *table.key, F.struct(age.alias("age"), *tracking_columns).alias("stored")
        )
    )
    is_new = F.col("stored").isNull()
    upserts_df = source_df.join(disable_broadcast(target_df), table.key, "left").filter(
        is_new | (age > F.col("stored.age"))
    )
    action = F.when(is_new | (F.col("stored.merge_action") == INSERTED), INSERTED)
    if revertible is not None:
        upserts_df = upserts_df.withColumn("starting", F.col("stored.starting"))
        action = action.when(revertible == F.col("starting"), UNCHANGED)
    with_action_df = upserts_df.withColumn("merge_action", action.otherwise(UPDATED))
    changes_df = materialise(with_action_df.drop("stored"))
    if not changes_df.isEmpty():
        table.upsert(changes_df, table.next_version())
