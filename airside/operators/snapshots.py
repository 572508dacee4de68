"""Derive each flight's latest state and state history from its snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.decoding import state_labels
from airside.functions.punctuality import CANCELLED, is_operating_flight, has_status
from airside.functions.times import utc_minute
from airside.operators.curation import with_punctuality
from airside.operators.enrichment import decode_flights
from airside.operators.filters import filter_without_pushdown
from airside.operators.lookup import Lookup, disable_broadcast
from airside.operators.ordered import find_hot_keys, collapse_into_intervals
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import ENRICHED_COLUMNS
from airside.sources.scratch import materialise

# These derive from columns earlier in the sort order, so they cannot break ties and need no shuffle.
_DERIVED_COLUMNS = ("lastUpdatedAt", "PublicFlightStates_exp")
_TIE_BREAK_COLUMNS = sorted(
    ENRICHED_COLUMNS.keys() - {"id", *_DERIVED_COLUMNS}, key=str.lower
)


def version() -> Column:
    """Pack a decoded snapshot into a sortable struct in which newer versions compare greater.

    Versions are ordered by ``updated_at``, with unparseable timestamps treated as oldest. The
    remaining columns break ties in alphabetical order, so the result is independent of row order.
    """
    return F.struct("updated_at", *_TIE_BREAK_COLUMNS)


def latest_versions(
    decoded_df: DataFrame, rules: Rules = DEFAULT_RULES, **measures: Column
) -> DataFrame:
    """Return the latest decoded snapshot of each flight, plus any aggregates over all its snapshots.

    Partial aggregation leaves one row per flight per task before the shuffle, so this scales to
    any number of snapshots per flight. Also supports streaming DataFrames.
    """
    latest_df = (
        decoded_df.filter(F.col("id").isNotNull())
        .withColumn("version", version())
        .groupBy("id")
        .agg(
            F.max("version").alias("version"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    states = F.col("PublicFlightStates_abbrev")
    return latest_df.select("id", "version.*", *measures).withColumns(
        {
            "lastUpdatedAt": utc_minute(F.col("updated_at")),
            "PublicFlightStates_exp": state_labels(states, rules.state_labels),
        }
    )


def latest_max_values(
    decoded_df: DataFrame, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the maximum struct of ``columns`` among each flight's latest snapshots as ``values``.

    ``is_tied`` is true if those snapshots differ in ``columns``. Unused columns are not read or
    shuffled.
    """
    values = F.struct(*columns).alias("values")
    latest_first = F.col("updated_at").isNull(), -F.unix_micros("updated_at")
    max_values = F.max(F.struct("updated_at", values))["values"]
    with_id_df = decoded_df.filter(F.col("id").isNotNull())
    return with_id_df.groupBy("id").agg(
        max_values.alias("values"),
        (max_values != F.min(F.struct(*latest_first, values))["values"]).alias(
            "is_tied"
        ),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def latest_values(
    decoded_df: DataFrame, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Return ``id`` and ``columns`` as :func:`latest_versions` would, with other columns pruned.

    Full snapshots are decoded and compared only for the few flights whose latest ones conflict.
    """
    latest_df = materialise(latest_max_values(decoded_df, columns, **measures))
    tied_df = latest_df.filter("is_tied").drop("values")
    tied_ids = Lookup.of_stored(tied_df.select("id"))
    if tied_ids.size_in_bytes:
        candidates_df = decoded_df.join(tied_ids.join_side(), "id", "left_semi")
        resolved_df = candidates_df.groupBy("id").agg(
            F.max_by(F.struct(*columns), version()).alias("values")
        )
        latest_df = latest_df.filter("NOT is_tied").unionByName(
            tied_df.join(disable_broadcast(resolved_df), "id")
        )
    return latest_df.select("id", "values.*", *measures)


def current_flights(
    raw_flights_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest state and punctuality of every flight with a non-null id."""
    return with_punctuality(
        latest_versions(decode_flights(raw_flights_df, rules), rules), rules
    )


def filter_movements(current_df: DataFrame) -> DataFrame:
    """Keep operating flights that have a traffic time and are not cancelled."""
    has_traffic_time = F.col("traffic_time").isNotNull()
    return current_df.filter(
        has_traffic_time & ~has_status(CANCELLED) & is_operating_flight()
    )


def filter_timestamped_snapshots(decoded_df: DataFrame) -> DataFrame:
    """Keep snapshots that have a flight id and a valid ``updated_at`` timestamp."""
    return filter_without_pushdown(
        decoded_df.filter(F.col("id").isNotNull()), F.col("updated_at").isNotNull()
    )


def build_state_intervals(decoded_df: DataFrame) -> DataFrame:
    """Build each flight's intervals of unchanged ``flight_state``, each with its next state.

    Snapshots with the same timestamp are deduplicated to the maximum state, so ``length`` is the
    number of distinct timestamps in an interval.
    """

    def deduplicate_updates(df: DataFrame) -> DataFrame:
        state = F.max("PublicFlightStates_abbrev").alias("flight_state")
        return df.groupBy("id", "updated_at").agg(state)

    snapshots_df = filter_timestamped_snapshots(decoded_df).select(
        "id", "updated_at", "PublicFlightStates_abbrev"
    )
    hot_ids = find_hot_keys(decoded_df.filter(F.col("id").isNotNull()), ["id"])
    return collapse_into_intervals(
        snapshots_df,
        ["id"],
        "updated_at",
        "flight_state",
        hot=hot_ids,
        reduced=deduplicate_updates,
    )
