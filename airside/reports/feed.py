"""Feed health reports: failed responses, polling gaps, data freshness and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.measures import row_count
from airside.functions.times import iso_instant, slot_index, slot_start, utc_date
from airside.operators.filters import filter_without_pushdown
from airside.operators.lookup import disable_broadcast
from airside.schemas import ENDPOINTS, FLIGHTS
from airside.sources.responses import (
    ACCEPTED,
    HAS_DATA,
    landed_records,
    extract_json_records,
    classify_response,
)

POLL_SECONDS = 12 * 60


def empty_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that yielded no records, with a ``reason`` column."""
    classified = responses.withColumn("reason", classify_response()).drop("body")
    return filter_without_pushdown(classified, F.col("reason") != HAS_DATA)


def field_drift(responses: DataFrame) -> DataFrame:
    """Profile the top-level fields observed per endpoint, with first and last seen timestamps.

    Duplicate keys within a record are counted once, using the last value.
    """
    keys = F.map_keys("record")
    entries = F.map_entries("record")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = F.when(
        has_duplicates, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    fields = (
        responses.select(
            "endpoint", "fetched_at", F.explode(extract_json_records()).alias("record")
        )
        .withColumn("record", F.from_json("record", "map<string,string>"))
        .select(
            "endpoint",
            "fetched_at",
            F.inline(deduplicated).alias("field_name", "value"),
        )
    )
    is_declared = F.coalesce(
        *(
            F.when(
                F.col("endpoint") == endpoint.name,
                F.col("field_name").isin(*endpoint.fields),
            )
            for endpoint in ENDPOINTS
        )
    )
    return fields.groupBy("endpoint", "field_name").agg(
        is_declared.alias("is_declared"),
        row_count("record_count"),
        F.count("value").alias("filled_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def polling_gaps(responses: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Find runs of consecutive poll slots in which an endpoint had no accepted response.

    Responses are pre-aggregated by endpoint and slot, so window partition size does not depend
    on request volume.
    """
    slot = slot_index(F.col("fetched_at"), poll_seconds)
    slots = responses.groupBy("endpoint", slot.alias("slot")).agg(
        F.bool_or(classify_response().isin(*ACCEPTED)).alias("is_covered"),
        row_count("responses"),
    )
    slot_window = Window.partitionBy("endpoint").orderBy("slot")
    failure_count = F.when(F.col("is_covered"), 0).otherwise(F.col("responses"))
    first_missed_slot = F.lag("slot").over(slot_window) + 1
    failures_in_gap = F.col("failed_so_far") - F.lag("failed_so_far").over(slot_window)
    return (
        slots.withColumn("failed_so_far", F.sum(failure_count).over(slot_window))
        .filter("is_covered")
        .select(
            "endpoint",
            slot_start(first_missed_slot, poll_seconds).alias("gap_start"),
            slot_start(F.col("slot"), poll_seconds).alias("gap_end"),
            (F.col("slot") - first_missed_slot).alias("missed_polls"),
            failures_in_gap.alias("failed_responses"),
        )
        .filter(F.col("missed_polls") > 0)
    )


def daily_freshness(
    responses: DataFrame, raw_flights: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Count new flight versions and measure their ingestion lag per fetch date.

    A version is identified by flight id and update timestamp. It is new if it is missing from
    the raw table, and is counted on the date it was first fetched.
    """
    updated_at = iso_instant(F.col("lastUpdatedAt")).alias("updated_at")
    version_key = ["id", "updated_at"]
    fetched_versions = (
        landed_records(
            responses, FLIGHTS.narrowed("id", "lastUpdatedAt"), keep=["fetched_at"]
        )
        .groupBy("id", updated_at, utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(row_count("records"), F.min("fetched_at").alias("fetched_at"))
    )
    stored = (
        raw_flights.select("id", updated_at)
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )

    is_new = F.col("id").isNotNull() & F.col("is_stored").isNull()
    is_first_fetch = F.col("fetched_at") == F.min("fetched_at").over(
        Window.partitionBy(*version_key)
    )
    lag_seconds = (F.unix_micros("fetched_at") - F.unix_micros("updated_at")) / 1e6
    return (
        fetched_versions.join(disable_broadcast(stored), version_key, "left")
        .withColumn("lag", F.when(is_new & is_first_fetch, lag_seconds))
        .groupBy("fetch_date")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("lag").alias("new_versions"),
            F.count_if(F.col("lag") > poll_seconds).alias("late_versions"),
            F.avg("lag").alias("avg_lag_s"),
            F.max("lag").alias("max_lag_s"),
        )
    )
