"""Parse and enrich raw data. All transformations are row-level, so they also work on streams."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from airside.functions import decoding
from airside.functions.nested import parse_aircraft_type, parse_list, parse_public_name
from airside.functions.times import (
    clock_minute,
    iso_instant,
    iso_minute,
    iso_minute_text,
    format_minute,
)
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import ENRICHED_COLUMNS, FLIGHTS, TIME_COLUMNS

# The map column of the raw flights that contains each nested entry.
ENTRY_MAPS = {
    "belts": "baggageClaim",
    "flightStates": "publicFlightState",
    "destinations": "route",
    "eu": "route",
    "visa": "route",
}


def raw_entry(name: str) -> Column:
    """Return a raw flight's nested entry as a string; null if its map, key or value is missing."""
    return F.col(ENTRY_MAPS[name])[name]


def parse_flights(raw_flights: DataFrame) -> DataFrame:
    """Parse the nested strings of raw flights into typed fields and arrays, without cleaning."""
    aircraft = parse_aircraft_type(F.col("aircraftType"))
    return raw_flights.withColumns(
        {
            "iataMain": aircraft["iataMain"],
            "iataSub": aircraft["iataSub"],
            "belts": parse_list(raw_entry("belts")),
            "flightStates": parse_list(raw_entry("flightStates")),
            "destinations": parse_list(raw_entry("destinations")),
            "eu": raw_entry("eu"),
            "visa": decoding.visa_required(raw_entry("visa")),
        }
    ).drop(*FLIGHTS.stored_as)


@lru_cache(maxsize=8)
def _decoded_columns(rules: Rules) -> dict[str, Column]:
    """Build the decoding expressions. Cached because building them takes hundreds of calls."""
    states = raw_entry("flightStates")
    destinations = raw_entry("destinations")
    aircraft = parse_aircraft_type(F.col("aircraftType"))
    return {
        **{name: iso_minute(F.col(name)) for name in TIME_COLUMNS},
        "scheduleTime": clock_minute(F.col("scheduleTime")),
        "destination_route": decoding.directional_route(
            F.col("flightDirection"), states, destinations, rules
        ),
        "PublicFlightStates_abbrev": decoding.state_codes(states, rules.state_labels),
        "PublicFlightStates_exp": decoding.state_labels(states, rules.state_labels),
        "baggageClaim": decoding.belt_label(raw_entry("belts")),
        "iataMain": aircraft["iataMain"],
        "iataSub": aircraft["iataSub"],
        "IsIn_EU": decoding.border_label(raw_entry("eu"), rules),
        "Visa_Required": decoding.visa_required(raw_entry("visa")),
        "updated_at": iso_instant(F.col("lastUpdatedAt")),
        "stops": decoding.route_stops(destinations),
    }


def decode_flights(
    raw_flights: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode raw flights into the enriched columns, keeping timestamps typed for downstream use.

    Also returns two columns outside the enriched schema: ``updated_at``, the full-precision
    publication timestamp, and ``stops``, the airports on the route. Spark prunes any columns
    that the caller does not use.
    """
    decoded = raw_flights.withColumns(_decoded_columns(rules))
    return decoded.select(*ENRICHED_COLUMNS, "updated_at", "stops", *keep)


def with_minutes_as_text(df: DataFrame) -> DataFrame:
    """Format every ``timestamp_ntz`` column as the ``yyyy-MM-dd HH:mm`` string used in tables."""
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.withColumns(
        {name: format_minute(F.col(name)) for name in timestamp_columns}
    )


@lru_cache(maxsize=8)
def _enriched_columns(rules: Rules) -> dict[str, Column]:
    formatted_times = {name: iso_minute_text(F.col(name)) for name in TIME_COLUMNS}
    return {**_decoded_columns(rules), **formatted_times}


def enrich_flights(raw_flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the enriched flights table, with one row per raw row."""
    return raw_flights.withColumns(_enriched_columns(rules)).select(*ENRICHED_COLUMNS)


def parse_destinations(raw_destinations: DataFrame) -> DataFrame:
    """Replace ``publicName`` with its parsed ``dutch`` and ``english`` fields, without cleaning."""
    name = parse_public_name(F.col("publicName"))
    parsed = raw_destinations.withColumns(
        {"dutch": name["dutch"], "english": name["english"]}
    )
    return parsed.drop("publicName")


def enrich_destinations(
    raw_destinations: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the enriched destinations table, with one row per raw row."""
    return parse_destinations(raw_destinations).select(
        decoding.repaired_country(F.col("country"), rules).alias("country"),
        decoding.normalised_code(F.col("iata")).alias("iata"),
        F.trim("dutch").alias("publicName_dutch"),
        F.trim("english").alias("publicName_english"),
        *keep,
    )
