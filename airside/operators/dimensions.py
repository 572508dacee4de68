"""Star schema: the airline, aircraft type and airport dimensions, and their joins to flights.

Every poll appends the catalogs again, so a key may have conflicting rows. Each dimension keeps the
first row per key in sort order (nulls last), so duplicates and input order do not affect it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.operators.enrichment import enrich_destinations, with_minutes_as_text
from airside.operators.lookup import Lookup
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import CURATED_COLUMNS
from airside.session import run_in_parallel

AIRLINE_KEY = ("airlineCode",)
AIRCRAFT_KEY = ("iataMain", "iataSub")
AIRPORT_KEY = ("iata",)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each non-null key, sorted by ``order_by`` with nulls last.

    Spark keeps only each task's first row per key before the shuffle, so hot keys are safe.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    return (
        df.dropna(subset=list(keys))
        .select(*keys, *order_by)
        .withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def build_airline_dimension(raw_airlines: DataFrame) -> DataFrame:
    """Return one row per ``airlineCode``, with the airline's name and IATA and ICAO codes."""
    renames = {
        "publicName": "airline_name",
        "iata": "airline_iata",
        "icao": "airline_icao",
    }
    renamed = raw_airlines.distinct().withColumnsRenamed(
        {"nvls": "airlineCode", **renames}
    )
    return first_row_per_key(renamed, AIRLINE_KEY, list(renames.values()))


def build_aircraft_dimension(raw_aircraft_types: DataFrame) -> DataFrame:
    """Return one row per (``iataMain``, ``iataSub``) pair, with long and short descriptions."""
    descriptions = ["longDescription", "shortDescription"]
    return first_row_per_key(raw_aircraft_types.distinct(), AIRCRAFT_KEY, descriptions)


def build_airport_dimension(
    raw_destinations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one cleaned row per ``iata``, with its country and names."""
    # Deduplicate first, so each distinct name is parsed only once.
    cleaned = enrich_destinations(raw_destinations.distinct(), rules)
    return first_row_per_key(
        cleaned, AIRPORT_KEY, ["country", "publicName_english", "publicName_dutch"]
    )


def with_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Left-join a dimension to the fact rows and flag matches in ``is_matched``."""
    lookup = Lookup.of(dimension.withColumn("is_matched", F.lit(True)))
    joined = lookup.attach(facts, join_keys, null_safe)
    return joined.withColumn("is_matched", F.col("is_matched").isNotNull())


def stops_with_airports(decoded: DataFrame, airports: DataFrame) -> DataFrame:
    """Explode flights to one row per stop, with ``stop_no``, ``stop_code`` and airport columns.

    Rows without stops are retained, with null stop and airport columns.
    """
    stops = decoded.select(
        "*", F.posexplode_outer("stops").alias("stop_no", "stop_code")
    )
    numbered = stops.withColumn("stop_no", F.col("stop_no") + 1).drop("stops")
    return with_dimension(
        numbered, airports.withColumnRenamed("iata", "stop_code"), ["stop_code"]
    )


def with_first_stop(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("first_stop", F.get("stops", 0))


def name_lookups(
    airlines: DataFrame, aircraft: DataFrame, airports: DataFrame
) -> list[Lookup]:
    """Build the airline, aircraft type and airport name lookups for ``flights_star``."""
    description = F.col("longDescription").alias("aircraft_description")
    stop_name = F.col("publicName_english").alias("destination_name")
    tables = (
        airlines.select(*AIRLINE_KEY, "airline_name"),
        aircraft.select(*AIRCRAFT_KEY, description),
        airports.select(F.col("iata").alias("first_stop"), "country", stop_name),
    )
    return run_in_parallel(
        airlines.sparkSession, *(partial(Lookup.of, table) for table in tables)
    )


def flights_star(curated: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join the airline, aircraft type and ``first_stop`` names to curated flights."""
    joined = curated
    for lookup, join_keys in zip(
        lookups, (AIRLINE_KEY, AIRCRAFT_KEY, ["first_stop"]), strict=True
    ):
        joined = lookup.attach(joined, join_keys)
    dimension_columns = (
        "airline_name",
        "aircraft_description",
        "first_stop",
        "country",
        "destination_name",
    )
    return with_minutes_as_text(joined.select(*CURATED_COLUMNS, *dimension_columns))
