"""Data quality reports for the stored tables: column profiles, key conflicts and orphan keys."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count
from airside.functions.nested import parse_list
from airside.functions.punctuality import is_arrival, is_departure
from airside.operators.dimensions import with_dimension
from airside.operators.enrichment import ENTRY_MAPS, enrich_destinations, raw_entry
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import DESTINATIONS
from airside.session import create_literal_df

# Key columns of each dimension, as named in its enriched table.
DIMENSION_KEYS = {
    "airlines": ("nvls",),
    "aircraft_types": ("iataMain", "iataSub"),
    "destinations": ("iata",),
}
_KEY_COLUMNS = ("dimension", "key_code", "sub_code")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _build_key(dimension: str, code: Column, sub_code: Column | None = None) -> Column:
    """Build a key struct in the schema common to all dimensions, or null if a key part is null."""
    is_valid = (
        code.isNotNull()
        if sub_code is None
        else code.isNotNull() & sub_code.isNotNull()
    )
    parts = (F.lit(part).cast("string") for part in (dimension, code, sub_code))
    return F.when(
        is_valid,
        F.struct(*(part.alias(name) for part, name in zip(parts, _KEY_COLUMNS))),
    )


def _dimension_key(dimension: str) -> Column:
    return _build_key(dimension, *map(F.col, DIMENSION_KEYS[dimension])).alias("key")


def flatten_map_columns(raw_flights: DataFrame) -> DataFrame:
    """Replace the map columns of raw flights with one ``map.entry`` column per entry."""
    entry_cols = {
        f"{map_col}.{key}": raw_entry(key) for key, map_col in ENTRY_MAPS.items()
    }
    return raw_flights.withColumns(entry_cols).drop(*ENTRY_MAPS.values())


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and maximum length for every column.

    Values are cast to string. All metrics derive from value frequencies computed in one scan.
    """
    frequencies = _union_by_name(
        _value_frequencies(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    value = F.col("value")
    trimmed = F.btrim(value, F.lit(" \t"))

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_if(value.isNull()).alias("null_count"),
        count_rows_if(trimmed == "").alias("blank_count"),
        count_rows_if((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def _value_frequencies(df: DataFrame) -> DataFrame:
    string_cols = [F.col(f"`{name}`").cast("string").alias(name) for name in df.columns]
    frequencies = (
        df.select(*string_cols)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(row_count("rows"))
    )
    # Add zero-count rows so that the columns of an empty table still appear in the profile.
    zero_rows = [(name, None, 0) for name in df.columns]
    return frequencies.union(
        create_literal_df(
            df.sparkSession, zero_rows, "column_name string, value string, rows bigint"
        )
    )


def distinct_rows_with_counts(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the distinct rows of all dimension tables, with occurrence counts in ``copies``."""
    unioned = _union_by_name(
        df.groupBy(F.lit(name).alias("dimension"), *df.columns).agg(row_count("copies"))
        for name, df in dimensions.items()
    )
    return unioned.select(
        *(name for name in unioned.columns if name != "copies"), "copies"
    )


def _key_variants(catalogs: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Return ``key`` and ``copies`` for each distinct row of the raw catalogs after cleaning."""

    def count_variants(name: str, df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*df.columns).agg(row_count("copies"))
        if name != DESTINATIONS.table:
            return row_counts
        cleaned = enrich_destinations(row_counts, rules, keep=["copies"])
        return cleaned.groupBy(*cleaned.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )

    return _union_by_name(
        count_variants(name, df).select(_dimension_key(name), "copies")
        for name, df in catalogs.items()
    )


def key_conflicts(
    catalogs: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find keys in the raw catalogs that still have multiple distinct rows after cleaning."""
    return (
        _key_variants(catalogs, rules)
        .groupBy("key")
        .agg(
            F.count("key").alias("variants"),
            F.sum("copies").alias("row_count"),
            F.max("copies").alias("commonest_count"),
        )
        .filter(F.col("variants") > 1)
        .select("key.*", "variants", "row_count", "commonest_count")
    )


def find_orphan_keys(
    decoded_flights: DataFrame,
    catalogs: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find airline, aircraft type and airport keys used by flights but not in the raw catalogs."""
    catalog_keys = _key_variants(catalogs, rules).select("key.*").distinct()
    flight_stops = decoded_flights.select(
        "*", F.posexplode_outer(F.array_distinct("stops")).alias("position", "stop")
    )
    # Emit the airline and aircraft keys for the first stop only, to count them once per input row.
    is_first_stop = F.coalesce("position", F.lit(0)) == 0
    keys = F.array(
        F.when(is_first_stop, _build_key("airlines", F.col("airlineCode"))),
        F.when(
            is_first_stop,
            _build_key("aircraft_types", F.col("iataMain"), F.col("iataSub")),
        ),
        _build_key("destinations", F.col("stop")),
    )
    foreign_keys = flight_stops.select("id", F.inline(keys)).filter(
        F.col("dimension").isNotNull()
    )
    return (
        with_dimension(foreign_keys, catalog_keys, _KEY_COLUMNS, null_safe=True)
        .filter(~F.col("is_matched"))
        .groupBy(*_KEY_COLUMNS)
        .agg(row_count("flight_rows"), F.count_distinct("id").alias("flights"))
    )


def profile_state_codes(
    raw_flights: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each state code in the feed and flag whether enrichment recognises or drops it."""
    codes = F.array_distinct(parse_list(raw_entry("flightStates")))
    return (
        raw_flights.withColumn("state_code", F.explode(codes))
        .filter(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(
            F.col("state_code").isin(*rules.state_labels).alias("is_known"),
            row_count("flight_rows"),
            F.count_if(is_arrival()).alias("arrival_rows"),
            F.count_if(is_departure()).alias("departure_rows"),
            F.count_distinct("id").alias("flights"),
        )
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and nulls for every column in ``tables``, which is keyed by ``database.table``."""

    def count_nulls(qualified_name: str, df: DataFrame) -> DataFrame:
        database, table_name = map(F.lit, qualified_name.split("."))
        nulls_per_column = F.array(
            *(F.count_if(F.isnull(column)) for column in df.columns)
        )
        totals = df.agg(row_count("row_count"), nulls_per_column.alias("nulls"))
        return totals.select("row_count", F.posexplode("nulls")).select(
            database.alias("database_name"),
            table_name.alias("table_name"),
            F.get(F.lit(df.columns), "pos").alias("column_name"),
            "row_count",
            F.col("col").alias("null_count"),
        )

    return _union_by_name(count_nulls(name, df) for name, df in tables.items())
