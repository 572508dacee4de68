"""Builders for small test inputs. All flights, airlines and responses are synthetic."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.schemas import ENDPOINTS, FLIGHTS, RESPONSES_SCHEMA, Endpoint

NOON = datetime(2025, 11, 18, 12, tzinfo=UTC)

TABLE_SCHEMAS = {
    **{f"raw_{endpoint.table}": endpoint.raw_schema for endpoint in ENDPOINTS},
    "api_responses": RESPONSES_SCHEMA,
}


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from ``NOON``, which is 12:00 UTC on a Tuesday."""
    return NOON + timedelta(days=days, minutes=minutes)


def iso_timestamp(minutes: float = 0, days: int = 0) -> str:
    return at(minutes, days).isoformat(timespec="milliseconds")


def make_flight_record(
    id: str | None = "1", day: int = 0, delay: int | None = None, **fields
) -> dict:
    """Build an API record for an arrival scheduled at noon, marked as landed if ``delay`` is set."""
    states = fields.pop("states", ["SCH"] if delay is None else ["LND"])
    return {
        "id": id,
        "lastUpdatedAt": iso_timestamp(-60, day),
        "actualLandingTime": None if delay is None else iso_timestamp(delay, day),
        "aircraftType": {"iataMain": "Q72", "iataSub": "Q7W"},
        "baggageClaim": {"belts": ["17"]},
        "flightDirection": "A",
        "flightName": "XA0100",
        "flightNumber": 100,
        "isOperationalFlight": True,
        "mainFlight": "XA0100",
        "airlineCode": 417,
        "publicFlightState": {"flightStates": states},
        "route": {"destinations": ["LPA"], "eu": "S", "visa": False},
        "scheduleDateTime": iso_timestamp(0, day),
        "scheduleDate": at(0, day).date().isoformat(),
        "scheduleTime": "13:00:00",
        "serviceType": "J",
        "terminal": 1,
        **fields,
    }


def stored(flight: Mapping) -> dict:
    """Serialize a flight record's nested values to strings, as stored in the raw table."""

    def serialize(value):
        if isinstance(value, bool):
            return json.dumps(value)
        return repr(value) if isinstance(value, list | dict) else value

    row = {**flight, "aircraftType": serialize(flight.get("aircraftType"))}
    for name in ("baggageClaim", "publicFlightState", "route"):
        if row.get(name) is not None:
            row[name] = {key: serialize(value) for key, value in row[name].items()}
    return row


def make_response(
    response_id: int, records: Sequence = (), endpoint: Endpoint = FLIGHTS, **overrides
) -> dict:
    """Build a successful API response. Consecutive IDs are fetched one polling interval apart."""
    return {
        "response_id": response_id,
        "endpoint": endpoint.name,
        "page": 0,
        "fetched_at": at(12 * response_id),
        "http_status": 200,
        "body": json.dumps({endpoint.envelope_key: list(records)}),
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def raw_flights(spark: SparkSession, *records: Mapping) -> DataFrame:
    return make_dataframe(spark, map(stored, records), FLIGHTS.raw_schema)


def responses(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_dataframe(spark, rows, RESPONSES_SCHEMA)


def write_dataset(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the five input tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def evaluate(
    spark: SparkSession, column_fn: Callable[..., Column], inputs: Iterable, *types: str
) -> dict:
    """Map each input to its ``column_fn`` result. Inputs are strings, or tuples of ``types``."""
    inputs = list(inputs)
    schema = ", ".join(
        f"c{index} {dtype}" for index, dtype in enumerate(types or ["string"])
    )
    df = make_dataframe(
        spark, inputs if types else [(value,) for value in inputs], schema
    )
    results = df.select(column_fn(*(df[name] for name in df.columns))).toArrow()
    return dict(zip(inputs, results.column(0).to_pylist()))
