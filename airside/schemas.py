"""Schemas for the feed's records and for the tables in each layer."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

TEXT_MAP = "map<string,string>"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Endpoint:
    """A feed endpoint and the raw table that stores its records.

    ``fields`` defines the JSON record schema. The raw layer serializes nested values as strings,
    so nested schema changes never break the table; ``stored_as`` defines their storage types.
    """

    name: str
    envelope_key: str
    table: str
    fields: Mapping[str, str]
    stored_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_columns(self) -> dict[str, str]:
        return {**self.fields, **self.stored_as}

    @property
    def raw_schema(self) -> str:
        return to_ddl(self.raw_columns)

    def widened(self, **fields: str) -> "Endpoint":
        """Return a copy of the endpoint with additional fields."""
        return replace(self, fields={**self.fields, **fields})

    def narrowed(self, *names: str) -> "Endpoint":
        """Return a copy with only the given fields, so the parser can skip the rest."""
        return replace(
            self,
            fields={name: self.fields[name] for name in names},
            stored_as={
                name: self.stored_as[name] for name in names if name in self.stored_as
            },
        )


FLIGHTS = Endpoint(
    name="flights",
    envelope_key="flights",
    table="flights",
    fields={
        "id": "string",
        "lastUpdatedAt": "string",
        "actualLandingTime": "string",
        "aircraftType": "struct<iataMain:string,iataSub:string>",
        "baggageClaim": "struct<belts:array<string>>",
        "estimatedLandingTime": "string",
        "expectedTimeOnBelt": "string",
        "flightDirection": "string",
        "flightName": "string",
        "flightNumber": "int",
        "isOperationalFlight": "boolean",
        "mainFlight": "string",
        "prefixIATA": "string",
        "prefixICAO": "string",
        "airlineCode": "bigint",
        "publicFlightState": "struct<flightStates:array<string>>",
        "route": "struct<destinations:array<string>,eu:string,visa:boolean>",
        "scheduleDateTime": "string",
        "scheduleDate": "string",
        "scheduleTime": "string",
        "serviceType": "string",
        "terminal": "int",
        "schemaVersion": "string",
    },
    stored_as={
        "aircraftType": "string",
        "baggageClaim": TEXT_MAP,
        "publicFlightState": TEXT_MAP,
        "route": TEXT_MAP,
    },
)

AIRLINES = Endpoint(
    name="airlines",
    envelope_key="airlines",
    table="airlines",
    fields={
        "iata": "string",
        "icao": "string",
        "nvls": "bigint",
        "publicName": "string",
    },
)

AIRCRAFT_TYPES = Endpoint(
    name="aircrafttypes",
    envelope_key="aircraftTypes",
    table="aircraft_types",
    fields={
        "iataMain": "string",
        "iataSub": "string",
        "longDescription": "string",
        "shortDescription": "string",
    },
)

DESTINATIONS = Endpoint(
    name="destinations",
    envelope_key="destinations",
    table="destinations",
    fields={
        "country": "string",
        "iata": "string",
        "publicName": "struct<dutch:string,english:string>",
    },
    stored_as={"publicName": "string"},
)

ENDPOINTS = (FLIGHTS, AIRLINES, AIRCRAFT_TYPES, DESTINATIONS)

# One row per request made to the feed.
RESPONSES_SCHEMA = (
    "response_id bigint, endpoint string, page int, fetched_at timestamp, "
    "http_status int, body string"
)

# Flight fields that the feed sends as ISO 8601 timestamps.
TIME_COLUMNS = (
    "actualLandingTime",
    "estimatedLandingTime",
    "expectedTimeOnBelt",
    "lastUpdatedAt",
    "scheduleDateTime",
)

# Columns of the enriched flights table, in table order.
ENRICHED_COLUMNS = {
    "id": "string",
    "lastUpdatedAt": "string",
    "flightName": "string",
    "mainFlight": "string",
    "flightNumber": "int",
    "scheduleDate": "string",
    "scheduleTime": "string",
    "scheduleDateTime": "string",
    "flightDirection": "string",
    "destination_route": "string",
    "PublicFlightStates_abbrev": "string",
    "PublicFlightStates_exp": "string",
    "estimatedLandingTime": "string",
    "actualLandingTime": "string",
    "expectedTimeOnBelt": "string",
    "terminal": "int",
    "baggageClaim": "string",
    "prefixIATA": "string",
    "prefixICAO": "string",
    "airlineCode": "bigint",
    "serviceType": "string",
    "iataMain": "string",
    "iataSub": "string",
    "isOperationalFlight": "boolean",
    "schemaVersion": "string",
    "IsIn_EU": "string",
    "Visa_Required": "boolean",
}

STATUS_COLUMN = "flight_punctuality_status"

# Column subsets used by most reports: punctuality outcomes and aircraft movements.
OUTCOME_COLUMNS = ("flightDirection", "delay_minutes", STATUS_COLUMN)
MOVEMENT_COLUMNS = ("traffic_time", "isOperationalFlight", STATUS_COLUMN)

# Columns of the curated flights table, in table order.
CURATED_COLUMNS = {
    **ENRICHED_COLUMNS,
    "traffic_time": "string",
    "traffic_hour": "int",
    "no_flights_in_airport": "bigint",
    "no_flights_in_terminal": "bigint",
    "congestion_index": "double",
    "delay_minutes": "int",
    "flight_event_time": "string",
    STATUS_COLUMN: "string",
}

# Columns of the table that holds the latest state of each flight.
CURRENT_COLUMNS = (*ENRICHED_COLUMNS, "traffic_time", "delay_minutes", STATUS_COLUMN)
