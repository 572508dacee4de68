"""Generate a synthetic feed with a high rate of edge cases and malformed records.

Values have low cardinality to force ties and key collisions. Malformed strings are intentional.
"""

import json
import random
from datetime import timedelta, timezone

from airside.schemas import AIRCRAFT_TYPES, AIRLINES, DESTINATIONS, FLIGHTS
from tests.builders import at, make_response, stored

HOT_FLIGHT_ID = "500"

# Day offsets: the end of DST in Europe and in the US, then a gap and a run of consecutive days.
_DAYS = (-23, -16, *range(9))
_MINUTES = (-720, -690, -661, -660, -450, -30, 0, 1, 30, 31, 60, 710)
_DELAYS = (-25, -1, -0.5, 0, 0.9, 1, 15, 39, 39.9, 40, 1440)
_BAD_TIMES = (
    "",
    "N/A",
    "2025-02-30T10:00:00Z",
    "2025-11-18T25:00:00Z",
    "2025-11-18 10:00:00",
)
_BAD_DATES = ("", "2025-02-30", "2025-1-5", "18/11/2025", " 2025-11-18", "day=*")
_STATES = (
    "SCH",
    "EXP",
    "AIR",
    "ARR",
    "LND",
    "DEP",
    "DEP",
    "CNX",
    "BRD",
    "DIV",
    "DEL",
    "cnx",
)
_FLIGHT_NAMES = tuple(f"XA{number}" for number in range(12))
_AIRPORTS = ("LPA", "JFK", "PBM", "PPT", "lpa", "ZZZ")
_AIRLINES = (417, 417, 1000, 9, 2**40)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the five input tables, skewed so one flight ID has about a third of the flight rows."""
    rng = _FuzzRandom(seed)
    flights = [_random_raw_flight(rng, _random_flight_id(rng, 150)) for _ in range(700)]
    flights += rng.choices(flights, k=100) + flights[:1] * 60
    rng.shuffle(flights)
    return {
        "raw_flights": flights,
        "raw_airlines": [_random_airline(rng) for _ in range(30)],
        "raw_aircraft_types": [_random_aircraft_type(rng) for _ in range(30)],
        "raw_destinations": [_random_raw_destination(rng) for _ in range(50)],
        "api_responses": [_random_response(rng, index) for index in range(120)],
    }


class _FuzzRandom(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def spoil(self, value, *alternatives):
        """Return `value`, replacing it with None or one of `alternatives` 10% of the time."""
        return self.pick(None, *alternatives) if self.random() < 0.1 else value

    def some(self, values, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))


def _random_flight_id(rng: _FuzzRandom, num_flights: int) -> str:
    return HOT_FLIGHT_ID if rng.random() < 1 / 3 else str(rng.randrange(num_flights))


def _random_flight(rng: _FuzzRandom, flight_id: str) -> dict:
    schedule_rng = random.Random(flight_id)
    day = schedule_rng.choice(_DAYS)
    minute = schedule_rng.choice(_MINUTES)

    def make_timestamp(offset_minutes: float) -> str | None:
        tz = timezone(timedelta(minutes=rng.pick(0, 60, 120, -210, 345, -30)))
        timestamp = at(minute + offset_minutes, day).astimezone(tz).isoformat()
        return rng.spoil(timestamp.replace("+00:00", rng.pick("Z", "")), *_BAD_TIMES)

    fields = {
        "id": flight_id,
        "lastUpdatedAt": make_timestamp(
            rng.pick(-3000, -130, -60, -20, -20.001, 5, 50, 50)
        ),
        "actualLandingTime": rng.pick(
            None, make_timestamp(rng.choice(_DELAYS)), make_timestamp(12)
        ),
        "aircraftType": {
            "iataMain": rng.spoil("Q72", "Q73"),
            "iataSub": rng.spoil("Q7W", "q7w"),
        },
        "baggageClaim": rng.spoil(
            {"belts": rng.spoil(rng.some(("1", "2", "17"), 3))}, {}
        ),
        "estimatedLandingTime": rng.pick(None, make_timestamp(rng.choice(_DELAYS))),
        "expectedTimeOnBelt": make_timestamp(rng.pick(-5, 20, 49, 50)),
        "flightDirection": rng.spoil(schedule_rng.choice("AAD"), "a", "D ", ""),
        "flightName": schedule_rng.choice(
            (_FLIGHT_NAMES[0], schedule_rng.choice(_FLIGHT_NAMES))
        ),
        "flightNumber": rng.pick(1, 20),
        "isOperationalFlight": rng.random() < 0.8,
        "mainFlight": rng.choice((*_FLIGHT_NAMES, "absent")),
        "prefixIATA": rng.spoil("XA", "", " ", "\t", "X\n"),
        "prefixICAO": rng.spoil("XAA", '"X", A', "\U0001f6eb"),
        "airlineCode": rng.choice(_AIRLINES),
        "publicFlightState": rng.spoil(
            {"flightStates": rng.spoil(rng.some(_STATES, 2))}, {}
        ),
        "route": {
            "destinations": rng.spoil(rng.some(_AIRPORTS, 3)),
            "eu": rng.spoil(rng.choice("SENO"), "s", ""),
            "visa": rng.spoil(rng.random() < 0.3),
        },
        "scheduleDateTime": make_timestamp(0),
        "scheduleDate": rng.spoil(at(minute, day).date().isoformat(), *_BAD_DATES),
        "scheduleTime": rng.spoil(
            "13:05:59", "", "13:05:59.000", "24:00:00", "7:05:00"
        ),
        "serviceType": rng.pick("J", "J", "F", "j"),
        "terminal": rng.pick(1, 1, 2),
        "schemaVersion": rng.pick("4", "5"),
    }
    return {
        name: None if rng.random() < 0.04 else value for name, value in fields.items()
    }


def _random_raw_flight(rng: _FuzzRandom, flight_id: str) -> dict:
    row = stored(_random_flight(rng, flight_id))
    edge_cases = (
        "{}",
        "{'iataMain': 'Q",
        '{"iataMain": "Q72"}',
        repr({"iataMain": "Q'2"}),
    )
    return {**row, "aircraftType": rng.spoil(row["aircraftType"], *edge_cases)}


def _random_airline(rng: _FuzzRandom) -> dict:
    return {
        "iata": rng.spoil("XA", "XB"),
        "icao": rng.spoil("XAA"),
        "nvls": rng.spoil(rng.choice(_AIRLINES[:3]), 5),
        "publicName": rng.pick(
            "Zephyr", "Zephyr", "Zephyr", 'Élan, "Air"', "aero", None
        ),
    }


def _random_aircraft_type(rng: _FuzzRandom) -> dict:
    return {
        "iataMain": rng.spoil("Q72", "Q99"),
        "iataSub": rng.spoil("Q7W", "Q7W "),
        "longDescription": rng.pick("Quail 72", "Quail " * 300, None),
        "shortDescription": rng.pick("Q72", "", None),
    }


def _random_destination(rng: _FuzzRandom) -> dict:
    names = (" Den Haag ", "'s-Gravenhage", "Zürich", "", "two\nlines")
    return {
        "country": rng.spoil(
            rng.pick("Spain", " Surinam", "French Polynes"), "", "\tSurinam"
        ),
        "iata": rng.spoil(rng.choice(_AIRPORTS[:5]), " JFK ", "JFK\t", "NEW"),
        "publicName": rng.spoil(
            {
                "dutch": rng.spoil(rng.choice(names)),
                "english": rng.spoil(rng.choice(names)),
            }
        ),
    }


def _random_raw_destination(rng: _FuzzRandom) -> dict:
    row = _random_destination(rng)
    return {
        **row,
        "publicName": rng.spoil(repr(row["publicName"]), "{'dutch': 'Par", ""),
    }


def _random_response(rng: _FuzzRandom, index: int) -> dict:
    record_factories = {
        FLIGHTS.name: lambda: {
            **_random_flight(rng, _random_flight_id(rng, 200)),
            "gate": rng.spoil("D7"),
        },
        AIRLINES.name: lambda: _random_airline(rng),
        AIRCRAFT_TYPES.name: lambda: _random_aircraft_type(rng),
        DESTINATIONS.name: lambda: _random_destination(rng),
    }
    endpoint = rng.pick(FLIGHTS, FLIGHTS, AIRLINES, AIRCRAFT_TYPES, DESTINATIONS)
    schema_violations = (
        {"terminal": "two"},
        {"nvls": "417"},
        {"pier": "D"},
        {"ID": {"nested": []}},
    )
    records = [
        record_factories[endpoint.name]() | (rng.spoil({}, *schema_violations) or {})
        for _ in range(rng.randint(0, 6))
    ]
    body = json.dumps({endpoint.envelope_key: records}, indent=rng.pick(None, 1))
    malformed_bodies = (
        None,
        "",
        "<html>",
        body[:-1],
        f"[{body}]",
        f"{body} x",
        body.upper(),
        "{}",
        "null",
    )
    row = make_response(
        index,
        endpoint=endpoint,
        fetched_at=at(rng.randrange(0, 1500, 6)),
        http_status=rng.spoil(200, 304, 400, 503),
        body=rng.choice(malformed_bodies) if rng.random() < 0.2 else body,
    )
    return {**row, "endpoint": "gates"} if rng.random() < 0.03 else row
