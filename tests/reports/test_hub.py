from collections import Counter, defaultdict
from datetime import date, timedelta

from airside.operators.curation import build_flight_snapshots
from airside.operators.snapshots import current_flights
from airside.queries.dataset import Dataset
from airside.queries.hub import gate_availability
from airside.reports.hub import connections_at_risk, gate_occupancy
from airside.schemas import ENRICHED_COLUMNS, FLIGHTS, STATUS_COLUMN
from airside.sources.responses import landed_records
from tests.builders import (
    iso_timestamp,
    raw_flights,
    make_flight_record,
    make_response,
    responses,
)
from tests.compare import values


def make_departure(flight_id, minutes, **fields):
    return make_flight_record(
        flight_id,
        flightDirection="D",
        scheduleDateTime=iso_timestamp(minutes),
        **fields,
    )


def test_gate_is_occupied_after_arrival_and_before_departure(spark):
    flights = [
        make_flight_record("noon", gate="A1"),
        make_flight_record("noon", gate="D7"),
        make_flight_record("noon", gate="Z9", lastUpdatedAt=iso_timestamp(-999)),
        make_departure("overlapping", 60, gate="D7"),
        make_departure("after midnight", 730, gate="D7"),
        make_departure("at midnight", 720, gate="E2"),
        make_flight_record("cancelled", states=["CNX"], gate="D7"),
        make_flight_record("codeshare", isOperationalFlight=False, gate="D7"),
        make_flight_record("sideways", flightDirection="a", gate="D7"),
        make_flight_record("no gate", gate=""),
    ]
    responses_df = responses(
        spark, make_response(1, flights), make_response(2, flights)
    )

    assert values(
        gate_occupancy(landed_records(responses_df, FLIGHTS.widened(gate="string")))
    ) == [
        ("D7", date(2025, 11, 18), 3, 60 + 35, 30, 720),
        ("D7", date(2025, 11, 19), 1, 10, 0, 1430),
        ("E2", date(2025, 11, 18), 1, 45, 0, 1395),
    ]


def test_gate_availability_matches_brute_force_per_minute_count(spark, odd_data):
    records_df = landed_records(
        Dataset(spark, odd_data).responses(), FLIGHTS.widened(gate="string")
    )
    sort_columns = ["updated_at", *sorted(ENRICHED_COLUMNS, key=str.lower), "gate"]
    rows = (
        build_flight_snapshots(records_df, keep=["gate"])
        .dropna(subset="id")
        .toArrow()
        .to_pylist()
    )
    rows.sort(
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns]
    )
    occupancy = defaultdict(Counter)
    flight_ids = defaultdict(set)
    for row in {row["id"]: row for row in rows}.values():
        is_operating = (
            row[STATUS_COLUMN] != "Cancelled"
            and row["isOperationalFlight"] is not False
        )
        if is_operating and row["gate"] and row["traffic_time"]:
            for offset in {"A": range(45), "D": range(-45, 0)}.get(
                row["flightDirection"], ()
            ):
                timestamp = row["traffic_time"] + timedelta(minutes=offset)
                occupancy[row["gate"], timestamp.date()][
                    60 * timestamp.hour + timestamp.minute
                ] += 1
                flight_ids[row["gate"], timestamp.date()].add(row["id"])

    def summarize_occupancy(counts):
        free_intervals = "".join(
            " " if counts[minute] else "x" for minute in range(1440)
        ).split()
        return (
            len(counts),
            sum(n > 1 for n in counts.values()),
            max(map(len, free_intervals)),
        )

    expected = sorted(
        (*gate_day, len(flight_ids[gate_day]), *summarize_occupancy(counts))
        for gate_day, counts in occupancy.items()
    )
    assert values(gate_availability(spark, odd_data)) == expected != []


def test_connections_use_scheduled_time_and_missed_connections_use_actual_landing(
    spark,
):
    def make_arrival(flight_id, delay, **fields):
        return make_flight_record(
            flight_id,
            scheduleDateTime=iso_timestamp(660),
            actualLandingTime=iso_timestamp(660 + delay),
            **fields,
        )

    flights = [
        *(make_arrival(f"{delay} late", delay) for delay in (-20, 0, 1, 30, 31, 500)),
        make_arrival("other airline", 30, airlineCode=9),
        make_arrival("freight", 30, serviceType="F"),
        *(
            make_departure(f"after {layover}", 660 + layover)
            for layover in (44, 45, 75, 180, 181)
        ),
        make_departure("also after 75", 660 + 75),
        make_departure("cancelled", 660 + 50, states=["CNX"]),
    ]

    assert values(
        connections_at_risk(current_flights(raw_flights(spark, *flights)))
    ) == [
        ("-20 late", 417, -20, 5, 1, 0),
        ("0 late", 417, 0, 5, 1, 0),
        ("1 late", 417, 1, 5, 1, 1),
        ("30 late", 417, 30, 5, 1, 1),
        ("31 late", 417, 31, 5, 1, 3),
        ("500 late", 417, 500, 5, 1, 4),
        ("other airline", 9, 30, 0, 0, 0),
    ]
