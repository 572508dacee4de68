import pytest

from airside.operators.curation import build_flight_snapshots
from airside.operators.enrichment import decode_flights
from airside.operators.snapshots import (
    current_flights,
    latest_values,
    filter_movements,
    build_state_intervals,
)
from airside.queries.dataset import Dataset
from airside.schemas import FLIGHTS, MOVEMENT_COLUMNS
from tests.builders import at, iso_timestamp, raw_flights, make_flight_record
from tests.compare import assert_same_rows, values


def test_selects_latest_snapshot_by_parsed_timestamp(spark):
    raw_df = raw_flights(
        spark,
        make_flight_record(
            "offset", lastUpdatedAt="2025-10-26T02:30:00+02:00", terminal=2
        ),
        make_flight_record(
            "offset", lastUpdatedAt="2025-10-26T02:10:00+01:00", terminal=1
        ),
        make_flight_record(
            "fraction", lastUpdatedAt="2025-11-18T10:00:00.001Z", terminal=2
        ),
        make_flight_record(
            "fraction", lastUpdatedAt="2025-11-18T10:00:00.002Z", terminal=1
        ),
        make_flight_record("unreadable", lastUpdatedAt="unknown", terminal=2),
        make_flight_record(
            "unreadable", lastUpdatedAt="1960-01-01T00:00:00Z", terminal=1
        ),
        make_flight_record(None),
    )

    assert values(current_flights(raw_df), "terminal") == [1, 1, 1]


def test_breaks_ties_by_columns_in_alphabetical_order(spark):
    tied_records = [
        make_flight_record(airlineCode=9, terminal=4),
        make_flight_record(airlineCode=1000, terminal=None),
        make_flight_record(airlineCode=1000, terminal=1),
    ]

    for records in (tied_records, tied_records[::-1]):
        current_df = current_flights(raw_flights(spark, *records))
        assert values(current_df, "airlineCode", "terminal") == [(1000, 1)]


@pytest.mark.parametrize(
    "columns", [["terminal"], ["Visa_Required", "airlineCode"], MOVEMENT_COLUMNS]
)
def test_latest_values_match_projection_of_current_flights(spark, odd_data, columns):
    raw_df = Dataset(spark, odd_data).raw(FLIGHTS)

    latest_df = latest_values(build_flight_snapshots(raw_df), columns)

    assert_same_rows(latest_df, current_flights(raw_df).select("id", *columns))


def test_nulls_in_latest_snapshot_are_not_forward_filled(spark):
    raw_df = raw_flights(
        spark,
        make_flight_record(),
        make_flight_record(lastUpdatedAt=iso_timestamp(), terminal=None),
    )

    assert values(current_flights(raw_df), "terminal") == [None]


def test_movements_exclude_codeshares_cancellations_and_null_timestamps(spark):
    raw_df = raw_flights(
        spark,
        make_flight_record("own aircraft"),
        make_flight_record("not stated", isOperationalFlight=None),
        make_flight_record("codeshare", isOperationalFlight=False),
        make_flight_record("cancelled", states=["CNX"]),
        make_flight_record("reinstated", states=["CNX"]),
        make_flight_record("reinstated", lastUpdatedAt=iso_timestamp()),
        make_flight_record("untimed", scheduleDateTime=None),
    )

    movements_df = filter_movements(current_flights(raw_df))

    assert values(movements_df, "id") == ["not stated", "own aircraft", "reinstated"]


def test_recurring_state_starts_new_interval(spark):
    updates = [
        (0, "SCH"),
        (0, "SCH"),
        (90, "SCH"),
        (95, "AIR"),
        (95, "CNX"),
        (400, "SCH"),
    ]
    records = (
        make_flight_record(lastUpdatedAt=iso_timestamp(minute), states=[state])
        for minute, state in updates
    )

    intervals_df = build_state_intervals(decode_flights(raw_flights(spark, *records)))

    assert values(
        intervals_df, "spell_no", "flight_state", "valid_from", "valid_to", "length"
    ) == [
        (1, "SCH", at(0), at(95), 2),
        (2, "CNX", at(95), at(400), 1),
        (3, "SCH", at(400), None, 1),
    ]
