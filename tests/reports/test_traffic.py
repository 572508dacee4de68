from datetime import date

import pytest
from airside.operators.snapshots import current_flights
from airside.reports import baggage
from tests.builders import iso_timestamp, raw_flights, make_flight_record
from tests.compare import values

TUESDAY = date(2025, 11, 18)
WEDNESDAY = date(2025, 11, 19)


def current(spark, *flights):
    """Build a current-flights snapshot, assigning unique IDs so no record is deduplicated."""
    records = ({**flight, "id": str(index)} for index, flight in enumerate(flights))
    return current_flights(raw_flights(spark, *records))


def test_belt_occupancy_lasts_30_minutes_and_spans_midnight(spark):
    flights_df = current(
        spark,
        *(
            make_flight_record(expectedTimeOnBelt=iso_timestamp(m))
            for m in (680, 710, 739)
        )
    )

    assert values(baggage.belt_load(flights_df)) == [
        ("17", TUESDAY, 2, 1, "2025-11-18 23:20"),
        ("17", WEDNESDAY, 1, 2, "2025-11-19 00:19"),
    ]
