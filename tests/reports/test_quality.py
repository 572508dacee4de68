import pytest

from airside.operators.curation import build_flight_snapshots
from airside.reports import quality
from airside.schemas import AIRCRAFT_TYPES, AIRLINES, DESTINATIONS
from tests.builders import make_dataframe, raw_flights, make_flight_record
from tests.compare import values


@pytest.fixture
def catalogs(spark):
    airlines = [("XA", None, 417, "Zephyr")] * 3 + [("XA", None, 417, "Zefir")]
    null_key_airlines = [("XB", None, None, "One"), ("XC", None, None, "Other")]
    airports = [(" Surinam", "pbm", None), ("Suriname", "PBM", None)]
    return {
        "airlines": make_dataframe(
            spark, airlines + null_key_airlines, AIRLINES.raw_schema
        ),
        "aircraft_types": make_dataframe(
            spark, [("Q72", "Q7W", None, None)], AIRCRAFT_TYPES.raw_schema
        ),
        "destinations": make_dataframe(spark, airports, DESTINATIONS.raw_schema),
    }


def test_column_profile_distinguishes_null_blank_and_padded_values(spark):
    df = make_dataframe(
        spark, [(text,) for text in (None, "", " \t", " LPA", "LPA", "LPA")], "a string"
    )

    assert values(quality.column_profile({"stops": df})) == [
        ("stops", "a", 6, 1, 2, 1, 4, 4)
    ]


def test_key_conflicts_include_only_records_that_differ_after_cleaning(catalogs):
    assert values(quality.key_conflicts(catalogs)) == [
        ("airlines", "417", None, 2, 4, 3)
    ]


def test_orphan_key_counts_once_per_row(spark, catalogs):
    round_trip = {"route": {"destinations": ["LPA", "PBM", "LPA"]}, "airlineCode": 9}
    flights_df = raw_flights(
        spark,
        *[make_flight_record("1", **round_trip)] * 2,
        make_flight_record(
            "2", airlineCode=None, aircraftType={"iataMain": "Q72", "iataSub": "Q7X"}
        ),
    )

    assert values(
        quality.find_orphan_keys(build_flight_snapshots(flights_df), catalogs)
    ) == [
        ("aircraft_types", "Q72", "Q7X", 1, 1),
        ("airlines", "9", None, 2, 1),
        ("destinations", "LPA", None, 3, 2),
    ]


def test_state_code_profile_includes_codes_dropped_by_decoding(spark):
    flights_df = raw_flights(
        spark,
        make_flight_record("1", states=["SCH", "DIV", "SCH"]),
        make_flight_record("1", states=["SCH", "sch"], flightDirection="D"),
        make_flight_record("2", states=[]),
    )

    assert values(quality.profile_state_codes(flights_df)) == [
        ("DIV", False, 1, 1, 0, 1),
        ("SCH", True, 2, 1, 1, 1),
        ("sch", False, 1, 0, 1, 1),
    ]
