from airside.operators import dimensions
from airside.operators.enrichment import decode_flights
from airside.schemas import AIRLINES, DESTINATIONS
from tests.builders import make_dataframe, raw_flights, make_flight_record
from tests.compare import values


def test_deduplicates_conflicting_key_to_one_whole_row_with_nulls_last(spark):
    rows = [
        ("AA", "AAA", 417, None),
        ("BB", "BBB", 417, "aero"),
        (None, "CCC", 417, "Zephyr"),
        ("ZZ", None, 417, "Zephyr"),
        ("NK", "NKY", None, "No key"),
    ]

    airlines_df = dimensions.build_airline_dimension(
        make_dataframe(spark, rows * 3, AIRLINES.raw_schema)
    )

    assert values(airlines_df) == [(417, "Zephyr", "ZZ", None)]


def test_explodes_all_stops_and_joins_on_exact_stop_code(spark):
    rows = [("Spain", " lpa", None), ("Spain", "LPA", None)]
    destinations_df = make_dataframe(spark, rows, DESTINATIONS.raw_schema)
    flights_df = raw_flights(
        spark,
        make_flight_record("1", route={"destinations": ["LPA", "lpa", "LPA"]}),
        make_flight_record("2", route={"destinations": []}),
    )

    stops_df = dimensions.stops_with_airports(
        decode_flights(flights_df), dimensions.build_airport_dimension(destinations_df)
    )

    assert values(stops_df, "id", "stop_no", "stop_code", "country", "is_matched") == [
        ("1", 1, "LPA", "Spain", True),
        ("1", 2, "lpa", None, False),
        ("1", 3, "LPA", "Spain", True),
        ("2", None, None, None, False),
    ]
