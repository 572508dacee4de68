from airside.operators.curation import build_flight_snapshots
from airside.operators.snapshots import current_flights
from airside.reports import network
from tests.builders import make_dataframe, raw_flights, make_flight_record
from tests.compare import values


def test_codeshare_matches_operating_flight_by_name_and_date(spark):
    def make_codeshare(flight_id, **fields):
        return make_flight_record(
            flight_id, flightName=f"XB{flight_id}", airlineCode=9, **fields
        )

    flights_df = raw_flights(
        spark,
        make_flight_record("1"),
        make_flight_record("2", airlineCode=5),
        make_codeshare("3"),
        make_codeshare("4"),
        make_codeshare("5", day=1),
    )

    partners_df = network.codeshares_by_airline(current_flights(flights_df))

    assert values(partners_df) == [(9, None, 1, 0), (9, 417, 2, 1)]


def test_flight_counts_once_per_country_on_its_route(spark):
    airports_df = make_dataframe(
        spark, [("LPA", "Spain"), ("MAD", "Spain")], "iata string, country string"
    )
    flights_df = raw_flights(
        spark,
        *[make_flight_record("1", route={"destinations": ["LPA", "MAD", "ZZZ"]})] * 2,
        make_flight_record("2", flightDirection="D"),
        make_flight_record(None),
    )

    traffic_df = network.traffic_by_country(
        build_flight_snapshots(flights_df), airports_df
    )

    assert values(traffic_df) == [(None, 1, 1, 0, 1), ("Spain", 2, 1, 1, 2)]
