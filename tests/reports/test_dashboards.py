from airside.queries.star import dashboard_measures
from tests.builders import make_flight_record, stored, write_dataset
from tests.compare import values


def test_each_breakdown_accounts_for_all_rows(spark, tmp_path):
    flights = [
        make_flight_record(
            "late", delay=70, route={"destinations": ["JFK"], "visa": True}
        ),
        make_flight_record("delayed", delay=10),
        make_flight_record(
            "cancelled", states=["CNX"], flightDirection="D", terminal=None
        ),
        make_flight_record("early", delay=-4, terminal=None),
    ]

    measures_df = dashboard_measures(
        spark, write_dataset(tmp_path, raw_flights=map(stored, flights))
    )

    assert values(
        measures_df.filter("breakdown = 'terminal'").drop("dashboard", "breakdown")
    ) == [
        (None, 2, 1, 1, 0.0, 0.0, 0.5, 0.5, 0.0, -2.0, 0, 0.75, 0.5),
        ("1", 2, 2, 0, 1.0, 0.5, 0.0, 0.0, 0.5, 40.0, 70, 0.75, 0.5),
    ]
    assert (
        values(measures_df.groupBy("breakdown").sum("flight_count").drop("breakdown"))
        == [4] * 12
    )
