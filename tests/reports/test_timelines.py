from airside.operators.curation import build_flight_snapshots
from airside.operators.snapshots import current_flights
from airside.reports import timelines
from tests.builders import at, iso_timestamp, raw_flights, make_flight_record
from tests.compare import values


def test_overdue_flights_exclude_landed_departed_cancelled_and_diverted(spark):
    flights_df = raw_flights(
        spark,
        *(
            make_flight_record(state, states=[state])
            for state in ("SCH", "AIR", "LND", "DEP", "CNX", "DIV")
        ),
        make_flight_record("timed", delay=5, states=["AIR"]),
        make_flight_record("within the grace", scheduleDateTime=iso_timestamp(1)),
    )

    overdue_df = timelines.overdue_flights(flights_df, as_of=at(1, days=1))

    assert values(overdue_df, "id", "overdue_minutes") == [("AIR", 1441), ("SCH", 1441)]


def test_future_timestamp_outlier_does_not_shift_default_as_of_time(spark):
    flights = [
        make_flight_record("old"),
        make_flight_record("a", day=3),
        make_flight_record("b", day=3),
    ]
    outlier = make_flight_record("stray", day=3, lastUpdatedAt="2035-01-01T00:00:00Z")

    for records in (flights, [*flights, outlier]):
        overdue_df = timelines.overdue_flights(raw_flights(spark, *records))
        assert values(overdue_df, "id", "overdue_minutes") == [("old", 60 * 60)]


def test_plan_changes_are_attributed_to_latest_airline_and_ignore_nulls(spark):
    later_update = {"lastUpdatedAt": iso_timestamp()}
    flights_df = raw_flights(
        spark,
        *(make_flight_record(flight_id) for flight_id in ("steady", "blank", "moved")),
        make_flight_record("blank", terminal=None, aircraftType=None, **later_update),
        make_flight_record(
            "moved", terminal=2, scheduleDateTime=iso_timestamp(30), **later_update
        ),
        make_flight_record("back", states=["CNX"]),
        make_flight_record(
            "back",
            airlineCode=9,
            aircraftType={"iataMain": "Q72", "iataSub": "Q7X"},
            **later_update,
        ),
    )

    assert values(timelines.plan_changes(build_flight_snapshots(flights_df))) == [
        (9, 1, 0, 0, 1, 1),
        (417, 3, 1, 1, 0, 0),
    ]


def test_accuracy_uses_latest_estimate_as_of_each_lead_time(spark):
    def make_estimate(flight_id, updated_minute, estimated_minute):
        return make_flight_record(
            flight_id,
            lastUpdatedAt=iso_timestamp(updated_minute),
            estimatedLandingTime=iso_timestamp(estimated_minute),
        )

    flights_df = raw_flights(
        spark,
        make_estimate("1", -50, 0),
        make_estimate("1", -5, 12),
        make_flight_record("1", delay=10, lastUpdatedAt=iso_timestamp(11)),
        make_estimate("2", -15, -4),
        make_flight_record("2", delay=0, lastUpdatedAt=iso_timestamp(1)),
    )

    accuracy_df = timelines.estimate_accuracy(
        build_flight_snapshots(flights_df), current_flights(flights_df)
    )

    assert values(accuracy_df) == [
        (417, 15, 2, -1.0, 3.0, 4),
        (417, 30, 1, -10.0, 10.0, 10),
        (417, 60, 1, -10.0, 10.0, 10),
    ]


def test_departure_time_is_bounded_by_last_predeparture_and_first_departed_update(
    spark,
):
    updates = [("1", -30, "SCH"), ("1", 5, "BRD"), ("1", 20, "DEP"), ("1", 50, "DEP")]
    updates += [("2", 7, "DEP"), ("3", 0, "BRD")]
    flights_df = raw_flights(
        spark,
        *(
            make_flight_record(
                flight_id,
                flightDirection="D",
                lastUpdatedAt=iso_timestamp(minute),
                states=[state],
            )
            for flight_id, minute, state in updates
        ),
    )

    bounds_df = timelines.departure_bounds(
        build_flight_snapshots(flights_df), current_flights(flights_df)
    )

    assert values(bounds_df, "id", "min_delay_min", "max_delay_min") == [
        ("1", 5, 20),
        ("2", None, 7),
    ]
