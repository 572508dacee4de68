from airside import Rules
from airside.operators.curation import curate_flights
from airside.operators.enrichment import enrich_flights
from airside.rules import DEFAULT_RULES, STATE_LABELS
from airside.schemas import CURATED_COLUMNS, STATUS_COLUMN
from tests.builders import iso_timestamp, raw_flights, make_flight_record
from tests.compare import values

CONGESTION_COLUMNS = (
    "no_flights_in_terminal",
    "no_flights_in_airport",
    "congestion_index",
)


def curated(spark, *flights, rules=DEFAULT_RULES):
    return curate_flights(enrich_flights(raw_flights(spark, *flights), rules), rules)


def test_status_changes_at_delay_thresholds(spark):
    flights_df = curated(
        spark, *(make_flight_record(delay=delay) for delay in (-1, 0, 1, 39, 40))
    )

    assert values(flights_df, "delay_minutes", STATUS_COLUMN) == [
        (-1, "Early"),
        (0, "OnTime"),
        (1, "Delayed"),
        (39, "Delayed"),
        (40, "Late"),
    ]
    assert flights_df.dtypes == list(CURATED_COLUMNS.items())


def test_truncates_seconds_before_computing_delay(spark):
    flights_df = curated(
        spark,
        make_flight_record("1", actualLandingTime="2025-11-18T12:00:59Z"),
        make_flight_record("2", actualLandingTime="2025-11-18T11:59:59Z"),
    )

    assert values(flights_df, "id", "delay_minutes") == [("1", 0), ("2", -1)]


def test_cancellation_overrides_delay_and_null_delay_is_on_time(spark):
    flights_df = curated(
        spark,
        make_flight_record(delay=90, states=["CNX"]),
        make_flight_record(delay=90, scheduleDateTime=None),
    )

    assert values(flights_df, "delay_minutes", STATUS_COLUMN) == [
        (None, "OnTime"),
        (90, "Cancelled"),
    ]


def test_diverted_status_requires_configured_state_label(spark):
    flights = make_flight_record("1", delay=50, states=["DIV"]), make_flight_record(
        "2", states=["DIV", "CNX"]
    )
    diversion_rules = Rules(state_labels={**STATE_LABELS, "DIV": "Diverted"})

    assert values(curated(spark, *flights), STATUS_COLUMN) == ["Cancelled", "Late"]
    assert values(curated(spark, *flights, rules=diversion_rules), STATUS_COLUMN) == [
        "Cancelled",
        "Diverted",
    ]


def test_thresholds_are_configurable_through_rules(spark):
    lenient_rules = Rules(
        delayed_from_minutes=15, late_from_minutes=60, early_up_to_minutes=-10
    )

    flights_df = curated(
        spark,
        *(make_flight_record(delay=delay) for delay in (-9, 14, 59)),
        rules=lenient_rules
    )

    assert values(flights_df, STATUS_COLUMN) == ["Delayed", "OnTime", "OnTime"]


def test_departure_uses_landing_estimate_for_delay_and_schedule_for_traffic_time(spark):
    flights_df = curated(
        spark,
        *(
            make_flight_record(
                flightDirection=direction, estimatedLandingTime=iso_timestamp(125)
            )
            for direction in "AD"
        )
    )

    assert values(
        flights_df,
        "flightDirection",
        "traffic_time",
        "flight_event_time",
        STATUS_COLUMN,
    ) == [
        ("A", "2025-11-18 14:05", "2025-11-18 14:05", "Late"),
        ("D", "2025-11-18 12:00", "2025-11-18 14:05", "Late"),
    ]


def test_congestion_counts_all_rows_and_normalises_by_daily_peak(spark):
    flights_df = curated(
        spark,
        make_flight_record("repeat"),
        make_flight_record("repeat"),
        make_flight_record("cancelled", states=["CNX"], terminal=2),
        make_flight_record("freight", terminal=None),
        make_flight_record("after midnight", delay=730),
        make_flight_record("next day", day=1),
    )

    assert values(flights_df, "id", "traffic_hour", *CONGESTION_COLUMNS) == [
        ("after midnight", 0, 1, 1, 0.25),
        ("cancelled", 12, 1, 4, 1.0),
        ("freight", 12, 1, 4, 1.0),
        ("next day", 12, 1, 1, 1.0),
        ("repeat", 12, 2, 4, 1.0),
        ("repeat", 12, 2, 4, 1.0),
    ]


def test_rows_with_null_date_or_hour_are_grouped_separately(spark):
    flights_df = curated(spark, {}, {}, make_flight_record(scheduleDate=None))

    assert values(flights_df, "traffic_hour", *CONGESTION_COLUMNS) == [
        (None, 2, 2, 1.0)
    ] * 2 + [(12, 1, 1, 0.5)]
