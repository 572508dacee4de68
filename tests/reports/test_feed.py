"""The malformed response bodies in these tests are intentional and synthetic."""

from airside.reports import feed
from tests.builders import (
    at,
    iso_timestamp,
    raw_flights,
    make_flight_record,
    make_response,
    responses,
)
from tests.compare import values


def test_field_drift_counts_fields_once_per_record_and_ignores_string_elements(spark):
    first_body = r'{"flights": [{"id": "1", "gate": null}, "{\"fake\": 1}"]}'
    second_body = (
        '{"flights": [{"id": "2", "id": null, "gate": "", "ID": {"inner": 1}}]}'
    )

    drift_df = feed.field_drift(
        responses(
            spark, make_response(1, body=first_body), make_response(2, body=second_body)
        )
    )

    assert values(drift_df) == [
        ("flights", "ID", False, 1, 1, at(24), at(24)),
        ("flights", "gate", False, 2, 1, at(12), at(24)),
        ("flights", "id", True, 2, 1, at(12), at(24)),
    ]


def test_polling_gap_is_bounded_by_successful_polls(spark):
    responses_df = responses(
        spark,
        make_response(0, http_status=503),
        make_response(1),
        make_response(2, http_status=None),
        make_response(4, body="<html>"),
        make_response(5),
        make_response(6),
        make_response(9, http_status=500),
    )

    assert values(feed.polling_gaps(responses_df)) == [
        ("flights", at(24), at(60), 3, 2)
    ]


def test_version_counts_as_new_on_first_fetch_unless_already_stored(spark):
    stored_record = make_flight_record("1")
    fresh_record = make_flight_record("1", lastUpdatedAt=iso_timestamp(-12))
    late_record = make_flight_record("2")
    responses_df = responses(
        spark,
        make_response(
            0, [stored_record, fresh_record, late_record, make_flight_record(None)]
        ),
        make_response(1, [late_record], fetched_at=at(days=1)),
    )

    assert values(
        feed.daily_freshness(responses_df, raw_flights(spark, stored_record))
    ) == [
        (at().date(), 4, 2, 1, (720 + 3600) / 2, 3600),
        (at(days=1).date(), 1, 0, 0, None, None),
    ]
