"""Tests for API response parsing. The malformed bodies are intentional, synthetic test data."""

import json

from airside.operators.enrichment import parse_flights
from airside.schemas import AIRCRAFT_TYPES, AIRLINES, FLIGHTS
from airside.sources.responses import (
    landed_records,
    parse_responses,
    read_page_files,
    classify_response,
)
from tests.builders import make_flight_record, make_response, responses
from tests.compare import values

EXPECTED_STATUS_BY_BODY = {
    '{"flights": [{"id": "1"}]}': "has_data",
    '{\n  "flights": [\n    {"id": "1"}\n  ]\n}\n': "has_data",
    '{"flights": []}': "no_data",
    '{"Flights": [{"id": "1"}]}': "missing_key",
    '{"flights": null}': "missing_key",
    '{"flights": {"id": "1"}}': "missing_key",
    '{"flights": "[]"}': "missing_key",
    '{"data": {"flights": [{"id": "1"}]}}': "missing_key",
    '{"flights": [{"id": "1"}, {"id": "2': "bad_json",
    '{"flights": [{"id": "1"}]': "bad_json",
    '{"flights": [{"id": "1"}]} <!-- cached -->': "bad_json",
    '{"flights": [{"id": "1"}]}{"flights": []}': "bad_json",
    '{"flights":[{"id":"1"}]},"x":1': "bad_json",
    '{"flights":[{"id":"2"}]},"ended":true} <html>': "bad_json",
    '{"flights":[{"id":"1"}]},{"flights":[]}': "bad_json",
    '{"flights":[{"id":"1"}]}],"value":[{}': "bad_json",
    '{"flights":[{"id":"1"}]},null]}': "bad_json",
    "{'flights': [{'id': '1'}]}": "bad_json",
    '[{"flights": [{"id": "1"}]}]': "bad_json",
    "<html>Busy</html>": "bad_json",
    "null": "bad_json",
    "": "bad_json",
    None: "bad_json",
}


def test_only_valid_json_object_with_array_under_endpoint_key_yields_records(spark):
    responses_df = responses(
        spark,
        *(make_response(n, body=body) for n, body in enumerate(EXPECTED_STATUS_BY_BODY))
    )

    assert (
        dict(values(responses_df.select("body", classify_response().alias("verdict"))))
        == EXPECTED_STATUS_BY_BODY
    )
    assert values(
        landed_records(responses_df, FLIGHTS, ["response_id"]), "response_id"
    ) == [0, 1]
    parsed = values(parse_responses(responses_df, FLIGHTS), "response_id", "verdict")
    assert parsed == list(enumerate(EXPECTED_STATUS_BY_BODY.values()))


def test_http_status_and_endpoint_are_validated_before_body(spark):
    responses_df = responses(
        spark,
        make_response(1, [make_flight_record()], http_status=None),
        make_response(2, [make_flight_record()], http_status=400),
        make_response(3, [make_flight_record()], http_status=399),
        make_response(4, [make_flight_record()]) | {"endpoint": "Flights"},
        make_response(5, [{"iataMain": "Q72"}], AIRCRAFT_TYPES),
    )

    assert values(
        responses_df.select("response_id", classify_response().alias("verdict"))
    ) == [
        (1, "no_answer"),
        (2, "http_error"),
        (3, "has_data"),
        (4, "unknown_endpoint"),
        (5, "has_data"),
    ]
    assert values(
        landed_records(responses_df, FLIGHTS, ["response_id"]), "response_id"
    ) == [3]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    flights = [
        make_flight_record("1", terminal="two"),
        '{"id": "text that looks like an object"}',
        make_flight_record(
            "3", route={"destinations": "LPA", "eu": "S", "visa": "yes"}
        ),
        make_flight_record(
            "4", flightNumber=2**40, aircraftType={"iataMain": "Q'2", "iataSub": None}
        ),
    ]

    records_df = landed_records(
        responses(spark, make_response(1, flights)), FLIGHTS, ["record_no"]
    )

    columns = (
        "record_no",
        "id",
        "terminal",
        "flightNumber",
        "destinations",
        "eu",
        "iataMain",
    )
    assert values(parse_flights(records_df), *columns) == [
        (1, "1", None, 100, ["LPA"], "S", "Q72"),
        (3, "3", 1, 100, None, "S", "Q72"),
        (4, "4", 1, None, ["LPA"], "S", "Q'2"),
    ]


def test_record_schema_matches_raw_table(spark):
    assert dict(landed_records(responses(spark), FLIGHTS).dtypes) == FLIGHTS.raw_columns


def test_page_files_are_read_as_responses(spark, tmp_path):
    pages = {
        "flights/0800-page-0.json": {"flights": [make_flight_record("1")]},
        "flights/0800-page-12.json": {
            "flights": [make_flight_record("2"), make_flight_record("3")]
        },
        "airlines/0800.json": {"airlines": [{"nvls": 417}]},
    }
    for name, body in pages.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps(body, indent=2))

    responses_df = read_page_files(spark, str(tmp_path))

    assert values(responses_df, "endpoint", "page") == [
        ("airlines", 0),
        ("flights", 0),
        ("flights", 12),
    ]
    assert len(set(values(responses_df, "response_id"))) == 3
    assert values(landed_records(responses_df, FLIGHTS), "id") == ["1", "2", "3"]
    assert values(landed_records(responses_df, AIRLINES), "nvls") == [417]
