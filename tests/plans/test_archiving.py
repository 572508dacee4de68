from datetime import date

import pytest
from pyspark.sql import functions as F

from airside.operators.lookup import BROADCAST_SETTING
from airside.plans.archiving import ARCHIVED_FLIGHTS, archive_flights
from airside.plans.ingestion import ingest_endpoint
from airside.schemas import FLIGHTS
from airside.sources.lake import Table
from airside.streaming.runner import checkpoint_folder
from tests.builders import raw_flights, make_flight_record, make_response, responses
from tests.compare import list_data_files, has_shuffle, values
from tests.stops import stop_at

CUT_OFF = date(2025, 11, 20)
POLLS = [
    make_response(
        1,
        [
            make_flight_record("past", day=0),
            make_flight_record("moved", day=0),
            make_flight_record(None, day=1),
        ],
    ),
    make_response(2, [make_flight_record("past", scheduleDate="soon")] * 2),
    make_response(
        3,
        [
            make_flight_record("moved", day=2),
            make_flight_record(None, day=2),
            make_flight_record("vague", scheduleDate=None),
        ],
    ),
]


@pytest.fixture
def filled(spark, lake):
    for poll in POLLS:
        ingest_endpoint(responses(spark, poll), lake.raw, FLIGHTS)
    return lake


def assert_past_flights_are_archived_once(lake):
    assert values(lake.raw[ARCHIVED_FLIGHTS].read(), "id") == [
        None,
        "past",
        "past",
        "past",
    ]
    assert values(lake.raw["flights"].read(), "id") == [None, "moved", "moved", "vague"]


def test_archives_all_rows_of_a_flight_without_reingesting_them(spark, filled):
    files_before = list_data_files(filled.raw["flights"].load_folder(3).path)

    for cutoff in (date(2025, 11, 19), CUT_OFF, CUT_OFF):
        archive_flights(filled, cutoff)
    ingest_endpoint(responses(spark, *POLLS), filled.raw, FLIGHTS)

    assert_past_flights_are_archived_once(filled)
    assert list_data_files(filled.raw["flights"].load_folder(3).path) == files_before


@pytest.mark.parametrize("is_rewritten", [False, True])
def test_interrupted_archive_resumes_without_duplicates(filled, is_rewritten):
    with stop_at(Table, "overwrite_loads", after_it=is_rewritten):
        archive_flights(filled, CUT_OFF)
    assert filled.raw["flights"].read().count() == (4 if is_rewritten else 8)

    archive_flights(filled, CUT_OFF)

    assert_past_flights_are_archived_once(filled)


def test_undated_rows_are_archived_with_their_flight_after_partial_rewrite(
    spark, filled
):
    with stop_at(Table, "overwrite_loads"):
        archive_flights(filled, CUT_OFF)
    retained_df = raw_flights(spark, make_flight_record("moved", day=0)).withColumn(
        "load", F.lit(1)
    )
    filled.raw["flights"].overwrite_loads(retained_df, [1])

    archive_flights(filled, date(2020, 1, 1))

    assert_past_flights_are_archived_once(filled)


def test_archives_flights_with_broadcast_disabled(filled, settings):
    settings({BROADCAST_SETTING: "0"})

    archive_flights(filled, CUT_OFF)

    assert_past_flights_are_archived_once(filled)


def test_avoids_shuffle_when_past_flights_exceed_broadcast_threshold(
    spark, lake, settings, written
):
    flights = [
        *(make_flight_record(str(n)) for n in range(200)),
        make_flight_record("0", day=5),
    ]
    lake.raw["flights"].append(
        raw_flights(spark, *flights, make_flight_record("1", scheduleDate=None)), 0
    )
    settings({BROADCAST_SETTING: "1000"})

    archive_flights(lake, CUT_OFF)

    assert [has_shuffle(df) for df in written] == [False] * 3
    assert values(lake.raw["flights"].read(), "id") == ["0", "0"]
    assert lake.raw[ARCHIVED_FLIGHTS].read().count() == 200


def test_raises_when_table_has_streaming_consumer(lake):
    checkpoint_folder(lake.enriched["flights"].folder).create()

    with pytest.raises(RuntimeError, match="a stream follows"):
        archive_flights(lake, CUT_OFF)
