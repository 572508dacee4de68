"""Test that streaming output matches batch output regardless of micro-batching or restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airside.plans.ingestion import ingest_endpoint
from airside.plans.layers import (
    build_curated_flights,
    build_enriched_flights,
    build_insights_layer,
)
from airside.queries.dataset import Dataset
from airside.queries.sql import build_statement
from airside.schemas import AIRLINES, FLIGHTS
from airside.sources.folders import Folder
from airside.sources.lake import Table
from airside.sources.responses import read_responses, stream_responses
from airside.streaming import flights, layers, summaries
from tests.builders import raw_flights, make_flight_record, make_response, responses
from tests.compare import assert_same_rows, list_data_files, run_sql, values
from tests.stops import stop_at

# Maps each reference SQL statement to its stream's start function and sink table getter.
STREAMS = {
    "stream_flight_board": (flights.start_board, flights.board_table),
    "stream_disruption_alerts": (flights.start_alerts, flights.alerts_table),
    "stream_update_rate": (summaries.start_update_rate, summaries.update_rate_table),
    "stream_distinct_updates": (
        flights.start_distinct_updates,
        lambda lake: lake.enriched[flights.FLIGHT_UPDATES],
    ),
    "stream_hourly_congestion": (
        summaries.start_congestion,
        lambda lake: lake.insights[summaries.HOURLY_CONGESTION],
    ),
    "stream_airline_punctuality": (
        summaries.start_airline_punctuality,
        lambda lake: lake.insights[summaries.AIRLINE_PUNCTUALITY],
    ),
}
OVERWRITE_STREAMS = ("stream_hourly_congestion", "stream_airline_punctuality")


def write_input_batch(data_dir, lake, batch_index):
    arrow_table = pq.read_table(Path(data_dir, "raw_flights.parquet"))
    load_dir = Path(lake.raw["flights"].load_folder(batch_index).path)
    load_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table.take(list(range(batch_index, arrow_table.num_rows, 3))),
        load_dir / "rows.parquet",
    )


def run_stream_to_completion(start_stream, lake):
    start_stream(
        lake.raw["flights"].read_stream(FLIGHTS.raw_schema), lake
    ).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_failure_between_write_and_commit(
    spark, lake, odd_data, name
):
    start_stream, get_sink_table = STREAMS[name]
    write_step = (
        (Table, "overwrite") if name in OVERWRITE_STREAMS else (Folder, "rename")
    )
    lake.raw["airlines"].overwrite(Dataset(spark, odd_data).raw(AIRLINES))

    write_input_batch(odd_data, lake, 0)
    run_stream_to_completion(start_stream, lake)
    assert not get_sink_table(lake).read().isEmpty()
    write_input_batch(odd_data, lake, 1)
    with stop_at(*write_step, after_it=True):
        run_stream_to_completion(start_stream, lake)
    write_input_batch(odd_data, lake, 2)
    run_stream_to_completion(start_stream, lake)

    assert_same_rows(
        get_sink_table(lake).read(), run_sql(build_statement(name), odd_data)
    )


def test_enrichment_resumes_from_checkpoint(lake, odd_data):
    for batch_index in range(3):
        write_input_batch(odd_data, lake, batch_index)
        run_stream_to_completion(layers.start_enrichment, lake)
    run_stream_to_completion(layers.start_enrichment, lake)

    expected = run_sql(build_statement("enrich_flights"), odd_data)
    assert_same_rows(lake.enriched["flights"].read(), expected)


def test_stream_processes_files_regardless_of_age(spark, lake):
    raw_table = lake.raw["flights"]
    raw_table.append(raw_flights(spark, make_flight_record("1")), load=0)
    run_stream_to_completion(layers.start_enrichment, lake)
    raw_table.append(raw_flights(spark, make_flight_record("2")), load=1)
    for file in list_data_files(raw_table.load_folder(1).path):
        backdated_mtime = file.stat().st_mtime - 30 * 24 * 3600
        os.utime(file, (backdated_mtime, backdated_mtime))

    run_stream_to_completion(layers.start_enrichment, lake)

    assert values(lake.enriched["flights"].read(), "id") == ["1", "2"]


def test_scoring_resumes_after_failure_and_returns_nan_for_hour_without_traffic_data(
    spark, lake
):
    lake.raw["flights"].append(
        raw_flights(spark, make_flight_record("1"), make_flight_record("2", delay=5)),
        load=0,
    )
    build_enriched_flights(lake)
    build_curated_flights(lake)
    build_insights_layer(lake)

    with stop_at(Folder, "rename", after_it=True):
        run_stream_to_completion(layers.start_scoring, lake)
    lake.raw["flights"].append(
        raw_flights(spark, make_flight_record("3", day=1)), load=1
    )
    run_stream_to_completion(layers.start_scoring, lake)

    predictions_df = lake.insights[layers.LIVE_PREDICTIONS].read()
    assert values(predictions_df, "id") == ["1", "2", "3"]
    assert values(predictions_df.filter("isnan(probability)"), "id") == ["3"]


def test_enrichment_hides_uncommitted_files_and_refuses_to_resume_on_rebuilt_table(
    spark, lake
):
    lake.raw["flights"].append(raw_flights(spark, make_flight_record()), load=0)
    enriched_table = lake.enriched["flights"]
    run_stream_to_completion(layers.start_enrichment, lake)
    for file in list_data_files(enriched_table.folder.path):
        shutil.copy(file, file.with_name(f"uncommitted-{file.name}"))
    assert values(enriched_table.read(), "id") == ["1"]

    build_enriched_flights(lake)

    with pytest.raises(FileExistsError, match="has been replaced"):
        run_stream_to_completion(layers.start_enrichment, lake)
    assert values(enriched_table.read(), "id") == ["1"]


def test_streaming_and_batch_ingestion_can_alternate_without_duplicates(
    spark, lake, tmp_path
):
    landing_path = str(tmp_path / "landing")

    def write_response(response_id):
        responses_df = responses(
            spark, make_response(response_id, [make_flight_record(str(response_id))])
        )
        responses_df.write.parquet(landing_path, mode="append", partitionBy="endpoint")

    write_response(1)
    ingest_endpoint(read_responses(spark, landing_path), lake.raw, FLIGHTS)
    write_response(2)
    layers.start_ingestion(
        stream_responses(spark, landing_path), lake
    ).awaitTermination()
    assert values(lake.raw["flights"].read(), "id") == ["1", "2"]
    write_response(3)
    ingest_endpoint(read_responses(spark, landing_path), lake.raw, FLIGHTS)
    layers.start_ingestion(
        stream_responses(spark, landing_path), lake
    ).awaitTermination()
    run_stream_to_completion(layers.start_enrichment, lake)

    assert values(lake.raw["flights"].read(), "id") == ["1", "2", "3"]
    assert values(lake.enriched["flights"].read(), "id") == ["1", "2", "3"]


def test_running_board_keeps_latest_state_when_stale_update_arrives(spark, lake):
    raw_table = lake.raw["flights"]
    raw_table.append(raw_flights(spark, make_flight_record(states=["CNX"])), load=0)
    stream_df = raw_table.read_stream(FLIGHTS.raw_schema)

    query = flights.start_board(stream_df, lake, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        raw_table.append(
            raw_flights(
                spark, make_flight_record(lastUpdatedAt="2025-11-01T00:00:00Z")
            ),
            load=1,
        )
        query.processAllAvailable()
    finally:
        query.stop()

    board_df = flights.board_table(lake).read()
    assert values(board_df, "PublicFlightStates_exp", "sightings") == [("Cancelled", 2)]


def test_stream_rejects_existing_sink_without_checkpoint(spark, lake):
    lake.raw["flights"].append(raw_flights(spark, make_flight_record()), load=0)
    flights.board_table(lake).upsert(spark.range(1), version=0)

    with pytest.raises(FileExistsError, match="without the checkpoint"):
        run_stream_to_completion(flights.start_board, lake)


def test_late_data_rereads_only_affected_activity_partitions(spark, lake):
    def append_and_process(load, *days):
        flights_df = raw_flights(
            spark, *(make_flight_record(str(load), day) for day in days)
        )
        lake.raw["flights"].append(flights_df, load)
        run_stream_to_completion(summaries.start_update_rate, lake)

    append_and_process(0, 0, 10, 20)
    # Corrupt the middle day's partition so that any attempt to read it fails.
    (middle_day_file,) = list_data_files(
        f"{lake.enriched['flight_activity'].folder.path}/day=2025-11-28"
    )
    middle_day_file.write_bytes(b"made-up damage")
    append_and_process(1, 0, 20)

    assert (
        values(summaries.update_rate_table(lake).read(), "flights")
        == [1] * 5 + [2] * 10
    )
