import pytest
from pyspark.sql import functions as F

from airside.plans import ingestion
from airside.plans.ingestion import import_history, ingest_endpoint, ingest_responses
from airside.schemas import AIRCRAFT_TYPES, AIRLINES, FLIGHTS
from airside.sources.folders import Folder
from airside.sources.responses import read_page_files
from tests.builders import raw_flights, make_flight_record, make_response, responses
from tests.compare import list_data_files, values
from tests.stops import stop_at


def test_report_includes_endpoints_without_data(spark, lake, caplog):
    import_history({"flights": raw_flights(spark, make_flight_record("old"))}, lake.raw)
    responses_df = responses(
        spark,
        make_response(1, [make_flight_record(), make_flight_record()]),
        make_response(2, []),
        make_response(3, [make_flight_record()], http_status=503),
        make_response(4, [{"nvls": 417}], AIRLINES),
    )

    report_df = ingest_responses(responses_df, lake.raw)

    assert values(report_df) == [
        ("aircrafttypes", 0, 0, 0, 0, 0),
        ("airlines", 1, 1, 0, 1, 1),
        ("destinations", 0, 0, 0, 0, 0),
        ("flights", 3, 2, 1, 2, 3),
    ]
    assert lake.raw["aircraft_types"].read().columns == list(AIRCRAFT_TYPES.fields)
    assert "aircrafttypes: no new data found" in caplog.text
    assert "'http_error': 1" in caplog.text


def test_ingests_responses_exactly_once_including_late_arrivals(spark, lake):
    first, late, last = (
        make_response(n, [make_flight_record(str(n))]) for n in (1, 2, 3)
    )
    table = lake.raw["flights"]

    ingest_endpoint(responses(spark, first, last), lake.raw, FLIGHTS)
    assert (
        ingest_endpoint(responses(spark, first, late, last), lake.raw, FLIGHTS).records
        == 1
    )
    files_before = list_data_files(table.folder.path)
    assert (
        ingest_endpoint(responses(spark, first, late, last), lake.raw, FLIGHTS).records
        == 0
    )
    assert ingest_endpoint(responses(spark), lake.raw, FLIGHTS).records == 0

    assert values(table.read(), "id") == ["1", "2", "3"]
    assert list_data_files(table.folder.path) == files_before


@pytest.mark.parametrize("is_committed", [False, True])
def test_ingests_exactly_once_when_interrupted_before_or_after_commit(
    spark, lake, is_committed
):
    responses_df = responses(spark, make_response(1, [make_flight_record()]))

    with stop_at(Folder, "rename", after_it=is_committed):
        ingest_endpoint(responses_df, lake.raw, FLIGHTS)
    ingest_endpoint(responses_df, lake.raw, FLIGHTS)

    assert values(lake.raw["flights"].read(), "id") == ["1"]


def test_history_is_compatible_with_widened_types_and_new_columns(spark, lake):
    history_df = raw_flights(spark, make_flight_record("old")).withColumn(
        "airlineCode", F.lit(9).cast("int")
    )
    responses_df = responses(
        spark,
        make_response(1, [make_flight_record("new", gate="D7", remarks="undeclared")]),
    )

    import_history({"flights": history_df}, lake.raw)
    import_history({"flights": history_df}, lake.raw)
    ingest_endpoint(responses_df, lake.raw, FLIGHTS.widened(gate="string"))

    flights_df = lake.raw["flights"].read()
    assert flights_df.columns == [*FLIGHTS.fields, "gate"]
    assert values(flights_df, "id", "airlineCode", "gate") == [
        ("new", 417, "D7"),
        ("old", 9, None),
    ]


def test_compacted_ledgers_still_prevent_reingestion(spark, lake, monkeypatch):
    monkeypatch.setattr(ingestion, "LEDGERS_PER_BUNDLE", 2)
    polls = [
        make_response(response_id, [make_flight_record(str(response_id))])
        for response_id in range(3)
    ]

    for num_polls in (1, 2, 3, 3):
        ingest_endpoint(responses(spark, *polls[:num_polls]), lake.raw, FLIGHTS)

    ledger_df = ingestion.read_ledger(lake.raw["flights"])
    assert values(ledger_df, "response_id", "records") == [(0, 1), (1, 1), (2, 1)]
    assert len({path.rpartition("/")[0] for path in ledger_df.inputFiles()}) == 2
    assert values(lake.raw["flights"].read(), "id") == ["0", "1", "2"]


def test_overwritten_page_file_is_reingested_once(spark, lake, tmp_path):
    page_path = tmp_path / "pages/flights/page-0.json"
    page_path.parent.mkdir(parents=True)

    for flight_id in ("1", "2"):
        page_path.write_text(make_response(0, [make_flight_record(flight_id)])["body"])
        for _ in range(2):
            ingest_endpoint(
                read_page_files(spark, str(tmp_path / "pages")), lake.raw, FLIGHTS
            )

    assert values(lake.raw["flights"].read(), "id") == ["1", "2"]
