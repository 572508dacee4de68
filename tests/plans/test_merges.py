import pytest

from airside.operators.lookup import BROADCAST_SETTING
from airside.plans import merges
from airside.schemas import DESTINATIONS
from airside.sources.folders import Folder
from tests.builders import (
    at,
    make_dataframe,
    iso_timestamp,
    raw_flights,
    make_flight_record,
    make_response,
    responses,
)
from tests.compare import values
from tests.stops import stop_at


def version(flight_id, minute, terminal):
    return make_flight_record(
        flight_id, lastUpdatedAt=iso_timestamp(minute), terminal=terminal
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_merge_updates_flight_only_with_strictly_newer_version(
    spark, lake, settings, broadcast_bytes
):
    settings({BROADCAST_SETTING: broadcast_bytes})
    existing_ids = ("absent", "newer", "older", "same", "tied")
    batch_df = raw_flights(
        spark,
        version("new", 0, 2),
        version("newer", 0.001, None),
        version("older", -1, 2),
        version("same", 0, 1),
        version("tied", 0, 2),
        version(None, 5, 2),
    )
    table = merges.current_flights_table(lake)
    merges.merge_flights(
        raw_flights(spark, *(version(flight_id, 0, 1) for flight_id in existing_ids)),
        lake,
    )

    merges.merge_flights(batch_df, lake)

    assert values(table.read(), "id", "terminal", "merge_action") == [
        ("absent", 1, "unchanged"),
        ("new", 2, "inserted"),
        ("newer", None, "updated"),
        ("older", 1, "unchanged"),
        ("same", 1, "unchanged"),
        ("tied", 2, "updated"),
    ]
    merged_rows = values(table.read())
    merges.merge_flights(batch_df, lake)
    assert values(table.read()) == merged_rows
    assert table.version() == 1


@pytest.mark.parametrize("batches", ["abc", "a bc", "c b a", "abc abc"])
def test_merge_actions_are_independent_of_batching(spark, lake, batches):
    records = {
        "a": version("new", 1, 1),
        "b": version("new", 2, 2),
        "c": version("known", 3, 3),
    }
    merges.merge_flights(
        raw_flights(spark, version("known", 0, 1), version("idle", 0, 1)), lake
    )

    for batch in batches.split():
        merges.merge_flights(raw_flights(spark, *map(records.get, batch)), lake)

    assert values(
        merges.current_flights_table(lake).read(), "id", "terminal", "merge_action"
    ) == [
        ("idle", 1, "unchanged"),
        ("known", 3, "updated"),
        ("new", 2, "inserted"),
    ]


def test_interrupted_merge_leaves_table_readable_and_completes_on_retry(spark, lake):
    table = merges.current_flights_table(lake)
    lake.raw["flights"].append(raw_flights(spark, version("1", 0, 1)), load=0)
    merges.merge_new_loads(lake)
    lake.raw["flights"].append(raw_flights(spark, version("1", 5, 2)), load=1)

    with stop_at(Folder, "rename"):
        merges.merge_new_loads(lake)
    assert values(table.read(), "terminal") == [1]

    merges.merge_new_loads(lake)
    merges.merge_new_loads(lake)
    assert values(table.read(), "terminal") == [2]
    assert table.version() == 1


def test_late_response_does_not_overwrite_newer_airport_record(spark, lake):
    def make_poll(response_id, minute, **countries):
        records = [
            {"iata": iata, "country": country} for iata, country in countries.items()
        ]
        return responses(
            spark,
            make_response(response_id, records, DESTINATIONS, fetched_at=at(minute)),
        )

    history_df = make_dataframe(
        spark, [("Suriname", "PBM", None)], DESTINATIONS.raw_schema
    )
    merges.initialize_destinations(history_df, lake)

    merges.merge_destinations(make_poll(1, minute=60, pbm="Surinam"), lake)
    merges.merge_destinations(
        make_poll(2, minute=0, PBM="Elsewhere", LPA="First", lpa="Spain"), lake
    )

    airports_df = merges.current_destinations_table(lake).read()
    assert values(airports_df, "iata", "country", "merge_action") == [
        ("LPA", "Spain", "inserted"),
        ("PBM", "Suriname", "unchanged"),
    ]


def test_reverted_airport_update_is_marked_unchanged(spark, lake):
    merges.initialize_destinations(
        make_dataframe(spark, [(None, "PBM", None)], DESTINATIONS.raw_schema), lake
    )
    actions = []

    for response_id, country in enumerate(["Elsewhere", None]):
        records = [{"iata": iata, "country": country} for iata in ("NEW", "PBM")]
        merges.merge_destinations(
            responses(spark, make_response(response_id, records, DESTINATIONS)), lake
        )
        actions += values(
            merges.current_destinations_table(lake).read(), "merge_action"
        )

    assert actions == ["inserted", "updated", "inserted", "unchanged"]
