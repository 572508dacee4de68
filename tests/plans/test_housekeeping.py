from airside.plans import housekeeping
from airside.session import ROWS_IN_MEMORY_SETTING
from tests.builders import raw_flights, make_flight_record
from tests.compare import assert_same_rows, max_rows_per_file, values


def test_splits_rows_into_valid_and_quarantined_without_data_loss(spark, lake):
    raw_df = lake.raw["flights"].overwrite(
        raw_flights(
            spark,
            make_flight_record("sound"),
            {"id": "sparse"},
            make_flight_record(None, scheduleTime="13:00:00.000", actualLandingTime=""),
            make_flight_record("no such day", scheduleDate="2025-02-30"),
        )
    )

    quarantined_df = housekeeping.quarantine_flights(lake)

    valid_df = lake.enriched[housekeeping.VALID_FLIGHTS].read()
    assert values(quarantined_df, "id", "faults") == [
        (None, ["actualLandingTime", "id", "scheduleTime"]),
        ("no such day", ["scheduleDate"]),
    ]
    assert_same_rows(valid_df.union(quarantined_df.drop("faults")), raw_df)


def test_compaction_ignores_key_order_but_distinguishes_null_empty_and_null_valued_maps(
    spark, lake
):
    routes = [
        {"eu": "S", "visa": True},
        {"visa": True, "eu": "S"},
        None,
        {},
        {"eu": None},
    ]
    lake.raw["flights"].overwrite(
        raw_flights(spark, *(make_flight_record(route=route) for route in routes))
    )

    assert values(housekeeping.compact_flights(lake), "copies") == [1, 1, 1, 2]


def test_compaction_limits_rows_per_task_regardless_of_shuffle_partitions(
    spark, lake, settings
):
    settings({ROWS_IN_MEMORY_SETTING: "50", "spark.sql.shuffle.partitions": "1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    flights_df = raw_flights(spark, *(make_flight_record(str(n)) for n in range(200)))
    for load_id in range(3):
        lake.raw["flights"].append(flights_df, load_id)

    compacted_df = housekeeping.compact_flights(lake)

    assert max_rows_per_file(compacted_df) <= 50
    assert values(compacted_df, "copies") == [3] * 200
