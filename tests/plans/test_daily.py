from airside.operators.curation import curate_flights
from airside.operators.enrichment import enrich_flights
from airside.plans import daily
from airside.session import ROWS_IN_MEMORY_SETTING
from airside.sources.lake import Table
from tests.builders import raw_flights, make_flight_record
from tests.compare import (
    assert_same_rows,
    list_data_files,
    max_rows_per_partition,
    values,
)
from tests.stops import stop_at


def test_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, lake
):
    invalid_dates = (None, "", "18/11/2025", "2025-02-30", "undated")
    old_records = [
        make_flight_record(day=0),
        make_flight_record(day=1),
        *(make_flight_record(scheduleDate=text) for text in invalid_dates),
    ]
    new_records = [
        make_flight_record(day=1, delay=70),
        make_flight_record(day=1),
        make_flight_record(day=2),
        make_flight_record(scheduleDate=""),
    ]
    table_path = lake.curated[daily.FLIGHTS_BY_DAY].folder.path
    daily.refresh_days(raw_flights(spark, *old_records), 0, lake)
    files_before = list_data_files(table_path)

    rebuilt_days = daily.refresh_days(raw_flights(spark, *new_records), 1, lake)

    assert len(rebuilt_days) == 3
    changed_partitions = {
        path.parent.name for path in files_before ^ list_data_files(table_path)
    }
    assert changed_partitions == {f"day={day}" for day in rebuilt_days}
    assert_same_rows(
        daily.read_curated_days(lake).drop(daily.DAY),
        curate_flights(enrich_flights(raw_flights(spark, *old_records, *new_records))),
    )


def test_next_run_completes_interrupted_refresh(spark, lake):
    lake.raw["flights"].append(
        raw_flights(spark, make_flight_record("1", day=0)), load=0
    )
    with stop_at(Table, "overwrite_partitions"):
        daily.refresh_days_from_raw(lake)
    lake.raw["flights"].append(
        raw_flights(spark, make_flight_record("2", day=1)), load=1
    )

    assert daily.refresh_days_from_raw(lake) == ["2025-11-18", "2025-11-19"]
    assert daily.refresh_days_from_raw(lake) == []
    assert (
        daily.refresh_days(raw_flights(spark, make_flight_record("2", day=1)), 1, lake)
        == []
    )
    assert values(daily.read_curated_days(lake), "id") == ["1", "2"]


def test_limits_rows_per_partition_when_rebuilding_many_days(
    spark, lake, settings, written
):
    settings({ROWS_IN_MEMORY_SETTING: "25", "spark.sql.files.minPartitionNum": "1"})
    flights_df = raw_flights(
        spark, *(make_flight_record(str(n), day=n % 12) for n in range(120))
    )

    daily.refresh_days(flights_df, 0, lake)

    (rebuilt_df,) = (df for df in written if "congestion_index" in df.columns)
    assert max_rows_per_partition(rebuilt_df) <= 25
    assert values(daily.read_curated_days(lake), "no_flights_in_airport") == [10] * 120


def test_malformed_dates_get_distinct_partitions(spark):
    malformed_df = spark.range(50_000).selectExpr(
        "concat('2025-11-18T', id) AS scheduleDate"
    )

    assert malformed_df.select(daily.day_partition()).distinct().count() == 50_000


def test_refreshing_one_malformed_date_does_not_rewrite_another(spark, lake):
    refreshed_record = make_flight_record(scheduleDate="24/11/2025")
    other_record = make_flight_record(scheduleDate="06/12/2025")
    daily.refresh_days(raw_flights(spark, refreshed_record, other_record), 0, lake)

    def list_other_partition_files():
        df = daily.read_curated_days(lake).filter("scheduleDate = '06/12/2025'")
        return values(df, "_metadata.file_path")

    files_before = list_other_partition_files()
    daily.refresh_days(raw_flights(spark, refreshed_record), 1, lake)

    assert list_other_partition_files() == files_before
    flight_counts = values(
        daily.read_curated_days(lake), "scheduleDate", "no_flights_in_airport"
    )
    assert flight_counts == [("06/12/2025", 1), ("24/11/2025", 2), ("24/11/2025", 2)]


def test_snapshots_for_dates_read_only_matching_partitions_and_newer_loads(spark, lake):
    flights_df = raw_flights(
        spark,
        make_flight_record(day=0),
        make_flight_record(day=1),
        make_flight_record(scheduleDate=None),
    )
    lake.raw["flights"].append(flights_df, load=0)
    daily.refresh_days_from_raw(lake)
    lake.raw["flights"].append(flights_df, load=1)

    snapshots_df = daily.read_snapshots_for_dates(
        raw_flights(
            spark, make_flight_record(day=1), make_flight_record(scheduleDate=None)
        ),
        lake,
    )

    assert values(snapshots_df) == [(None, 12, 1)] * 2 + [("2025-11-19", 12, 1)] * 2
    scanned_partitions = {path.split("/")[-2] for path in snapshots_df.inputFiles()}
    assert scanned_partitions == {"day=2025-11-19", "day=undated", "load=1"}
