from hashlib import sha512

from airside import Rules
from airside.plans import layers
from airside.queries.dataset import Dataset
from airside.schemas import AIRLINES, CURATED_COLUMNS, STATUS_COLUMN
from airside.session import ROWS_IN_MEMORY_SETTING
from tests.builders import (
    make_dataframe,
    raw_flights,
    make_flight_record,
    make_response,
    responses,
)
from tests.compare import list_data_files, has_shuffle, max_rows_per_file, values
from tests.stops import stop_at


def test_refresh_resumes_after_interruption_and_rebuilds_only_on_change(spark, lake):
    first_response = make_response(
        1, [make_flight_record("1", delay=-5), make_flight_record("2", delay=20)]
    )
    second_response = make_response(2, [make_flight_record("3", delay=30)])

    def read_summary():
        return values(lake.insights[layers.SUMMARY].read())

    with stop_at(layers, "build_curated_flights"):
        layers.refresh_lake(responses(spark, first_response), lake)
    enriched_files = list_data_files(lake.enriched.folder.path)
    layers.refresh_lake(responses(spark, first_response), lake)
    assert read_summary() == [("Delayed", 1, 20.0), ("Early", 1, -5.0)]
    assert list_data_files(lake.enriched.folder.path) == enriched_files

    insight_files = list_data_files(lake.insights.folder.path)
    layers.refresh_lake(responses(spark, first_response), lake)
    assert list_data_files(lake.insights.folder.path) == insight_files

    layers.refresh_lake(responses(spark, first_response, second_response), lake)
    assert read_summary() == [("Delayed", 2, 25.0), ("Early", 1, -5.0)]

    layers.refresh_lake(responses(spark), lake, Rules(late_from_minutes=30))
    assert values(lake.insights[layers.PREDICTIONS].read(), STATUS_COLUMN) == [
        "Delayed",
        "Early",
        "Late",
    ]


def test_refresh_promotes_flights_in_balanced_tasks_without_shuffle(
    spark, lake, settings, written
):
    settings({ROWS_IN_MEMORY_SETTING: "25", "spark.sql.files.minPartitionNum": "1"})
    num_files = spark.sparkContext.defaultParallelism + 4
    history_df = raw_flights(
        spark,
        *(make_flight_record(str(n), delay=n % 40) for n in range(10 * num_files)),
    )
    lake.raw["flights"].append(history_df.coalesce(1).repartition(num_files), load=0)

    layers.refresh_lake(
        responses(spark, make_response(1, [make_flight_record("new")])), lake
    )

    assert [has_shuffle(df) for df in written if "IsIn_EU" in df.columns] == [False] * 3
    assert lake.insights[layers.PREDICTIONS].read().count() == 10 * num_files + 1
    for layer in (lake.enriched, lake.curated):
        assert max_rows_per_file(layer["flights"].read()) <= 25


def test_refresh_splits_large_loads_across_tasks_in_all_downstream_layers(
    spark, lake, settings
):
    settings({ROWS_IN_MEMORY_SETTING: "2000", "spark.sql.files.minPartitionNum": "1"})
    # Use long IDs so the Parquet footer does not dominate the file size.
    records = [
        make_flight_record(sha512(b"%d" % n).hexdigest(), delay=n % 40)
        for n in range(12_000)
    ]
    lake.raw["flights"].append(raw_flights(spark, *records[:6000]).coalesce(1), load=0)

    layers.refresh_lake(responses(spark, make_response(1, records[6000:])), lake)

    tables = (
        lake.enriched["flights"],
        lake.curated["flights"],
        lake.insights[layers.PREDICTIONS],
    )
    for table in tables:
        assert table.read().count() == 12_000
        assert max_rows_per_file(table.read()) <= 3000


def test_promoting_clean_dimension_preserves_duplicates_and_new_columns(spark, lake):
    row = ("XA", None, 417, " Zephyr")
    lake.raw["airlines"].append(
        make_dataframe(spark, [row, row], AIRLINES.raw_schema), load=0
    )
    layers.promote_dimension(lake, "airlines")

    evolved_schema = AIRLINES.widened(alliance="string").raw_schema
    lake.raw["airlines"].append(
        make_dataframe(spark, [(*row, "Winds")], evolved_schema), load=1
    )
    curated_df = layers.promote_dimension(lake, "airlines")

    assert values(curated_df) == [(*row, None), (*row, None), (*row, "Winds")]


def test_lake_with_curated_flights_stores_full_curated_schema(spark, odd_data):
    lake = Dataset(spark, odd_data).lake_with_curated_flights()

    assert lake.curated["flights"].read().dtypes == list(CURATED_COLUMNS.items())
