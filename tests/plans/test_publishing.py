from airside.plans import daily, merges
from airside.plans.ingestion import ingest_endpoint
from airside.plans.publishing import STAR_EXPORT, export_star, publish_tables, read_star
from airside.queries import layers
from airside.queries.dataset import Dataset
from airside.queries.sql import build_statement
from airside.schemas import FLIGHTS
from tests.builders import (
    iso_timestamp,
    raw_flights,
    make_flight_record,
    make_response,
    responses,
    stored,
    write_dataset,
)
from tests.compare import assert_same_rows, run_sql, values


def test_published_tables_are_queryable_and_reflect_new_loads_and_columns(spark, lake):
    ingest_endpoint(
        responses(spark, make_response(1, [make_flight_record("1")])), lake.raw, FLIGHTS
    )

    assert publish_tables(lake, "spark_catalog.hub_") == [
        "spark_catalog.hub_flights_raw.flights"
    ]
    assert values(spark.sql("SELECT id FROM hub_flights_raw.flights")) == ["1"]
    assert spark.catalog.databaseExists("hub_ml_insights")

    responses_with_gate_df = responses(
        spark, make_response(2, [make_flight_record("2", gate="D7")])
    )
    ingest_endpoint(responses_with_gate_df, lake.raw, FLIGHTS.widened(gate="string"))
    publish_tables(lake, "hub_")

    gates_df = spark.sql("SELECT id, gate FROM hub_flights_raw.flights")
    assert values(gates_df) == [("1", None), ("2", "D7")]


def test_publishes_current_and_daily_flight_tables(spark, lake):
    loads = [make_flight_record("1"), make_flight_record("2")], [
        make_flight_record("1", day=1, lastUpdatedAt=iso_timestamp())
    ]
    for load_id, flights in enumerate(loads):
        lake.raw["flights"].append(raw_flights(spark, *flights), load_id)
        merges.merge_new_loads(lake)
        daily.refresh_days_from_raw(lake)
        publish_tables(lake, "live_")

    current_df = spark.table("live_curated_data.current_flights")
    assert values(current_df, "id", "scheduleDate") == [
        ("1", "2025-11-19"),
        ("2", "2025-11-18"),
    ]
    assert values(spark.table("live_curated_data.flights_by_day"), "id") == [
        "1",
        "1",
        "2",
    ]


def test_catalog_layers_match_reference_sql_row_and_null_counts(spark, odd_data):
    column_stats = values(layers.publish_tables(spark, odd_data))

    assert len(column_stats) == 167
    for table_name, sql in {
        "flights_raw.flights": "SELECT * FROM raw_flights",
        "aircrafttypes_raw.aircrafttypes": "SELECT * FROM raw_aircraft_types",
        "enriched_data.flights_enriched": build_statement("enrich_flights"),
        "curated_data.aircrafttype_curated": "SELECT * FROM raw_aircraft_types",
        "curated_data.destinations_curated": build_statement("enrich_destinations"),
        "curated_data.flights_curated": build_statement("curate_flights"),
        "ml_insights.flight_delay_predictions": build_statement("curate_flights"),
        "ml_insights.flight_eda_summary": build_statement("punctuality_summary"),
    }.items():
        expected = run_sql(sql, odd_data)
        for column in expected.column_names:
            assert (
                *table_name.split("."),
                column,
                expected.num_rows,
                expected[column].null_count,
            ) in column_stats


def test_each_layer_reads_flights_by_catalog_name(spark, odd_data, written, capsys):
    layers.publish_tables(spark, odd_data)

    flight_dfs = [df for df in written if "IsIn_EU" in df.columns]
    assert len(flight_dfs) == 3
    for df in flight_dfs:
        df.explain()
        assert "FileScan parquet spark_catalog." in capsys.readouterr().out


def test_star_join_from_daily_partitions_matches_reference_sql(spark, odd_data):
    lake = Dataset(spark, odd_data).lake_with_copied_history()
    daily.refresh_days_from_raw(lake)

    assert_same_rows(
        read_star(lake, by_day=True), run_sql(build_statement("flights_star"), odd_data)
    )


def test_export_preserves_other_files_in_output_directory(spark, tmp_path):
    dataset = Dataset(
        spark, write_dataset(tmp_path, raw_flights=[stored(make_flight_record())])
    )
    files_before = set(tmp_path.iterdir())

    exported_df = export_star(dataset.lake_over_history(), str(tmp_path))

    assert values(exported_df, "id", "first_stop", "country") == [("1", "LPA", None)]
    assert set(tmp_path.iterdir()) == files_before | {tmp_path / STAR_EXPORT}
