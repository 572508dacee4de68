import json

import pytest

from airside import Lake
from airside.cli import parse_arguments
from airside.plans import daily, housekeeping, layers, merges
from airside.plans.publishing import STAR_EXPORT
from airside.plans.scoring import LANDED_PREDICTIONS
from airside.schemas import STATUS_COLUMN
from airside.streaming.flights import alerts_table
from tests.builders import raw_flights, make_flight_record, make_response, write_dataset
from tests.compare import values


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> None:
        args = parse_arguments(command_line.split())
        args.run(spark, args)

    return run_command


def test_builds_layers_individually_with_custom_airport_rules(spark, run, tmp_path):
    raw_flights(spark, make_flight_record("1", delay=-5)).createOrReplaceTempView(
        "old_flights"
    )
    (tmp_path / "pages/flights").mkdir(parents=True)
    flight_record = make_flight_record("2", delay=20, gate="D7")
    (tmp_path / "pages/flights/1.json").write_text(
        json.dumps({"flights": [flight_record]})
    )
    (tmp_path / "rules.toml").write_text('hub = "CDG"\nlate_from_minutes = 15\n')
    lake_arg = f"--lake {tmp_path}/lake"
    rules_arg = f"--rules {tmp_path}/rules.toml"

    run(f"import flights --source old_flights {lake_arg}")
    run(
        f"ingest {lake_arg} --landing {tmp_path}/pages --page-files --add-field flights.gate"
    )
    run(f"enrich {lake_arg} {rules_arg}")
    run(f"curate {lake_arg} {rules_arg}")
    run(f"train {lake_arg}")
    run(f"publish {lake_arg} --prefix paris_")
    run(f"export {lake_arg} --exports {tmp_path} {rules_arg}")
    run(f"query ground_traffic --data {tmp_path}/lake/raw --output {tmp_path}/report")

    expected = [("1", "LPA -> CDG", "Early"), ("2", "LPA -> CDG", "Late")]
    predictions_df = spark.table("paris_ml_insights.flight_delay_predictions")
    exported_df = spark.read.csv(str(tmp_path / STAR_EXPORT), header=True)
    assert values(predictions_df, "id", "destination_route", STATUS_COLUMN) == expected
    assert values(spark.table("paris_flights_raw.flights"), "gate") == [None, "D7"]
    assert values(exported_df, "id", "destination_route", STATUS_COLUMN) == expected
    assert values(spark.read.parquet(f"{tmp_path}/report"), "traffic_hour") == [11, 12]


def test_updates_lake_incrementally(spark, run, tmp_path):
    first_response = make_response(1, [make_flight_record("1")])
    second_response = make_response(
        2, [make_flight_record("2", delay=50), make_flight_record(None)]
    )
    initial_dir = write_dataset(tmp_path / "earlier", api_responses=[first_response])
    updated_dir = write_dataset(
        tmp_path / "later", api_responses=[first_response, second_response]
    )
    lake_arg = f"--lake {tmp_path}/lake"
    landing_arg = f"--landing {updated_dir}/api_responses.parquet"

    run(f"refresh {lake_arg} --landing {initial_dir}/api_responses.parquet")
    run(f"score {lake_arg} {landing_arg}")
    run(f"stream-ingest flights {lake_arg} {landing_arg}")
    run(f"update-flights {lake_arg}")
    run(f"train {lake_arg} --by-day")
    run(f"update-airports {lake_arg} {landing_arg}")
    run(f"stream alerts {lake_arg}")
    run(f"quarantine {lake_arg}")
    run(f"compact {lake_arg}")

    lake = Lake(spark, f"{tmp_path}/lake")
    assert values(
        lake.insights[LANDED_PREDICTIONS].read(), "no_flights_in_airport"
    ) == [3, 3]
    assert values(merges.current_flights_table(lake).read(), "id") == ["1", "2"]
    assert values(daily.read_curated_days(lake), "id") == [None, "1", "2"]
    assert values(lake.insights[layers.PREDICTIONS].read(), "id") == [None, "1", "2"]
    assert values(alerts_table(lake).read(), "id", "alert") == [("2", "Late")]
    assert values(lake.enriched[housekeeping.VALID_FLIGHTS].read(), "id") == ["1", "2"]
    assert values(lake.enriched[housekeeping.COMPACTED_FLIGHTS].read(), "copies") == [
        1,
        1,
        1,
    ]


def test_unknown_rule_key_is_rejected_during_argument_parsing(tmp_path):
    (tmp_path / "rules.toml").write_text("late_from = 15")

    with pytest.raises(SystemExit):
        parse_arguments(
            ["curate", "--lake", "anywhere", "--rules", str(tmp_path / "rules.toml")]
        )
