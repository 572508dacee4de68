"""Check the physical plan properties that queries need to scale beyond test-sized data."""

import re

import pytest
from pyspark.sql import DataFrame

from airside.operators.curation import curate_flights
from airside.operators.enrichment import enrich_flights
from airside.operators.snapshots import current_flights, latest_max_values
from airside.queries.catalog import named_queries
from airside.queries.dataset import Dataset
from airside.schemas import FLIGHTS
from airside.session import spread
from airside.sources.responses import parse_responses


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_curation_avoids_shuffles_and_python_udfs(spark, small_data, plan_of):
    plan = plan_of(
        curate_flights(enrich_flights(Dataset(spark, small_data).raw(FLIGHTS)))
    )

    assert set(get_plan_operators(plan)) <= {
        "Scan",
        "Project",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }


def test_current_flights_uses_partial_aggregation_before_single_shuffle(
    spark, small_data, plan_of
):
    operators = get_plan_operators(
        plan_of(current_flights(Dataset(spark, small_data).raw(FLIGHTS)))
    )

    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_latest_max_values_prunes_columns_and_shuffles_once(spark, small_data, plan_of):
    plan = plan_of(
        latest_max_values(Dataset(spark, small_data).sightings(), ["terminal"])
    )

    referenced_columns = {name for name in FLIGHTS.fields if f"{name}#" in plan}
    assert referenced_columns == {"id", "lastUpdatedAt", "terminal"}
    assert get_plan_operators(plan).count("Exchange") == 1


def test_flight_state_history_shuffles_once_for_typical_data(
    spark, small_data, plan_of
):
    plan = plan_of(named_queries()["flight_state_history"](spark, small_data))

    assert get_plan_operators(plan).count("Exchange") == 1


def test_valid_body_is_parsed_once_for_records_and_status(spark, small_data, plan_of):
    plan = plan_of(parse_responses(Dataset(spark, small_data).responses(), FLIGHTS))

    assert plan.count("StructField(flights,ArrayType(StructType(") == 1


@pytest.mark.parametrize(
    "name, columns",
    [
        ("directional_routes", {"flightDirection", "publicFlightState", "route"}),
        ("flight_state_history", {"id", "lastUpdatedAt", "publicFlightState"}),
    ],
)
def test_report_scans_once_and_prunes_columns(
    spark, small_data, plan_of, name, columns
):
    plan = plan_of(named_queries()[name](spark, small_data))

    (read_schema,) = re.findall(r"^ReadSchema: (.*)", plan, re.MULTILINE)
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    "name",
    [
        "landing_estimate_accuracy",
        "inferred_departure_delays",
        "codeshare_partners",
        "feed_freshness",
    ],
)
def test_join_inputs_that_scale_with_flight_count_are_not_broadcast(
    spark, small_data, plan_of, name
):
    assert "BroadcastExchange" not in get_plan_operators(
        plan_of(named_queries()[name](spark, small_data))
    )


def test_skips_repartition_when_scan_already_uses_all_cores(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)

    assert spread(df, by="id") is df
