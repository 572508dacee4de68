import math

import pytest
from pyspark.sql import functions as F

from airside.ml.features import split_by_flight, with_random_split
from airside.operators.curation import build_flight_snapshots
from airside.operators.lookup import BROADCAST_SETTING, ROWS_PER_SALT_SETTING
from airside.queries.models import delay_model_metrics, holdout_split_by_flight
from airside.queries.sql import build_statement
from airside.schemas import STATUS_COLUMN
from tests.builders import raw_flights, make_flight_record
from tests.compare import assert_same_rows, has_shuffle, run_sql, values


def test_duplicates_are_split_per_row_regardless_of_partitioning(spark, lake, settings):
    flight_id = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 4001).cast("string")
    )
    holdouts = []

    for num_files, rows_per_task in ((1, 10**6), (7, 10**6), (1, 300), (7, 1)):
        settings({ROWS_PER_SALT_SETTING: rows_per_task})
        df = spark.range(9000, numPartitions=num_files).select(
            flight_id.alias("id"),
            F.lit(0).alias("delay_minutes"),
            F.lit("OnTime").alias(STATUS_COLUMN),
        )
        split_df = with_random_split(lake.curated["flights"].overwrite(df))
        holdouts.append(values(split_df.filter("split_name = 'test'"), "id"))

    assert all(holdout == holdouts[0] for holdout in holdouts)
    assert holdouts[0].count("hot") == 600
    assert abs(len(holdouts[0]) - 1800) < 4 * math.sqrt(9000 * 0.2 * 0.8)


def test_holds_out_one_in_five_duplicates_without_shuffle(spark, lake):
    df = spark.range(20_005, numPartitions=2).select(
        (F.col("id") % 4001).alias("id"),
        F.lit(0).alias("delay_minutes"),
        F.lit("OnTime").alias(STATUS_COLUMN),
    )

    split_df = with_random_split(lake.curated["flights"].overwrite(df))

    assert not has_shuffle(split_df)
    assert values(split_df.filter("split_name = 'test'"), "id") == list(range(4001))
    assert_same_rows(split_df.drop("split_name"), df)


def test_model_metrics_are_independent_of_partitioning_and_broadcast(
    spark, small_data, settings
):
    baseline_metrics = delay_model_metrics(spark, small_data).first()
    settings({BROADCAST_SETTING: "0", "spark.sql.files.maxPartitionBytes": "4k"})

    assert delay_model_metrics(spark, small_data).first() == pytest.approx(
        baseline_metrics
    )


def test_holds_out_20_percent_of_flights_with_all_their_eligible_rows(
    spark, medium_data
):
    examples = run_sql(build_statement("delay_feature_table"), medium_data)
    expected = examples.group_by("id").aggregate([([], "count_all")])

    split_df = holdout_split_by_flight(spark, medium_data)

    assert_same_rows(
        split_df.select("id", F.col("row_count").alias("count_all")), expected
    )
    split_names = values(split_df, "split_name")
    assert abs(split_names.count("test") / len(split_names) - 0.2) < 2 / math.sqrt(
        len(split_names)
    )


def test_flight_split_assignment_is_independent_of_other_rows(spark):
    def get_assignments(flights, **options):
        split_df = split_by_flight(
            build_flight_snapshots(raw_flights(spark, *flights)), **options
        )
        return set(values(split_df, "id", "split_name"))

    flights = [
        make_flight_record(None),
        *(make_flight_record(str(n)) for n in range(100)),
    ]

    assert get_assignments(flights[:50]) < get_assignments(flights[::-1] * 2)
    assert get_assignments(flights) != get_assignments(flights, seed=1)
