import pytest
from pyspark.sql import functions as F

from airside.operators.lookup import BROADCAST_SETTING, ROWS_PER_SALT_SETTING, Lookup
from tests.builders import make_dataframe
from tests.compare import values


@pytest.fixture(params=["broadcast", "shuffle"])
def names(spark, settings, request):
    if request.param == "shuffle":
        settings({BROADCAST_SETTING: "0", ROWS_PER_SALT_SETTING: "10"})
    rows = [(1, "hot"), (2, "cold"), (4, "unused"), (None, "no key")]
    return Lookup.of(make_dataframe(spark, rows, "key int, name string"))


@pytest.fixture
def facts(spark):
    return make_dataframe(
        spark, [(1,)] * 100 + [(None,)] * 50 + [(2,), (3,)], "key int"
    ).repartition(6)


def test_join_preserves_fact_rows_and_leaves_null_keys_unmatched(names, facts):
    counts_df = names.attach(facts, ["key"]).groupBy("key", "name").count()

    assert values(counts_df) == [
        (None, None, 50),
        (1, "hot", 100),
        (2, "cold", 1),
        (3, None, 1),
    ]


def test_null_safe_join_matches_null_keys(names, facts):
    counts_df = (
        names.attach(facts, ["key"], null_safe=True).groupBy("key", "name").count()
    )

    assert values(counts_df) == [
        (None, "no key", 50),
        (1, "hot", 100),
        (2, "cold", 1),
        (3, None, 1),
    ]


def test_string_length_counts_towards_broadcast_threshold(spark, settings):
    settings({BROADCAST_SETTING: "1000"})

    def can_broadcast(text):
        return Lookup.of(
            make_dataframe(spark, [(1, text)], "key int, name string")
        ).fits_broadcast()

    assert can_broadcast("short")
    assert not can_broadcast("long" * 250)


def test_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, settings):
    settings(
        {
            BROADCAST_SETTING: "0",
            ROWS_PER_SALT_SETTING: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lookup = Lookup.of(
        spark.range(10).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    )
    skewed_df = spark.range(6400, numPartitions=64).select(
        F.least("id", F.lit(1)).alias("key")
    )

    joined_df = lookup.attach(skewed_df, ["key"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("name").alias("rows")
    )

    assert sum(values(partition_counts_df, "rows")) == 6400
    assert max(values(partition_counts_df, "rows")) < 6400 / 3
