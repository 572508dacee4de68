from airside.session import ROWS_IN_MEMORY_SETTING
from tests.compare import max_rows_per_partition


def test_read_limits_rows_per_partition_and_preserves_session_config(
    spark, lake, settings
):
    settings({ROWS_IN_MEMORY_SETTING: "100", "spark.sql.files.minPartitionNum": "1"})
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1G",
            "spark.sql.session.timeZone": "Asia/Baku",
        }
    )
    lake.raw["numbers"].append(spark.range(1000, numPartitions=20), load=0)
    original_conf = spark.conf.getAll

    df = lake.raw["numbers"].read_in_small_tasks()

    assert df.count() == 1000
    assert max_rows_per_partition(df) <= 100
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Baku"
    assert spark.conf.getAll == original_conf


def test_single_partition_write_is_read_as_small_partitions(spark, lake, settings):
    settings({ROWS_IN_MEMORY_SETTING: "4000", "spark.sql.files.minPartitionNum": "1"})
    df = spark.range(40_000, numPartitions=1).selectExpr("xxhash64(id) AS number")
    lake.raw["appended"].append(df, load=1)
    lake.raw["new"].overwrite(df)
    for name, load in (("replaced", 0), ("gathered", 1)):
        lake.raw[name].append(df.limit(1), load)
        lake.raw[name].overwrite(df)

    for name in ("appended", "new", "replaced", "gathered"):
        stored_df = lake.raw[name].read_in_small_tasks()
        assert stored_df.count() == 40_000
        assert max_rows_per_partition(stored_df) <= 5000
