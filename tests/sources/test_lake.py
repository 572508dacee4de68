import pytest
from pyspark.sql import functions as F

from airside import Lake
from airside.plans.housekeeping import list_cleanup_candidates
from tests.builders import make_dataframe
from tests.compare import list_data_files, values


def test_append_is_idempotent_per_load(spark, lake):
    table = lake.raw["numbers"]

    assert table.append(spark.range(2), load=9)
    assert table.append(spark.range(2, 3), load=10)
    assert not table.append(spark.range(50), load=9)

    assert values(table.read()) == [0, 1, 2]
    assert table.loads() == [9, 10]
    assert table.loads(after=9) == [10]


def test_failed_append_adds_no_rows_and_can_be_retried(spark, lake):
    table = lake.raw["numbers"]
    table.append(spark.range(1), load=0)
    df = spark.range(1, 5, numPartitions=4)

    with pytest.raises(Exception, match="lost"):
        table.append(df.filter(F.assert_true(F.col("id") < 4, "lost").isNull()), load=1)
    assert values(table.read()) == [0]
    assert list_cleanup_candidates(lake) == []

    table.append(df, load=1)
    assert values(table.read()) == [0, 1, 2, 3, 4]


def test_schema_evolution_adds_columns_without_rewriting_old_files(spark, lake):
    table = lake.raw["flights"]
    table.append(make_dataframe(spark, [("1",)], "id string"), load=0)
    old_files = list_data_files(table.folder.path)

    table.append(make_dataframe(spark, [("2", "D7")], "id string, gate string"), load=1)

    assert values(table.read()) == [("1", None), ("2", "D7")]
    assert old_files < list_data_files(table.folder.path)


def test_overwrite_replaces_rows_schema_and_lineage(spark, lake):
    table = lake.curated["flights"]
    table.overwrite(make_dataframe(spark, [("1",)], "id string"))
    table.mark_built_from("monday", 7)
    assert table.origins() == {"monday", "7"}

    table.overwrite(make_dataframe(spark, [("2", "D7")], "id string, gate string"))

    assert values(table.read()) == [("2", "D7")]
    assert table.origins() == set()


@pytest.mark.parametrize("load", [0, 5])
def test_failed_overwrite_preserves_existing_rows(spark, lake, load):
    table = lake.curated["numbers"]
    table.append(spark.range(2), load)
    df = spark.range(2, 6, numPartitions=4)

    with pytest.raises(Exception, match="lost"):
        table.overwrite(df.filter(F.assert_true(F.col("id") < 5, "lost").isNull()))

    assert values(table.read()) == [0, 1]
    assert values(table.overwrite(df)) == [2, 3, 4, 5]
    assert values(table.overwrite(df.filter("id > 9"))) == []
    assert table.read().columns == ["id"]


def test_failed_initial_overwrite_leaves_no_data_and_can_be_retried(spark, lake):
    table = lake.curated["numbers"]
    df = spark.range(4, numPartitions=1)

    with pytest.raises(Exception, match="lost"):
        table.overwrite(df.filter(F.assert_true(F.col("id") < 3, "lost").isNull()))

    assert table.loads() == list_cleanup_candidates(lake) == []
    assert values(table.overwrite(df)) == [0, 1, 2, 3]


def test_layer_path_can_be_overridden(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), raw=str(tmp_path / "archive"))

    lake.raw["flights"].append(spark.range(1), load=0)

    assert list_data_files(tmp_path / "archive") == list_data_files(tmp_path) != set()
