import pytest

from airside.plans.housekeeping import list_cleanup_candidates
from airside.sources.keyed import KeyedTable
from tests.builders import make_dataframe
from tests.compare import values

SCHEMA = "key int, value string"


def test_upsert_results_are_unchanged_by_compaction(spark, lake):
    table = KeyedTable(lake.curated["things"], ["key"], fold_after=3)
    expected = {}

    for batch in [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {3: None},
        {},
        {1: "e"},
        {1: "f", 4: "f"},
    ]:
        table.upsert(make_dataframe(spark, batch.items(), SCHEMA), table.next_version())
        expected |= batch
        assert values(table.read()) == sorted(expected.items())

    versions_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert versions_read == {"load=3", "load=4", "load=5"}
    obsolete_paths = [
        folder.path.partition(".parquet/")[2]
        for folder in list_cleanup_candidates(lake)
    ]
    assert obsolete_paths == [
        "snapshots/load=0",
        "changes/load=1",
        "changes/load=2",
        "changes/load=3",
    ]


def test_writer_deletes_only_its_own_old_versions(spark, lake):
    base_table = lake.curated["things"]
    KeyedTable(base_table, ["key"]).upsert(
        make_dataframe(spark, [(0, "earlier run")], SCHEMA), version=0
    )
    table = KeyedTable(base_table, ["key"], fold_after=1)

    for version in range(1, 5):
        table.upsert(make_dataframe(spark, [(1, str(version))], SCHEMA), version)

    assert sorted((base_table.folder / "snapshots").partition_values("load")) == [
        "0",
        "3",
        "4",
    ]
    assert sorted((base_table.folder / "changes").partition_values("load")) == [
        "3",
        "4",
    ]
    assert values(table.read()) == [(0, "earlier run"), (1, "4")]


def test_upsert_skips_existing_version(spark, lake):
    table = KeyedTable(lake.curated["things"], ["key"])
    table.upsert(make_dataframe(spark, [(1, "old")], SCHEMA), version=0)
    table.upsert(make_dataframe(spark, [(1, "new")], SCHEMA), version=1)

    assert not table.upsert(make_dataframe(spark, [(1, "replayed")], SCHEMA), version=1)
    assert not table.upsert(make_dataframe(spark, [(1, "old")], SCHEMA), version=0)
    assert values(table.read()) == [(1, "new")]


def test_read_before_first_write_raises(lake):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        KeyedTable(lake.curated["things"], ["key"]).read()
