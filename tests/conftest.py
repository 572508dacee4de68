import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from airside import Lake
from airside.session import build_session
from tests.builders import write_dataset
from tests.odd_feed import generate_edge_case_tables


def _get_sample_path(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(data_dir, name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Record the DataFrames written during the test, in order."""
    written_dfs, df_class = [], type(spark.range(0))
    original_getter = df_class.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_getter(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return written_dfs


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to a dataset of about 2,000 flight rows."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a dataset of about 20,000 flight rows, enough to train a model."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to a dataset of about 200,000 flight rows, enough to evaluate a forecast."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """Path to a small dataset with nulls, duplicates, ties, hot keys and malformed strings."""
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
