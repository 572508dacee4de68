"""Helpers for inspecting results and comparing them with SQL query output, ignoring row order."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and row multisets, comparing floats with a small tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    # Sort by float columns last, so they only break ties between otherwise identical rows.
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    names = [field.name for field in fields]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, names), _sorted_rows(expected, names)
    ):
        if actual_row != expected_row:
            mismatches = {
                n: (a, b)
                for n, a, b in zip(names, actual_row, expected_row)
                if not _is_close(a, b)
            }
            assert not mismatches, f"{mismatches} in {dict(zip(names, actual_row))}"


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files under a directory. Spark generates new file names on every write."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def has_shuffle(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan contains a shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return bool(re.search(r"\bExchange\b", plan.getvalue()))


def max_rows_per_partition(df: DataFrame) -> int:
    return values(df.groupBy(F.spark_partition_id()).count(), "count")[-1]


def max_rows_per_file(df: DataFrame) -> int:
    return values(df.groupBy("_metadata.file_path").count(), "count")[-1]


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in table[name].to_pylist()] for name in names
    )
    return sorted(zip(*columns), key=repr)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
