import random
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from airside.operators import ordered
from airside.operators.lookup import ROWS_PER_SALT_SETTING
from airside.operators.ordered import collapse_into_intervals, with_sliding_sums
from tests.builders import at, make_dataframe
from tests.compare import values


def reference_runs(rows):
    for key, key_rows in groupby(
        sorted(rows, key=lambda row: row[:3]), lambda row: row[0]
    ):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, lambda row: row[3])
        ]
        next_runs = [*runs[1:], (None, [None])]
        for run_number, ((value, times), (next_value, next_times)) in enumerate(
            zip(runs, next_runs), start=1
        ):
            yield key, run_number, value, times[0], next_times[0], len(
                times
            ), next_value


@pytest.mark.parametrize(
    "rows_per_task, chunks", [(1, 60), (20, 13), (100, 2), (10**9, 8)]
)
def test_intervals_are_independent_of_chunking(spark, settings, rows_per_task, chunks):
    settings(
        {ROWS_PER_SALT_SETTING: rows_per_task, "spark.sql.shuffle.partitions": chunks}
    )
    rng = random.Random(chunks)
    rows = [
        (
            rng.choice(["hot", "hot", f"rare {rng.randrange(30)}"]),
            at(rng.randrange(600)),
            serial,
            rng.choice(["a", "a", "a", "b", None]),
        )
        for serial in range(500)
    ]
    rows += [("steady", at(minute), 0, None) for minute in range(0, 600, 7)]
    df = make_dataframe(
        spark, rows, "key string, time timestamp, serial int, value string"
    )

    intervals_df = collapse_into_intervals(df, ["key"], "time", "value", ["serial"])

    assert values(intervals_df) == list(reference_runs(rows))


def test_hot_key_with_identical_timestamps_is_split_across_chunks(
    spark, settings, monkeypatch
):
    settings({ROWS_PER_SALT_SETTING: "100"})
    rows = [("hot", at(0), serial, "ab"[serial // 700]) for serial in range(1000)]
    df = make_dataframe(
        spark, rows, "key string, time timestamp, serial int, value string"
    )
    monkeypatch.setattr(ordered, "materialise", spy := Mock(wraps=ordered.materialise))

    intervals_df = collapse_into_intervals(df, ["key"], "time", "value", ["serial"])

    assert values(intervals_df) == list(reference_runs(rows))
    assert max(values(spy.call_args.args[0].groupBy("chunk").count(), "count")) < 200


@pytest.mark.parametrize(
    "before, after, chunk_size", [(5, 5, 20), (9, 0, 20), (7, 3, 2)]
)
def test_sliding_sums_span_chunk_boundaries(spark, before, after, chunk_size):
    rng = random.Random(before)
    rows = [
        (n, rng.randrange(-50, 50), rng.choice([1, 2, None]), n % 4) for n in range(150)
    ]
    df = make_dataframe(
        spark, rows, "serial int, position bigint, key int, amount bigint"
    )

    sums_df = with_sliding_sums(
        df,
        F.col("position"),
        "amount",
        {"all": [], "own": ["key"]},
        before,
        after,
        chunk_size,
    )

    def compute_expected_sums(position, key):
        window_rows = [row for row in rows if -before <= row[1] - position <= after]
        return sum(row[3] for row in window_rows), sum(
            row[3] for row in window_rows if row[2] == key
        )

    assert values(sums_df, "serial", "all", "own") == [
        (serial, *compute_expected_sums(position, key))
        for serial, position, key, _ in rows
    ]
