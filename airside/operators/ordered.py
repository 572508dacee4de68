"""Skew-resistant window operations on time-ordered data.

A plain window sends all rows of a key to one task. For keys that may be too large, these operators
split the rows into chunks, process the chunks in parallel and then reconcile the chunk boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.operators.lookup import Lookup, max_rows_per_task
from airside.sources.scratch import materialise

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return the keys whose row count, estimated from a sample, exceeds the per-task limit."""
    limit = max_rows_per_task(rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return Lookup.of(counts.filter(F.col("count") > fraction * limit).drop("count"))


def collapse_into_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tie_breakers: Sequence[str] = (),
    hot: Lookup | None = None,
    reduced: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into intervals.

    ``time_col`` must be a non-null timestamp that, with ``tie_breakers``, uniquely orders a key's
    rows after the ``reduced`` aggregation is applied. Returns the keys, a 1-based ``spell_no``,
    the value, ``valid_from``, ``length`` in rows, and ``valid_to`` and ``next_value`` taken from
    the next interval (null for the last one).

    Regular keys need one shuffle. ``hot`` keys are range-partitioned on the full sort key, so
    rows with equal timestamps are split too. The choice of hot keys does not affect the result.
    """

    def collapse_unchunked(df: DataFrame) -> DataFrame:
        intervals = _pieces(
            reduced(df.repartition(*keys)), keys, time_col, value_col, tie_breakers
        )
        return _format_intervals(
            intervals.withColumnRenamed("piece_no", "spell_no"), keys, value_col
        )

    hot = hot or find_hot_keys(rows, keys)
    if not hot.size_in_bytes:
        return collapse_unchunked(rows)
    regular_df, skewed_df = (
        rows.join(hot.join_side(), list(keys), how) for how in ("anti", "semi")
    )
    num_chunks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = reduced(skewed_df).repartitionByRange(
        num_chunks, *keys, time_col, *tie_breakers
    )
    chunked = materialise(partitioned.withColumn("chunk", F.spark_partition_id()))
    merged = _merge_chunk_intervals(
        _pieces(chunked, [*keys, "chunk"], time_col, value_col, tie_breakers), keys
    )
    return collapse_unchunked(regular_df).union(
        _format_intervals(merged, keys, value_col)
    )


def _merge_chunk_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge intervals that span chunk boundaries and number all intervals per key."""
    is_first = F.col("piece_no") == 1
    is_interior = ~is_first & F.col("following").isNotNull()

    # Only a chunk's first and last intervals can span a boundary. They share one window partition
    # per key (null "lane"); interior intervals are complete and stay partitioned by chunk.
    merge_window = Window.partitionBy(*keys, "lane").orderBy("chunk", "piece_no")
    is_continuation = F.col("opening.value").eqNullSafe(
        F.lag("opening.value").over(merge_window)
    )
    new_interval_count = F.when(is_first, (~is_continuation).cast("int")).otherwise(
        F.col("piece_no") - 1
    )
    numbered = (
        intervals.withColumn("lane", F.when(is_interior, F.col("chunk")))
        .withColumns(
            {
                "new_spells": new_interval_count,
                "following": F.coalesce(
                    "following", F.lead("opening").over(merge_window)
                ),
            }
        )
        .withColumn("spells_so_far", F.sum("new_spells").over(merge_window))
    )
    interval_window = Window.partitionBy(*keys, "lane", "spells_so_far").orderBy(
        "chunk", "piece_no"
    )
    unbounded_window = interval_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = numbered.withColumns(
        {
            "length": F.sum("length").over(unbounded_window),
            "following": F.last("following").over(unbounded_window),
        }
    )

    # Each chunk's first interval now has its final number; use it as the offset for the rest.
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("piece_no")
    interval_number = (
        F.first("spells_so_far").over(chunk_window) + F.col("piece_no") - 1
    )
    return merged.withColumn("spell_no", interval_number.cast("int")).filter(
        F.col("new_spells") > 0
    )


def _format_intervals(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return intervals.select(
        *keys,
        "spell_no",
        F.col("opening.value")[value_col].alias(value_col),
        F.col("opening.time").alias("valid_from"),
        F.col("following.time").alias("valid_to"),
        "length",
        F.col("following.value")[value_col].alias("next_value"),
    )


def _pieces(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Compute the intervals within each group, each with the next one's start time and value."""
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    interval_start = F.struct(
        F.col(time_col).alias("time"), F.struct(value_col).alias("value")
    )
    window = Window.partitionBy(*keys).orderBy(time_col, *tie_breakers)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_points = (
        rows.withColumn("opening", interval_start)
        .withColumns(
            {
                "position": F.row_number().over(window),
                "end": F.count("*").over(unbounded_window) + 1,
                "previous": F.lag("opening.value").over(window),
            }
        )
        .filter(~F.col("opening.value").eqNullSafe(F.col("previous")))
    )
    return change_points.select(
        *keys,
        "opening",
        F.row_number().over(window).alias("piece_no"),
        (F.coalesce(F.lead("position").over(window), "end") - F.col("position")).alias(
            "length"
        ),
        F.lead("opening").over(window).alias("following"),
    )


def with_sliding_sums(
    rows: DataFrame,
    position: Column,
    amount: str,
    sums: dict[str, Sequence[str]],
    before: int,
    after: int,
    chunk_size: int,
) -> DataFrame:
    """Add sliding sums of ``amount`` from ``position - before`` to ``position + after``.

    ``sums`` maps each output column to its partition keys. Rows near a chunk boundary are
    replicated to neighbouring chunks, so each chunk can be summed independently.
    """
    row_position = F.col("_position")
    target_chunks = F.sequence(
        F.floor((row_position - after) / chunk_size),
        F.floor((row_position + before) / chunk_size),
    )
    replicated = rows.withColumn("_position", position).withColumn(
        "_chunk", F.explode(target_chunks)
    )

    def sliding_sum(keys: Sequence[str]) -> Column:
        window = Window.partitionBy("_chunk", *keys).orderBy("_position")
        return F.sum(amount).over(window.rangeBetween(-before, after))

    return (
        replicated.withColumns({name: sliding_sum(keys) for name, keys in sums.items()})
        .filter(F.col("_chunk") == F.floor(row_position / chunk_size))
        .drop("_position", "_chunk")
    )
