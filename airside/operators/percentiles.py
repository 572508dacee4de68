"""Percentiles of integer minutes, computed from a histogram to avoid a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Count rows per key and ``value``, with the cumulative and total counts for ``percentile``.

    Only the histogram is shuffled, so shuffle size depends on the distinct values per key. Null
    values are counted in a separate bin and excluded from percentiles.
    """
    histogram_df = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("rows")
    )
    non_null_count = F.sum(
        F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    )
    running_window = Window.partitionBy(*keys).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "at_or_below": non_null_count.over(running_window),
            "measured": non_null_count.over(full_window),
        }
    )


def percentile(percent: int) -> Column:
    """Aggregate a key's histogram to the smallest value with ``percent``% of rows at or below it."""
    meets_threshold = F.col("at_or_below") * 100 >= F.col("measured") * percent
    return F.min(F.when(meets_threshold, F.col("value")))
