"""Aggregate and ratio expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def row_count(alias: str) -> Column:
    return F.count("*").alias(alias)


def fraction(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy ``condition``."""
    return F.count_if(condition) / F.count("*")


def mean_delay() -> Column:
    """Return the mean of a group's non-null delays, aliased as ``avg_delay_min``."""
    return F.avg("delay_minutes").alias("avg_delay_min")


def share_of_total(count_col: str, *group_cols: str) -> Column:
    """Divide a count by its group's total. Intended for pre-aggregated rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def share_of_peak(count_col: str, *group_cols: str) -> Column:
    """Divide a count by its group's maximum. Intended for pre-aggregated rows."""
    return F.col(count_col) / F.max(count_col).over(Window.partitionBy(*group_cols))
