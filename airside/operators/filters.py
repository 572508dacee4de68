"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but block predicate pushdown so computed columns are reused.

    Spark pushes a regular filter below the projection and inlines every expression it references,
    so filtering on the punctuality status would parse each timestamp several times. Exploding an
    array that is non-null only for matching rows has the same effect but is not pushed down.
    """
    match_marker = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", match_marker).drop("_kept")
