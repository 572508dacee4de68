"""Shared helpers for building intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.operators.lookup import Lookup
from airside.sources.scratch import scratch_folder

_LEVELS_PER_DOUBLING = 8


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back.

    Unlike a checkpoint, the result supports column pruning. It is also reshuffled when joined,
    which lets adaptive query execution split skewed partitions on the other side of the join.
    """
    path = (scratch_folder(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_id_filter(df: DataFrame) -> DataFrame:
    """Materialize the ``doc_id`` column for a semi or anti join against the documents.

    The ids are broadcast if their measured size is small enough, which avoids shuffling the texts.
    """
    return Lookup.of_stored(materialize(df.select("doc_id"))).join_side()


def most_frequent(
    counts_df: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return at most ``limit`` rows per group: those whose count ``n`` exceeds the group's cutoff.

    The cutoff comes from a histogram of at most 512 bins per group, which avoids sorting the input.
    """
    binned_df = counts_df.withColumn(
        "level", F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy(F.desc("level"))
    )
    histogram_df = (
        binned_df.groupBy(*by, "level")
        .count()
        .withColumn("fits", cumulative_count <= limit)
    )
    return binned_df.join(
        F.broadcast(histogram_df.filter("fits")), [*by, "level"], "semi"
    ).drop("level")
