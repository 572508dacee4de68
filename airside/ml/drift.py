"""Input drift detection between recent flights and the delay model's training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.ml.features import CATEGORICAL_COLUMNS, unpivot_categories

# Load counts are excluded because they keep growing while their day is still being polled.
MONITORED_INPUTS = ("traffic_hour", *CATEGORICAL_COLUMNS)

# Additive smoothing, so a value missing from one dataset has a large but finite contribution.
_SMOOTHING = 0.5


def compute_input_drift(baseline_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Measure the distribution shift of each monitored input between baseline and recent rows.

    ``stability_index`` is the population stability index (PSI); a value above 0.25 is a common
    retraining trigger. ``unseen_share`` is the fraction of recent rows whose value is absent from
    the baseline. Null counts as a distinct value. The result is empty if either input is empty.
    """
    is_recent = F.col("is_recent")
    counts_df = (
        baseline_df.select(*MONITORED_INPUTS, F.lit(False).alias("is_recent"))
        .union(recent_df.select(*MONITORED_INPUTS, F.lit(True)))
        .groupBy(*MONITORED_INPUTS)
        .agg(
            F.count_if(~is_recent).alias("known"), F.count_if(is_recent).alias("recent")
        )
    )

    def smoothed_share(count_column: str) -> Column:
        count = F.col(count_column) + _SMOOTHING
        return count / F.sum(count).over(Window.partitionBy("input_name"))

    psi_term = (smoothed_share("recent") - smoothed_share("known")) * F.log(
        smoothed_share("recent") / smoothed_share("known")
    )
    unseen_count = F.when(F.col("known") == 0, F.col("recent")).otherwise(0)
    return (
        unpivot_categories(counts_df, MONITORED_INPUTS, "known", "recent")
        .groupBy(F.col("category").alias("input_name"), "value")
        .agg(F.sum("known").alias("known"), F.sum("recent").alias("recent"))
        .withColumn("shift", psi_term)
        .groupBy("input_name")
        .agg(
            F.sum("known").alias("known_rows"),
            F.sum("recent").alias("recent_rows"),
            F.sum("shift").alias("stability_index"),
            F.try_divide(F.sum(unseen_count), F.sum("recent")).alias("unseen_share"),
        )
        .filter((F.col("known_rows") > 0) & (F.col("recent_rows") > 0))
    )
