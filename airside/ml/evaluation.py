"""Evaluation metrics for the delay classifier, computed on scored, weighted examples."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.ml.features import LABEL, WEIGHT, log_loss, weighted_mean
from airside.session import create_literal_df
from airside.sources.scratch import materialise


def _confusion_counts(predicted_delayed: Column) -> list[Column]:
    is_delayed = F.col(LABEL) == 1
    conditions = {
        "true_positive": predicted_delayed & is_delayed,
        "true_negative": ~predicted_delayed & ~is_delayed,
        "false_positive": predicted_delayed & ~is_delayed,
        "false_negative": ~predicted_delayed & is_delayed,
    }
    return [
        F.zeroifnull(F.sum(F.when(condition, F.col(WEIGHT)))).alias(name)
        for name, condition in conditions.items()
    ]


def area_under_roc(scored_df: DataFrame, score_column: str = "probability") -> float:
    """Compute the exact area under the ROC curve, giving ties half credit."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_column, labelCol=LABEL, weightCol=WEIGHT, numBins=0
    )
    return evaluator.evaluate(scored_df)


class ComparisonMetrics(NamedTuple):
    rows: int
    log_loss: float | None
    auc: float | None


def compute_comparison_metrics(scored_df: DataFrame) -> ComparisonMetrics:
    """Compute the metrics used to compare two models. Undefined metrics are None."""
    aggregates = F.sum(WEIGHT), log_loss(F.col("log_odds")), F.min(LABEL) < F.max(LABEL)
    row_count, loss, has_both_labels = scored_df.agg(*aggregates).first()
    return ComparisonMetrics(
        row_count or 0, loss, area_under_roc(scored_df) if has_both_labels else None
    )


def compute_holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Return a single row with accuracy, ROC AUC and the confusion matrix counts."""
    predictions_df = materialise(
        scored_df.select(LABEL, WEIGHT, "probability", "prediction")
    )
    auc = None if predictions_df.isEmpty() else area_under_roc(predictions_df)
    is_correct = F.col("prediction") == F.col(LABEL)
    return predictions_df.agg(
        weighted_mean(is_correct.cast("int")).alias("model_accuracy"),
        F.lit(auc).cast("double").alias("ML_auc"),
        *_confusion_counts(F.col("prediction") == 1),
    )


def compute_threshold_curve(
    scored_df: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute confusion matrix counts, precision and recall at each decision threshold."""
    # A zero-weight placeholder row keeps every threshold in the result when the holdout is empty.
    placeholder_df = create_literal_df(
        scored_df.sparkSession,
        [(0.0, 0, 0.0)],
        f"{LABEL} double, {WEIGHT} bigint, probability double",
    )
    true_positives = F.col("true_positive")
    return (
        scored_df.select(placeholder_df.columns)
        .union(placeholder_df)
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .groupBy("threshold_pct")
        .agg(*_confusion_counts(F.col("probability") > F.col("threshold_pct") / 100))
        .withColumns(
            {
                "precision_rate": F.try_divide(
                    true_positives, true_positives + F.col("false_positive")
                ),
                "recall_rate": F.try_divide(
                    true_positives, true_positives + F.col("false_negative")
                ),
            }
        )
    )


def calibration(scored_df: DataFrame, bin_width_pct: int = 5) -> DataFrame:
    """Return the mean predicted probability and observed delay rate for each probability bin."""
    bin_start = (
        F.floor(F.least(F.col("probability") * 100, F.lit(99.0)) / bin_width_pct)
        * bin_width_pct
    )
    return scored_df.groupBy(bin_start.cast("int").alias("from_pct")).agg(
        F.sum(WEIGHT).alias("row_count"),
        weighted_mean(F.col("probability")).alias("mean_probability"),
        weighted_mean(F.col(LABEL)).alias("delayed_share"),
    )
