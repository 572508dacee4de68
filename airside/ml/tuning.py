"""Cross-validation of regularisation penalties and category encodings for the delay classifier."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ml.classifier import build_logistic_regression
from airside.ml.evaluation import area_under_roc
from airside.ml.features import (
    LABEL,
    LOAD_COLUMNS,
    CATEGORY_INDEX_COLUMNS,
    WEIGHT,
    CategoryRanks,
    flight_hash,
    get_labelled_examples,
    aggregate_weighted_examples,
)
from airside.session import run_in_parallel, create_literal_df
from airside.sources.scratch import materialise

# Category encodings: frequency rank or one-hot.
RANK, INDICATOR = "rank", "indicator"

_BASELINE_AUC = 0.5


def cross_validate(
    curated: DataFrame,
    penalties: Sequence[float] = (0.0, 0.01, 0.1),
    num_folds: int = 3,
) -> DataFrame:
    """Return the mean holdout ROC AUC for each parameter combination and flag the best one.

    All snapshots of a flight share a fold, so no model is evaluated on a flight it was trained on.
    Ties go to the simpler model: the larger penalty first, then rank encoding.
    """
    examples = get_labelled_examples(curated).withColumn(
        "fold", F.pmod(flight_hash(), F.lit(num_folds))
    )
    weighted_examples = materialise(aggregate_weighted_examples(examples, "fold"))
    fold_sizes = weighted_examples.agg(
        *(F.count_if(F.col("fold") == fold) for fold in range(num_folds))
    ).first()
    valid_folds = [
        fold for fold, size in enumerate(fold_sizes) if 0 < size < sum(fold_sizes)
    ]

    param_grid = list(product((RANK, INDICATOR), penalties))
    mean_auc = dict.fromkeys(param_grid, _BASELINE_AUC)
    if valid_folds:
        encoded = materialise(_with_both_encodings(weighted_examples))
        trials = list(product(param_grid, valid_folds))
        runs = (
            partial(_holdout_auc, encoded, *params, fold) for params, fold in trials
        )
        auc = dict(zip(trials, run_in_parallel(curated.sparkSession, *runs)))
        mean_auc = {
            params: fmean(auc[params, fold] for fold in valid_folds)
            for params in param_grid
        }

    best_params = max(
        param_grid, key=lambda params: (mean_auc[params], params[1], params[0] == RANK)
    )
    return create_literal_df(
        curated.sparkSession,
        [(*params, mean_auc[params], params == best_params) for params in param_grid],
        "encoding string, penalty double, mean_auc double, is_best boolean",
    )


def _with_both_encodings(weighted_examples: DataFrame) -> DataFrame:
    """Build one feature vector per encoding. Ranks do not use labels, so folds can share them."""
    ranked = CategoryRanks.learn(weighted_examples).apply(weighted_examples)
    one_hot_columns = [
        f"{index_col}_indicators" for index_col in CATEGORY_INDEX_COLUMNS
    ]
    stages = [
        OneHotEncoder(
            inputCols=list(CATEGORY_INDEX_COLUMNS),
            outputCols=one_hot_columns,
            dropLast=False,
        ),
        VectorAssembler(
            inputCols=[*LOAD_COLUMNS, *CATEGORY_INDEX_COLUMNS], outputCol=RANK
        ),
        VectorAssembler(
            inputCols=[*LOAD_COLUMNS, *one_hot_columns], outputCol=INDICATOR
        ),
    ]
    encoded = Pipeline(stages=stages).fit(ranked).transform(ranked)
    return encoded.select(RANK, INDICATOR, LABEL, WEIGHT, "fold")


def _holdout_auc(encoded: DataFrame, encoding: str, penalty: float, fold: int) -> float:
    # The score ranking converges long before the coefficients do, so a loose tolerance is enough.
    estimator = build_logistic_regression(
        featuresCol=encoding, regParam=penalty, tol=1e-4
    )
    model = estimator.fit(encoded.filter(F.col("fold") != fold))
    return area_under_roc(
        model.transform(encoded.filter(F.col("fold") == fold)), "rawPrediction"
    )
