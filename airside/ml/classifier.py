"""Delay classifier: logistic regression on load features and rank-encoded categories.

For arrivals, the load features depend on the actual landing hour, so this model is explanatory
rather than predictive. ``airside.ml.forecasts`` uses only schedule data.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.punctuality import has_valid_delay
from airside.ml.features import (
    FEATURE_COLUMNS,
    LABEL,
    SEED,
    TEST,
    TEST_SHARE,
    TRAIN,
    WEIGHT,
    CategoryRanks,
    get_labelled_examples,
    log_loss,
    aggregate_weighted_examples,
    weighted_mean,
    with_label,
    with_random_split,
)
from airside.operators.lookup import Lookup
from airside.session import create_literal_df
from airside.sources.lake import Namespace
from airside.sources.scratch import materialise

MODEL_TABLE = "delay_model"
INTERCEPT = "intercept"
TERMS = (*FEATURE_COLUMNS, INTERCEPT)

# Tight enough for the coefficients to fully converge.
CONVERGENCE_TOLERANCE = 1e-9

_ACTIVE_MODEL_PREFIX = "_in-service-"
_TRAINING_ROWS = "training_rows"
_TERMS_SCHEMA = "term string, coefficient double"
_MODEL_SCHEMA = f"{_TERMS_SCHEMA}, category string, value string, rank double"

# Replaces the infinite intercept that results when all examples have the same label.
_SATURATED_LOG_ODDS = 30.0


def build_logistic_regression(**params) -> LogisticRegression:
    """Build a binomial logistic regression estimator for weighted examples."""
    return LogisticRegression(
        labelCol=LABEL, weightCol=WEIGHT, family="binomial", **params
    )


@dataclass(frozen=True)
class DelayModel:
    """Category ranks and nine coefficients. Scoring needs only lookups and column arithmetic."""

    ranks: CategoryRanks
    coefficients: Mapping[str, float]
    training_rows: int = 0

    @classmethod
    def fit(cls, examples_df: DataFrame, tolerance: float = 1e-6) -> "DelayModel":
        """Fit ranks and unregularized coefficients on weighted examples.

        Empty input gives all-zero coefficients, i.e. a probability of 0.5.
        """
        ranks = CategoryRanks.learn(examples_df)
        training_rows = examples_df.agg(F.sum(WEIGHT)).first()[0]
        if not training_rows:
            return cls(ranks, dict.fromkeys(TERMS, 0.0))
        stages = [
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
            build_logistic_regression(tol=tolerance, maxIter=500),
        ]
        lr_model = Pipeline(stages=stages).fit(ranks.apply(examples_df)).stages[-1]
        intercept = lr_model.intercept
        if math.isinf(intercept):
            intercept = math.copysign(_SATURATED_LOG_ODDS, intercept)
        coefficients = [*lr_model.coefficients.toArray().tolist(), intercept]
        return cls(ranks, dict(zip(TERMS, coefficients)), training_rows)

    def log_odds(self) -> Column:
        """Return an expression for the log odds of delay. Requires the category rank columns."""
        terms = (
            F.col(feature) * self.coefficients[feature] for feature in FEATURE_COLUMNS
        )
        return sum(terms, start=F.lit(self.coefficients[INTERCEPT]))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the rank columns, ``features``, ``log_odds``, ``probability`` and ``prediction``.

        Rows with a null load feature cannot be scored: they get a NaN probability and are
        predicted as not delayed.
        """
        probability = 1 / (1 + F.exp(-F.col("log_odds")))
        return (
            self.ranks.apply(df)
            .withColumns(
                {"features": F.array(*FEATURE_COLUMNS), "log_odds": self.log_odds()}
            )
            .withColumns(
                {
                    "probability": F.coalesce(probability, F.lit(math.nan)),
                    "prediction": (probability > 0.5).eqNullSafe(True).cast("double"),
                }
            )
        )

    def save(self, namespace: Namespace, in_service: bool = True) -> int:
        """Save ranks and coefficients together as a new model version and return its number."""
        table = namespace[MODEL_TABLE]
        term_values = {**self.coefficients, _TRAINING_ROWS: self.training_rows}
        terms_df = create_literal_df(table.spark, term_values.items(), _TERMS_SCHEMA)
        version = max(table.loads(), default=0) + 1
        table.append(
            terms_df.unionByName(self.ranks.table.rows, allowMissingColumns=True),
            version,
        )
        if in_service:
            self.put_in_service(namespace, version)
        return version

    @staticmethod
    def put_in_service(namespace: Namespace, version: int) -> None:
        """Mark this version as active for scoring jobs until a later version is activated."""
        (namespace[MODEL_TABLE].folder / f"{_ACTIVE_MODEL_PREFIX}{version}").create()

    @classmethod
    def load(cls, namespace: Namespace) -> "DelayModel":
        """Load the active model version."""
        table = namespace[MODEL_TABLE]
        versions = sorted(map(int, table.folder.names_after(_ACTIVE_MODEL_PREFIX)))
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {table.folder.path}")
        model_df = table.read_loads(versions[-1:], _MODEL_SCHEMA)
        terms = dict(
            model_df.filter(F.col("term").isNotNull())
            .select("term", "coefficient")
            .collect()
        )
        ranks_df = model_df.filter(F.col("term").isNull()).select(
            "category", "value", "rank"
        )
        training_rows = int(terms.pop(_TRAINING_ROWS))
        return cls(CategoryRanks.of(Lookup.of_stored(ranks_df)), terms, training_rows)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its holdout set, and the input rows with their train/test assignment."""

    model: DelayModel
    split_rows: DataFrame
    holdout: DataFrame

    def scored_rows(self) -> DataFrame:
        """Return every curated row with its label, split and scores."""
        return self.model.score(self.split_rows)

    def scored_holdout(self) -> DataFrame:
        """Return the weighted holdout examples with their scores."""
        return self.model.score(self.holdout)


def train_delay_model(
    curated_df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> TrainingResult:
    """Randomly split the stored curated flights and fit the model on the training set."""
    split_df = with_random_split(with_label(curated_df), test_fraction, seed)
    split_name = F.col("split_name")
    examples_df = materialise(
        aggregate_weighted_examples(split_df.filter(has_valid_delay()), "split_name")
    )
    return TrainingResult(
        DelayModel.fit(examples_df.filter(split_name == TRAIN)),
        split_df,
        examples_df.filter(split_name == TEST),
    )


def build_weighted_examples(curated_df: DataFrame) -> DataFrame:
    """Aggregate all rows eligible for training into weighted examples."""
    return materialise(aggregate_weighted_examples(get_labelled_examples(curated_df)))


def explain_delays(curated_df: DataFrame) -> DataFrame:
    """Fit on all examples to convergence and report each feature's effect on the log odds.

    Multiply a coefficient by ``feature_stddev`` to compare features on different scales.
    """
    examples_df = build_weighted_examples(curated_df)
    model = DelayModel.fit(examples_df, CONVERGENCE_TOLERANCE)

    def weighted_stddev(feature: str) -> Column:
        value = F.col(feature).cast("double")
        variance = weighted_mean(value * value) - weighted_mean(value) ** 2
        return F.sqrt(F.greatest(variance, F.lit(0.0)))

    terms = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficient).alias("coefficient"),
            (F.lit(0.0) if term == INTERCEPT else weighted_stddev(term)).alias(
                "feature_stddev"
            ),
        )
        for term, coefficient in model.coefficients.items()
    )
    return (
        model.ranks.apply(examples_df)
        .agg(
            F.array(*terms).alias("terms"),
            F.sum(WEIGHT).alias("training_rows"),
            log_loss(model.log_odds()).alias("log_loss"),
        )
        .filter(F.col("training_rows") > 0)
        .select(F.inline("terms"), "training_rows", "log_loss")
    )
