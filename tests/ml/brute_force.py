"""Single-machine reference implementations of model fitting and metrics, for validating distributed results."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa

from airside.ml.features import CATEGORICAL_COLUMNS, LOAD_COLUMNS


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas, preserving nulls and integers in categorical columns."""
    pdf = table.to_pandas()
    for name in set(CATEGORICAL_COLUMNS) & set(table.column_names):
        pdf[name] = pd.Series(table[name].to_pylist(), dtype=object)
    return pdf


def rank_features(pdf: pd.DataFrame, training_pdf: pd.DataFrame) -> np.ndarray:
    columns = [pdf[name].to_numpy(float) for name in LOAD_COLUMNS]
    for name in CATEGORICAL_COLUMNS:
        counts = Counter(value for value in training_pdf[name] if value is not None)
        categories = sorted(counts, key=lambda value: (-counts[value], str(value)))
        ranks = {value: rank for rank, value in enumerate(categories)}
        columns.append([ranks.get(value, len(ranks)) for value in pdf[name]])
    return np.column_stack(columns)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the coefficients, intercept last.

    The L2 penalty applies to standardised weights.
    """
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = l2_penalty * design.var(axis=0)
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        probs = predict_probabilities(features, weights)
        gradient = design.T @ (probs - labels) / len(labels) + ridge * weights
        hessian = (design.T * probs * (1 - probs)) @ design / len(labels) + np.diag(
            ridge
        )
        weights -= np.linalg.lstsq(hessian, gradient)[0]
    return weights


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1])))


def log_loss(labels, probs) -> float:
    return float(-np.mean(np.log(np.where(labels == 1, probs, 1 - probs))))


def area_under_roc(labels, scores) -> float:
    """Return ROC AUC: the probability that a positive scores above a negative, with ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    twice_u_statistic = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return twice_u_statistic / 2 / len(positives) / len(negatives)
