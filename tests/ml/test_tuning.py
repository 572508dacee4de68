import numpy as np
import pytest
from pyspark.sql import functions as F

from airside.ml.features import (
    INPUT_COLUMNS,
    LABEL,
    LOAD_COLUMNS,
    flight_hash,
    get_labelled_examples,
)
from airside.queries.dataset import Dataset
from airside.queries.models import delay_model_tuning
from tests.compare import values
from tests.ml import brute_force


def test_cross_validation_auc_matches_local_reference(spark, medium_data):
    examples_df = get_labelled_examples(
        Dataset(spark, medium_data).sightings_with_loads()
    )
    folds_df = examples_df.select(
        *INPUT_COLUMNS, LABEL, F.pmod(flight_hash(), F.lit(3)).alias("fold")
    )
    folds_pdf = brute_force.to_pandas(folds_df.toArrow())
    labels = folds_pdf[LABEL].to_numpy()
    rank_encoded = brute_force.rank_features(folds_pdf, folds_pdf)
    loads, ranks = np.split(rank_encoded, [len(LOAD_COLUMNS)], axis=1)
    one_hot = [rank[:, None] == np.unique(rank) for rank in ranks.T]
    encodings = {"rank": rank_encoded, "indicator": np.column_stack([loads, *one_hot])}

    def compute_holdout_auc(features, penalty, is_holdout):
        weights = brute_force.fit_logistic(
            features[~is_holdout], labels[~is_holdout], penalty
        )
        return brute_force.area_under_roc(
            labels[is_holdout], features[is_holdout] @ weights[:-1]
        )

    results = delay_model_tuning(spark, medium_data).collect()

    assert len({(result.encoding, result.penalty) for result in results}) == 6
    for encoding, penalty, mean_auc, is_best in results:
        fold_aucs = [
            compute_holdout_auc(encodings[encoding], penalty, folds_pdf.fold == n)
            for n in range(3)
        ]
        assert mean_auc == pytest.approx(np.mean(fold_aucs), abs=2e-3)
        assert is_best == (mean_auc == max(result.mean_auc for result in results))


def test_selects_one_best_candidate_on_edge_case_data(spark, odd_data):
    results_df = delay_model_tuning(spark, odd_data)

    assert values(results_df, "is_best") == [False] * 5 + [True]
    assert all(0 < auc < 1 for auc in values(results_df, "mean_auc"))


def test_tie_break_prefers_larger_penalty_then_rank_encoding(spark, empty_data):
    best_df = delay_model_tuning(spark, empty_data).where("is_best")

    assert values(best_df, "encoding", "penalty") == [("rank", 0.1)]
