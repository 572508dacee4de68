import math

import numpy as np
import pytest

from airside.ml.classifier import INTERCEPT, TERMS, DelayModel, explain_delays
from airside.ml.features import (
    FEATURE_COLUMNS,
    INPUT_COLUMNS,
    LABEL,
    CATEGORY_INDEX_COLUMNS,
    WEIGHT,
)
from airside.operators.curation import build_flight_snapshots, with_loads
from airside.queries import models, streams
from airside.queries.sql import build_statement
from airside.schemas import CURATED_COLUMNS, STATUS_COLUMN, to_ddl
from tests.builders import make_dataframe, raw_flights, make_flight_record
from tests.compare import assert_same_rows, run_sql, values
from tests.ml import brute_force

INPUT_SCHEMA = to_ddl({name: CURATED_COLUMNS[name] for name in INPUT_COLUMNS})
CASE_SCHEMA = f"{INPUT_SCHEMA}, {LABEL} double, {WEIGHT} bigint"


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return models.delay_model_predictions(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def rows(predictions):
    return brute_force.to_pandas(predictions)


def confusion_counts(test_pdf, threshold):
    predicted = test_pdf.probability > threshold
    delayed = test_pdf[LABEL] == 1
    return {
        "true_positive": (predicted & delayed).sum(),
        "true_negative": (~predicted & ~delayed).sum(),
        "false_positive": (predicted & ~delayed).sum(),
        "false_negative": (~predicted & delayed).sum(),
    }


def reference_probabilities(scored_pdf, rows):
    train_pdf = rows[rows.split_name == "train"]
    features = brute_force.rank_features(train_pdf, train_pdf)
    weights = brute_force.fit_logistic(features, train_pdf[LABEL].to_numpy())
    return brute_force.predict_probabilities(
        brute_force.rank_features(scored_pdf, train_pdf), weights
    )


def test_every_curated_row_is_scored_once(predictions, data_dir):
    common_columns = [
        name for name in predictions.column_names if name in CURATED_COLUMNS
    ]
    curated = run_sql(build_statement("curate_flights"), data_dir)

    assert_same_rows(predictions.select(common_columns), curated.select(common_columns))


def test_random_split_holds_out_20_percent_of_eligible_rows(rows):
    is_eligible = rows.delay_minutes.notna() & (rows[STATUS_COLUMN] != "Cancelled")
    is_test = rows.split_name[is_eligible] == "test"

    assert ((rows.split_name != "excluded") == is_eligible).all()
    assert (rows[LABEL] == rows[STATUS_COLUMN].isin(["Late", "Delayed"])).all()
    assert abs(is_test.mean() - 0.2) < 4 * math.sqrt(0.2 * 0.8 / len(is_test))


def test_probabilities_match_reference_fit_on_training_set(rows):
    np.testing.assert_allclose(
        rows.probability, reference_probabilities(rows, rows), atol=2e-3
    )
    assert (rows.probability.isna() == rows.traffic_hour.isna()).all()
    assert (rows.prediction == (rows.probability > 0.5)).all()


def test_metrics_are_computed_on_test_set(spark, data_dir, rows):
    test_pdf = rows[rows.split_name == "test"]

    (metrics,) = models.delay_model_metrics(spark, data_dir).collect()

    assert metrics.asDict() == {
        "model_accuracy": pytest.approx(
            (test_pdf.prediction == test_pdf[LABEL]).mean()
        ),
        "ML_auc": pytest.approx(
            brute_force.area_under_roc(test_pdf[LABEL], test_pdf.probability)
        ),
        **confusion_counts(test_pdf, 0.5),
    }


def test_threshold_curve_matches_test_set_confusion_counts(spark, data_dir, rows):
    test_pdf = rows[rows.split_name == "test"]

    curve = (
        models.delay_threshold_curve(spark, data_dir).orderBy("threshold_pct").collect()
    )

    for point, threshold_pct in zip(curve, range(5, 100, 5), strict=True):
        counts = confusion_counts(test_pdf, threshold_pct / 100)
        true_positives = counts["true_positive"]
        predicted_positives = counts["true_positive"] + counts["false_positive"]
        assert point.asDict() == {
            "threshold_pct": threshold_pct,
            **counts,
            "precision_rate": (
                true_positives / predicted_positives if predicted_positives else None
            ),
            "recall_rate": true_positives / test_pdf[LABEL].sum(),
        }


def test_calibration_compares_predicted_and_observed_rates_on_test_set(
    spark, data_dir, rows
):
    test_pdf = rows[rows.split_name == "test"]

    bins = values(models.delay_model_calibration(spark, data_dir))

    assert bins == [
        pytest.approx(
            (bin_start, len(bin_pdf), bin_pdf.probability.mean(), bin_pdf[LABEL].mean())
        )
        for bin_start, bin_pdf in test_pdf.groupby(test_pdf.probability * 100 // 5 * 5)
    ]


def test_streaming_scores_match_batch_scores(spark, data_dir, predictions):
    streamed_df = streams.stream_delay_scoring(spark, data_dir)

    assert_same_rows(streamed_df, predictions.select(streamed_df.columns))


def test_landed_records_are_scored_by_model_trained_on_history(spark, data_dir, rows):
    scored = models.score_landed_flights(spark, data_dir).toArrow()

    lineage_columns = ["response_id", "record_no", "id"]
    landed = run_sql(build_statement("stream_ingest_flights"), data_dir)
    assert_same_rows(scored.select(lineage_columns), landed.select(lineage_columns))
    inputs = run_sql(build_statement("landed_model_inputs"), data_dir)
    assert_same_rows(scored.select(["id", *INPUT_COLUMNS]), inputs)
    expected = reference_probabilities(brute_force.to_pandas(scored), rows)
    np.testing.assert_allclose(scored["probability"], expected, atol=2e-3)


def test_coefficients_minimise_log_loss(spark, data_dir):
    examples_pdf = run_sql(build_statement("delay_feature_table"), data_dir).to_pandas()
    features = examples_pdf[list(FEATURE_COLUMNS)].to_numpy(float)
    labels = examples_pdf[LABEL].to_numpy()

    def compute_loss(weights):
        return brute_force.log_loss(
            labels, brute_force.predict_probabilities(features, weights)
        )

    coefficients_pdf = (
        models.delay_model_coefficients(spark, data_dir).toArrow().to_pandas()
    )

    terms_pdf = coefficients_pdf.set_index("term").loc[list(TERMS)]
    np.testing.assert_allclose(
        terms_pdf.log_loss, compute_loss(terms_pdf.coefficient.to_numpy())
    )
    min_loss = compute_loss(brute_force.fit_logistic(features, labels))
    np.testing.assert_allclose(terms_pdf.log_loss, min_loss, rtol=1e-6)
    np.testing.assert_allclose(terms_pdf.feature_stddev, [*features.std(axis=0), 0])
    assert set(terms_pdf.training_rows) == {len(labels)}


@pytest.mark.parametrize("delays", [(0, 5), (0, 0), (5, 5)])
def test_perfectly_separable_labels_give_finite_coefficients(spark, delays):
    flights = [
        make_flight_record(delay=delay, terminal=n) for n, delay in enumerate(delays)
    ] * 5

    terms = explain_delays(
        with_loads(build_flight_snapshots(raw_flights(spark, *flights)))
    ).collect()

    assert len(terms) == len(TERMS)
    assert all(
        math.isfinite(term.coefficient) and term.log_loss < 1e-3 for term in terms
    )


def test_saved_model_breaks_ties_lexicographically_and_shares_index_for_null_and_unseen(
    spark, lake
):
    def make_input_row(airline, hour=12):
        return hour, 5, 2, 0.5, airline, "A", 1, "J"

    weights = {
        (9, 0): 8,
        (9, 1): 1,
        (417, 0): 1,
        (417, 1): 3,
        (1000, 0): 2,
        (1000, 1): 2,
    }
    examples = [
        (*make_input_row(airline), label, weight)
        for (airline, label), weight in weights.items()
    ]
    model = DelayModel.fit(make_dataframe(spark, examples, CASE_SCHEMA))
    DelayModel(model.ranks, {**model.coefficients, INTERCEPT: 9.0}).save(lake.insights)
    model.save(lake.insights)
    flights_df = make_dataframe(
        spark, map(make_input_row, (None, 5, 9, 417, 1000)), INPUT_SCHEMA
    )

    scored_df = DelayModel.load(lake.insights).score(flights_df)

    assert dict(values(scored_df, "airlineCode", CATEGORY_INDEX_COLUMNS[0])) == {
        9: 0,
        1000: 1,
        417: 2,
        5: 3,
        None: 3,
    }
    assert values(scored_df) == values(model.score(flights_df))


def test_load_raises_when_no_model_is_saved(lake):
    with pytest.raises(FileNotFoundError, match="no model has been saved"):
        DelayModel.load(lake.insights)
