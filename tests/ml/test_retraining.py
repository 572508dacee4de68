import random

import pytest

from airside.ml.classifier import DelayModel, build_weighted_examples
from airside.ml.features import LABEL, get_labelled_examples
from airside.operators.curation import build_flight_snapshots, with_loads
from airside.plans.retraining import retrain
from tests.builders import at, raw_flights, make_flight_record, make_response, responses
from tests.compare import values
from tests.ml import brute_force
from tests.stops import stop_at


def flights(prefix, count, slow_terminal):
    """Yield arrivals with an 80% delay probability at `slow_terminal` and 20% elsewhere."""
    rng = random.Random(prefix)
    for index in range(count):
        terminal = 1 + (index % 3 == 0)
        is_delayed = rng.random() < (0.8 if terminal == slow_terminal else 0.2)
        yield make_flight_record(
            f"{prefix}{index}", rng.randrange(30), 5 * is_delayed, terminal=terminal
        )


HISTORY = list(flights("old", 90, slow_terminal=1))


@pytest.fixture
def first_model(spark, lake):
    lake.raw["flights"].append(raw_flights(spark, *HISTORY), load=0)
    model = DelayModel.fit(
        build_weighted_examples(
            with_loads(build_flight_snapshots(lake.raw["flights"].read()))
        )
    )
    model.save(lake.insights)
    return model


def test_retrained_model_is_promoted_after_concept_drift(spark, lake, first_model):
    new_flights = list(flights("new", 400, 2))
    test_flights = list(flights("test", 100, 2))
    responses_df = responses(
        spark,
        make_response(0, new_flights + test_flights[:7]),
        make_response(1, test_flights),
    )

    retrained, saved = values(retrain(responses_df, lake, test_from=at(12)))

    snapshots_df = build_flight_snapshots(
        raw_flights(spark, *HISTORY, *new_flights, *test_flights[:7], *test_flights)
    )
    examples_pdf = brute_force.to_pandas(
        get_labelled_examples(with_loads(snapshots_df)).toArrow()
    )
    is_test = examples_pdf.id.str.startswith("test")
    train_pdf = examples_pdf[~is_test]
    test_pdf = examples_pdf[is_test].drop_duplicates("id")
    features = brute_force.rank_features(train_pdf, train_pdf)
    weights = brute_force.fit_logistic(features, train_pdf[LABEL].to_numpy())
    probabilities = brute_force.predict_probabilities(
        brute_force.rank_features(test_pdf, train_pdf), weights
    )
    expected_loss = pytest.approx(
        brute_force.log_loss(test_pdf[LABEL], probabilities), abs=1e-3
    )
    expected_auc = pytest.approx(
        brute_force.area_under_roc(test_pdf[LABEL], probabilities), abs=1e-2
    )
    assert retrained == ("retrained", 490, 100, expected_loss, expected_auc, True)
    assert (*saved[:3], saved[-1]) == ("saved", 90, 100, False)
    assert DelayModel.load(lake.insights).training_rows == 490


def test_saved_model_is_retained_on_failure_or_empty_test_set(spark, lake, first_model):
    responses_df = responses(spark, make_response(0, list(flights("new", 10, 2))))

    with stop_at(DelayModel, "save", after_it=True):
        retrain(responses_df, lake, test_from=at(0))
    comparison_df = retrain(responses_df, lake, test_from=at(1))

    assert values(comparison_df) == [
        ("retrained", 100, 0, None, None, False),
        ("saved", 90, 0, None, None, True),
    ]
    assert DelayModel.load(lake.insights).coefficients == first_model.coefficients
