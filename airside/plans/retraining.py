"""Retrain the delay model and keep the model that performs best on the most recent data active."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ml.classifier import CONVERGENCE_TOLERANCE, DelayModel
from airside.ml.evaluation import compute_comparison_metrics
from airside.ml.features import get_labelled_examples, aggregate_weighted_examples
from airside.operators.curation import build_flight_snapshots, with_loads
from airside.operators.dimensions import with_dimension
from airside.plans.ingestion import ingest_endpoint
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import FLIGHTS
from airside.session import create_literal_df
from airside.sources.lake import Lake
from airside.sources.scratch import materialise

MODEL_COMPARISON = "delay_model_comparison"

_SCHEMA = (
    "model string, training_rows bigint, test_rows bigint, log_loss double, auc double, "
    "is_active boolean"
)


def retrain(
    responses: DataFrame, lake: Lake, test_from: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest landed flights, retrain, then write and return a comparison with the saved model.

    Records ingested by this job and fetched at or after ``test_from`` form the test set. All rows
    of those flights are excluded from training. The new model is always saved, but is promoted
    only as the last step, and only if its log loss is strictly lower.
    """
    saved_model = DelayModel.load(lake.insights)
    ingest_endpoint(responses, lake.raw, FLIGHTS, keep=["fetched_at"])
    raw = lake.raw[FLIGHTS.table].read(f"{FLIGHTS.raw_schema}, fetched_at timestamp")
    curated = with_loads(build_flight_snapshots(raw, rules, keep=["fetched_at"]))
    is_test = F.col("fetched_at") >= F.lit(test_from)

    test = get_labelled_examples(curated.filter(is_test))
    train_candidates = get_labelled_examples(curated.filter(~is_test.eqNullSafe(True)))
    train = with_dimension(
        train_candidates, test.select("id").distinct(), ["id"]
    ).filter("NOT is_matched")
    retrained_model = DelayModel.fit(
        materialise(aggregate_weighted_examples(train)), CONVERGENCE_TOLERANCE
    )

    weighted_test = materialise(aggregate_weighted_examples(test))
    old_metrics, new_metrics = (
        compute_comparison_metrics(model.score(weighted_test))
        for model in (saved_model, retrained_model)
    )
    should_promote = (
        new_metrics.rows > 0 and new_metrics.log_loss < old_metrics.log_loss
    )
    comparison_rows = [
        ("saved", saved_model.training_rows, *old_metrics, not should_promote),
        ("retrained", retrained_model.training_rows, *new_metrics, should_promote),
    ]
    version = retrained_model.save(lake.insights, in_service=False)
    comparison = lake.insights[MODEL_COMPARISON].overwrite(
        create_literal_df(lake.spark, comparison_rows, _SCHEMA)
    )
    if should_promote:
        DelayModel.put_in_service(lake.insights, version)
    return comparison
