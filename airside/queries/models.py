"""Queries that train, evaluate and apply the delay models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airside.ml import classifier, drift, evaluation, features, forecasts, tuning
from airside.operators.curation import build_flight_snapshots
from airside.operators.enrichment import with_minutes_as_text
from airside.plans import layers
from airside.plans.retraining import retrain
from airside.plans.scoring import score_responses
from airside.queries.dataset import Dataset
from airside.schemas import FLIGHTS, STATUS_COLUMN
from airside.sources.responses import landed_records


def delay_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay model's labelled examples with their eight features."""
    feature_table = features.build_feature_table(
        Dataset(spark, data_dir).sightings_with_loads()
    )
    selected = feature_table.select(
        "id", "lastUpdatedAt", *features.FEATURE_COLUMNS, features.LABEL
    )
    return with_minutes_as_text(selected)


def holdout_split_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80:20 split that keeps all snapshots of a flight in the same set."""
    return features.split_by_flight(Dataset(spark, data_dir).sightings())


def delay_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insights layer and return the stored prediction for each curated row."""
    lake = Dataset(spark, data_dir).lake_with_curated_flights()
    layers.build_insights_layer(lake)
    outcome_columns = ("delay_minutes", STATUS_COLUMN, features.LABEL)
    score_columns = ("split_name", "probability", "prediction")
    predictions = lake.insights[layers.PREDICTIONS].read()
    return predictions.select(
        "id", "lastUpdatedAt", *features.INPUT_COLUMNS, *outcome_columns, *score_columns
    )


def delay_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return accuracy, ROC AUC and confusion matrix counts for the holdout set."""
    lake = Dataset(spark, data_dir).lake_with_curated_flights()
    return layers.build_metrics(lake, layers.train_on_curated_flights(lake))


def delay_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives on the holdout set for thresholds from 5% to 95%."""
    lake = Dataset(spark, data_dir).lake_with_curated_flights()
    return evaluation.compute_threshold_curve(
        layers.train_on_curated_flights(lake).scored_holdout()
    )


def delay_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed delay rates on the holdout set per probability bin."""
    lake = Dataset(spark, data_dir).lake_with_curated_flights()
    return evaluation.calibration(
        layers.train_on_curated_flights(lake).scored_holdout()
    )


def delay_model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in hour and categorical features between historical and landed records."""
    data = Dataset(spark, data_dir)
    new_snapshots = build_flight_snapshots(
        landed_records(data.spread_responses(), FLIGHTS)
    )
    return drift.compute_input_drift(data.sightings(), new_snapshots)


def delay_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all examples and return each feature's effect on the odds of delay."""
    return classifier.explain_delays(Dataset(spark, data_dir).sightings_with_loads())


def delay_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate regularisation and categorical encodings, and flag the best combination."""
    return tuning.cross_validate(Dataset(spark, data_dir).sightings_with_loads())


def score_landed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on historical data, then score the landed flight records."""
    data = Dataset(spark, data_dir)
    lake = data.lake_with_curated_flights()
    layers.train_on_curated_flights(lake).model.save(lake.insights)
    return score_responses(data.responses(), lake)


def retrain_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with landed records and compare against the historical model on the latest data."""
    data = Dataset(spark, data_dir)
    lake = data.lake_with_copied_history([FLIGHTS])
    historical_examples = classifier.build_weighted_examples(
        data.sightings_with_loads()
    )
    classifier.DelayModel.fit(
        historical_examples, classifier.CONVERGENCE_TOLERANCE
    ).save(lake.insights)
    return retrain(data.responses(), lake, test_from=datetime(2026, 1, 2, tzinfo=UTC))


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest arrival delay probabilities using only schedule features and earlier weeks."""
    return forecasts.weekly_backtest(
        Dataset(spark, data_dir).current(*forecasts.COLUMNS)
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delay minutes for arrivals in the latest two weeks."""
    return forecasts.predict_delay_minutes(
        Dataset(spark, data_dir).current(*forecasts.COLUMNS)
    )
