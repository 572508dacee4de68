"""Score newly landed flight records with the saved delay model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ml.classifier import DelayModel
from airside.ml.features import CATEGORICAL_COLUMNS, INPUT_COLUMNS
from airside.operators.curation import (
    HOUR_KEY,
    TERMINAL_HOUR_KEY,
    build_flight_snapshots,
    terminal_loads,
    with_loads,
)
from airside.operators.lookup import Lookup
from airside.plans.daily import read_snapshots_for_dates
from airside.plans.ingestion import find_new_responses
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import FLIGHTS
from airside.session import spread
from airside.sources.lake import Lake
from airside.sources.responses import RECORD_LINEAGE_COLUMNS, landed_records
from airside.sources.scratch import materialise

LANDED_PREDICTIONS = "landed_predictions"


def score_responses(
    responses: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score flight records not yet in the raw table, then write and return the predictions.

    Load features are computed over the union of raw rows and new records, matching what curation
    produces after ingestion. Only the affected dates are recomputed, and the model is not modified.
    """
    new_responses = find_new_responses(responses, lake.raw, FLIGHTS)
    if new_responses is None:
        new_responses = responses.filter(F.lit(False))
    records = landed_records(
        spread(new_responses, by="response_id"), FLIGHTS, keep=RECORD_LINEAGE_COLUMNS
    )
    new_snapshots = materialise(
        build_flight_snapshots(records, rules, keep=RECORD_LINEAGE_COLUMNS).select(
            *RECORD_LINEAGE_COLUMNS, "id", *HOUR_KEY, *CATEGORICAL_COLUMNS
        )
    )
    combined = read_snapshots_for_dates(new_snapshots, lake, rules).union(
        new_snapshots.select(*TERMINAL_HOUR_KEY)
    )
    scored = DelayModel.load(lake.insights).score(
        with_loads(new_snapshots, Lookup.of(terminal_loads(combined)))
    )
    return lake.insights[LANDED_PREDICTIONS].overwrite(
        scored.select(
            *RECORD_LINEAGE_COLUMNS, "id", *INPUT_COLUMNS, "probability", "prediction"
        )
    )
