"""Streaming jobs that move records through the lake layers: ingestion, enrichment and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airside.ml.classifier import DelayModel
from airside.ml.features import CATEGORICAL_COLUMNS, INPUT_COLUMNS
from airside.operators.curation import HOUR_KEY, build_flight_snapshots, with_loads
from airside.operators.enrichment import enrich_flights, with_minutes_as_text
from airside.operators.lookup import Lookup
from airside.plans.ingestion import ingest_endpoint
from airside.plans.layers import GROUND_TRAFFIC
from airside.rules import DEFAULT_RULES, Rules
from airside.schemas import FLIGHTS, Endpoint
from airside.sources.lake import Lake
from airside.sources.responses import RECORD_LINEAGE_COLUMNS
from airside.streaming.runner import (
    require_checkpoint,
    start_append_stream,
    start_foreach_batch_stream,
)

LIVE_PREDICTIONS = "live_predictions"


def start_ingestion(
    responses_df: DataFrame,
    lake: Lake,
    endpoint: Endpoint = FLIGHTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream an endpoint's responses into its raw table, including record lineage columns.

    Micro-batches use the same ledger as scheduled ingestion, so either can take over from the other.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_endpoint(batch_df, lake.raw, endpoint, keep=RECORD_LINEAGE_COLUMNS)

    return start_foreach_batch_stream(
        responses_df, lake.raw[endpoint.table].folder, ingest_batch, interval
    )


def start_enrichment(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich incoming raw flight rows and append them to the enriched table."""
    enriched_df = enrich_flights(raw_flights, rules)
    return start_append_stream(enriched_df, lake.enriched["flights"].folder, interval)


def start_scoring(
    raw_flights: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each raw flight row using the model and hourly traffic loads as of stream startup.

    Rows whose hour has no stored traffic loads get a probability of NaN.
    """
    predictions_table = lake.insights[LIVE_PREDICTIONS]
    require_checkpoint(predictions_table.folder)
    model = DelayModel.load(lake.insights)
    traffic_lookup = Lookup.of(lake.insights[GROUND_TRAFFIC].read())

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(with_loads(batch_df, traffic_lookup))
        output_df = scored_df.select(
            "id", "lastUpdatedAt", *INPUT_COLUMNS, "probability", "prediction"
        )
        predictions_table.append(with_minutes_as_text(output_df), batch_id)

    # Spark cannot prune columns across the foreachBatch boundary, so select them up front.
    input_df = build_flight_snapshots(raw_flights, rules).select(
        "id", "lastUpdatedAt", *HOUR_KEY, *CATEGORICAL_COLUMNS
    )
    return start_foreach_batch_stream(
        input_df, predictions_table.folder, score_batch, interval
    )
