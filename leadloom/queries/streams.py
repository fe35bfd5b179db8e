"""Streaming queries that process all available input and return the resulting output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import actions, leads
from leadloom.plans import dispatch, isolation
from leadloom.queries.settings import get_run_time, require_webhook_secret
from leadloom.sources.dataset import read_table, stream_table
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming import activity, requests, updates

_RECEIPT_COLUMNS = (
    "status",
    "lead_id",
    "assignment_id",
    "rep",
    "event_id",
    "stage",
    "alert_status",
)


def stream_signal_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify, validate and dispatch a stream of signed webhook events; return one receipt per event."""
    warehouse = Warehouse.temporary(spark)
    pools_df = read_table(spark, data_dir, "rep_pools")
    stream_df = stream_table(spark, data_dir, "inbound_requests", spread=True)
    requests.dispatch_webhooks(
        warehouse, stream_df, pools_df, require_webhook_secret(spark)
    ).awaitTermination()
    return warehouse["request_receipts"].read().select("request_id", *_RECEIPT_COLUMNS)


def stream_direct_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and dispatch a stream of unsigned direct calls; return one receipt per call."""
    warehouse = Warehouse.temporary(spark)
    pools_df = read_table(spark, data_dir, "rep_pools")
    stream_df = stream_table(spark, data_dir, "inbound_requests", spread=True)
    requests.dispatch_direct_calls(warehouse, stream_df, pools_df).awaitTermination()
    return (
        warehouse["request_receipts"]
        .read()
        .select("request_id", "endpoint", *_RECEIPT_COLUMNS)
    )


def _require_company(request: dict) -> None:
    if not request["company"]:
        raise ValueError("company required")


def stream_action_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch the action queue through a CRM that rejects requests without a company; return each action's outcome."""
    warehouse = Warehouse.temporary(spark)
    pools_df = read_table(spark, data_dir, "rep_pools")
    strict_crm_handler = isolation.make_per_request_handler(
        _require_company, dispatch.store_crm_events
    )
    handlers = {**dispatch.HANDLERS, actions.UPDATE_CRM: strict_crm_handler}
    stream_df = stream_table(spark, data_dir, "action_queue")
    requests.dispatch_queue(warehouse, stream_df, pools_df, handlers).awaitTermination()
    return dispatch.read_action_outcomes(warehouse).drop("requested_at")


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the chunk index from new and redelivered files; return each chunk with its source `file_id`."""
    warehouse = Warehouse.temporary(spark)
    stream_df = stream_table(spark, data_dir, "transcript_files", spread=True)
    updates.index_deliveries(warehouse, stream_df).awaitTermination()
    return (
        warehouse["chunk_index"]
        .read()
        .select("id", "text", "lead_id", "chunk_i", "file_id")
    )


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply guardrails to streamed judge replies and store the scores; return each lead's score and `reply_id`."""
    warehouse = Warehouse.temporary(spark)
    leads_df = leads.build_scoring_input(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    )
    updates.score_replies(
        warehouse, stream_table(spark, data_dir, "judge_replies"), leads_df
    ).awaitTermination()
    scores_df = warehouse["lead_scores"].read()
    return scores_df.select(
        "lead_id",
        "reply_id",
        "llm_score",
        "final_score",
        "tier",
        "rules_fired",
        "scored_at",
    )


def stream_signal_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the webhook stream into hourly counts of accepted, unauthenticated and invalid requests."""
    warehouse = Warehouse.temporary(spark)
    stream_df = stream_table(spark, data_dir, "inbound_requests", spread=True)
    activity.track_signal_health(
        warehouse, stream_df, require_webhook_secret(spark)
    ).awaitTermination()
    return warehouse["signal_health"].read()


def stream_lead_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each lead's current score, owner and alert count from the stream of action requests."""
    warehouse = Warehouse.temporary(spark)
    pools_df = read_table(spark, data_dir, "rep_pools")
    activity.track_lead_state(
        warehouse, stream_table(spark, data_dir, "action_queue"), pools_df
    ).awaitTermination()
    return warehouse["lead_state"].read()


def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each lead's streamed requests into bursts to detect intent spikes and automation loops."""
    warehouse = Warehouse.temporary(spark)
    activity.track_bursts(
        warehouse, stream_table(spark, data_dir, "action_queue")
    ).awaitTermination()
    return warehouse["request_bursts"].read().drop("slot")
