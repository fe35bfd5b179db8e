"""Queries on action requests: rep assignment, CRM updates, alerts, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.dates import utc_midnight
from leadloom.models import offline
from leadloom.models.services import Service
from leadloom.operators import actions, activity_reports, decisions, duplicates, leads
from leadloom.operators.lookups import PAGE_SIZE, Feed, get_recent_feed_records
from leadloom.plans import crm_sync, dispatch
from leadloom.plans.isolation import Handler
from leadloom.plans.route import publish_decisions
from leadloom.queries.settings import get_first_sync_time, get_run_time
from leadloom.sources.dataset import read_table
from leadloom.sources.warehouse import Warehouse


def _load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions.resolve_requests(
        read_table(spark, data_dir, "action_queue"),
        read_table(spark, data_dir, "rep_pools"),
    )


def _backfill_and_read(
    spark: SparkSession, data_dir: str, handler: Handler, table_name: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    requests = read_table(spark, data_dir, "action_queue")
    pools = read_table(spark, data_dir, "rep_pools")
    dispatch.backfill(warehouse, requests, pools, handler)
    return warehouse[table_name].read()


def _load_logged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.parse_routing_log(
        read_table(spark, data_dir, "routing_replies", spread=True)
    )


def action_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid logged routing decision into a dispatcher request for all three actions."""
    return actions.build_requests_from_decisions(
        decisions.filter_valid(_load_logged_decisions(spark, data_dir))
    ).drop("rep", "contact")


def fan_out_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request into one row per action, with its outcome."""
    return actions.explode_actions(read_table(spark, data_dir, "action_queue"))


def dispatch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per request, listing each distinct action with its outcome."""
    return actions.results(read_table(spark, data_dir, "action_queue"))


def assign_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each assignment to the requested rep, or deterministically select one from the priority's pool."""
    assign_requests = _load_resolved_requests(spark, data_dir).filter(
        actions.lists(actions.ASSIGN)
    )
    return assign_requests.select(
        "request_id", "lead_id", "priority", "rep", "from_pool"
    )


def crm_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine-field CRM export record for each update request, as columns and as JSON."""
    update_requests = _load_resolved_requests(spark, data_dir).filter(
        actions.lists(actions.UPDATE_CRM)
    )
    return actions.with_crm_record(update_requests).select(
        "request_id", "record.*", "payload"
    )


def build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat alert text for requests that meet the score threshold, and a skip reason for the rest."""
    text_columns = ("header", "fields", "reason_text", "footer")
    return actions.alerts(_load_resolved_requests(spark, data_dir)).select(
        "request_id", "lead_id", "status", "skip_reason", *text_columns
    )


def upsert_rep_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the assignment table from the request log in batches, keeping one record per lead per second."""
    return _backfill_and_read(
        spark, data_dir, dispatch.store_assignments, "rep_assignments"
    ).drop("request_id")


def upsert_crm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the CRM event table from the request log in batches, keeping one event per lead per second."""
    return _backfill_and_read(
        spark, data_dir, dispatch.store_crm_events, "crm_events"
    ).drop("request_id")


def write_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the outbox from the request log in batches, with one ready-to-send message per eligible alert."""
    return _backfill_and_read(
        spark, data_dir, dispatch.store_alerts, "alert_outbox"
    ).drop("requested_at")


def deliver_alerts(
    spark: SparkSession, data_dir: str, chat: Service = offline.CHAT
) -> DataFrame:
    """Populate the outbox, post each alert once through a chat service, and return the delivery log."""
    warehouse = Warehouse.temporary(spark)
    dispatch.store_alerts(warehouse, _load_resolved_requests(spark, data_dir))
    dispatch.deliver_alerts(warehouse, chat)
    return warehouse["alert_deliveries"].read().drop("error", "requested_at")


def sync_crm_records(
    spark: SparkSession, data_dir: str, crm: Service | None = None
) -> DataFrame:
    """Sync an external CRM at the first sync time and again after all requests; return the status per run and lead.

    `crm` defaults to an offline stub that recognises the reps in `rep_pools`.
    """
    warehouse = Warehouse.temporary(spark)
    resolved = _load_resolved_requests(spark, data_dir)
    crm = crm or offline.crm(
        [
            actions.UNASSIGNED_REP,
            *read_table(spark, data_dir, "rep_pools").toArrow()["rep"].to_pylist(),
        ]
    )

    def store_and_sync(requests: DataFrame) -> DataFrame:
        dispatch.store_crm_events(warehouse, requests)
        crm_sync.sync_crm(warehouse, crm)
        return crm_sync.get_sync_status(warehouse)

    before_first_sync = F.col("requested_at") < F.lit(get_first_sync_time(spark))
    return store_and_sync(resolved.filter(before_first_sync)).union(
        store_and_sync(resolved.filter(~before_first_sync))
    )


def dispatch_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch each valid logged routing decision and return the resulting rep, stage and alert status."""
    warehouse = Warehouse.temporary(spark)
    pools = read_table(spark, data_dir, "rep_pools")
    publish_decisions(warehouse, _load_logged_decisions(spark, data_dir))
    dispatch.dispatch_decisions(warehouse, pools)
    result_columns = (
        "rep",
        "stage",
        "assignment_id",
        "event_id",
        "alert_status",
        "stored",
    )
    reply_id = F.col("request_id").alias("reply_id")
    return dispatch.read_decision_results(warehouse, pools).select(
        reply_id, "lead_id", "score", "priority", *result_columns
    )


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 records per feed: routing decisions, leads, rep assignments and CRM events."""
    resolved = _load_resolved_requests(spark, data_dir)
    valid_decisions = decisions.filter_valid(_load_logged_decisions(spark, data_dir))
    mart = leads.build_mart(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    )
    assignments = actions.assignments(
        actions.filter_latest_seconds(resolved, actions.ASSIGN, PAGE_SIZE)
    )
    crm_events = actions.crm_events(
        actions.filter_latest_seconds(resolved, actions.UPDATE_CRM, PAGE_SIZE)
    )
    return get_recent_feed_records(
        [
            Feed(
                "decisions",
                valid_decisions,
                F.col("created_at"),
                "reply_id",
                "priority",
            ),
            Feed(
                "leads",
                mart,
                utc_midnight("lead_created_date"),
                "row_no",
                "company_name",
            ),
            Feed("assignments", assignments, F.col("assigned_at"), "id", "rep"),
            Feed("crm_events", crm_events, F.col("created_at"), "event_id", "stage"),
        ]
    )


def speed_to_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from scoring to rep assignment for each hot lead, including those still unassigned."""
    return activity_reports.speed_to_assignment(
        *(
            read_table(spark, data_dir, name)
            for name in ("stored_scores", "action_queue", "rep_pools")
        )
    )


def rep_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rep's daily and rolling 7-day workload, including leads reassigned from other reps."""
    return activity_reports.rep_workload(
        actions.assignments(_load_resolved_requests(spark, data_dir))
    )


def contested_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts currently assigned to multiple reps under different lead ids, and the rep assigned first."""
    groups = duplicates.find_duplicate_groups(read_table(spark, data_dir, "raw_leads"))
    return activity_reports.find_ownership_conflicts(
        groups, actions.assignments(_load_resolved_requests(spark, data_dir))
    )


def crm_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each lead spent in each CRM stage."""
    return activity_reports.stage_history(read_table(spark, data_dir, "action_queue"))


def approx_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct leads with action requests per day and over a rolling 7-day window."""
    return activity_reports.estimate_active_leads(
        read_table(spark, data_dir, "action_queue")
    )
