"""Dispatch action requests to per-action handlers that write their results to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.scales import stage_for_score
from leadloom.functions.text import fill_null
from leadloom.models.services import CallLog, Service
from leadloom.operators import actions, signals
from leadloom.operators.relational import DataFrameFilter
from leadloom.plans.isolation import HandlerOutcome, Handler, run_isolated, write_rows
from leadloom.session import cached, materialize, run_concurrently
from leadloom.sources.warehouse import ALERT_KEY, Warehouse

# Default timeout for posting an alert, used unless the chat service sets its own.
POST_TIMEOUT_SECONDS = 5


def store_assignments(warehouse: Warehouse, resolved: DataFrame) -> DataFrame:
    """Upsert rep assignments, keeping the latest request per id across batches."""
    return write_rows(
        warehouse["rep_assignments"].upsert, actions.assignments(resolved)
    )


def store_crm_events(warehouse: Warehouse, resolved: DataFrame) -> DataFrame:
    """Upsert CRM events, keeping the latest request per id across batches."""
    return write_rows(warehouse["crm_events"].upsert, actions.crm_events(resolved))


def store_alerts(
    warehouse: Warehouse, resolved: DataFrame, extent: Mapping | None = None
) -> DataFrame:
    """Append due alerts to the outbox, deduplicating against existing rows within `extent`."""
    dedup_keys = ("requested_at", "request_id", "lead_id")
    append_new = partial(
        warehouse["alert_outbox"].append_new, identity=dedup_keys, extent=extent
    )
    return write_rows(append_new, actions.build_alert_messages(resolved))


HANDLERS: Mapping[str, Handler] = {
    actions.ASSIGN: store_assignments,
    actions.UPDATE_CRM: store_crm_events,
    actions.ALERT: store_alerts,
}


def run_handlers(
    warehouse: Warehouse, resolved: DataFrame, handlers: Mapping[str, Handler]
) -> dict[str, HandlerOutcome]:
    """Run the handlers concurrently. A handler exception fails only the requests that caused it."""
    steps = {
        action: partial(
            run_isolated, handler, warehouse, resolved.filter(actions.lists(action))
        )
        for action, handler in handlers.items()
    }
    return run_concurrently(warehouse.spark, steps)


def with_failures(
    resolved: DataFrame, outcomes: Mapping[str, HandlerOutcome]
) -> DataFrame:
    """Add a `failures` column mapping action to error, built from the outcomes of `run_handlers`."""
    joined, entries = resolved, []
    for i, (action, outcome) in enumerate(outcomes.items()):
        if failure_dfs := outcome.failures:
            errors = (
                reduce(DataFrame.union, failure_dfs)
                .groupBy("request_id")
                .agg(F.min("error").alias(f"_error_{i}"))
            )
            joined = joined.join(errors, "request_id", "left")
            entries += F.lit(action), F.col(f"_error_{i}")
    failures = F.map_filter(
        F.create_map(*entries).cast("MAP<STRING, STRING>"),
        lambda _, error: error.isNotNull(),
    )
    return joined.select(*resolved.columns, failures.alias("failures"))


def dispatch(
    warehouse: Warehouse,
    requests: DataFrame,
    pools: DataFrame,
    handlers: Mapping[str, Handler] = HANDLERS,
) -> dict:
    """Run the requested actions concurrently and report written row and failed request counts per action.

    Failed requests are kept in `failed_actions` until the next run. If a handler has an outage,
    its error is raised after the other handlers finish, and the run is safe to retry.
    """
    with cached(actions.resolve_requests(requests, pools)) as resolved:
        count_steps, failure_dfs, failures_table = {}, [], warehouse["failed_actions"]
        for action, outcome in run_handlers(warehouse, resolved, handlers).items():
            if outcome.outage:
                raise outcome.outage
            count_steps[action] = partial(_count_rows, outcome.written)
            if outcome.failures:
                count_steps[f"{action}_failed"] = partial(_count_rows, outcome.failures)
            failure_dfs += (
                df.withColumn("action", F.lit(action)) for df in outcome.failures
            )
        if failure_dfs or failures_table.exists():
            failures_table.replace(
                reduce(
                    DataFrame.unionByName, failure_dfs, failures_table.read().limit(0)
                )
            )
        return warehouse.report(
            "dispatch", run_concurrently(warehouse.spark, count_steps)
        )


def _count_rows(parts: list[DataFrame]) -> int:
    return sum(part.count() for part in parts)


def dispatch_decisions(
    warehouse: Warehouse, pools: DataFrame, handlers: Mapping[str, Handler] = HANDLERS
) -> dict:
    """Assign a rep, update the CRM and queue any due alert for each published (already validated) decision."""
    return dispatch(
        warehouse,
        actions.build_requests_from_decisions(warehouse["routing_decisions"].read()),
        pools,
        handlers,
    )


def read_decision_results(
    warehouse: Warehouse, pools: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each published decision to its assignment, CRM event and alert, passing through `extra_cols`.

    A missing record yields null columns, and a due but missing alert has status 'error'. If a later decision
    overwrote the same ids, `stored` is false and the requested rep and stage are returned. Reads are
    limited to the decisions' time range, so data from earlier runs adds no cost.
    """
    requests = actions.resolve_requests(
        actions.build_requests_from_decisions(
            warehouse["routing_decisions"].read(), *extra_cols
        ),
        pools,
    )
    # Requests with colliding record ids fall in the same second, so widen the range to whole seconds.
    epoch_seconds = F.unix_seconds("requested_at")
    bounds = requests.agg(F.min(epoch_seconds), F.max(epoch_seconds) + 1).first()
    start, end = (F.timestamp_seconds(F.lit(bound or 0)) for bound in bounds)

    def make_time_filter(time_col: str) -> DataFrameFilter:
        return lambda df: df.filter(
            (F.col(time_col) >= start) & (F.col(time_col) < end)
        )

    assignments = warehouse["rep_assignments"].read(make_time_filter("assigned_at"))
    assignments = assignments.selectExpr("struct(id, rep, request_id) AS assignment")
    events = warehouse["crm_events"].read(make_time_filter("created_at"))
    events = events.selectExpr("struct(event_id AS id, stage, request_id) AS event")
    alerts = (
        warehouse["alert_outbox"]
        .read(make_time_filter("requested_at"))
        .select(*ALERT_KEY, "status")
    )

    assignment_matches, event_matches = (
        F.col(name)["request_id"] == F.col("request_id")
        for name in ("assignment", "event")
    )
    result_cols = {
        "assignment_id": F.col("assignment.id"),
        "rep": F.when(assignment_matches, F.col("assignment.rep")).when(
            ~assignment_matches, F.col("rep")
        ),
        "event_id": F.col("event.id"),
        "stage": F.when(event_matches, F.col("event.stage")).when(
            ~event_matches, stage_for_score(F.col("score"))
        ),
        "alert_status": F.coalesce(
            "status",
            F.when(actions.alert_is_due(), actions.ERROR).otherwise(actions.SKIPPED),
        ),
        "stored": fill_null(assignment_matches & event_matches, False),
    }
    return (
        requests.join(
            assignments,
            actions.record_id(actions.ASSIGNMENT_ID_TEMPLATE) == F.col("assignment.id"),
            "left",
        )
        .join(
            events,
            actions.record_id(actions.CRM_EVENT_ID_TEMPLATE) == F.col("event.id"),
            "left",
        )
        .join(alerts, list(ALERT_KEY), "left")
        .withColumns(result_cols)
        .drop("assignment", "event", "status")
    )


def read_action_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all action outcomes, flagged as `stored` if the target table holds that request's own record."""
    record_ids = {
        actions.ASSIGN: ("rep_assignments", "id"),
        actions.UPDATE_CRM: ("crm_events", "event_id"),
        actions.ALERT: ("alert_outbox", "CAST(request_id AS STRING)"),
    }
    records = (
        warehouse[table]
        .read()
        .selectExpr("request_id", f"'{action}' AS action", f"{record_id} AS record_id")
        for action, (table, record_id) in record_ids.items()
    )
    stored = reduce(DataFrame.union, records).withColumn("stored", F.lit(True))
    outcomes = warehouse["action_outcomes"].read()
    joined = outcomes.join(stored, ["request_id", "action", "record_id"], "left")
    return joined.select(*outcomes.columns, fill_null("stored", False).alias("stored"))


def deliver_alerts(warehouse: Warehouse, chat: Service) -> dict:
    """Post pending outbox alerts through `chat`, which returns an HTTP status code.

    Each post is logged in `alert_deliveries` with status 'ok' for HTTP 200, or 'error' for any other code,
    a failed call or a timeout. The report counts this run's posts.

    The outbox is read incrementally from the last completed run's offset, which includes late-arriving
    alerts. With `chat.retry_failed`, the whole outbox is read.
    """
    outbox = warehouse["alert_outbox"]
    checkpoint = warehouse.position("alert-deliveries")
    end_offset = outbox.next_number()
    alerts = outbox.read_since(0 if chat.retry_failed else checkpoint.get()).select(
        *ALERT_KEY, "score", "payload"
    )
    delivery_log = CallLog(warehouse["alert_deliveries"], _with_delivery_status)
    posts = chat.with_default_timeout(POST_TIMEOUT_SECONDS).call(
        alerts, "payload", delivery_log
    )
    checkpoint.advance(end_offset)
    is_failed = F.col("status") == actions.ERROR
    counts = posts.agg(
        F.count_if(~is_failed).alias("delivered"), F.count_if(is_failed).alias("failed")
    )
    return warehouse.report("deliver_alerts", counts.first().asDict())


def _with_delivery_status(posts: DataFrame) -> DataFrame:
    response_code = F.col("reply").try_cast("int")
    is_delivered = response_code.eqNullSafe(HTTPStatus.OK.value)
    return posts.withColumns(
        {
            "mode": F.lit(actions.POSTED_MODE),
            "status": F.when(is_delivered, actions.OK).otherwise(actions.ERROR),
            "response_code": response_code,
            "error": F.when(
                ~is_delivered,
                F.coalesce("error", F.format_string("answered %s", "reply")),
            ),
        }
    )


def backfill(
    warehouse: Warehouse,
    requests: DataFrame,
    pools: DataFrame,
    handler: Handler,
    num_batches: int = 2,
) -> None:
    """Backfill one action from a full request log, in batches ordered by request id.

    Each batch is committed separately, so readers can see progress during a long backfill.
    """
    min_id, max_id = requests.agg(
        fill_null(F.min("request_id"), 0), fill_null(F.max("request_id"), 0)
    ).first()
    resolved = actions.resolve_requests(requests, pools)
    batch_size = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, batch_size):
        handler(
            warehouse,
            resolved.filter(
                F.col("request_id").between(start, min(start + batch_size - 1, max_id))
            ),
        )


def quarantine_requests(
    warehouse: Warehouse,
    rejected: DataFrame,
    reason: str,
    extent: Mapping | None = None,
) -> None:
    """Append deduplicated rejected requests to `rejected_requests`, with their `reason` column and raw body."""
    rows = rejected.selectExpr(
        "request_id", "endpoint", f"{reason} AS reason", "body", "received_at"
    )
    warehouse["rejected_requests"].append_new(rows, ["request_id"], extent)


def validate_webhooks(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Deduplicate logged webhooks, parse them into action requests and quarantine the rejected ones."""
    is_rejected = F.col("reject_reason").isNotNull()
    deduplicated = signals.filter_webhooks(requests).drop("signature").distinct()
    parsed = signals.parse_webhook_bodies(deduplicated).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    parsed = materialize(parsed, "webhooks")
    quarantine_requests(warehouse, parsed.filter(is_rejected), "reject_reason")
    return parsed.drop("body")
