"""Incrementally sync each lead's latest stage update to an external CRM, posting only changes.

A run processes only leads that have new events or whose last post failed, so its cost does not depend on
the size of the event table. Planned posts are persisted before they are sent. The next call resumes an
interrupted run with the same plan, skipping posts that already have a response.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.models.services import CallLog, Client, Service
from leadloom.operators.actions import ERROR, OK
from leadloom.operators.relational import latest_per_key
from leadloom.session import cached
from leadloom.sources.tables import Table
from leadloom.sources.warehouse import Warehouse

UNCHANGED, PENDING = "unchanged", "pending"

_EVENT_COLUMNS = ("lead_id", "event_id", "created_at", "request_id", "payload")
_RECENCY_COLUMNS = ("created_at", "request_id")
_RUNS = "crm-sync-runs"
_EVENTS_READ = "crm-sync-events"


def sync_crm(warehouse: Warehouse, crm: Service) -> dict:
    """Post each lead's latest record in `crm_events`, unless it matches the last payload the CRM accepted.

    `crm` receives JSON with the `lead_id` and the record as `properties`. A normal return counts as success.
    An exception fails only that post, which is retried on the next run. Results are logged to `crm_posts`, and
    the CRM's state is tracked in `crm_sync_state`. The report counts the leads processed in this run by status.
    """
    state = warehouse["crm_sync_state"]
    posts = warehouse["crm_posts"]
    run_checkpoint = warehouse.position(_RUNS)
    run = run_checkpoint.get() + 1
    if _read_run_rows(state, run).isEmpty():
        _plan_run(warehouse, run)

    pending = _read_run_rows(state, run).filter(F.col("status") == PENDING)
    message = F.to_json(
        F.struct("lead_id", F.parse_json("payload").alias("properties"))
    ).alias("message")
    _with_text_responses(crm).call(
        pending.select("run", "lead_id", "event_id", message), "message", CallLog(posts)
    )
    state.upsert(_with_post_results(pending, _read_run_rows(posts, run)))
    run_checkpoint.advance(run)

    counts = dict(_read_run_rows(state, run).groupBy("status").count().collect())
    return warehouse.report(
        "sync_crm", {"run": run, OK: 0, ERROR: 0, UNCHANGED: 0} | counts
    )


def get_sync_status(warehouse: Warehouse) -> DataFrame:
    """Return each lead's latest event, `status`, `error` and `accepted_event_id` for the last completed `run`."""
    run = warehouse.position(_RUNS).get()
    status = (
        F.when(F.col("run") < run, UNCHANGED).otherwise(F.col("status")).alias("status")
    )
    state = warehouse["crm_sync_state"].read()
    return state.select(
        F.lit(run).alias("run"),
        "lead_id",
        "event_id",
        status,
        "error",
        "accepted_event_id",
    )


def _read_run_rows(table: Table, run: int) -> DataFrame:
    """Read the rows written by the latest run. Files from other runs are pruned using their statistics."""
    return table.read(lambda df: df.filter(F.col("run") == run))


def _plan_run(warehouse: Warehouse, run: int) -> None:
    """Upsert the latest event of each lead with new events or a failed post, marked as pending or unchanged."""
    state = warehouse["crm_sync_state"]
    events = warehouse["crm_events"]
    event_checkpoint = warehouse.position(_EVENTS_READ)
    end_offset = events.next_number()
    failed = _read_run_rows(state, run - 1).filter(F.col("status") == ERROR)
    candidates = (
        events.read_since(event_checkpoint.get())
        .select(*_EVENT_COLUMNS)
        .union(failed.select(*_EVENT_COLUMNS))
    )
    with cached(latest_per_key(candidates, ["lead_id"], _RECENCY_COLUMNS)) as updates:
        existing = state.read_keys_of(updates).join(
            updates.select("lead_id"), "lead_id", "semi"
        )
        # A late-arriving event may be older than the one already stored.
        latest = latest_per_key(
            updates.union(existing.select(*_EVENT_COLUMNS)),
            ["lead_id"],
            _RECENCY_COLUMNS,
        )
        joined = latest.join(
            existing.select("lead_id", "accepted_event_id", "accepted_payload"),
            "lead_id",
            "left",
        )
        status = F.when(
            F.col("payload") == F.col("accepted_payload"), UNCHANGED
        ).otherwise(PENDING)
        state.upsert(joined.withColumns({"run": F.lit(run), "status": status}))
    event_checkpoint.advance(end_offset)


def _with_post_results(pending: DataFrame, posts: DataFrame) -> DataFrame:
    is_accepted = F.col("error").isNull()
    result_cols = {
        "status": F.when(is_accepted, OK).otherwise(ERROR),
        "accepted_event_id": F.when(is_accepted, F.col("event_id")).otherwise(
            F.col("accepted_event_id")
        ),
        "accepted_payload": F.when(is_accepted, F.col("payload")).otherwise(
            F.col("accepted_payload")
        ),
    }
    return (
        pending.drop("error")
        .join(posts.select("lead_id", "error"), "lead_id")
        .withColumns(result_cols)
    )


def _with_text_responses(crm: Service) -> Service:
    """Wrap the service to return string responses. It connects lazily, so a connection error counts as a failed post."""

    def connect() -> Client:
        get_client = cache(crm.connect)
        return lambda message: str(get_client()(message))

    return replace(crm, connect=connect, retry_failed=False)
