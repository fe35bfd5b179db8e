"""Streaming jobs that dispatch incoming requests to action handlers.

A request's receipt is committed after its actions have run and records their results. Requests that
already have a receipt are skipped. Failures are isolated: a handler that fails on one request does not
block its other requests, the other handlers or the stream.

These jobs write to the same tables, so only one may run per warehouse at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.operators import actions, signals
from leadloom.plans.dispatch import (
    HANDLERS,
    quarantine_requests,
    run_handlers,
    store_alerts,
    with_failures,
)
from leadloom.plans.isolation import Handler
from leadloom.session import cached, measured, run_concurrently, started
from leadloom.sources.tables import Table
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.frontier import IdRangeTracker
from leadloom.streaming.runner import start

# Target requests per task, with at most one task per core. Handlers need no shuffle for a single-task batch.
REQUESTS_PER_TASK = 4000


def dispatch_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    pools_df: DataFrame,
    secret: str | None,
    handlers: Mapping[str, Handler] = HANDLERS,
    every: str | None = None,
) -> StreamingQuery:
    """Dispatch webhook events and direct calls in a single stream."""
    screened_df = signals.screen_webhooks(requests, secret).unionByName(
        signals.screen_direct_calls(requests)
    )
    return start(
        warehouse,
        "requests",
        _resolve_requests(screened_df, pools_df),
        _make_batch_processor(warehouse, handlers),
        every,
    )


def dispatch_webhooks(
    warehouse: Warehouse,
    requests: DataFrame,
    pools_df: DataFrame,
    secret: str | None,
    handlers: Mapping[str, Handler] = HANDLERS,
    every: str | None = None,
) -> StreamingQuery:
    """Verify, validate and dispatch webhook events. Without a `secret`, signatures are not checked."""
    resolved_df = _resolve_requests(signals.screen_webhooks(requests, secret), pools_df)
    return start(
        warehouse,
        "webhooks",
        resolved_df,
        _make_batch_processor(warehouse, handlers),
        every,
    )


def dispatch_direct_calls(
    warehouse: Warehouse,
    requests: DataFrame,
    pools_df: DataFrame,
    handlers: Mapping[str, Handler] = HANDLERS,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and dispatch unsigned calls to the general and single-action endpoints."""
    resolved_df = _resolve_requests(signals.screen_direct_calls(requests), pools_df)
    return start(
        warehouse,
        "direct-calls",
        resolved_df,
        _make_batch_processor(warehouse, handlers),
        every,
    )


def dispatch_queue(
    warehouse: Warehouse,
    requests: DataFrame,
    pools_df: DataFrame,
    handlers: Mapping[str, Handler] = HANDLERS,
    every: str | None = None,
) -> StreamingQuery:
    """Dispatch internal action requests and record each action's result in `action_outcomes`."""
    outcomes_table = warehouse["action_outcomes"]
    build_outcomes = partial(actions.outcomes, known=tuple(handlers))
    id_tracker = IdRangeTracker(outcomes_table)

    def write_batch(batch: DataFrame) -> None:
        with _filter_unprocessed(outcomes_table, id_tracker, batch) as (
            resolved_df,
            extent,
            _,
        ):
            _run_handlers(
                warehouse, handlers, resolved_df, extent, outcomes_table, build_outcomes
            )

    return start(
        warehouse,
        "action-queue",
        actions.resolve_requests(requests, pools_df),
        write_batch,
        every,
    )


def _resolve_requests(screened_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Resolve screened requests into action requests. Rejected requests have no actions and retain their body."""
    is_accepted = signals.is_accepted()
    requests_df = screened_df.drop("signature").withColumns(
        {
            "requested_at": F.col("received_at"),
            "action_type": F.when(is_accepted, F.col("action_type")),
            "body": F.when(~is_accepted, F.col("body")),
        }
    )
    return actions.resolve_requests(requests_df, pools_df)


def _make_batch_processor(
    warehouse: Warehouse, handlers: Mapping[str, Handler]
) -> Callable[[DataFrame], None]:
    return partial(
        _process_batch,
        warehouse,
        handlers,
        IdRangeTracker(warehouse["request_receipts"], warehouse["rejected_requests"]),
    )


def _process_batch(
    warehouse: Warehouse,
    handlers: Mapping[str, Handler],
    id_tracker: IdRangeTracker,
    batch: DataFrame,
) -> None:
    """Run actions for accepted requests, quarantine rejected ones, and write a receipt for every request."""
    receipts_table = warehouse["request_receipts"]
    is_accepted = signals.is_accepted()

    def build_receipts(handled_df: DataFrame) -> DataFrame:
        return actions.with_action_results(handled_df, tuple(handlers)).withColumn(
            "lead_id", F.when(is_accepted, F.col("lead_id"))
        )

    with _filter_unprocessed(receipts_table, id_tracker, batch.distinct()) as (
        resolved_df,
        extent,
        overlap_extent,
    ):
        quarantine = partial(
            quarantine_requests,
            warehouse,
            resolved_df.filter(~is_accepted),
            "status",
            overlap_extent,
        )
        _run_handlers(
            warehouse,
            handlers,
            resolved_df,
            extent,
            receipts_table,
            build_receipts,
            quarantine=quarantine,
        )


def _run_handlers(
    warehouse: Warehouse,
    handlers: Mapping[str, Handler],
    resolved_df: DataFrame,
    extent: dict,
    receipts_table: Table,
    build_receipts: Callable[[DataFrame], DataFrame],
    **extra_steps: Callable[[], None],
) -> None:
    """Run the handlers and any extra steps concurrently, then commit the receipts from `build_receipts`.

    Built-in handlers never reject a request, so their receipts are written optimistically while they run and
    committed afterwards. If a handler does fail, the receipts are rewritten.
    """
    steps = {
        "handlers": partial(
            run_handlers, warehouse, resolved_df, _bind_extent(extent, handlers)
        ),
        **extra_steps,
    }
    with started(
        warehouse.spark, lambda: run_concurrently(warehouse.spark, steps)["handlers"]
    ) as handlers_future:

        def all_succeeded() -> bool:
            return not any(
                result.failures for result in handlers_future.result().values()
            )

        all_built_in = all(
            handler in HANDLERS.values() for handler in handlers.values()
        )
        if not (
            all_built_in
            and receipts_table.upsert_if(
                all_succeeded, build_receipts(with_failures(resolved_df, {})), extent
            )
        ):
            receipts_table.upsert(
                build_receipts(with_failures(resolved_df, handlers_future.result())),
                extent,
            )


def _bind_extent(extent: dict, handlers: Mapping[str, Handler]) -> dict[str, Handler]:
    """Return the handlers with the batch's `extent` bound to `store_alerts`, to avoid recomputing it.

    The full extent is required because a handler retried within a batch must see its own earlier writes.
    """
    bound_store_alerts = partial(store_alerts, extent=extent)
    return {
        action: bound_store_alerts if handler is store_alerts else handler
        for action, handler in handlers.items()
    }


@contextmanager
def _filter_unprocessed(
    receipts_table: Table, id_tracker: IdRangeTracker, batch: DataFrame
) -> Iterator[tuple[DataFrame, dict, dict]]:
    """Yield the cached requests that have no receipt, the batch's extent, and its overlap with earlier batches.

    The source is read once. The same pass collects the weekly partitions and id range used to prune the receipts scan.
    """
    with measured(batch, **receipts_table.extent("request_id")) as (
        incoming_df,
        extent,
    ), id_tracker.passing(extent) as overlap_extent:
        num_tasks = min(
            extent["size"] // REQUESTS_PER_TASK + 1,
            batch.sparkSession.sparkContext.defaultParallelism,
        )
        unprocessed_df = receipts_table.unseen(
            incoming_df, ["request_id"], overlap_extent
        )
        with nullcontext() if unprocessed_df is incoming_df else cached(unprocessed_df):
            yield unprocessed_df.coalesce(num_tasks), extent, overlap_extent
