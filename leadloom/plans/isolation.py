"""Action handlers with failure isolation, so that an exception fails only the requests that caused it.

Prefer `make_conditional_handler`, `make_per_request_handler` or `make_bulk_handler` for handlers that can fail:
they take a single pass however many requests fail. If any other handler raises, its batch is bisected with dry
runs to find the failing requests, and the rest are retried together. Each dry run is a Spark job but writes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null
from leadloom.models.services import format_exception_message
from leadloom.operators.relational import with_position
from leadloom.plans.causes import bisect_failures
from leadloom.session import cached, materialize
from leadloom.sources.tables import MAX_UNSHUFFLED_ROWS
from leadloom.sources.warehouse import Warehouse

log = logging.getLogger("leadloom")

# A typical batch size for CRM bulk endpoints.
REQUESTS_PER_CALL = 100

# Whether this thread's handler is in a dry run, where rows are computed but not written.
_in_trial_run = ContextVar("on_trial", default=False)


class PartialResult(NamedTuple):
    """The rows a handler wrote, plus the `request_id` and `error` of each failed request."""

    written: DataFrame
    failures: DataFrame


class HandlerOutcome(NamedTuple):
    """A handler's `written` rows and `failures`, accumulated over all attempts at a batch.

    `outage` holds the exception if the handler fails regardless of input. All requests then count as failed.
    """

    written: list[DataFrame]
    failures: list[DataFrame]
    outage: Exception | None = None


class WarehouseError(RuntimeError):
    """A warehouse write failure not caused by any request. A stream stops and later retries the batch."""


# A handler takes the resolved requests that list its action and returns the rows it wrote. It must be
# idempotent: replaying any of those requests leaves its table unchanged.
Handler = Callable[[Warehouse, DataFrame], DataFrame | PartialResult]
Store = Callable[[Warehouse, DataFrame], DataFrame]

# Runs a handler on a subset of requests and returns the exception raised, if any.
_Attempt = Callable[..., Exception | None]


def make_conditional_handler(condition: Column, error: str, store: Store) -> Handler:
    """Build a handler that stores the requests meeting `condition` and fails the rest with `error`."""
    error_col = F.when(~fill_null(condition, False), error)
    return lambda warehouse, resolved: _store_successful(
        warehouse, resolved.withColumn("_error", error_col), store
    )


def make_per_request_handler(
    action_fn: Callable[[dict], object], store: Store
) -> Handler:
    """Build a handler that calls `action_fn` on each request dict in Spark tasks and stores the successful requests.

    An exception fails only that request. Outcomes are materialized before anything is stored, so the
    written rows and reported outcomes stay consistent even if `action_fn` is non-deterministic.
    """
    return make_bulk_handler(lambda requests: action_fn(*requests), store, size=1)


def make_bulk_handler(
    action_fn: Callable[[list[dict]], object],
    store: Store,
    size: int = REQUESTS_PER_CALL,
) -> Handler:
    """Like `make_per_request_handler`, for an `action_fn` that processes up to `size` requests atomically.

    A failing batch is bisected within its task, so a bad request costs up to 2 * log2(`size`) calls and no Spark
    job. If `action_fn` raises the same error for an empty list, it is considered down and the whole batch fails.
    """

    def try_action(requests: tuple[dict, ...]) -> str | None:
        try:
            action_fn([dict(request) for request in requests])
        except Exception as exc:
            return format_exception_message(exc)
        return None

    def run_with_bisection(
        requests: tuple[dict, ...], skip_outage_check: bool = False
    ) -> list[str | None]:
        error = try_action(requests)
        if (
            error is None
            or len(requests) == 1
            or not skip_outage_check
            and try_action(()) == error
        ):
            return [error] * len(requests)
        mid = len(requests) // 2
        return run_with_bisection(
            requests[:mid], skip_outage_check=True
        ) + run_with_bisection(requests[mid:], skip_outage_check=True)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                error
                for requests in batched(batch.to_pylist(), size)
                for error in run_with_bisection(requests)
            ]
            yield batch.append_column("_error", pa.array(errors, pa.string()))

    def handle(warehouse: Warehouse, resolved: DataFrame) -> PartialResult:
        schema = resolved.withColumn("_error", F.lit(None).cast("string")).schema
        return _store_successful(
            warehouse,
            materialize(resolved.mapInArrow(process_batches, schema), "attempts"),
            store,
        )

    return handle


def write_rows(write: Callable[[DataFrame], DataFrame], df: DataFrame) -> DataFrame:
    """Write a handler's rows to the warehouse, distinguishing data errors from storage errors.

    Evaluation is lazy, so both kinds surface during the write. After a failure, `df` is evaluated separately
    to raise any data error. `WarehouseError` is raised only if that succeeds and the retried write still fails.
    """
    if _in_trial_run.get():
        df.write.format("noop").mode("append").save()
        return df
    try:
        return write(df)
    except Exception:
        log.debug("a handler's write failed", exc_info=True)
    with cached(df):
        try:
            return write(df)
        except Exception as exc:
            raise WarehouseError(format_exception_message(exc)) from exc


def run_isolated(
    handle: Handler, warehouse: Warehouse, requests: DataFrame
) -> HandlerOutcome:
    """Run a handler, isolating failed requests. Report an outage if an empty batch raises the same error."""
    outcome = HandlerOutcome([], [])

    def try_batch(batch: DataFrame, dry_run: bool = False) -> Exception | None:
        token = _in_trial_run.set(dry_run)
        try:
            result = handle(warehouse, batch)
        except WarehouseError:
            raise
        except Exception as exc:
            return exc
        finally:
            _in_trial_run.reset(token)
        if dry_run:
            return None
        if isinstance(result, PartialResult):
            outcome.failures.append(result.failures.select("request_id", "error"))
            result = result.written
        outcome.written.append(result)
        return None

    if batch_exc := try_batch(requests):
        log.warning(
            "a handler failed on its batch: %s", _extract_error_message(batch_exc)
        )
        if (
            empty_batch_exc := try_batch(requests.limit(0), dry_run=True)
        ) and _extract_error_message(empty_batch_exc) == _extract_error_message(
            batch_exc
        ):
            return HandlerOutcome(
                [],
                [
                    requests.select(
                        "request_id",
                        F.lit(_extract_error_message(batch_exc)).alias("error"),
                    )
                ],
                batch_exc,
            )
        outcome.failures.extend(
            _isolate_failures_and_retry(try_batch, requests, batch_exc)
        )
    return outcome


def _store_successful(
    warehouse: Warehouse, results: DataFrame, store: Store
) -> PartialResult:
    is_failed = F.col("_error").isNotNull()
    failures = results.filter(is_failed).select(
        "request_id", F.col("_error").alias("error")
    )
    return PartialResult(
        store(warehouse, results.filter(~is_failed).drop("_error")), failures
    )


def _isolate_failures_and_retry(
    try_batch: _Attempt, requests: DataFrame, batch_exc: Exception
) -> Iterator[DataFrame]:
    """Find failing requests with dry runs, yield them with their errors, and retry the rest as one batch.

    If the retry fails too, for example on a batch size limit, the rest are processed in smaller batches.
    """
    is_failed = F.col("_error").isNotNull()
    for dry_run in (True, False):
        results = _with_errors(partial(try_batch, dry_run=dry_run), requests, batch_exc)
        yield results.filter(is_failed).select(
            "request_id", F.col("_error").alias("error")
        )
        requests = results.filter(~is_failed).drop("_error")
        if not (dry_run and (batch_exc := try_batch(requests))):
            return


def _with_errors(
    try_batch: _Attempt, requests: DataFrame, batch_exc: Exception
) -> DataFrame:
    """Bisect the batch and add an `_error` column, set for each request that fails on its own."""
    numbered = with_position(requests, [F.asc("request_id")])

    def try_range(start: int, stop: int) -> str | None:
        batch = numbered.filter(f"position > {start} AND position <= {stop}").drop(
            "position"
        )
        exc = try_batch(
            batch.coalesce(1) if stop - start <= MAX_UNSHUFFLED_ROWS else batch
        )
        return exc and _extract_error_message(exc)

    with cached(numbered):
        errors = bisect_failures(
            try_range, numbered.count(), _extract_error_message(batch_exc)
        )
    positions = pa.array([index + 1 for index in errors], pa.int64())
    error_table = pa.table(
        {"position": positions, "_error": pa.array(errors.values(), pa.string())}
    )
    return numbered.join(
        requests.sparkSession.createDataFrame(error_table), "position", "left"
    ).drop("position")


def _extract_error_message(exc: Exception) -> str:
    """Return the handler's original error message, without Spark's task failure wrapper."""
    if isinstance(exc, PythonException):
        exc_type, _, message = str(exc).strip().splitlines()[-1].partition(": ")
        return message or exc_type
    if (
        isinstance(exc, PySparkException)
        and exc.getCondition() == "USER_RAISED_EXCEPTION"
    ):
        return exc.getMessageParameters()["errorMessage"] or format_exception_message(
            exc
        )
    return format_exception_message(exc)
