"""Rate-limited external service calls from Spark tasks, made once per row, with failures captured as data.

Spark discards the output of a failed job, but external calls cannot be rolled back. Completed calls are
therefore staged as they finish, then upserted into the call log. A restart first recovers the records
staged by the interrupted run.

On a mounted file system each task writes a journal, so only in-flight calls can be repeated. Python
tasks cannot access other storage with Spark's configuration and credentials, so there the calls run in
short batches (waves), each committed by Spark's own writer. A crash then repeats at most one wave.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.models.journal import Journal
from leadloom.operators.relational import with_position
from leadloom.session import materialize, scratch_scope
from leadloom.sources import filesystem
from leadloom.sources.tables import JSON_OPTIONS, Table

Client = Callable[[str], str | int]

_RECORD_DDL = "key STRING, row STRING, reply STRING, error STRING"
_RECORD_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("key", "row", "reply", "error"), pa.string())
)

# Maximum growth factor between consecutive waves, and the size of the partitions their calls are read from.
_WAVE_GROWTH, _CALLS_PER_PARTITION = 4, 50_000


def format_exception_message(exc: BaseException) -> str:
    """Return the exception's message, or its class name if the message is empty."""
    return _replace_unencodable_chars(str(exc)) or type(exc).__name__


def _replace_unencodable_chars(text: str) -> str:
    return text.encode(errors="replace").decode()


@dataclass(frozen=True)
class CallLog:
    """A call log backed by a keyed `table`. `finish` adds its remaining columns to rows with `reply` and `error`."""

    table: Table
    finish: Callable[[DataFrame], DataFrame] = lambda calls: calls

    def pending(self, df: DataFrame, retry_failed: bool) -> DataFrame:
        """Return the rows not yet logged, deduplicated by key. With `retry_failed`, include those logged as failed."""
        self.adopt_notes()
        self.table.make_room()
        key_cols = list(self.table.layout.key)
        logged_calls = self.table.read_keys_of(df)
        completed_calls = (
            logged_calls.filter(F.col("error").isNull())
            if retry_failed
            else logged_calls
        )
        return df.dropDuplicates(key_cols).join(
            completed_calls.select(key_cols), key_cols, "left_anti"
        )

    def adopt_notes(self) -> DataFrame:
        """Upsert and return the calls staged since the table was last written."""
        spark = self.table.spark
        staging_path = self.table.staging_path()
        if (
            not filesystem.exists(spark, staging_path)
            or not filesystem.get_disk_usage(spark, staging_path).files
        ):
            return self.table.last_batch().limit(0)
        reader = spark.read.schema(_RECORD_DDL).options(
            recursiveFileLookup=True, mode="DROPMALFORMED"
        )
        staged_calls = reader.json(filesystem.escape_glob(staging_path)).dropDuplicates(
            ["key"]
        )
        input_schema = StructType(
            [
                field
                for field in self.table.schema
                if field.name not in ("reply", "error")
            ]
        )
        calls = staged_calls.withColumn(
            "row", F.from_json("row", input_schema, JSON_OPTIONS)
        ).select("row.*", "reply", "error")
        return self.table.upsert(self.finish(calls))


@dataclass(frozen=True)
class Service:
    """A remote or in-process service that takes a string and returns a string or a status code.

    name: identifies the service in its call log tables.
    connect: factory for a client function that makes one call. Each client is used by one thread at a time.
    calls_per_second: maximum calls started per second across all tasks; None for no rate limit.
    concurrency: maximum in-flight calls; None for one per core. Above the core count, tasks use threads.
    retry_failed: whether to retry calls that are logged as failed.
    timeout_seconds: how long to wait for a response before failing the call; None to wait indefinitely.
    wave_seconds: target duration of a wave, where waves are used. With 0, the wave size equals the concurrency.
    """

    name: str
    connect: Callable[[], Client]
    calls_per_second: float | None = None
    concurrency: int | None = None
    retry_failed: bool = False
    timeout_seconds: float | None = None
    wave_seconds: float = 20

    def with_default_timeout(self, seconds: float) -> Service:
        """Return a copy of this service with the given timeout, unless one is already set."""
        return replace(self, timeout_seconds=self.timeout_seconds or seconds)

    def call(self, df: DataFrame, message_col: str, log: CallLog) -> DataFrame:
        """Send `message_col` for each row pending in `log`. Log and return those rows with their reply or error."""
        spark = df.sparkSession
        key_cols = log.table.layout.key
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = min(self.concurrency or num_cores, num_cores)
        key_json, row_json = (
            F.to_json(F.struct(*cols), JSON_OPTIONS) for cols in (key_cols, df.columns)
        )
        pending = log.pending(df, self.retry_failed)
        calls = pending.select(
            key_json.alias("key"),
            row_json.alias("row"),
            F.col(message_col).alias("message"),
        )

        staging_dir = f"{log.table.staging_path()}/{uuid.uuid4().hex}"
        if mounted_dir := filesystem.make_mounted_folder(spark, staging_dir):
            self._call_with_journals(calls, mounted_dir, num_tasks)
        else:
            with scratch_scope(spark):
                self._call_in_waves(calls, staging_dir, num_tasks)
        logged_calls = log.adopt_notes()
        filesystem.remove_own(spark, staging_dir)
        return logged_calls

    def _call_with_journals(
        self, calls: DataFrame, staging_dir: str, num_tasks: int
    ) -> None:
        """Run all calls in one job, journaling each as it completes. A retried task skips its journaled calls."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            journal = Journal(f"{staging_dir}/{TaskContext.get().partitionId()}")
            completed_keys = {record["key"] for record in journal.records()}
            pending = (
                call
                for batch in batches
                for call in batch.to_pylist()
                if call["key"] not in completed_keys
            )
            self._work_off(pending, journal.add, num_tasks)
            yield from ()

        calls.repartition(num_tasks, "key").mapInArrow(
            process_partition, "nothing INT"
        ).write.format("noop").mode("append").save()

    def _call_in_waves(
        self, calls: DataFrame, staging_dir: str, num_tasks: int
    ) -> None:
        """Run one job per wave, sizing each wave from the duration of the previous one."""
        position = F.col("position")
        partition = F.expr(f"position DIV {_CALLS_PER_PARTITION}")
        numbered_calls = materialize(
            with_position(calls, [F.asc("key")]).withColumn("part", partition),
            "calls",
            "part",
        )
        first = 1
        total = numbered_calls.count()
        max_in_flight = self.concurrency or num_tasks
        wave_size = max_in_flight
        while first <= total:
            last = first + wave_size - 1
            start_time = time.monotonic()
            partition_filter = F.col("part").between(
                first // _CALLS_PER_PARTITION, last // _CALLS_PER_PARTITION
            )
            self._call_wave(
                numbered_calls.filter(partition_filter & position.between(first, last)),
                f"{staging_dir}/{first}",
                num_tasks,
            )
            growth_factor = min(
                self.wave_seconds / (time.monotonic() - start_time), _WAVE_GROWTH
            )
            first = last + 1
            wave_size = max(int(wave_size * growth_factor), max_in_flight)

    def _call_wave(self, calls: DataFrame, path: str, num_tasks: int) -> None:
        """Run one wave of calls and commit the results. A failure to connect is raised only after the commit."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = []
            try:
                self._work_off(
                    (call for batch in batches for call in batch.to_pylist()),
                    records.append,
                    num_tasks,
                )
            except Exception as exc:
                records.append({"error": format_exception_message(exc)})
            yield pa.RecordBatch.from_pylist(records, _RECORD_ARROW_SCHEMA)

        task_errors = Observation()
        is_call = F.col("key").isNotNull()
        results = calls.repartition(num_tasks).mapInArrow(
            process_partition, _RECORD_DDL
        )
        results.observe(
            task_errors, F.min(F.when(~is_call, F.col("error"))).alias("reason")
        ).filter(is_call).write.json(path)
        if reason := task_errors.get["reason"]:
            raise ConnectionError(f"the calls to {self.name} stopped: {reason}")

    def _work_off(
        self, calls: Iterator[dict], record_call: Callable[[dict], None], num_tasks: int
    ) -> None:
        """Execute and record one task's calls within its share of the concurrency and rate limits."""
        num_threads = (self.concurrency or num_tasks) // num_tasks
        min_interval = num_tasks / self.calls_per_second if self.calls_per_second else 0
        input_lock, output_lock, next_call_time = (
            threading.Lock(),
            threading.Lock(),
            time.monotonic() + min_interval,
        )

        def get_next_call() -> dict | None:
            nonlocal next_call_time
            with input_lock:
                if (call := next(calls, None)) and min_interval:
                    time.sleep(max(next_call_time - time.monotonic(), 0))
                    next_call_time = time.monotonic() + min_interval
                return call

        def run_worker(_thread_index: int) -> None:
            client = None
            for call in iter(get_next_call, None):
                client = client or self.connect()
                message = call.pop("message")
                try:
                    response = (
                        _call_with_timeout(self.timeout_seconds, client, message)
                        if self.timeout_seconds
                        else client(message)
                    )
                    call["reply"] = (
                        str(response)
                        if isinstance(response, int)
                        else _replace_unencodable_chars(response.strip())
                    )
                except BaseException as exc:
                    call["error"] = format_exception_message(exc)
                    client = None if isinstance(exc, _CallTimeoutError) else client
                with output_lock:
                    record_call(call)

        with ThreadPoolExecutor(num_threads) as pool:
            list(pool.map(run_worker, range(num_threads)))


class _CallTimeoutError(TimeoutError):
    """Raised when a call times out. The client may still be processing the call, so it is not reused."""


def _call_with_timeout(seconds: float, client: Client, message: str) -> str | int:
    future = Future()

    def run_call() -> None:
        try:
            future.set_result(client(message))
        except BaseException as exc:
            future.set_exception(exc)

    threading.Thread(target=run_call, daemon=True).start()
    if not wait([future], seconds).done:
        raise _CallTimeoutError(f"no answer within {seconds:g} seconds")
    return future.result()
