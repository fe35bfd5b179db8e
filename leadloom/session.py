"""SparkSession setup and helpers for scratch directories, caching and concurrent writes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leadloom.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Maximum number of values in an IN filter that a Parquet scan uses for page-level skipping.
KEYS_PER_FILTER = 64

# Thread-local property holding the current scratch scope's directory. Child threads inherit it.
_SCOPE = "leadloom.scratchScope"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits partitions with skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are expensive to parse and encode, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has min/max statistics, so time range filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_FILTER),
    # The default batch of 10,000 vectors is far larger than the CPU cache.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying defaults for options not set by the cluster or `settings`.

    The defaults affect performance only, not results. Omit `master` when using spark-submit.
    """
    builder = SparkSession.builder.appName("leadloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create a directory shared by all executors, deleted when its `scratch_scope` or the application ends.

    The directory is created under `spark.checkpoint.dir`. That setting is optional only in local mode,
    where all tasks share the system temp directory.
    """
    sc = spark.sparkContext
    name = f"leadloom-{label}-{uuid.uuid4().hex}"
    if scope_dir := sc.getLocalProperty(_SCOPE):
        return filesystem.make_folder(spark, f"{scope_dir}/{name}")
    root_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder shared by the whole cluster"
            )
        root_dir = f"file:{tempfile.gettempdir()}"
    return filesystem.make_folder(spark, f"{root_dir}/{name}", temporary=True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch directories created in the block under a new parent directory that is deleted on exit."""
    sc = spark.sparkContext
    scope_dir = scratch_path(spark, "scope")
    outer_scope_dir = sc.getLocalProperty(_SCOPE)
    sc.setLocalProperty(_SCOPE, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, outer_scope_dir)
        filesystem.remove_own(spark, scope_dir)


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to scratch space and read it back, so it is computed once and survives executor loss."""
    path = f"{scratch_path(df.sparkSession, label)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across multiple writes and unpersist it on exit. Lost blocks are recomputed."""
    with measured(df):
        yield df


@contextmanager
def measured(df: DataFrame, **aggregates: Column) -> Iterator[tuple[DataFrame, dict]]:
    """Like `cached`, but also yield the values of `aggregates`, observed while populating the cache."""
    df.persist()
    try:
        observation = Observation()
        metrics = [expr.alias(name) for name, expr in aggregates.items()]
        # Populate the cache eagerly; otherwise concurrent writers would each compute the missing blocks.
        (df.observe(observation, *metrics) if metrics else df).select().write.format(
            "noop"
        ).mode("append").save()
        yield df, observation.get if metrics else {}
    finally:
        df.unpersist()


@contextmanager
def started[T](spark: SparkSession, step: Callable[[], T]) -> Iterator[Future[T]]:
    """Run the Spark actions in `step` on a background thread, yield the future and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(step))


def run_concurrently[T](
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results by name.

    All steps finish before any error is raised. Multiple failures are raised as an `ExceptionGroup`.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if len(failures) > 1:
        raise ExceptionGroup(f"failed: {', '.join(failures)}", list(failures.values()))
    return {name: future.result() for name, future in futures.items()}
