"""Readers for input tables, stored as `<table>.parquet` files or directories in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.sources import filesystem

INPUT_SCHEMAS = {
    "raw_leads": schemas.CRM_EXPORT,
    "lead_files": schemas.FILE,
    "transcript_files": schemas.DELIVERY,
    "stored_chunks": schemas.CHUNK,
    "search_requests": schemas.SEARCH_REQUEST,
    "signal_queries": schemas.SIGNAL_QUERY,
    "judge_replies": schemas.JUDGE_REPLY,
    "stored_scores": schemas.LEAD_SCORE,
    "routing_replies": schemas.ROUTING_REPLY,
    "action_queue": schemas.ACTION_REQUEST,
    "inbound_requests": schemas.INBOUND_REQUEST,
    "rep_pools": schemas.REP_POOL,
}

# Minimum bytes per partition, and the bytes per core at which a scan uses all cores without repartitioning.
MIN_SPREAD_BYTES = 200 << 10
MAX_SPREAD_BYTES = 8 << 20

BATCH_BYTES_PER_CORE = 128 << 20


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, or with `schema` for a custom table.

    Set `spread` when per-row processing is expensive. Spark scans a table of a few megabytes in one
    or two tasks, so this repartitions small tables across the cores. Large tables are unaffected.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schema or INPUT_SCHEMAS[name]).parquet(
        filesystem.escape_glob(path)
    )
    return _repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a stream, processing existing files first and then new files as they arrive.

    A backlog is processed in micro-batches sized to the cluster, so a failure replays only one batch.
    """
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a directory or glob. Braces turn a single file's name into a glob.
    pattern = (
        f"{name}.parquet"
        if filesystem.is_folder(spark, path)
        else f"{{{name}.parquet}}"
    )
    df = reader.parquet(f"{filesystem.escape_glob(str(data_dir))}/{pattern}")
    return _repartition_if_small(df, path) if spread else df


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    size_bytes = filesystem.get_disk_usage(spark, path).bytes
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // MIN_SPREAD_BYTES, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * MAX_SPREAD_BYTES
        else df
    )
