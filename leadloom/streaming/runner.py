"""Helpers for starting streaming queries that write micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadloom.session import scratch_scope
from leadloom.sources.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`, resuming from checkpoint `name`."""
    return start_with_batch_id(
        warehouse,
        name,
        stream_df,
        lambda batch_df, _batch_id: write_batch(batch_df),
        trigger_interval,
    )


def start_with_batch_id(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like `start`, but also pass the batch id (stable across replays). Delete this run's expired files after each batch."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)
        warehouse.retire()

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_and_clean_up)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .trigger(**trigger_options)
        .start()
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a shuffled micro-batch to the default parallelism to avoid writing hundreds of small files per table."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
