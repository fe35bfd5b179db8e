"""Compute the mean vector per key with a partial and a final aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.vectors import (
    iter_blocks,
    from_matrix,
    mark_group_starts,
    to_matrix,
    unit_matrix,
)


def mean_vectors(
    df: DataFrame, key: str, vector_col: str, unit: bool = False
) -> DataFrame:
    """Return the row count (`members`) and `mean` vector for each non-null `key`.

    With `unit`, each vector is L2-normalized first. Vectors are summed map-side before the
    shuffle, so even a heavily skewed key shuffles only one vector per task.
    """

    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts, sums in _sum_consecutive_keys(
            batches, unit_matrix if unit else to_matrix
        ):
            yield pa.record_batch(
                {key: keys, "members": counts, "mean": from_matrix(sums)}
            )

    sorted_df = df.select(key, F.lit(1).cast("long"), vector_col).sortWithinPartitions(
        key
    )
    schema = f"{key} {df.schema[key].dataType.simpleString()}, members BIGINT, mean ARRAY<DOUBLE>"
    return merge_partial_sums(sorted_df.mapInArrow(sum_by_key, schema))


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge (key, count, vector sum) rows into one (key, count, mean vector) row per key."""
    columns = partial_sums.columns

    def compute_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts, sums in _sum_consecutive_keys(batches, to_matrix):
            yield pa.record_batch(
                [keys, counts, from_matrix(sums / counts[:, None])], columns
            )

    return (
        partial_sums.repartition(columns[0])
        .sortWithinPartitions(columns[0])
        .mapInArrow(compute_means, partial_sums.schema)
    )


def _sum_consecutive_keys(
    batches: Iterator[pa.RecordBatch], as_matrix: Callable[[pa.Array], np.ndarray]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Sum the counts and vectors of each group of consecutive equal keys. A group may span multiple blocks."""
    pending_group = None
    for block in iter_blocks(batches):
        keys, counts, vectors = block.columns
        starts = np.flatnonzero(mark_group_starts(keys))
        keys = keys.take(starts)
        counts = np.add.reduceat(counts.to_numpy(), starts)
        sums = np.add.reduceat(as_matrix(vectors), starts)
        if pending_group and pending_group[0] == keys[:1]:
            counts[:1] += pending_group[1]
            sums[:1] += pending_group[2]
        elif pending_group:
            yield pending_group
        yield keys[:-1], counts[:-1], sums[:-1]
        pending_group = keys[-1:], counts[-1:], sums[-1:]
    if pending_group:
        yield pending_group
