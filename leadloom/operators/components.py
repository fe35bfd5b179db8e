"""Connected components of a graph with integer node ids.

Uses alternating large-star and small-star steps (Kiveris et al., 2014), which converge in a roughly
logarithmic number of iterations even for long chains. Each edge connects a `high` id to a `low` id.
At convergence, every node points directly to its root, the minimum id in its component.

The small-star step takes one shuffle: edges are partitioned by `high`, and each task replaces its
local components with stars. A star has one edge per high id, so each task emits about one edge per
node regardless of its degree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.relational import skew_join
from leadloom.session import materialize

EDGE_SCHEMA = "high BIGINT, low BIGINT"

# Number of Arrow batches a task reduces to stars at a time: about a million edges.
SHORTCUT_BATCHES = 100


def connect(edges: DataFrame) -> DataFrame:
    """Compute connected components, returning one edge from each non-root id (`high`) to its root (`low`)."""
    return merge_stars(edges.mapInArrow(_reduce_to_stars, EDGE_SCHEMA))


def merge_stars(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges that each task has already reduced with `compute_star_edges`."""
    while True:
        edges = materialize(_small_star(edges), "links")
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges)


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Compute connected components in memory. Edges are a 2 x N array with high ids in row 0 and low ids in row 1."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([ids, ids[parents]])[:, ids != ids[parents]]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by the numeric `key`."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        keys = rows[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        yield rows[:last_key_start]
        carryover = [rows[last_key_start:]]
    yield from carryover


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum id in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbours to the minimum id in their task-local component."""
    partitioned = edges.repartition("high").sortWithinPartitions("high")
    return partitioned.mapInArrow(
        lambda batches: _reduce_to_stars(rebatch_by_key(batches, "high")), EDGE_SCHEMA
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("downward", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("downward").alias("downward"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("downward") == 1) & (F.col("links") > 1)).isEmpty()


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to stars in bounded groups of batches, preserving connectivity."""
    for group in batched(batches, SHORTCUT_BATCHES):
        high, low = compute_star_edges(np.array(pa.concat_batches(list(group)).columns))
        yield pa.record_batch({"high": high, "low": low})
