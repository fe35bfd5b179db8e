"""Spherical k-means clustering of passages into cells, and approximate search that probes only the nearest cells.

This is an inverted file (IVF) index as described by Jégou, Douze and Schmid (2011), with exact
similarities within the probed cells. Vectors are rows with a unique `id` and a valid `embedding`.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.vectors import max_abs
from leadloom.operators.centres import MAX_BROADCAST_CENTRES, Centroids
from leadloom.operators.relational import (
    broadcast_if_small,
    top_n_rows,
    top_per_key,
    with_column_computed_once,
    with_position,
)
from leadloom.operators.similarity import find_nearest, find_nearest_in_cells
from leadloom.session import materialize

# Number of k-means iterations after seeding, enough to give usable centroids for an index.
INITIAL_KMEANS_ITERATIONS = 3

# Clustering has converged when at most this fraction of vectors has another centroid that is closer by this margin.
UNSETTLED_SHARE, MARGIN = 0.04, 0.001

# Lower bound on the default nprobe, which is otherwise the square root of the number of cells.
MIN_DEFAULT_NPROBE = 8

# Cells larger than this multiple of the typical size are checked for duplicate vectors.
SWOLLEN_FACTOR = 10

# Similar cells are searched together as a region. These set the maximum region size and the target regions per core.
MAX_REGION_MEMBERS, REGIONS_PER_CORE = 131_072, 3


def initialize_centroids(
    vectors: DataFrame, iterations: int = INITIAL_KMEANS_ITERATIONS
) -> Centroids:
    """Fit sqrt(n) centroids for n vectors, numbered from 0. Each iteration scans all vectors."""
    centroids = _select_seed_centroids(vectors)
    for _ in range(iterations):
        previous_centroids = centroids
        centroids = centroids.moved(vectors)
        previous_centroids.release()
    return centroids


def refine_centroids(
    vectors: DataFrame, centroids: Centroids
) -> tuple[DataFrame, Centroids]:
    """Run k-means until convergence, scanning all vectors once per iteration.

    Returns the assignments (`id`, `cell` and `similarity` to that cell's centroid) and the centroids.
    Each centroid is exactly the mean of its assigned unit vectors. An iteration that does not converge
    raises the mean similarity by at least `UNSETTLED_SHARE * MARGIN`, which guarantees termination.
    """
    updated_centroids = centroids.moved(vectors)
    while True:
        unconverged_fraction, next_centroids = centroids.advance(
            vectors, updated_centroids, MARGIN
        )
        if unconverged_fraction <= UNSETTLED_SHARE:
            next_centroids.release()
            return (
                centroids.review(vectors, updated_centroids).drop("best"),
                updated_centroids,
            )
        centroids.release()
        centroids = updated_centroids
        updated_centroids = next_centroids


def default_nprobe(cells: int) -> int:
    """Return the default number of cells to probe. It depends only on the index, never on the queries."""
    return max(math.ceil(math.sqrt(cells)), MIN_DEFAULT_NPROBE)


def search(
    queries: DataFrame,
    read_members: Callable[[DataFrame], DataFrame],
    centroids: Centroids,
    k: int,
    effort: int,
) -> DataFrame:
    """Find each query's `k` nearest neighbours in its `effort` (nprobe) nearest cells, with `similarity` and `rank`.

    `read_members` takes a DataFrame with a `cell` column and returns the members of those cells. A query's nearest
    cells tend to be close together, so it is routed to the few regions containing them rather than to each cell.
    """
    probes = materialize(
        centroids.with_nearest(
            queries.select("query_id", "embedding"), "query_id", effort
        ),
        "probes",
    )
    candidates = _drop_excess_duplicates(
        read_members(probes.select(F.explode("cells").alias("cell"))), centroids, k
    )
    num_regions = (
        REGIONS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    region_size = min(centroids.count**2 // num_regions, MAX_REGION_MEMBERS)
    cell_to_region = centroids.regions(region_size)
    region_probes = probes.withColumn(
        "region", F.explode(F.array_distinct(F.transform("cells", cell_to_region)))
    )
    region_probes = region_probes.withColumn(
        "cells", F.filter("cells", lambda cell: cell_to_region(cell) == F.col("region"))
    )
    return find_nearest_in_cells(
        region_probes,
        candidates.withColumn("region", cell_to_region(F.col("cell"))),
        k,
        region_size,
    )


def estimate_nprobe_for_recall(
    queries: DataFrame,
    members: DataFrame,
    centroids: Centroids,
    k: int,
    target_recall: float,
) -> int:
    """Estimate how many cells to probe for these queries to reach `target_recall` on their `k` nearest neighbours.

    Runs an exact search for the ground truth, then ranks each true neighbour's cell by its proximity to the query.
    """
    ground_truth = find_nearest(queries, members, k).select("query_id", "cell")
    cell_ranks = ground_truth.join(
        centroids.ranked(queries, centroids.count), ["query_id", "cell"]
    )
    return math.ceil(
        cell_ranks.agg(F.percentile("rank", target_recall)).first()[0] or 0
    )


def _drop_excess_duplicates(
    members: DataFrame, centroids: Centroids, k: int
) -> DataFrame:
    """Keep at most `k` copies of each vector in oversized cells, since clustering cannot split up duplicates.

    Results are unaffected: ties are broken by lowest ID, so only the first `k` identical vectors can be returned.
    """
    # With sqrt(n) cells for n members, the typical cell size equals the number of cells.
    oversized_cells = broadcast_if_small(
        centroids.table.filter(
            F.col("members") > SWOLLEN_FACTOR * centroids.count
        ).select("cell")
    )
    if oversized_cells.isEmpty():
        return members
    oversized_cell_members = members.join(oversized_cells, "cell", "semi").withColumn(
        "_vector", F.xxhash64("embedding")
    )
    pruned_members = materialize(
        top_per_key(oversized_cell_members, "_vector", [F.asc("id")], k).select(
            members.columns
        ),
        "thinned",
    )
    return members.join(oversized_cells, "cell", "anti").unionByName(pruned_members)


def _select_seed_centroids(vectors: DataFrame) -> Centroids:
    """Select seed vectors with distinct directions, in pseudo-random hash order. Only hashes are shuffled."""
    num_vectors = vectors.count()
    num_centroids = math.isqrt(num_vectors - 1) + 1 if num_vectors else 0
    quantized = F.transform(
        "embedding", lambda value: F.rint(value * F.col("_scale")).cast("int")
    )
    scaled = with_column_computed_once(vectors, "_scale", 1e5 / max_abs("embedding"))
    directions = scaled.groupBy(F.xxhash64(quantized).alias("direction")).agg(
        F.min("id").alias("id")
    )
    sort_order = [F.asc("direction")]
    if num_centroids <= MAX_BROADCAST_CENTRES:
        seed_ids = top_n_rows(directions, sort_order, num_centroids)
    else:
        seed_ids = with_position(directions, sort_order).filter(
            F.col("position") <= num_centroids
        )
    seeds = vectors.join(broadcast_if_small(seed_ids), "id").withColumnRenamed(
        "embedding", "centre"
    )
    return Centroids.of(
        seeds.withColumns(
            {"cell": (F.col("position") - 1).cast("int"), "members": F.lit(1)}
        ),
        num_centroids,
    )
