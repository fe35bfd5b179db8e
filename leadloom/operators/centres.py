"""Centroid operations: nearest-centroid assignment, k-means updates, cell grouping and convergence checks.

Small centroid sets are broadcast, so each step is a single scan of the vectors. Larger sets stay in
a DataFrame and the same steps run as tiled joins. Input vectors must have a unique `id` and a valid
`embedding`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.vectors import iter_blocks, cosine, from_matrix, unit_matrix
from leadloom.operators.relational import skew_join
from leadloom.operators.similarity import top_k_matches, find_nearest
from leadloom.operators.vector_means import merge_partial_sums, mean_vectors
from leadloom.session import materialize

# Maximum number of centroids to broadcast: about 100 MB at 384 dimensions.
MAX_BROADCAST_CENTRES = 32_768

# Iterations used to estimate the principal axis when splitting a group of centroids.
POWER_ITERATIONS = 8

# Broadcast payload: sorted cell ids and a matrix with one unit centroid vector per cell.
_Directions = tuple[np.ndarray, np.ndarray]


class Centroids(ABC):
    """A set of `count` centroids, exposed as a `table` of `cell`, `centre` and `members` (the cluster size)."""

    count: int
    table: DataFrame

    @staticmethod
    def of(df: DataFrame, max_count: int) -> Centroids:
        """Materialize the centroids in `df`, broadcasting them if the upper bound `max_count` is small enough."""
        df = df.select("cell", "members", "centre")
        if max_count > MAX_BROADCAST_CENTRES:
            return _JoinedCentroids(df)
        return _BroadcastCentroids(df.sparkSession, df.toArrow())

    def ranked(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the `k` nearest cells per `query_id`, one row each, with their `similarity` and `rank`."""
        candidates = self.table.select(
            F.col("cell").alias("id"), F.col("centre").alias("embedding")
        )
        return find_nearest(queries, candidates, k).withColumnRenamed("id", "cell")

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's nearest `cell`."""
        return (
            self.with_nearest(vectors, "id", 1)
            .withColumn("cell", F.get("cells", 0))
            .drop("cells")
        )

    def advance(
        self, vectors: DataFrame, updated: Centroids, tolerance: float
    ) -> tuple[float, Centroids]:
        """Measure convergence of the current assignments against `updated`, and run the next k-means update.

        Returns the fraction of unconverged vectors and the next centroids. A vector is unconverged if its
        similarity to another updated centroid exceeds that to its own by more than `tolerance`.
        """
        is_unconverged = (F.col("best") > F.col("similarity") + tolerance).cast("int")
        return self.review(vectors, updated).agg(F.avg(is_unconverged)).first()[
            0
        ] or 0.0, updated.moved(vectors)

    def regions(self, size: int) -> Callable[[Column], Column]:
        """Return a function that maps a cell to its region.

        A region is a group of similar cells with at most `size` members in total, or a single cell.
        When there are too many centroids to broadcast, each cell is large enough to be its own region.
        """
        return lambda cell: cell

    def release(self) -> None:
        """Free the cluster resources held by these centroids. They must not be used afterwards."""

    @abstractmethod
    def with_nearest(self, df: DataFrame, key: str, k: int) -> DataFrame:
        """Add a `cells` array with the `k` nearest cells. `key` must uniquely identify each row."""

    @abstractmethod
    def moved(self, vectors: DataFrame) -> Centroids:
        """Recompute each centroid as the mean of its assigned unit vectors, dropping empty cells."""

    @abstractmethod
    def review(self, vectors: DataFrame, updated: Centroids) -> DataFrame:
        """Return each `id` with its `cell`, its `similarity` to that cell's `updated` centroid, and the `best` to any."""


class _BroadcastCentroids(Centroids):
    def __init__(self, spark: SparkSession, rows: pa.Table):
        self._spark = spark
        self._rows = rows.sort_by("cell")
        self.count = len(self._rows)
        unit_centroids = unit_matrix(self._rows["centre"].combine_chunks())
        self._shared = self._spark.sparkContext.broadcast(
            (self._rows["cell"].to_numpy(), unit_centroids)
        )

    @property
    def table(self) -> DataFrame:
        return self._spark.createDataFrame(self._rows)

    def with_nearest(self, df: DataFrame, key: str, k: int) -> DataFrame:
        centroids_bc, k = self._shared, min(k, self.count)

        @F.arrow_udf("array<int>")
        def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cells, unit_centroids = centroids_bc.value
            for embeddings in iter_blocks(batches):
                _, nearest_idx, _ = top_k_matches(
                    unit_matrix(embeddings), unit_centroids, k
                )
                yield from_matrix(cells[nearest_idx].reshape(len(embeddings), k))

        # Marked non-deterministic so that a join on the cell cannot re-evaluate the UDF in a filter.
        return df.withColumn("cells", nearest_cells.asNondeterministic()("embedding"))

    def moved(self, vectors: DataFrame) -> Centroids:
        return _BroadcastCentroids(
            self._spark,
            self._means(vectors, lambda unit_vectors, _: np.zeros(len(unit_vectors)))[
                1
            ],
        )

    def advance(
        self, vectors: DataFrame, updated: _BroadcastCentroids, tolerance: float
    ) -> tuple[float, Centroids]:
        current_bc = self._shared
        updated_bc = updated._shared

        def is_unconverged(
            unit_vectors: np.ndarray, best_similarity: np.ndarray
        ) -> np.ndarray:
            return (
                best_similarity
                > _assign_and_score_cells(
                    unit_vectors, current_bc.value, updated_bc.value
                )[1]
                + tolerance
            )

        unconverged_fraction, means = updated._means(vectors, is_unconverged)
        return unconverged_fraction, _BroadcastCentroids(self._spark, means)

    def regions(self, size: int) -> Callable[[Column], Column]:
        cells, unit_centroids = self._shared.value
        region_by_cell = np.zeros(cells.max(initial=0) + 1, int)
        region_by_cell[cells] = _group_similar(
            unit_centroids, self._rows["members"].to_numpy(), size
        )
        # Passing the ids as one string takes a single JVM call. Catalyst folds it into a constant array.
        lookup = F.split(F.lit(",".join(map(str, region_by_cell))), ",").cast(
            "array<int>"
        )
        return lambda cell: F.get(lookup, cell)

    def release(self) -> None:
        self._shared.destroy()

    def review(self, vectors: DataFrame, updated: _BroadcastCentroids) -> DataFrame:
        current_bc = self._shared
        updated_bc = updated._shared

        def score_assignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                unit_vectors = unit_matrix(block["embedding"])
                cell, similarity = _assign_and_score_cells(
                    unit_vectors, current_bc.value, updated_bc.value
                )
                _, _, best_similarity = top_k_matches(
                    unit_vectors, updated_bc.value[1], 1
                )
                yield pa.record_batch(
                    {
                        "id": block["id"],
                        "cell": cell,
                        "similarity": similarity,
                        "best": best_similarity,
                    }
                )

        schema = "id STRING, cell INT, similarity DOUBLE, best DOUBLE"
        return vectors.select("id", "embedding").mapInArrow(score_assignments, schema)

    def _means(
        self,
        vectors: DataFrame,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[float, pa.Table]:
        """Compute the fraction of vectors matching `predicate` and each cell's mean in a single scan.

        `predicate` receives the unit vectors and each one's similarity to its nearest centroid.
        """
        centroids_bc = self._shared

        def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells, unit_centroids = centroids_bc.value
            members = np.zeros(len(cells), np.int64)
            sums = np.zeros((len(cells), unit_centroids.shape[1] + 1))
            for block in iter_blocks(batches):
                unit_vectors = unit_matrix(block["embedding"])
                _, nearest_idx, best_similarity = top_k_matches(
                    unit_vectors, unit_centroids, 1
                )
                unique_idx, counts = np.unique(nearest_idx, return_counts=True)
                members[unique_idx] += counts
                # Prepend the predicate result as an extra dimension so it is averaged with the vectors.
                augmented = np.column_stack(
                    [predicate(unit_vectors, best_similarity), unit_vectors]
                )[nearest_idx.argsort(kind="stable")]
                sums[unique_idx] += np.add.reduceat(augmented, counts.cumsum() - counts)
            nonempty = members > 0
            yield pa.record_batch(
                {
                    "cell": cells[nonempty],
                    "members": members[nonempty],
                    "centre": from_matrix(sums[nonempty]),
                }
            )

        partial_sums = vectors.select("embedding").mapInArrow(
            sum_by_cell, "cell INT, members BIGINT, centre ARRAY<DOUBLE>"
        )
        means = merge_partial_sums(partial_sums).toArrow()
        members = means["members"].to_numpy()
        match_rates = pc.list_element(means["centre"], 0).to_numpy()
        return match_rates @ members / max(members.sum(), 1), means.set_column(
            2, "centre", pc.list_slice(means["centre"], 1)
        )


def _assign_and_score_cells(
    unit_vectors: np.ndarray, current: _Directions, updated: _Directions
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest cell in `current` and its similarity to that cell's `updated` centroid."""
    (cells, unit_centroids), (updated_cells, updated_centroids) = current, updated
    cell = cells[top_k_matches(unit_vectors, unit_centroids, 1)[1]]
    return cell, np.einsum(
        "ij,ij->i",
        unit_vectors,
        updated_centroids[np.searchsorted(updated_cells, cell)],
    )


def _group_similar(
    unit_centroids: np.ndarray, members: np.ndarray, size: int
) -> np.ndarray:
    """Assign group ids to similar centroids, bisecting until each group has at most `size` members or one centroid."""
    group_ids = np.zeros(len(members), int)
    stack = [np.arange(len(members))]
    group_id = group_size = 0
    while stack:
        indices = stack.pop()
        member_count = members[indices].sum()
        if member_count > size and len(indices) > 1:
            stack += [
                indices[side]
                for side in _split_on_principal_axis(unit_centroids[indices])
            ]
            continue
        if group_size and group_size + member_count > size:
            group_id, group_size = group_id + 1, 0
        group_ids[indices], group_size = group_id, group_size + member_count
    return group_ids


def _split_on_principal_axis(points: np.ndarray) -> list[np.ndarray]:
    """Split the row indices in two along the points' principal axis, maximising between-group variance."""
    centred = points - points.mean(axis=0)
    axis = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(POWER_ITERATIONS):
        axis = np.sign(centred @ axis) @ centred
    projections = centred @ axis
    order = projections.argsort(kind="stable")
    sizes = np.arange(1, len(points))
    between_variance = projections[order].cumsum()[:-1] ** 2 / (sizes * sizes[::-1])
    # Keep more than an eighth of the points on each side to limit the split depth.
    margin = len(points) // 8
    return np.split(
        order,
        [
            margin
            + 1
            + between_variance[margin : len(between_variance) - margin].argmax()
        ],
    )


class _JoinedCentroids(Centroids):
    def __init__(self, df: DataFrame):
        self.table = materialize(df, "centres")
        self.count = self.table.count()

    def with_nearest(self, df: DataFrame, key: str, k: int) -> DataFrame:
        ranked = self.ranked(
            df.withColumnRenamed(key, "query_id"), k
        ).withColumnRenamed("query_id", key)
        return df.join(
            ranked.groupBy(key).agg(F.collect_list("cell").alias("cells")), key
        )

    def moved(self, vectors: DataFrame) -> Centroids:
        means = mean_vectors(self.assign(vectors), "cell", "embedding", unit=True)
        return _JoinedCentroids(means.withColumnRenamed("mean", "centre"))

    def review(self, vectors: DataFrame, updated: Centroids) -> DataFrame:
        assigned = skew_join(self.assign(vectors), updated.table, "cell")
        best_matches = updated.ranked(
            vectors.withColumnRenamed("id", "query_id"), 1
        ).select("query_id", "similarity")
        similarities = assigned.select(
            "id", "cell", cosine("embedding", "centre").alias("similarity")
        )
        return similarities.join(best_matches.toDF("id", "best"), "id")
