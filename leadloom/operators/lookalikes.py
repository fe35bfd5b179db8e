"""Lookalike scoring: compare open leads' conversation embeddings with those of won and lost deals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.vectors import to_matrix
from leadloom.operators.vector_means import mean_vectors
from leadloom.session import materialize

# A mean of unit vectors with a norm below this is rounding noise and has no meaningful direction.
NORM_EPSILON = 1e-12


def compute_affinities(outcomes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the `affinity` and chunk count for each open lead that has chunks.

    `outcomes` must have one row per `lead_id` with a nullable boolean `won`; `chunks` must have valid embeddings.
    A lead's profile is the mean of its normalised embeddings. Affinity is the cosine similarity between the
    profile and the won centroid minus the lost centroid, or null if either vector is undefined or near zero.
    """
    profiles = mean_vectors(
        chunks.filter(F.col("lead_id").isNotNull()), "lead_id", "embedding", unit=True
    )
    profiles = materialize(
        profiles.join(outcomes.select("lead_id", "won"), "lead_id"), "profiles"
    )
    is_closed = F.col("won").isNotNull()
    centroids = dict(
        mean_vectors(profiles.filter(is_closed), "won", "mean")
        .select("won", "mean")
        .collect()
    )
    direction = (
        np.subtract(centroids[True], centroids[False])
        if len(centroids) == 2
        else np.zeros(1)
    )

    @F.arrow_udf("double")
    def cosine_similarity_udf(means: pa.Array) -> pa.Array:
        matrix = to_matrix(means)
        norms = np.linalg.norm(matrix, axis=1)
        similarities = (
            matrix
            @ direction
            / np.linalg.norm(direction)
            / np.maximum(norms, NORM_EPSILON)
        )
        return pa.array(similarities, mask=norms < NORM_EPSILON)

    has_direction = np.linalg.norm(direction) >= NORM_EPSILON
    affinity = (
        F.round(cosine_similarity_udf("mean"), 6)
        if has_direction
        else F.lit(None).cast("double")
    )
    return profiles.filter(~is_closed).select(
        "lead_id", F.col("members").alias("chunks"), affinity.alias("affinity")
    )
