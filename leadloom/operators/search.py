"""Batch vector search over the chunk index.

A query is a row with a `query_id` and an `embedding` from the model that built the index; use
`documents.embed` to create one from text. Queries and chunks without a valid embedding are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import is_null_or_empty
from leadloom.functions.vectors import DIMENSIONS, is_valid_vector
from leadloom.operators.relational import latest_per_key, prefilter, top_per_key
from leadloom.operators.similarity import find_nearest, find_nearest_within_scope

# Default number of chunks per search, default number of leads per signal, and maximum excerpt length.
TOP_CHUNKS, TOP_LEADS, EXCERPT_LENGTH = 5, 10, 200


def filter_valid_embeddings(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows whose `embedding` is a valid, non-zero vector."""
    return df.filter(is_valid_vector("embedding", dimensions))


def search_all_chunks(
    queries: DataFrame,
    chunks: DataFrame,
    k: int = TOP_CHUNKS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each query's exact `k` nearest chunks in the whole index, with `similarity` and `rank`."""
    return find_nearest(
        filter_valid_embeddings(queries, dimensions),
        filter_valid_embeddings(chunks, dimensions),
        k,
    )


def search_by_lead(
    queries: DataFrame,
    chunks: DataFrame,
    k: int = TOP_CHUNKS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each query's `k` nearest chunks with the same `lead_id`. A null or empty ID searches all chunks."""
    scoped = queries.filter(F.col("lead_id") != "")
    unscoped = queries.filter(is_null_or_empty("lead_id"))
    candidates = prefilter(chunks, scoped, "lead_id")
    hits = find_nearest_within_scope(
        scoped,
        candidates,
        "lead_id",
        k,
        eligible=is_valid_vector("embedding", dimensions),
    )
    return hits.unionByName(search_all_chunks(unscoped, chunks, k, dimensions))


def search_leads_by_signal(
    signals: DataFrame,
    chunks: DataFrame,
    k: int = TOP_CHUNKS,
    leads: int = TOP_LEADS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find each signal's `k` nearest chunks and rank their leads with `rank_leads_from_hits`.

    Chunks are selected before leads are deduplicated, so a `k` below `leads` is the effective limit.
    """
    hits = search_all_chunks(
        signals,
        chunks.select("id", "lead_id", "source", "text", "embedding"),
        k,
        dimensions,
    )
    return rank_leads_from_hits(hits, leads)


def rank_leads_from_hits(hits: DataFrame, leads: int = TOP_LEADS) -> DataFrame:
    """Return the top `leads` distinct leads in each query's hits, with a `lead_rank` and a supporting `excerpt`."""
    lead_hits = hits.filter(~is_null_or_empty("lead_id")).select(
        "query_id",
        "lead_id",
        "rank",
        "source",
        F.substring("text", 1, EXCERPT_LENGTH).alias("excerpt"),
    )
    best_per_lead = latest_per_key(lead_hits, ["query_id", "lead_id"], [-F.col("rank")])
    return top_per_key(
        best_per_lead, "query_id", [F.asc("rank")], leads
    ).withColumnRenamed("rank", "lead_rank")
