"""Build the chunk index from documents, and the IVF cell index that speeds up search across all chunks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.vectors import DIMENSIONS
from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.operators import cells, documents
from leadloom.operators.centres import Centroids
from leadloom.operators.context import Retriever
from leadloom.operators.search import TOP_CHUNKS, filter_valid_embeddings
from leadloom.operators.similarity import find_nearest
from leadloom.plans.ingest import load_transcripts
from leadloom.session import run_concurrently
from leadloom.sources.tables import Table
from leadloom.sources.warehouse import Warehouse

# Default recall@k target for `measure_nprobe`.
TARGET_RECALL = 0.97


def build_index(
    warehouse: Warehouse,
    transcript_folder: str,
    raw_leads: DataFrame,
    as_of: datetime,
    encoder: Encoder = HASHED_WORDS,
    rebuild: bool = False,
) -> dict:
    """Load the transcript folder, and index its documents together with the leads' notes."""
    load_transcripts(warehouse, transcript_folder)
    corpus = documents.build_corpus(
        warehouse["raw_transcripts"].read(), documents.extract_lead_notes(raw_leads)
    )
    return index_documents(warehouse, corpus, as_of, encoder, rebuild)


def index_documents(
    warehouse: Warehouse,
    corpus: DataFrame,
    as_of: datetime,
    encoder: Encoder = HASHED_WORDS,
    rebuild: bool = False,
) -> dict:
    """Chunk and embed the documents, and upsert them into `chunk_index` on the chunk id.

    Unchanged chunks already embedded by this encoder are skipped. Nothing is deleted, so a shortened
    document leaves stale trailing chunks; use `rebuild` to overwrite the index instead.
    """
    index = warehouse["chunk_index"]
    chunks = documents.chunk(corpus, unique_ids=True).withColumn(
        "encoder", F.lit(encoder.name)
    )
    if index.exists() and not rebuild:
        content_hash = F.xxhash64("text", "lead_id", "encoder").alias("version")
        chunks = chunks.select("*", content_hash).join(
            index.read().select("id", content_hash), ["id", "version"], "left_anti"
        )
    embedded = embed_for_index(chunks.withColumn("current_at", F.lit(as_of)), encoder)
    written = index.replace(embedded) if rebuild else index.upsert(embedded)
    counts = run_concurrently(
        warehouse.spark,
        {"embedded_chunks": written.count, "indexed_chunks": index.read().count},
    )
    return warehouse.report("index_documents", counts)


def embed_for_index(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed chunks, sorted by lead within partitions so that searches for a few leads can skip most data pages."""
    return documents.embed(chunks.sortWithinPartitions("lead_id"), encoder).withColumn(
        "encoder", F.lit(encoder.name)
    )


def open_retriever(warehouse: Warehouse, encoder: Encoder = HASHED_WORDS) -> Retriever:
    """Return a retriever over `chunk_index` for the encoder that built it.

    Stored vectors are reused, except for the offline encoder, whose vectors are cheaper to recompute than to read.
    """
    chunks = warehouse["chunk_index"].read()
    if encoder == HASHED_WORDS:
        return Retriever(chunks)
    encoder_chunks = chunks.filter(F.col("encoder") == encoder.name)
    if encoder_chunks.isEmpty() and not chunks.isEmpty():
        raise ValueError(
            f"no chunk of the index was embedded by {encoder.name}; index the documents with it first"
        )
    return Retriever(encoder_chunks, encoder, reuse_vectors=True)


def train_cells(
    warehouse: Warehouse, chunks: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cluster the chunks to convergence, write `cell_centres`, and return each chunk's cell and similarity."""
    vectors = filter_valid_embeddings(chunks.select("id", "embedding"), dimensions)
    members, centroids = cells.refine_centroids(
        vectors, cells.initialize_centroids(vectors)
    )
    warehouse["cell_centres"].replace(centroids.table)
    return members


def build_cell_index(
    warehouse: Warehouse, chunks: DataFrame, dimensions: int = DIMENSIONS
) -> dict:
    """Assign each chunk vector to its nearest cell in `cell_members`, and list the cells in `cell_directory`.

    Uses the centroids from `train_cells` if available, otherwise initializes them in a few passes over all vectors.
    """
    vectors = filter_valid_embeddings(chunks.select("id", "embedding"), dimensions)
    centroid_table = warehouse["cell_centres"]
    if centroid_table.exists() and not centroid_table.read().isEmpty():
        centroids = _read_centroids(centroid_table)
    else:
        centroids = cells.initialize_centroids(vectors)
    if warehouse["cell_directory"].exists():
        # An empty directory forces exact search, so an interrupted rebuild costs speed but not recall.
        warehouse["cell_directory"].replace(centroids.table.filter(F.lit(False)))
    members = warehouse["cell_members"].replace(centroids.assign(vectors))
    cell_sizes = members.groupBy("cell").agg(F.count("*").alias("members"))
    directory = centroids.table.select("cell", "centre").join(cell_sizes, "cell")
    return warehouse.report(
        "build_cell_index", warehouse.replace(cell_directory=directory)
    )


def search_cell_index(
    warehouse: Warehouse,
    queries: DataFrame,
    k: int = TOP_CHUNKS,
    effort: int | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each query's top `k` chunks from its `effort` nearest cells, with exact `similarity` and `rank`.

    `effort` (nprobe) defaults to `cells.default_nprobe` and is raised to at least `k` so that `k` chunks are found.
    Spark reads only the partitions of the probed cells. Probing all cells is an exact search.
    """
    queries = filter_valid_embeddings(
        queries.select("query_id", "embedding"), dimensions
    )
    members = warehouse["cell_members"]
    centroids = _read_centroids(warehouse["cell_directory"])
    effort = min(
        max(effort or cells.default_nprobe(centroids.count), k), centroids.count
    )
    warehouse.report("search_cell_index", {"cells": centroids.count, "effort": effort})
    if effort == centroids.count:
        return find_nearest(queries, members.read().drop("cell"), k)
    return cells.search(
        queries,
        lambda probes: members.read_partitions_of(probes, "cell"),
        centroids,
        k,
        effort,
    )


def measure_nprobe(
    warehouse: Warehouse,
    queries: DataFrame,
    target_recall: float = TARGET_RECALL,
    k: int = TOP_CHUNKS,
    dimensions: int = DIMENSIONS,
) -> int:
    """Estimate the nprobe at which sample queries reach `target_recall`. Poorly clustered vectors need a high value."""
    queries = filter_valid_embeddings(
        queries.select("query_id", "embedding"), dimensions
    )
    members = warehouse["cell_members"].read()
    centroids = _read_centroids(warehouse["cell_directory"])
    return cells.estimate_nprobe_for_recall(
        queries, members, centroids, k, target_recall
    )


def _read_centroids(table: Table) -> Centroids:
    rows = table.read()
    return Centroids.of(rows, rows.count())
