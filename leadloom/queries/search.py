"""Vector store queries: lead context retrieval, exact and approximate search, and index training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import context, leads, search
from leadloom.plans import index
from leadloom.queries.settings import get_run_time
from leadloom.sources.dataset import read_table
from leadloom.sources.warehouse import Warehouse


def _build_retriever(spark: SparkSession, data_dir: str) -> context.Retriever:
    return context.Retriever(read_table(spark, data_dir, "stored_chunks"))


def _read_signal_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_queries").withColumnRenamed(
        "signal_id", "query_id"
    )


def _select_ranking_columns(hits: DataFrame, *columns: str) -> DataFrame:
    return hits.select(
        "query_id", "rank", F.col("id").alias("chunk_id"), "similarity", *columns
    )


def lead_context_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each CRM lead's top five chunks on intent and objections, concatenated into one string."""
    lead_ids = leads.get_distinct_lead_ids(read_table(spark, data_dir, "raw_leads"))
    return _build_retriever(spark, data_dir).add_context(lead_ids, context.PLAIN_STYLE)


def lead_context_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five chunks most similar to each CRM row's company, title and notes, numbered for the judge."""
    scoring_input = leads.build_scoring_input(
        read_table(spark, data_dir, "raw_leads"), get_run_time(spark)
    )
    leads_with_context = _build_retriever(spark, data_dir).add_context(
        scoring_input, context.SCORING_STYLE
    )
    return leads_with_context.select("row_no", "lead_id", "chunk_ids", "context")


def lead_context_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve three sanitized chunks per scored lead as context for the analyst's summary."""
    scored_lead_ids = read_table(spark, data_dir, "stored_scores").select("lead_id")
    return _build_retriever(spark, data_dir).add_context(
        scored_lead_ids, context.ANALYST_STYLE
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest chunks for each saved signal, using exact search over the whole vector store."""
    hits = search.search_all_chunks(
        _read_signal_queries(spark, data_dir),
        read_table(spark, data_dir, "stored_chunks"),
    )
    return _select_ranking_columns(
        hits, "lead_id", "source", "chunk_i", "text"
    ).withColumnRenamed("query_id", "signal_id")


def lead_scoped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest chunks for each logged search request, scoped to the request's lead."""
    chunks = read_table(spark, data_dir, "stored_chunks").drop("chunk_i")
    hits = search.search_by_lead(read_table(spark, data_dir, "search_requests"), chunks)
    return _select_ranking_columns(hits, "lead_id", "source", "text")


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a lexical search for each logged request, as a fallback when the embedding model is unavailable."""
    queries = read_table(spark, data_dir, "search_requests").withColumnRenamed(
        "query_text", "text"
    )
    return _select_ranking_columns(
        _build_retriever(spark, data_dir).search(queries), "lead_id", "source", "text"
    )


def leads_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads whose chunks best match each saved buying signal, with a supporting excerpt."""
    matched_leads = search.search_leads_by_signal(
        _read_signal_queries(spark, data_dir),
        read_table(spark, data_dir, "stored_chunks"),
    )
    return matched_leads.select(
        F.col("query_id").alias("signal_id"),
        "lead_id",
        "lead_rank",
        "source",
        "excerpt",
    )


def approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged search against an IVF cell index of all chunks, trading some recall for speed."""
    warehouse = Warehouse.temporary(spark)
    index.build_cell_index(warehouse, read_table(spark, data_dir, "stored_chunks"))
    return _select_ranking_columns(
        index.search_cell_index(
            warehouse, read_table(spark, data_dir, "search_requests")
        )
    )


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored chunks into index cells and return each chunk's cell and similarity to its centroid."""
    return index.train_cells(
        Warehouse.temporary(spark), read_table(spark, data_dir, "stored_chunks")
    )
