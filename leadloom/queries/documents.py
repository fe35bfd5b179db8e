"""Queries on calls, email threads and lead notes, from raw files to the chunk index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from leadloom.functions.text import text_preview, sanitize
from leadloom.operators import documents, lead_reports
from leadloom.operators.relational import with_change_type
from leadloom.plans.index import index_documents
from leadloom.queries.settings import get_run_time
from leadloom.sources import transcripts
from leadloom.sources.dataset import read_table
from leadloom.sources.folders import get_latest_files
from leadloom.sources.warehouse import Warehouse


def _load_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_files(read_table(spark, data_dir, "transcript_files"))


def _load_transcripts(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return transcripts.from_deliveries(
        read_table(spark, data_dir, "transcript_files", spread=True), *columns
    )


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.build_corpus(
        _load_transcripts(spark, data_dir, "raw_content"),
        lead_note_documents(spark, data_dir),
    )


def clean_email_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the HTML body of each email message to plain text."""
    return transcripts.extract_message_texts(_load_current_files(spark, data_dir))


def flatten_email_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each email thread into one text document, with and without date and sender headers."""
    return transcripts.flatten_threads(_load_current_files(spark, data_dir))


def preview_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all valid call transcripts and email threads with a character count and a content preview."""
    preview = text_preview("raw_content").alias("content_preview")
    return _load_transcripts(
        spark, data_dir, "source_type", "char_count", preview
    ).drop("landed_at", "file_id")


def lead_note_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each lead's free-text CRM fields into one document for indexing."""
    return documents.extract_lead_notes(read_table(spark, data_dir, "raw_leads"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all transcripts and lead notes into overlapping chunks with deterministic ids."""
    return documents.chunk(_load_corpus(spark, data_dir)).select(
        "source", "document", "chunk_i", "id", "lead_id", "text"
    )


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each analyst summary for prompts and tool calls, in both default and strict mode."""
    return read_table(spark, data_dir, "routing_replies", spread=True).select(
        "reply_id",
        sanitize("summary").alias("safe_text"),
        sanitize("summary", strict=True).alias("strict_text"),
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the embedding of each stored chunk with the offline encoder."""
    return documents.embed(
        read_table(spark, data_dir, "stored_chunks").select("id", "text")
    ).drop("text")


def upsert_chunk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current documents into a copy of the vector store, and return each chunk with its change type."""
    warehouse = Warehouse.temporary(spark)
    index = warehouse["chunk_index"]
    before = index.replace(read_table(spark, data_dir, "stored_chunks"))
    current_transcripts = _load_transcripts(
        spark, data_dir, "source_type", "raw_content", "char_count"
    )
    raw_transcripts = warehouse["raw_transcripts"].replace(current_transcripts)
    index_documents(
        warehouse,
        documents.build_corpus(raw_transcripts, lead_note_documents(spark, data_dir)),
        get_run_time(spark),
    )
    after = index.read().select("id", "text", "source", "lead_id", "chunk_i")
    return with_change_type(after, before, index.last_batch(), "id")


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CRM with transcripts and the vector store to find leads without context and orphaned documents."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    chunks = read_table(spark, data_dir, "stored_chunks")
    return lead_reports.context_coverage(
        raw_leads,
        _load_transcripts(spark, data_dir, "source_type", "char_count"),
        chunks,
    )
