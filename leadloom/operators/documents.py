"""Build a text corpus from transcripts and lead notes, split it into overlapping chunks and embed them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null, render, strip, windows
from leadloom.functions.vectors import from_matrix
from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.operators.leads import current_leads
from leadloom.operators.relational import broadcast_if_small

# Chunk size, chunk overlap, and the length a note or chunk must exceed, all in code points.
CHUNK_SIZE = 300
CHUNK_OVERLAP = 50
MIN_LENGTH = 20

# Document sources and their chunk id templates.
TRANSCRIPT = "transcript"
LEAD_NOTES = "lead_notes"
TRANSCRIPT_CHUNK_ID_TEMPLATE = "transcript_{stem}_{chunk_i}"
NOTE_CHUNK_ID_TEMPLATE = "lead_{lead_id}_note_{chunk_i}"


def extract_lead_notes(raw_leads: DataFrame) -> DataFrame:
    """Concatenate each lead's current notes and description into `text`, dropping those too short to index."""
    notes = fill_null("notes", "")
    description = fill_null("description", "")
    leads = current_leads(raw_leads, "notes", "description")
    indexable_leads = leads.filter(F.length(notes) + F.length(description) > MIN_LENGTH)
    return indexable_leads.select(
        "lead_id", strip(F.concat_ws(" ", notes, description)).alias("text")
    )


def build_transcript_documents(transcripts: DataFrame, *extra_cols: str) -> DataFrame:
    """Map transcripts to the document schema (`source`, `document`, `lead_id`, `text`), plus `extra_cols`."""
    return transcripts.select(
        F.lit(TRANSCRIPT).alias("source"),
        F.col("filename").alias("document"),
        "lead_id",
        F.col("raw_content").alias("text"),
        *extra_cols,
    )


def build_corpus(transcripts: DataFrame, notes: DataFrame) -> DataFrame:
    """Union transcripts and lead notes into a single DataFrame of documents."""
    note_documents = notes.withColumns(
        {"source": F.lit(LEAD_NOTES), "document": F.col("lead_id")}
    )
    return build_transcript_documents(transcripts).unionByName(note_documents)


def chunk(
    documents: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    unique_ids: bool = False,
) -> DataFrame:
    """Split documents into chunks, each with an index `chunk_i` and a stable `id`.

    Ids collide when a call and a thread share a file stem. With `unique_ids`, the call takes precedence
    and the thread's colliding chunks are dropped. Collisions are detected by filename to avoid shuffling text.
    """
    stripped = F.transform(windows(strip("text"), size, overlap), strip)
    chunks = F.filter(stripped, lambda chunk_text: F.length(chunk_text) > MIN_LENGTH)
    with_stem = documents.withColumn(
        "stem", F.regexp_replace("document", r"\.[^.]*\z", "")
    )
    with_stem = (
        _with_id_collision_count(with_stem, F.size(chunks))
        if unique_ids
        else with_stem.withColumn("taken", F.lit(0))
    )

    passthrough_cols = [name for name in documents.columns if name != "text"]
    chunk_id = F.when(
        F.col("source") == TRANSCRIPT, render(TRANSCRIPT_CHUNK_ID_TEMPLATE)
    ).otherwise(render(NOTE_CHUNK_ID_TEMPLATE))
    # An inner explode would make Spark chunk every document a second time to filter out empty arrays.
    return (
        with_stem.withColumn("text", chunks)
        .select(
            *passthrough_cols,
            "stem",
            "taken",
            F.posexplode_outer("text").alias("chunk_i", "text"),
        )
        .filter(F.col("chunk_i") >= F.col("taken"))
        .select(*passthrough_cols, "chunk_i", "text", chunk_id.alias("id"))
    )


def _with_id_collision_count(documents: DataFrame, chunk_count: Column) -> DataFrame:
    """Add `taken`, the number of chunk ids already used by a call with the same `stem`."""
    is_call = F.col("document").endswith(".txt")
    transcripts = documents.filter(F.col("source") == TRANSCRIPT)
    stems = transcripts.groupBy("stem").agg(
        (F.bool_or(is_call) & F.bool_or(~is_call)).alias("shared")
    )
    calls = transcripts.filter(is_call).join(
        broadcast_if_small(stems.filter("shared")), "stem", "semi"
    )
    counts = broadcast_if_small(
        calls.groupBy("source", "stem").agg(F.max(chunk_count).alias("taken"))
    )
    collision_count = fill_null(F.when(~is_call, F.col("taken")), 0)
    return documents.join(counts, ["source", "stem"], "left").withColumn(
        "taken", collision_count
    )


def embed(
    df: DataFrame, encoder: Encoder = HASHED_WORDS, text_col: str = "text"
) -> DataFrame:
    """Encode `text_col` as a unit vector in `embedding`. The encoder is loaded once per task."""

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectorize = encoder.vectorizer()
        for texts in batches:
            yield from_matrix(vectorize(texts).astype(np.float32))

    # Marked non-deterministic so that a downstream filter on the embedding cannot run the model twice.
    return df.withColumn(
        "embedding", encode.asNondeterministic()(fill_null(text_col, ""))
    )
