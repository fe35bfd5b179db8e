"""Corpus table readers and shared helpers for identifying, sampling and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.session import materialize
from leadloom.sources.dataset import read_table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
DOCUMENT_COLUMNS = [field.split()[0] for field in DOCUMENT_SCHEMA.split(",")]
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

# Broadcast up to this many identities (about 100 bytes each) to avoid shuffling document text.
MAX_BROADCAST_IDENTITIES = 1_000_000

_SAMPLE_STEPS = 1 << 52


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_table(spark, data_dir, "documents", spread=True, schema=DOCUMENT_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which has quality and toxicity labels for a subset of documents."""
    return read_table(spark, data_dir, "labels", schema=LABEL_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table, which contains model evaluation texts."""
    return read_table(spark, data_dir, "benchmark", schema=BENCHMARK_SCHEMA)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `num_folds` equals `fold`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample(docs: DataFrame, fraction: Column | float) -> DataFrame:
    """Sample about `fraction` of the distinct rows by hashing ID and text, independently of partitioning."""
    return docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLE_STEPS)) / _SAMPLE_STEPS
        < fraction
    ).distinct()


def identity(docs: DataFrame) -> Column:
    """Build a compact key that identifies a document even when IDs are null or duplicated.

    Rows with the same ID and text count as one document. Identities sort by `doc_id`, nulls last.
    """
    doc_id = docs["doc_id"].cast("bigint")
    fields = (
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def filter_by_identity(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a 'semi' or 'anti' join on `identity`. `identities` should already be materialized."""
    identities = identities.select("identity")
    if identities.count() <= MAX_BROADCAST_IDENTITIES:
        identities = F.broadcast(identities)
    return docs.join(identities, identity(docs) == identities["identity"], how)


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept document, given each document's `identity`, `kept` flag and `rows` count.

    If a document's duplicate rows differ in other columns, keep the row whose JSON representation sorts first.
    """
    affected = decisions.filter(~F.col("kept") | (F.col("rows") > 1)).select(
        "identity", "kept"
    )
    affected = materialize(affected, "fates")
    unaffected = filter_by_identity(docs, affected, "anti")
    duplicated = affected.filter("kept")
    if duplicated.isEmpty():
        return unaffected
    rows = filter_by_identity(docs, duplicated, "semi").select(
        identity(docs), F.struct("*").alias("row")
    )
    return unaffected.union(
        rows.groupBy("identity")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
