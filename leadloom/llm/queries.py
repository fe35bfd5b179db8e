"""Predefined queries that each apply one operator to the `documents` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import bpe, recipe
from leadloom.llm.corpus import read_benchmark, read_documents
from leadloom.llm.exact_dedup import mark_exact_duplicates
from leadloom.llm.language import fit_language_identifier
from leadloom.llm.mentions import PATTERNS
from leadloom.llm.pii import find_spans
from leadloom.llm.quality import fit_quality_classifier
from leadloom.llm.resampling import rank_by_importance
from leadloom.llm.simhash import mark_near_duplicates
from leadloom.llm.vocabularies import Vocabulary

# Independent reference implementation of `exact_copies` in DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

# Reference implementation of `importance_ranks` in DuckDB SQL. Requires a `crc32` UDF on strings.
IMPORTANCE_RANKS_SQL = r"""
WITH texts AS (
    SELECT doc_id, text, false AS wanted FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, wanted, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), features AS (
    SELECT * FROM words JOIN (SELECT word, crc32(word) % 10000 AS bucket FROM words GROUP BY word) USING (word)
), totals AS (
    SELECT bucket, count_if(NOT wanted)::DOUBLE AS s, count_if(wanted)::DOUBLE AS t FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM totals
), scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether to keep it."""
    docs = read_documents(spark, sf_dir)
    scored = docs.select(
        "doc_id", fit_quality_classifier(docs).score("text").alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= recipe.QUALITY_THRESHOLD)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding a third of the documents out of training."""
    docs = read_documents(spark, sf_dir)
    is_holdout = recipe.is_language_holdout()
    model = fit_language_identifier(
        docs.filter(~is_holdout), Vocabulary.read(recipe.MULTILINGUAL_RANKS)
    )
    predictions = docs.select(
        "doc_id", is_holdout.alias("held_out"), model.identify("text").alias("best")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    round_trip = bpe.encode_and_decode("text", Vocabulary.read(recipe.BYTE_BPE_RANKS))
    tokenized = read_documents(spark, sf_dir).select("doc_id", round_trip.alias("trip"))
    return tokenized.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    marked = mark_near_duplicates(read_documents(spark, sf_dir))
    return marked.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    marked = mark_exact_duplicates(
        read_documents(spark, sf_dir), **recipe.exact_dedup_options()
    )
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in the packed training sequences and a checksum of its token ids."""
    return recipe.pack_training_sequences(read_documents(spark, sf_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding the labels of a quarter of the documents out of training."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    prediction = (
        (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = recipe.train_toxicity_model(spark, sf_dir).score(docs)
    return scored.select(
        "doc_id", recipe.is_toxicity_holdout().alias("held_out"), "score", prediction
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, with the spans of the PII and of the terms that reveal it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_spans(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def importance_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's importance weight with the benchmark as target, and rank the sampled 10%."""
    return rank_by_importance(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir), recipe.RESAMPLING
    )
