"""Build training sequences from raw documents: filter toxic text, deduplicate, mask PII and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the
last return the `documents` columns and drop any others. Null text is treated as empty, long texts are
never truncated, and every stage accepts an empty DataFrame.

The stages default to a small Arrow batch size unless the session sets one. This does not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import recipe
from leadloom.llm.corpus import DOCUMENT_COLUMNS, read_documents
from leadloom.llm.exact_dedup import drop_exact_duplicates
from leadloom.llm.pii import sanitise
from leadloom.llm.simhash import drop_near_duplicates
from leadloom.session import scratch_path, scratch_scope
from leadloom.sources import filesystem

# Limit memory use: the JVM and Python workers each retain several batch buffers (64 MB by default) across stages.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "2m"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents. Duplicates get the same prediction.

    If the labels are too few or too imbalanced to train on, keep all rows and log a warning.
    """
    _set_default_arrow_batch_size(spark)
    return recipe.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs.select(DOCUMENT_COLUMNS), recipe.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id (nulls last)."""
    return drop_exact_duplicates(
        docs.select(DOCUMENT_COLUMNS), **recipe.exact_dedup_options()
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of SimHash near-duplicates."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it. Keep all rows and update `n_chars` where the text length changes."""
    _set_default_arrow_batch_size(spark)
    masked = sanitise(
        docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("length_before"))
    )
    n_chars = F.when(
        F.length("text") != F.col("length_before"), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null ids. Return the segments with their token ids and a CRC32 of them."""
    _set_default_arrow_batch_size(spark)
    return recipe.pack_training_sequences(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet for the next stage.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{stage_dir}/rows")
        if previous_dir:
            filesystem.remove_own(spark, previous_dir)
        docs = spark.read.schema(result.schema).parquet(
            filesystem.escape_glob(f"{stage_dir}/rows")
        )
        previous_dir = stage_dir
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
