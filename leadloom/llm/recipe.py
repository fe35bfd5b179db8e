"""Production settings for the operators, shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from leadloom.llm.corpus import in_fold, read_documents, read_labels
from leadloom.llm.exact_dedup import longest_first, remove_whitespace
from leadloom.llm.packing import SequenceLimits, pack_examples
from leadloom.llm.resampling import SamplingConfig
from leadloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from leadloom.llm.vocabularies import Vocabulary

# Tokenizer files, relative to the TOKENIZER_DIR directory.
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

END_OF_DOCUMENT = 0
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=32, loss_tokens=1024)

RESAMPLING = SamplingConfig(
    percent=10, min_words=20, pairs=False, buckets=10_000, seed=2024
)


def is_language_holdout() -> Column:
    """Return a predicate for the third of the documents held out to evaluate language identification."""
    return in_fold(3, 1)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the quarter of the documents held out to evaluate the toxicity model."""
    return in_fold(4, 2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(~is_toxicity_holdout())
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def exact_dedup_options() -> dict:
    """Return deduplication options that ignore whitespace and keep the longest text in each group."""
    return {"content": remove_whitespace("text"), "prefer": [longest_first("text")]}


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences as segments. Every document token contributes to the loss."""
    return pack_examples(
        docs, Vocabulary.read(BYTE_BPE_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LIMITS
    )
