"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

All totals are additive, so only changed rows are processed: an insert adds a document's counts,
a delete subtracts them, and an update does both. The full corpus is never recounted.

A null text counts as an empty document, and a null source or language forms its own group. Rows are
not deduplicated, and long texts are not truncated. Other columns are ignored. An empty batch is
committed like any other, and a group whose totals return to zero is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.vocabularies import Vocabulary
from leadloom.llm.words import ArrayFunction, map_texts
from leadloom.sources.tables import TableSpec, Table

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "tokens", "bytes")

# Rows with a `batch_id` are commit markers and the rest are totals, so a single write updates both atomically.
_LEDGER_LAYOUT = TableSpec(
    "batch_id STRING, source STRING, lang STRING, tokenizer STRING, documents BIGINT, tokens BIGINT, bytes BIGINT"
)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in a text, excluding special tokens."""

    def make_token_counter() -> ArrayFunction:
        encode = vocabulary.encoder()
        return lambda texts: encode(texts).value_lengths().cast("int64")

    return map_texts(text, "BIGINT", make_token_counter)


def count_document_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, grouping columns and measures. The result can be used as an insert delta."""
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(vocabulary.version).alias("tokenizer"),
        F.lit(1).cast("bigint").alias("documents"),
        token_count("text", vocabulary).alias("tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def deletion_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that subtracts the given document counts from the totals."""
    return counts.withColumns({name: -F.col(name) for name in MEASURES})


def update_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return a delta that replaces `old_counts` with `new_counts`, which may belong to different groups."""
    return (
        deletion_delta(old_counts)
        .select(*GROUP_COLUMNS, *MEASURES)
        .union(new_counts.select(*GROUP_COLUMNS, *MEASURES))
    )


class TokenLedger:
    """Token totals and committed batch ids, stored at `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _LEDGER_LAYOUT)

    def totals(self) -> DataFrame:
        """Return total `documents`, `tokens` and `bytes` by `source`, `lang` and `tokenizer`."""
        return self._table.read().filter(F.col("batch_id").isNull()).drop("batch_id")

    def has_committed(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been committed."""
        return (
            not self._table.read().filter(F.col("batch_id") == str(batch_id)).isEmpty()
        )

    def commit(self, delta: DataFrame, batch_id: str | int) -> bool:
        """Apply a delta to the totals unless its batch is already committed. Return whether it was applied.

        Commits are atomic and idempotent, so they are safe to retry, including from `foreachBatch`.
        A commit fails if it would make a group's total negative. Each task pre-aggregates its rows before
        the shuffle, so a source that holds most of the corpus does not cause skew.
        """
        if self.has_committed(batch_id):
            return False
        state = self._table.read()
        changes = delta.select(*GROUP_COLUMNS, *MEASURES)
        totals = (
            self.totals()
            .union(changes)
            .groupBy(*GROUP_COLUMNS)
            .agg(*(_non_negative_sum(name) for name in MEASURES))
        )
        new_marker = self._table.spark.range(1).select(
            F.lit(str(batch_id)).alias("batch_id")
        )
        commit_markers = (
            state.select("batch_id").dropna().union(new_marker).hint("rebalance")
        )
        self._table.replace(
            totals.filter(F.greatest(*MEASURES) > 0).unionByName(
                commit_markers, allowMissingColumns=True
            )
        )
        return True


def _non_negative_sum(measure: str) -> Column:
    negative_total_error = F.raise_error(
        F.lit(f"the batch removes more {measure} than its group holds")
    )
    return (
        F.when(F.sum(measure) < 0, negative_total_error)
        .otherwise(F.coalesce(F.sum(measure), F.lit(0)))
        .alias(measure)
    )
