"""Test the scalability and fault tolerance of the corpus operators."""

import pytest
from pyspark.sql import functions as F

from leadloom.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    queries,
    recipe,
    simhash,
    token_counts,
)
from leadloom.llm.vocabularies import Vocabulary
from leadloom.session import materialize
from tests.llm.support import make_documents, collect_sorted_tuples
from tests.support import get_executed_plan
from tests.test_scaling import LARGE_SCALE_CONF


def test_row_level_text_functions_do_not_shuffle(spark):
    vocabulary = Vocabulary.read(recipe.BYTE_BPE_RANKS)
    token_cols = bpe.encode("text", vocabulary), token_counts.token_count(
        "text", vocabulary
    )
    fingerprint_cols = simhash.fingerprint("text"), fingerprints.fingerprint("text")
    assert "Exchange" not in get_executed_plan(
        make_documents(spark, ["some words"]).select(*token_cols, *fingerprint_cols)
    )


def test_exact_dedup_uses_skew_join_for_heavily_duplicated_text(
    spark, settings, monkeypatch
):
    # Duplicates compress well, so many partitions are needed for theirs to be detected as skewed.
    settings(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "128"})
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = df
        return materialize(df, label)

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    text = F.when(F.col("id") % 3 == 0, "again").otherwise(
        F.floor(F.col("id") / 3).cast("string")
    )
    exact_dedup.mark_exact_duplicates(
        spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )
    )
    assert "skew=true" in get_executed_plan(materialized["compared"])


@pytest.mark.parametrize("query", [queries.near_copies, queries.packed_sequences])
def test_result_is_unchanged_after_losing_all_shuffle_files(
    spark, data_dir, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = query(spark, data_dir)
    expected = collect_sorted_tuples(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_tuples(result) == expected
