"""Tests for exact deduplication: parity with a plain group-by, and hash collision handling."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadloom.llm import corpus, queries, recipe
from leadloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_by_key, get_executed_plan

EDGE_CASE_ROWS = [
    *[(1, None), (2, "")],
    *[(3, "twice"), (3, "twice"), (None, "twice")],
    *[(4, "one id"), (4, "two texts")],
    *[(None, "no id"), (None, "no id")],
    *[(5, LONG_TEXT + "a"), (6, LONG_TEXT + "b"), (7, LONG_TEXT + "a")],
]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    docs = make_documents(
        spark, ["ab", "a\tb", "a b", "👍 ", " \v👍\f", "a\xa0b", "AB", " \r\n", None]
    )
    marked = collect_by_key(
        mark_exact_duplicates(docs, **recipe.exact_dedup_options()),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert [marked[doc_id] for doc_id in range(9)] == [
        *[(1, 3)] * 3,
        *[(4, 2)] * 2,
        (5, 1),
        (6, 1),
        *[(7, 2)] * 2,
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark):
    docs = make_documents(spark, ["aa", "bb", "aa", "cc", "bb", "x"])
    marked = mark_exact_duplicates(
        docs, digest=lambda content: F.length(content).cast("string").cast("binary")
    )
    actual = collect_by_key(marked, "doc_id", "keep_id", "group_size")
    assert actual == {0: (0, 2), 1: (1, 2), 2: (0, 2), 3: (3, 1), 4: (1, 2), 5: (5, 1)}


def test_marks_duplicates_in_edge_case_rows(spark):
    marked = mark_exact_duplicates(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).drop("digest")
    assert collect_sorted_tuples(marked) == [
        *[
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 3, True),
            (4, 4, 1, True),
            (4, 4, 1, True),
        ],
        *[
            (5, 5, 2, True),
            (6, 6, 1, True),
            (7, 5, 2, False),
            (None, 3, 3, False),
            (None, None, 2, True),
        ],
    ]


@pytest.mark.parametrize("broadcast_limit", [1000, 0], ids=["broadcast", "shuffled"])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDENTITIES", broadcast_limit)
    expected = with_conflicting_columns(
        make_documents(spark, [EDGE_CASE_ROWS[i] for i in (0, 2, 5, 6, 7, 9, 10)])
    )
    assert collect_sorted_tuples(
        drop_exact_duplicates(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
        )
    ) == collect_sorted_tuples(expected)


def test_deduplicates_skewed_corpus_without_shuffling_text(spark):
    text = F.when(F.col("id") % 3 == 1, "again").otherwise(F.col("id").cast("string"))
    deduplicated = drop_exact_duplicates(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduplicated)
    assert deduplicated.count() == 20_001 and deduplicated.filter(
        "text = 'again'"
    ).collect() == [(1, "again")]


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(make_documents(spark, [])).collect()
        == drop_exact_duplicates(make_documents(spark, [])).collect()
        == []
    )


def test_sample_corpus_duplicates_match_reference_sql(spark, duck, data_dir):
    duck.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), duck, queries.EXACT_DUPLICATES_SQL
    )
