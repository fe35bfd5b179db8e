"""Tests for weighted-sampling fingerprints, compared against exact generalised Jaccard similarity."""

from collections import Counter

import pytest

from leadloom.llm.fingerprints import (
    SAMPLE_BYTES,
    NUM_SAMPLES,
    fingerprint,
    estimate_similarity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_by_key, make_df, records


def generalised_jaccard(first, second):
    first, second = (
        Counter(text.lower().replace(".", "").split()) for text in (first, second)
    )
    return (first & second).total() / (first | second).total()


def estimate_similarities(spark, pairs, samples=NUM_SAMPLES):
    pairs_df = make_df(
        spark,
        "pair INT, first STRING, second STRING",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    fingerprinted = pairs_df.withColumns(
        {name: fingerprint(name, samples) for name in ("first", "second")}
    )
    similarities = collect_by_key(
        fingerprinted.withColumn("likeness", estimate_similarity("first", "second")),
        "pair",
        "likeness",
    )
    return [similarities[i] for i in range(len(pairs))]


def test_sample_collision_rate_approximates_generalised_jaccard(spark):
    pairs = [
        ("a " * 3, "a " * 10),
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a b c d", "c d e"),
        ("a " * 1000 + "b " * 500, "a " * 900 + "c " * 50),
        (prose(1, 600), prose(1, 300) + " " + prose(2, 300)),
        (prose(1), prose(1, lang="bb")),
    ]
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert estimate_similarities(spark, pairs, samples=4096) == pytest.approx(
        expected, abs=0.025
    )


def test_ignores_case_punctuation_and_order_without_truncating_long_text(spark):
    pairs = [
        ("Yes, we can!", "can we\nyes"),
        (None, " "),
        ("", "word"),
        (LONG_TEXT, LONG_TEXT + " end" * 600_000),
    ]
    assert estimate_similarities(spark, pairs) == [
        1,
        1,
        0,
        pytest.approx(0.2, abs=0.15),
    ]


def test_fingerprint_is_independent_of_other_rows(spark, settings):
    def collect_fingerprints(docs):
        return [
            (row["text"], row["print"])
            for row in records(docs.withColumn("print", fingerprint("text")))
        ]

    batched = collect_fingerprints(make_edge_case_documents(spark).coalesce(1))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert (
        batched == collect_fingerprints(make_edge_case_documents(spark))
        and len(batched) == len(EDGE_CASE_TEXTS) + 2
    )
    assert dict(batched)[None] == bytes(NUM_SAMPLES * SAMPLE_BYTES)
    assert collect_fingerprints(make_documents(spark, [])) == []
