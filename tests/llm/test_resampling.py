"""Compare importance resampling with brute-force feature counting and with the equivalent SQL."""

import hashlib
import math
import pickle
import re
import zlib
from collections import Counter
from itertools import pairwise

import duckdb
import pytest
from pyspark import SparkContext

from leadloom.llm import queries
from leadloom.llm.resampling import (
    SamplingConfig,
    find_frequent_features,
    rank_by_importance,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ranks(rows, target_texts, config):
    def hash_features(text):
        words = reference_words(text)
        bigrams = map(b" ".join, pairwise(words)) if config.pairs else ()
        return [zlib.crc32(feature) % config.buckets for feature in (*words, *bigrams)]

    def compute_log_ratio(bucket):
        corpus_size = corpus_counts.total() + config.buckets
        target_size = target_counts.total() + config.buckets
        return math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * corpus_size
                / ((corpus_counts[bucket] + 1) * target_size)
            )
        )

    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_features(text)
    )
    log_ratios = {bucket: compute_log_ratio(bucket) for bucket in corpus_counts}
    eligible = []
    too_short = []
    for doc_id, text in rows:
        hash_key = f"{config.seed}:{doc_id}".removesuffix(":None")
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(log_ratios[bucket] for bucket in hash_features(text))
        row = (
            doc_id,
            len(hash_features(text)),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
        (
            eligible if len(reference_words(text)) >= config.min_words else too_short
        ).append(row)
    sample_size = len(eligible) * config.percent // 100
    ordered = enumerate(
        sorted(eligible, key=lambda row: (-row[3], row[0] is None, row[0])), 1
    )
    ranked = [(*row, rank if rank <= sample_size else None) for rank, row in ordered]
    return sorted([*ranked, *((*row, None) for row in too_short)], key=repr)


@pytest.mark.parametrize(
    "sampling",
    [
        SamplingConfig(percent=50, buckets=997, head_size=0),
        SamplingConfig(percent=100, min_words=0, buckets=997, seed=7, head_size=300),
        SamplingConfig(percent=34, min_words=1, pairs=False, buckets=16),
    ],
)
def test_ranks_match_reference_for_any_head_size_including_edge_cases(spark, sampling):
    regular_texts = (
        prose(seed, 15 + seed, lang) for seed, lang in enumerate(["aa", "bb"] * 10)
    )
    texts = [*EDGE_CASE_TEXTS, "A_b`c@d[e{f/g:h\x7fÉé", *regular_texts]
    rows = [*enumerate(texts), (30, texts[30]), (None, prose(99))]
    target_texts = [None, prose(50, 400, "bb")]
    docs, target = (
        with_conflicting_columns(make_documents(spark, data))
        for data in (rows, target_texts)
    )
    assert collect_sorted_tuples(
        rank_by_importance(docs, target, sampling)
    ) == reference_ranks(rows, target_texts, sampling)


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    rows = [(doc_id, "same") for doc_id in range(300, 0, -1)]
    config = SamplingConfig(percent=100, min_words=1)
    expected = reference_ranks(rows, [], config)
    assert len({score for *_, score, _ in expected}) < len(rows)
    assert (
        collect_sorted_tuples(
            rank_by_importance(
                make_documents(spark, rows), make_documents(spark, []), config
            )
        )
        == expected
    )


def test_finds_most_frequent_short_features_with_exact_crc_states(spark):
    features = find_frequent_features(
        make_documents(spark, ["Of the " * 40 + "rare " + ("x" * 65 + " ") * 30]),
        SamplingConfig(head_size=3),
    )
    assert features.words.to_pylist() == ["of", "the"] and features.states.tolist() == [
        zlib.crc32(b"of"),
        zlib.crc32(b"the"),
    ]
    assert features.pair_buckets.tolist() == [zlib.crc32(b"of the") % 10_000]


def test_broadcast_features_do_not_require_leadloom_on_executors(spark, monkeypatch):
    payloads = []
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(context, value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    rank_by_importance(make_documents(spark, ["some words"]), make_documents(spark, []))
    assert len(payloads) == 1 and b"leadloom" not in payloads[0]


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    langs = ["bb" if seed % 5 == 0 else "aa" for seed in range(100)]
    rows = [(seed, prose(seed, 40, lang), lang) for seed, lang in enumerate(langs)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    target = make_documents(spark, [prose(200, 20_000, "bb")])
    sampled = resample(docs, target)
    assert (
        sampled.columns == docs.columns
        and collect_sorted_tuples(sampled.select("lang")) == [("bb",)] * 10
    )
    assert resample(make_documents(spark, []), target).collect() == []


def test_sample_corpus_ranks_match_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda word: zlib.crc32(word.encode()), [str], int
        )
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_matches_sql(
            queries.importance_ranks(spark, data_dir),
            conn,
            queries.IMPORTANCE_RANKS_SQL,
        )
