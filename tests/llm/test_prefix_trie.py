"""Compare the z-fast and conversation tries with brute-force prefix enumeration. All chat turns are synthetic."""

import random
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadloom.llm import prefix_trie
from leadloom.llm.conversations import (
    TURNS_PER_CHUNK,
    TURN_SCHEMA,
    collect_conversations,
    message_struct,
)
from leadloom.llm.prefix_trie import build_trie, hash_messages, hash_turns
from leadloom.llm.zfast import ZFastTrie, two_fattest
from leadloom.session import materialize
from tests.llm.support import (
    LONG_TEXT,
    make_conversations,
    reference_trie,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, make_df, records


def build_z_fast_trie(words, trie_cls=ZFastTrie):
    prefixes = pa.array(
        [word[:length] for word in words for length in range(len(word) + 1)]
    )
    return trie_cls(prefixes, np.array(list(map(len, words))))


def assert_matches_reference_trie(trie, rows):
    expected = list(reference_trie(rows).values())
    ends = trie.ends.groupBy("node").agg(
        F.sort_array(F.collect_list("conv_id")).alias("ends")
    )
    nodes = trie.nodes.join(ends, "node", "left").withColumn(
        "ends", F.coalesce("ends", F.array())
    )
    nodes_by_id = {node["node"]: node for node in records(nodes)}
    assert_same_rows(records(nodes.select(*expected[0])), expected)
    for node in filter(itemgetter("depth"), nodes_by_id.values()):
        assert itemgetter("depth", "conv_id")(nodes_by_id[node["parent"]]) == (
            node["depth"] - 1,
            node["parent_conv_id"],
        )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    intervals = [(low, high) for high in range(70) for low in range(high)]
    expected = [
        max(range(low + 1, high + 1), key=lambda n: n & -n) for low, high in intervals
    ]
    assert two_fattest(*np.array(intervals).T).tolist() == expected


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ccc", "ccccccd"]), max_size=8).map(
            "".join
        ),
        min_size=1,
    )
)
@examples(max_examples=400, deadline=None)
def test_compacted_trie_consists_of_root_terminal_and_branching_nodes(words):
    trie = build_z_fast_trie(words)
    extents = [
        words[word_idx][:depth] for word_idx, depth in zip(trie.witness, trie.depth)
    ]
    prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
    branch_points = {
        prefix
        for prefix in prefixes
        if sum(prefix + letter in prefixes for letter in "abcd") > 1
    }
    assert (
        sorted(extents) == sorted({"", *words, *branch_points})
        and [extents[node] for node in trie.end] == words
    )
    for extent, parent in zip(extents[1:], trie.parent[1:]):
        assert extents[parent] == max(filter(extent[:-1].startswith, extents), key=len)
    subtree_sizes = trie.over_subtrees(np.ones(len(extents), int), np.add)
    assert subtree_sizes.tolist() == [
        sum(other.startswith(extent) for other in extents) for extent in extents
    ]


def test_trie_branching_at_every_depth_builds_in_few_batches():
    batch_sizes = []

    class BatchCountingTrie(ZFastTrie):
        def _insert_batch(self, batch):
            batch_sizes.append(len(batch))
            return super()._insert_batch(batch)

    assert (
        len(
            build_z_fast_trie(
                ["a" * depth + "b" for depth in range(500)], BatchCountingTrie
            ).depth
        )
        == 999
    )
    assert len(batch_sizes) < 20


@pytest.mark.parametrize("shard_turns", [1, 9, 60, prefix_trie.SHARD_TURNS])
def test_trie_matches_reference_for_any_shard_size(spark, settings, shard_turns):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(shard_turns)
    message_pool = [("user", "hi"), ("assistant", "hi"), ("user", "héllo 👍")]
    rows = [
        (conv_id, rng.choices(message_pool, [6, 1, 2], k=rng.randint(0, 9)))
        for conv_id in range(-20, 280)
    ]
    assert_matches_reference_trie(
        build_trie(hash_messages(make_conversations(spark, rows)), shard_turns), rows
    )


@pytest.mark.parametrize("piece_turns, level_turns", [(3, 1), (3, 4), (100, 5)])
def test_trie_matches_reference_for_any_chunk_and_level_size(
    spark, piece_turns, level_turns
):
    rng = random.Random(level_turns)
    message_pool = [("user", "hi"), ("assistant", "hi"), ("user", "héllo 👍")]
    rows = [
        (conv_id, rng.choices(message_pool, [20, 1, 2], k=rng.randint(1, 22)))
        for conv_id in (None, *range(-9, 150))
    ]
    turns = [
        (conv_id, turn**3, *message)
        for conv_id, messages in rows
        for turn, message in enumerate(messages, -2)
    ]
    hashed = hash_turns(
        make_df(spark, TURN_SCHEMA, rng.sample(turns, len(turns))), piece_turns
    )
    assert_matches_reference_trie(build_trie(hashed, 40, level_turns), rows)


def test_long_conversation_is_chunked_even_with_null_turn_numbers(spark):
    turns = make_df(
        spark,
        TURN_SCHEMA,
        [(1, None, "user", "again")] * (2 * TURNS_PER_CHUNK + 1)
        + [(2, 0, "user", "once")],
    )
    sizes = hash_turns(turns).select("conv_id", "steps_piece", F.size("steps"))
    assert collect_sorted_tuples(sizes) == [
        (1, 0, TURNS_PER_CHUNK),
        (1, 1, TURNS_PER_CHUNK),
        (1, 2, 1),
        (2, None, 1),
    ]


def test_trie_includes_edge_case_rows(spark):
    long_messages = [("user", LONG_TEXT), *[("assistant", "on")] * 1500]
    regular_rows = [
        (5, long_messages),
        (5, long_messages),
        (6, [("user", LONG_TEXT + "!")]),
        (None, [("a b", "c")]),
        (7, [("a", "b c")]),
    ]
    edge_case_rows = [
        (1, None),
        (2, []),
        (3, [(None, None), ("user", None)]),
        (None, [None]),
    ]
    normalized_rows = [
        (1, []),
        (2, []),
        (3, [("", ""), ("user", "")]),
        (None, [("", "")]),
    ]
    hashed = hash_messages(
        with_conflicting_columns(
            make_conversations(spark, regular_rows + edge_case_rows)
        )
    )
    assert_matches_reference_trie(
        build_trie(with_conflicting_columns(hashed), 4), regular_rows + normalized_rows
    )
    assert (
        build_trie(hash_messages(make_conversations(spark, []))).nodes.collect() == []
    )


def test_duplicate_conversations_are_distributed_across_tasks(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    materialized = {}
    monkeypatch.setattr(
        prefix_trie,
        "materialize",
        lambda df, label: materialized.setdefault(label, materialize(df, label)),
    )
    messages_col = F.array(message_struct(F.lit("user"), F.lit("again"))).alias(
        "messages"
    )
    nodes = build_trie(
        hash_messages(spark.range(8000).select(F.lit(1).alias("conv_id"), messages_col))
    ).nodes
    assert collect_by_key(
        nodes, "depth", "n_convs", "n_leaves", "saved_chars"
    ) == dict.fromkeys((0, 1), (8000, 1, 7999 * 5))
    assert materialized["shard-tries"].agg(F.max("n_convs")).first()[0] < 2000


def test_turns_sort_nulls_first_with_ties_broken_by_role_and_text(spark):
    turns = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, None, None, "first"),
        *[(1, 0, "user", None)] * 2,
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, [*turns, (None, 0, "user", "no id")])
    )
    messages = [
        (turn["role"], turn["text"])
        for turn in collect_by_key(
            collect_conversations(turns_df), "conv_id", "messages"
        )[1]
    ]
    assert messages == [
        ("", "first"),
        ("user", ""),
        ("user", ""),
        ("user", "a"),
        ("user", "b"),
    ]
    assert collect_sorted_tuples(hash_turns(turns_df)) == collect_sorted_tuples(
        hash_messages(collect_conversations(turns_df))
    )


def test_trie_handles_skewed_conversation_lengths(spark):
    conv_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("conv_id")
    turns = spark.range(300_000).select(
        conv_id, F.col("id").alias("turn"), F.lit("user").alias("role")
    )
    nodes = build_trie(hash_turns(turns.withColumn("text", F.lit("hi")))).nodes
    assert nodes.agg(F.count("*"), F.sum("n_convs"), F.max("saved_chars")).first() == (
        100_001,
        500_001,
        400_000,
    )
