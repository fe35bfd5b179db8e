"""Tests for chat formatting: expected segments, role order validation and round trips. All turns are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from leadloom.llm import chat
from leadloom.llm.chat import HEADINGS_TEMPLATE, Role, ChatTemplate
from leadloom.llm.conversations import (
    TURNS_PER_CHUNK,
    TURN_SCHEMA,
    collect_conversations,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conversations,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_executed_plan, make_df, records

TAG_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|user|>\n", False, ("assistant",)),
        "assistant": Role("<|assistant|>\n", True, ("user",)),
    },
    first=("user",),
    last=("user", "assistant"),
    unknown_header=("<|role ", "|>\n"),
    end="<|end|>",
    control=("<|", "|>"),
)

FRAGMENTS = [
    "",
    "\\",
    "0",
    "1",
    "2",
    "#",
    "###",
    "</turn>",
    "</turn",
    ">",
    "\n",
    "### User: ",
    "<|",
    "|",
    "<|end",
]


def test_formats_segments_with_loss_only_on_assistant_response(spark):
    chats = make_conversations(
        spark, [(1, [("user", r"C:\dir\1 ###"), ("assistant", "</turn> ok")])]
    )
    for template, loss_indices in (
        (HEADINGS_TEMPLATE, [4]),
        (replace(HEADINGS_TEMPLATE, end_bears_loss=True), [4, 5]),
    ):
        segments = collect_by_key(
            chat.format_chats(chats, template), "conv_id", "segments"
        )[1]
        texts = [
            "### User: ",
            r"C:\dir\01 \1",
            "</turn>\n",
            "### Assistant: ",
            r"\2 ok",
            "</turn>\n",
        ]
        assert segments == [
            {"text": text, "loss": i in loss_indices} for i, text in enumerate(texts)
        ]
    assert not re.search("Exchange|Python", get_executed_plan(chat.format_chats(chats)))


def test_state_machine_accepts_only_role_orders_allowed_by_template(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    orders = [
        "".join(letters)
        for length in range(6)
        for letters in product(roles, repeat=length)
    ]
    chats = make_conversations(
        spark,
        enumerate([(roles[letter], "hi") for letter in order] for order in orders),
    )
    errors = {
        orders[conv_id]: error
        for conv_id, error in collect_by_key(
            chat.format_chats(chats), "conv_id", "error"
        ).items()
    }
    assert all(
        (error is None) == bool(re.fullmatch("s?ua((u|t+)a)*", order))
        for order, error in errors.items()
    )
    assert [errors[order] for order in ("", "aua", "uuaa", "uxa", "uau")] == [
        "no turns",
        "turn 0: 'assistant' may not begin",
        "turn 1: 'user' may not follow 'user'",
        "turn 1: 'narrator' may not follow 'user'",
        "'user' may not end",
    ]


@pytest.mark.parametrize("template", [HEADINGS_TEMPLATE, TAG_TEMPLATE])
def test_arbitrary_texts_and_roles_round_trip_without_turn_injection(spark, template):
    texts = sorted({*map("".join, product(FRAGMENTS, repeat=3)), *EDGE_CASE_TEXTS[1:]})
    rows = [
        [("assistant", text), (text[:40], text), ("assistant", text[::-1])]
        for text in texts
    ]
    formatted = chat.format_chats(make_conversations(spark, enumerate(rows)), template)
    parsed_columns = {
        "parsed": chat.parse(chat.formatted_text("segments"), template),
        "loss": chat.loss_texts("segments", template),
    }
    actual = collect_by_key(
        formatted.withColumns(parsed_columns), "conv_id", "segments", "parsed", "loss"
    )
    for conv_id, (segments, parsed, loss_texts) in actual.items():
        assert [(message["role"], message["text"]) for message in parsed] == rows[
            conv_id
        ]
        assert loss_texts == [texts[conv_id], texts[conv_id][::-1]]
        assert not any(
            control in segment["text"]
            for segment in segments[1::3]
            for control in template.control
        )
    assert len(actual) == len(rows)


def test_formats_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [None, (None, "x")]),
        *[(None, [("user", None), ("user", None)])] * 2,
    ]
    chats = with_conflicting_columns(make_conversations(spark, rows))
    formatted = chat.format_chats(chats)
    assert collect_sorted_tuples(
        formatted.select(chats.columns)
    ) == collect_sorted_tuples(chats)
    assert collect_sorted_tuples(
        formatted.select("conv_id", chat.formatted_text("segments"))
    ) == [
        (1, ""),
        (2, ""),
        (3, "### Role : </turn>\n### Role : x</turn>\n"),
        *[(None, "### User: </turn>\n" * 2)] * 2,
    ]
    assert chat.format_chats(formatted).columns == formatted.columns
    assert chat.format_chats(make_conversations(spark, [])).collect() == []


@pytest.mark.parametrize("piece_turns", [1, 3, TURNS_PER_CHUNK])
def test_chunked_formatting_matches_whole_conversation_formatting(spark, piece_turns):
    rng = random.Random(piece_turns)
    rows = [
        (
            conv_id,
            turn,
            rng.choices([("user", "assistant")[turn % 2], "tool", None], [20, 1, 1])[0],
            f"### {turn}",
        )
        for conv_id in (None, *range(200))
        for turn in range(-4, rng.randint(-3, 8))
    ]
    edge_cases = [
        *((1, None, "system", text) for text in EDGE_CASE_TEXTS),
        *rows[20:24],
        (2, 1 << 62, "assistant", None),
    ]
    turns = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows + edge_cases))

    reassembled = defaultdict(lambda: ([], None))
    for chunk in records(
        chat.format_turns(turns, piece_turns=piece_turns).orderBy("piece")
    ):
        segments, error = reassembled[chunk["conv_id"]]
        reassembled[chunk["conv_id"]] = (
            segments + chunk["segments"],
            error or chunk["error"],
        )
    assert reassembled == collect_by_key(
        chat.format_chats(collect_conversations(turns)), "conv_id", "segments", "error"
    )
    assert 20 < sum(error is None for _, error in reassembled.values()) < 180
    assert chat.format_turns(make_df(spark, TURN_SCHEMA, [])).collect() == []


def test_skewed_conversation_is_distributed_across_all_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = spark.range(300_000).selectExpr(
        "if(id < 100000, 0, id DIV 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
    )
    chunks = chat.format_turns(turns.withColumn("text", F.lit("hi"))).withColumn(
        "task", F.spark_partition_id()
    )
    num_turns = F.size("segments") / 3
    stats = chunks.filter("conv_id = 0").agg(
        F.sum(num_turns), F.max(num_turns), F.count("error"), F.count_distinct("task")
    )
    assert stats.first() == (100_000, TURNS_PER_CHUNK, 0, 8)


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"first": ("narrator",)}, "undeclared"),
        ({"unknown_header": ("### ", ": ")}, "start of another"),
        ({"end": "\n"}, "must contain"),
        ({"end": "###"}, "overlap"),
        ({"control": ("###", "</turn>", "1st")}, "leading digit"),
    ],
)
def test_rejects_templates_that_cannot_round_trip(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(HEADINGS_TEMPLATE, **change)
