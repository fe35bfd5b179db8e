"""Tests for reply parsing, guardrails and scoring jobs. Model replies are synthetic, many deliberately malformed."""

import json

import pytest
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.functions.vectors import BLOCK_ROWS
from leadloom.models.encoders import Encoder, hashed_word_counts
from leadloom.models.language import LanguageModel, RecordedReplies
from leadloom.operators import guardrails, leads, score_reports, scoring
from leadloom.operators.context import Retriever
from leadloom.operators.guardrails import FallibleCondition, Rule
from leadloom.plans import score
from tests.support import AS_OF, at, collect_by_key, crm, make_df, records, write_files

RULE_INPUT_SCHEMA = "row INT, deal_stage STRING, idle_days INT, job_title STRING, email STRING, start INT, phone STRING"


def collect_parsed_replies(spark, replies, *columns):
    return collect_by_key(
        scoring.parse_replies(make_df(spark, "reply STRING", zip(replies))),
        "reply",
        *columns,
    )


def test_parse_replies_extracts_score_and_tier_or_reports_error(spark):
    valid_cases = {
        '```json\n{"score": 52, "tier": "Hot"}\n```': (52, "Hot"),
        'Result: {"score": 140} done': (100, "Hot"),
        '[{"score": 69.9, "tier": "hot"}]': (69, "Warm"),
        '{"score": "\\u00a0+40 ", "tier": 1}': (40, "Warm"),
        '{"score": true}': (1, "Cold"),
        '{"score": -3, "score": 5e0}': (5, "Cold"),
        '{"score": "-' + "9" * 400 + '"}': (0, "Cold"),
        '{"score": ' + "9" * 50 + "}": (100, "Hot"),
    }
    malformed_json = [
        "{score: 5}",
        '{"score": 5}{"score": 5}',
        '{"score": 5,}',
        '{"score": NaN}',
    ]
    invalid_scores = ['"85.5"', "null", "[5]", '"1e2"', '""']
    invalid_cases = {
        **dict.fromkeys(
            ["", "about 75", "75", "} {", '{"score": 5'], scoring.NO_JSON_OBJECT_ERROR
        ),
        **dict.fromkeys(malformed_json, scoring.JSON_PARSE_ERROR),
        **{
            f'{{"tier": "Hot", "score": {value}}}': scoring.INVALID_SCORE_ERROR
            for value in invalid_scores
        },
    }
    expected = {
        reply: (*score_and_tier, None) for reply, score_and_tier in valid_cases.items()
    }
    expected |= {reply: (0, "Cold", error) for reply, error in invalid_cases.items()}
    assert (
        collect_parsed_replies(spark, expected, "score", "tier", "parse_error")
        == expected
    )


def test_parse_replies_normalizes_reasoning_and_signals(spark):
    signals = [None, " a ", False, 0, 0.0, "", [], {}, " ", 87, "c", "d", "sixth"]
    expected = {
        json.dumps({"score": 1, "reasoning": " why\n", "top_signals": signals}): (
            "why",
            ["a", "", "87", "c", "d"],
        ),
        '{"score": 1, "reasoning": " ", "top_signals": "[\\"one\\"]"}': (
            scoring.DEFAULT_REASONING,
            [],
        ),
        '{"score": 1, "reasoning": null}': (scoring.DEFAULT_REASONING, []),
        '{"reasoning": "why", "top_signals": ["a"]}': (
            "Score could not be parsed: Invalid score value",
            [],
        ),
    }
    assert (
        collect_parsed_replies(spark, expected, "reasoning", "top_signals") == expected
    )


def test_default_rules_apply_in_order_and_floors_override_caps(spark):
    cap_rule_names = ["closed_lost", "stale_lead", "very_stale_lead"]
    cases = {
        ("Closed Lost", 400, "VP Sales", "e", 72): (
            40,
            -32,
            [*cap_rule_names, "executive_sponsor"],
        ),
        ("NEGOTIATION", 180, "Manager", "e", 55): (70, 15, ["contract_sent"]),
        ("Closed Won", 181, "CFO", "e", 80): (20, -60, ["closed_won", "stale_lead"]),
        ("Churned", 1, "COO", " ", 80): (0, -80, ["disqualified"]),
        ("Closed Won ", 1, "Director", "e", 63): (63, 0, ["executive_sponsor"]),
        (None, None, None, "", 90): (30, -60, ["no_contact_info"]),
        (None, None, None, "e", 250): (100, -150, []),
        (None, None, None, "e", -(2**31)): (0, 2**31 - 1, []),
        (None, None, None, "e", None): (0, 0, []),
    }
    df = make_df(
        spark, RULE_INPUT_SCHEMA, [(row_id, *case) for row_id, case in enumerate(cases)]
    )
    actual = collect_by_key(
        guardrails.apply_rules(df, "start"),
        "row",
        "final_score",
        "score_delta",
        "rules_fired",
    )
    assert actual == dict(enumerate(cases.values()))


def test_custom_rules_adjust_scores_and_report_impact(spark):
    df = make_df(spark, "start INT", [(10,), (90,)])
    rules = [
        Rule.cap("all", F.lit(True), 50, "It is Monday"),
        Rule.floor("low", F.col("start") < 20, 60, "It started low"),
        Rule.set("never", F.lit(None).cast("boolean"), 1, "Nobody knows"),
    ]
    cap_reason = "It is Monday, so the score is at most 50."
    floor_reason = "It started low, so the score is at least 60."
    actual = collect_by_key(
        guardrails.apply_rules(df, "start", rules),
        "start",
        "final_score",
        "rule_reasons",
    )
    assert actual == {10: (60, [cap_reason, floor_reason]), 90: (50, [cap_reason])}
    metric_columns = ("fired", "raised", "lowered", "net_points")
    impact = collect_by_key(
        guardrails.rule_impact(df, "start", rules), "rule_name", *metric_columns
    )
    assert impact == {
        "all": (2, 0, 1, -40),
        "low": (1, 1, 0, 50),
        "never": (0, 0, 0, 0),
    }
    assert collect_by_key(
        guardrails.apply_rules(df, "start", []), "start", "final_score"
    ) == {10: 10, 90: 90}


def test_rules_skip_failed_calls_but_apply_to_unparseable_replies(spark):
    closed_won = {"deal_stage": "Closed Won", "email": "e"}
    duplicates = [
        {"id": 4, "company": "first"},
        {"id": 4, "company": "lowest, then last"},
        {"id": 4, **closed_won},
    ]
    crm_df = crm(
        spark,
        {"id": 1, **closed_won},
        {"id": 2, **closed_won},
        {"id": 3, **closed_won},
        *duplicates,
    )
    reply_log = [
        (1, 1, '{"score": 5}', None, at(1)),
        (2, 1, None, "timed out", at(1)),
        (3, 2, " prose ", None, at(1)),
        *[(4, 4, '{"score": 80}', None, at(9))] * 2,
        (5, 4, '{"score": 1}', None, at(2)),
        (6, 99, '{"score": 1}', None, at(2)),
    ]
    replies_df = RecordedReplies(make_df(spark, schemas.JUDGE_REPLY, reply_log)).attach(
        leads.build_scoring_input(crm_df, AS_OF)
    )
    scores_df = scoring.score(replies_df, F.lit(AS_OF))
    columns = (
        "company_name",
        "llm_score",
        "final_score",
        "tier",
        "reasoning",
        "raw_llm_response",
    )
    assert collect_by_key(scores_df, "lead_id", *columns) == {
        "1": ("", 0, 0, "Error", "timed out", ""),
        "2": (
            "",
            0,
            100,
            "Cold",
            f"Score could not be parsed: {scoring.NO_JSON_OBJECT_ERROR}",
            "prose",
        ),
        "3": ("", 0, 0, "Error", "no reply", ""),
        "4": (
            "lowest, then last",
            80,
            30,
            "Hot",
            scoring.DEFAULT_REASONING,
            '{"score": 80}',
        ),
    }


def test_score_lead_files_uses_custom_model_and_file_fields(spark, warehouse, tmp_path):
    input_leads = [
        {"lead_id": 1, "email": "e", "last_activity_date": "13/01/2026"},
        {
            "lead_id": "2",
            "email": "e",
            "last_activity_date": "2024-01-01",
            "notes": "tender won",
        },
        {"company_name": "No id"},
    ]
    input_dir = write_files(
        tmp_path / "drop", {"leads.json": json.dumps(input_leads), "cut.json": "[{"}
    )
    retriever = Retriever(
        make_df(
            spark,
            schemas.CHUNK,
            [{"id": "c", "lead_id": "1", "text": "the tender is ours"}],
        )
    )
    model = LanguageModel(
        "keen",
        lambda: lambda prompt: f'{{"score": {90 if "tender" in prompt else 10}}}',
    )

    assert score.score_lead_files(warehouse, input_dir, retriever, model, AS_OF) == {
        "leads_scored": 2,
        "rows_written": 2,
    }
    stored = collect_by_key(
        warehouse["lead_scores"].read(), "lead_id", "llm_score", "final_score"
    )
    assert stored == {"1": (90, 90), "2": (90, 5)}
    quarantined = collect_by_key(
        warehouse["rejected_lead_files"].read(), "filename", "reason"
    )
    assert quarantined == {
        "leads.json": "no lead_id",
        "cut.json": "not a JSON array of objects",
    }
    with pytest.raises(FileNotFoundError):
        score.score_lead_files(
            warehouse, f"{input_dir}/absent.json", retriever, model, AS_OF
        )


def test_store_scores_fills_defaults_and_skips_rows_without_lead_id(spark, warehouse):
    batch_df = make_df(
        spark, schemas.LEAD_SCORE, [{"lead_id": "1"}, {"final_score": 5}]
    )
    assert score.store_scores(warehouse, batch_df) == {
        "rows_written": 1,
        "rows_skipped": 1,
    }
    [stored] = records(
        warehouse["lead_scores"]
        .read()
        .select("final_score", "tier", "reasoning", "top_signals")
    )
    assert stored == {
        "final_score": 0,
        "tier": "Cold",
        "reasoning": "",
        "top_signals": [],
    }


def test_store_scores_deduplicates_by_latest_timestamp_then_lowest_score(
    spark, warehouse
):
    duplicates = [(0, 10), (1, 90), (1, 50), (1, 50)]
    batch_df = make_df(
        spark,
        schemas.LEAD_SCORE,
        [{"lead_id": "1", "scored_at": at(t), "final_score": s} for t, s in duplicates],
    )
    assert score.store_scores(warehouse, batch_df) == {
        "rows_written": 1,
        "rows_skipped": 3,
    }
    assert collect_by_key(
        warehouse["lead_scores"].read(), "lead_id", "final_score"
    ) == {"1": 50}


def test_with_prompts_encodes_large_lead_in_blocks_and_selects_top_chunks(spark):
    def encode_with_size_limit(texts):
        if len(texts) > 1.1 * BLOCK_ROWS:
            raise MemoryError(f"{len(texts)} vectors at once")
        return hashed_word_counts(texts)

    top_chunks = {
        2900: "pears",
        10: "pears and",
        1500: "pears and figs",
        2000: "pears and figs",
        5: "pears and figs too",
    }
    chunks = [
        {"id": f"{n:04}", "lead_id": "1", "text": top_chunks.get(n, "?")}
        for n in range(3000)
    ]
    retriever = Retriever(
        make_df(spark, schemas.CHUNK, chunks),
        Encoder("wide", lambda: encode_with_size_limit, batch_size=10**6),
    )
    leads_df = leads.build_scoring_input(
        crm(spark, {"id": 1, "email": "e", "company": "Pears"}), AS_OF
    )
    [row] = records(scoring.with_prompts(leads_df, retriever))
    assert row["context_block"] == "\n\n".join(
        f"  [{rank}] {text}" for rank, text in enumerate(top_chunks.values(), 1)
    )
    assert row["context_block"] in row["prompt"]


def test_rescore_outdated_retries_failed_model_calls(spark, warehouse):
    crm_df = crm(spark, {"id": 1, "email": "e"})
    retriever = Retriever(make_df(spark, schemas.CHUNK, []))
    failing_model = LanguageModel("judge", lambda: lambda prompt: 1 / 0)
    score.score_leads(
        warehouse,
        leads.build_scoring_input(crm_df, AS_OF),
        retriever,
        failing_model,
        AS_OF,
    )
    healthy_model = LanguageModel("judge", lambda: lambda prompt: '{"score": 75}')
    empty_documents_df = make_df(spark, "lead_id STRING, landed_at TIMESTAMP", [])
    rescored_df = score.rescore_outdated(
        warehouse, crm_df, empty_documents_df, retriever, healthy_model, AS_OF
    )
    assert collect_by_key(rescored_df, "lead_id", "cause", "final_score", "tier") == {
        "1": ("failed", 75, "Hot")
    }


def test_parse_replies_handles_high_precision_decimals_and_extra_or_duplicate_keys(
    spark,
):
    expected = {
        '{"score": 69.99999999999999999999}': (69, []),
        '{"score": 80, "_seal": "x"}': (80, []),
        '{"score": 1e30, "top_signals": [{"a": 1, "a": 2}]}': (100, ['{"a":2}']),
    }
    parsed_df = scoring.parse_replies(make_df(spark, "reply STRING", zip(expected)))
    assert collect_by_key(parsed_df, "reply", "score", "top_signals") == expected


def test_failing_rule_is_recorded_and_skipped_per_row(spark):
    rules = [
        Rule.floor(
            "large",
            FallibleCondition.calling(lambda seats: int(seats) > 9, "seats"),
            80,
            "It is large",
        ),
        Rule.cap(
            "dear",
            FallibleCondition.unless(
                F.col("units") == 0, "no units", 100 / F.col("units") > 5
            ),
            60,
            "It is dear",
        ),
        Rule.floor("always", F.lit(True), 20, "It exists"),
    ]
    df = make_df(
        spark,
        "seats STRING, units INT, start INT",
        [("10", 1, 0), ("many", 0, 0), ("99", None, 0)],
    )
    result_df = guardrails.apply_rules(df, "start", rules)
    assert collect_by_key(
        result_df, "seats", "final_score", "rules_fired", "rules_failed"
    ) == {
        "10": (60, ["large", "dear", "always"], []),
        "many": (20, ["always"], ["large", "dear"]),
        "99": (80, ["large", "always"], []),
    }
    assert collect_by_key(result_df, "seats", "rule_reasons")["many"] == [
        "Rule 'large' errored: invalid literal for int() with base 10: 'many'",
        "Rule 'dear' errored: no units",
        "It exists, so the score is at least 20.",
    ]


def test_hot_lead_positions_are_contiguous_across_range_partitions_with_ties(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores = [(str(n), 70 if n % 3 else n % 101) for n in range(2000)] + [
        ("none", None)
    ]
    ranked = sorted(
        (-score, lead_id) for lead_id, score in scores if score and score >= 70
    )
    hot_leads_df = score_reports.hot_leads(
        make_df(spark, "lead_id STRING, final_score INT", scores)
    )
    assert collect_by_key(hot_leads_df, "lead_id", "position") == {
        lead_id: position for position, (_, lead_id) in enumerate(ranked, 1)
    }
