"""Tests for reports on small synthetic inputs, with hand-calculated expected values."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from leadloom.queries import actions, documents, leads, scoring
from leadloom.sources.dataset import INPUT_SCHEMAS
from tests.support import (
    make_arrow_table,
    at,
    make_message,
    records,
    make_action_request,
    make_thread_json,
)

DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables built from the given rows. CRM rows get a sequential row_no; omitted tables are empty."""

    def run_query(query, raw_leads=(), **tables):
        tables["raw_leads"] = [
            {"row_no": row_no, **lead} for row_no, lead in enumerate(raw_leads, 1)
        ]
        for name, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def collect_sorted_rows(df):
    return sorted(tuple(row.values()) for row in records(df))


def make_reply(reply_id, score, priority, summary="", second=0, **overrides):
    decision = {
        "priority": priority,
        "urgency": "nurture",
        "rep_tier": "sdr",
        "reason": "r",
        **overrides,
    }
    fields = {"reply_id": reply_id, "lead_id": "1", "score": score, "summary": summary}
    return {**fields, "raw_text": json.dumps(decision), "replied_at": at(second)}


def test_source_funnel(run):
    funnel = run(
        leads.source_funnel,
        raw_leads=[
            {"id": 1, "lead_source": "Ads", "deal_stage": "Closed Lost"},
            {"id": 1, "lead_source": "Web", "deal_stage": "CLOSED WON"},
            {"id": 2, "lead_source": "Web", "deal_stage": "closed lost"},
            {"id": 3, "deal_stage": "Closed Won "},
            {"id": None, "lead_source": "Ads"},
        ],
        stored_scores=[
            {"lead_id": "1", "final_score": 70},
            {"lead_id": "2"},
            {"lead_id": "03", "final_score": 99},
        ],
        action_queue=[
            make_action_request(1, "2", "assign"),
            make_action_request(2, "2", "assign"),
            make_action_request(3, "3", "alert"),
        ],
    )
    assert collect_sorted_rows(funnel) == [
        ("Unknown", 1, 0, 0, 0, 0, 0, None),
        ("Web", 2, 2, 1, 1, 1, 1, 0.5),
    ]


def test_tier_migration(run):
    migration = run(
        scoring.tier_migration,
        raw_leads=[{"id": lead_id, "email": "e"} for lead_id in (1, 2, 3, 4)],
        stored_scores=[
            {"lead_id": "1", "final_score": 39, "tier": "Hot"},
            {"lead_id": "2"},
            {"lead_id": "3", "final_score": 40},
            {"lead_id": "5", "final_score": 90, "tier": "Error"},
        ],
        judge_replies=[
            (lead_id, lead_id, '{"score": 70}', None, at(0)) for lead_id in (1, 2, 4)
        ],
    )
    assert collect_sorted_rows(migration) == [
        ("Absent", "Hot", 1, None),
        ("Cold", "Hot", 2, 31),
        ("Error", "Absent", 1, None),
        ("Warm", "Error", 1, -40),
    ]


def test_judge_reply_health(run):
    texts = [
        None,
        "prose",
        '{"score": 10, "tier": "Hot"}',
        '{"score": 20}',
        '{"score": 30}',
        '{"score": 500}',
    ]
    replies = [
        (reply_id, 1, text, None, at(DAY - 1)) for reply_id, text in enumerate(texts)
    ]
    health = run(
        scoring.judge_reply_health,
        judge_replies=[*replies, replies[-1], (9, 1, None, "late", at(DAY))],
    )
    assert collect_sorted_rows(health) == [
        (date(2026, 3, 1), 6, 1, 1, 4, 1, 40, 25),
        (date(2026, 3, 2), 1, 1, 0, 0, 0, None, None),
    ]


def test_rep_workload(run):
    queue = [
        make_action_request(1, "a", "assign", rep="bo", second=0.1),
        make_action_request(2, "a", "assign", rep="ada", second=0.2, priority="high"),
        make_action_request(3, "a", "assign", rep="ada", second=5, priority="HIGH"),
        make_action_request(4, "a", "assign", rep="bo", second=DAY),
        make_action_request(5, "a", "assign", rep="ada", second=6 * DAY),
        make_action_request(6, None, "assign", rep="ada", second=7 * DAY),
    ]
    assert collect_sorted_rows(run(actions.rep_workload, action_queue=queue)) == [
        ("ada", date(2026, 3, 1), 2, 1, 1, 0, 2),
        ("ada", date(2026, 3, 7), 1, 1, 0, 1, 3),
        ("ada", date(2026, 3, 8), 1, 1, 0, 0, 2),
        ("bo", date(2026, 3, 2), 1, 1, 0, 1, 1),
    ]


def test_ownership_conflicts(run):
    assignments = [
        ("1", "cy"),
        ("2", "bo"),
        ("1", "ada"),
        ("4", "ada"),
        ("5", "bo"),
        ("5", "ada"),
    ]
    conflicts = run(
        actions.contested_contacts,
        raw_leads=[
            {"id": lead_id, "email": "a@x.example" if lead_id < 4 else "b@x.example"}
            for lead_id in range(1, 6)
        ],
        action_queue=[
            make_action_request(n, lead_id, "assign", rep=rep, second=n)
            for n, (lead_id, rep) in enumerate(assignments)
        ],
    )
    assert collect_sorted_rows(conflicts) == [("1", 3, 2, 2, "bo")]


def test_recent_records(run):
    recent = run(
        actions.recent_records,
        raw_leads=[
            {"id": 1, "company": "Undated"},
            {"id": None, "created_date": date(2026, 3, 1)},
        ],
        routing_replies=[
            make_reply(10, 5, "low"),
            make_reply(9, 5, "high"),
            make_reply(11, 5, "extreme", second=9),
        ],
        action_queue=[
            make_action_request(n, "a", "assign", second=n, rep=f"rep {n}")
            for n in range(51)
        ]
        + [make_action_request(60, "b", "update_crm", score=40)],
    )
    rows = collect_sorted_rows(recent)
    epoch_seconds = int(at(0).timestamp())
    assert [row[-1] for row in rows[:50]] == [f"rep {n}" for n in range(50, 0, -1)]
    assert rows[50:] == [
        ("crm_events", 1, f"crm_b_{epoch_seconds}", "b", at(0), "Prospect"),
        ("decisions", 1, "9", "1", at(0), "high"),
        ("decisions", 2, "10", "1", at(0), "low"),
        ("leads", 1, "2", None, at(0), None),
        ("leads", 2, "1", "1", None, "Undated"),
    ]


def test_lead_breakdown(run):
    raw_leads = [
        {
            "id": 1,
            "industry": "Tech",
            "deal_stage": "Open",
            "has_budget": " TRUE ",
            "num_demo_requests": 2,
        },
        {
            "id": 1,
            "industry": "tech",
            "deal_stage": "Open",
            "has_budget": "yes",
            "num_demo_requests": 3,
        },
        {"industry": "Tech"},
    ]
    assert collect_sorted_rows(run(leads.lead_breakdown, raw_leads=raw_leads)) == [
        ("all", "all", 3, 1, 5),
        ("deal_stage", "(missing)", 1, 0, 0),
        ("deal_stage", "Open", 2, 1, 5),
        ("industry", "Tech", 2, 1, 2),
        ("industry", "tech", 1, 0, 3),
    ]


def test_context_coverage(run):
    coverage = run(
        documents.context_coverage,
        raw_leads=[{"id": 1}, {"id": 1}, {"id": 2}, {"id": 3}, {"id": None}],
        transcript_files=[
            (1, "lead_2.txt", "replaced later", at(0)),
            (2, "lead_2.txt", "call", at(1)),
            (
                3,
                "mail.json",
                make_thread_json(2, make_message("hi", ("Date", "d"), ("From", "f"))),
                at(0),
            ),
            (4, "memo.txt", "👍", at(0)),
        ],
        stored_chunks=[
            {"id": str(chunk_id), "lead_id": lead_id}
            for chunk_id, lead_id in enumerate(["1", "1", "", None])
        ],
    )
    assert collect_sorted_rows(coverage) == [
        ("0", 0, 1, 0, 1, 0, "orphan"),
        ("1", 2, 0, 0, 0, 2, "indexed"),
        ("2", 1, 1, 1, len("call") + len("[d] FROM: f\nhi"), 0, "unindexed"),
        ("3", 1, 0, 0, 0, 0, "no_context"),
    ]


def test_backtest_scores(run):
    stages = {
        1: "Closed Won",
        2: "closed won",
        3: "Closed Lost",
        4: "Closed Lost",
        5: "Negotiation",
    }
    stages |= dict.fromkeys((6, 7, 8), "Closed Won")
    scores_by_lead = {
        1: (150, 90),
        2: (50, 60),
        3: (50, 10),
        4: (-5, 10),
        5: (99, 99),
        6: (99, None),
        7: (9, 9),
        8: (9, 9),
    }
    scores = [
        {"lead_id": str(lead_id), "llm_score": llm, "final_score": final}
        for lead_id, (llm, final) in scores_by_lead.items()
    ]
    scores[-2]["tier"], scores[-1]["deal_stage"] = "Error", "CLOSED WON"
    raw_leads = [
        {"id": 1, "deal_stage": "Closed Lost"},
        *({"id": lead_id, "deal_stage": stages[lead_id]} for lead_id in stages),
    ]
    rows = collect_sorted_rows(
        run(scoring.backtest_scores, raw_leads=raw_leads, stored_scores=scores)
    )
    assert len(rows) == 202
    assert [row for row in rows if row[1] in (0, 51, 100)] == [
        ("final_score", 0, 4, 2, 0.5, 1, 1),
        ("final_score", 51, 2, 2, 1, 1, 1),
        ("final_score", 100, 0, 0, None, 0, 1),
        ("llm_score", 0, 3, 2, 2 / 3, 1, 0.875),
        ("llm_score", 51, 1, 1, 1, 0.5, 0.875),
        ("llm_score", 100, 1, 1, 1, 0.5, 0.875),
    ]
