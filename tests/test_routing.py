"""Tests for routing rules, decision parsing and the routing job. Model replies are synthetic, many deliberately malformed."""

import json

from leadloom import schemas
from leadloom.models.language import LanguageModel
from leadloom.operators import decisions
from leadloom.operators.context import Retriever
from leadloom.plans import route
from tests.support import AS_OF, at, collect_by_key, evaluate, make_df, records

DECISION = {"priority": "low", "urgency": "nurture", "rep_tier": "sdr", "reason": "why"}
FULL_DECISION = {"lead_id": "1", "company_name": "Nordo", "score": 5, **DECISION}


def test_replies_are_parsed_as_json_with_keyword_fallback(spark):
    fallback = decisions.FALLBACK_REASON
    expected = {
        f" ```json\n{json.dumps(DECISION)}``` ": ("json", "low", "why"),
        json.dumps(DECISION | {"priority": 3, "reason": " "}): ("json", "3", " "),
        json.dumps(DECISION | {"reason": ""}): ("keywords", "low", fallback),
        json.dumps(DECISION) + " thanks": ("keywords", "low", fallback),
        "low, not HIGH; nurture; sdr. Reasoning aside, REASON:\n\n weak fit.\r\nBye": (
            "keywords",
            "high",
            "weak fit.",
        ),
        "sdr should follow up, nurture. Reason::": ("keywords", "low", fallback),
        **dict.fromkeys(
            ["high and immediate", "", "```", None], ("rejected", None, None)
        ),
    }
    parsed = decisions.parse_replies(make_df(spark, "reply STRING", zip(expected)))
    assert collect_by_key(parsed, "reply", "method", "priority", "reason") == expected


def test_json_reply_validation_reports_first_error(spark):
    cases = [
        (FULL_DECISION | {"reason": None, "score": 1e9, "extra": 1}, None, []),
        (FULL_DECISION | {"score": True}, None, []),
        (
            DECISION | {"priority": "top"},
            "Missing fields",
            ["company_name", "lead_id", "score"],
        ),
        (FULL_DECISION | {"priority": None, "urgency": "now"}, "Invalid priority", []),
        (FULL_DECISION | {"urgency": "Nurture"}, "Invalid urgency", []),
        (FULL_DECISION | {"rep_tier": ["sdr"]}, "Invalid rep_tier", []),
        (FULL_DECISION | {"score": "5"}, "Score must be numeric", []),
    ]
    expected = {
        json.dumps(decision): (error is None, error, missing)
        for decision, error, missing in cases
    }
    validated = decisions.validate_json_replies(
        make_df(spark, "reply STRING", zip([*expected, "[{}]", "prose", None]))
    )
    assert (
        collect_by_key(validated, "reply", "is_valid", "error", "missing_fields")
        == expected
    )


def test_publish_quarantines_invalid_decisions_and_ignores_model_lead_fields(
    spark, warehouse
):
    replies = [
        json.dumps(FULL_DECISION),
        json.dumps(DECISION | {"priority": "LOW"}),
        "no decision",
    ]
    common_fields = {"lead_id": "7", "score": 90, "replied_at": at(0.000001)}
    log_rows = [
        {"reply_id": reply_id, "raw_text": text, **common_fields}
        for reply_id, text in enumerate(replies)
    ]
    validated = decisions.parse_routing_log(
        make_df(spark, schemas.ROUTING_REPLY, log_rows)
    )
    for _ in range(2):
        assert route.publish_decisions(warehouse, validated) == {
            "total": 2,
            "valid": 1,
            "invalid": 1,
        }
    columns = ("lead_id", "company_name", "score", "created_at")
    published = collect_by_key(
        warehouse["routing_decisions"].read(), "reply_id", *columns
    )
    assert published == {0: ("7", None, 90, at(0.000001))}
    [invalid] = records(warehouse["rejected_decisions"].read())
    assert (invalid["raw"]["priority"], invalid["error"]) == ("LOW", "Invalid priority")


def test_models_can_override_rules_and_failures_are_isolated_per_lead(spark, warehouse):
    companies = {
        "Overruled": 95,
        "Mute": 94,
        "Garbled": 93,
        "Invalid": 92,
        "Unreached": 91,
        "Too low": 5,
    }
    scores = [
        {"lead_id": name, "company_name": name, "final_score": score}
        for name, score in companies.items()
    ]
    replies = {
        "Overruled": json.dumps(DECISION),
        "Garbled": "?",
        "Invalid": json.dumps(DECISION | {"urgency": "soon"}),
    }

    def extract_company(prompt):
        return prompt.split("Company: ")[1].split("\n")[0]

    analyst = LanguageModel(
        "analyst",
        lambda: lambda prompt: replies[extract_company(prompt)] and "A summary.",
    )
    strategist = LanguageModel(
        "strategist", lambda: lambda prompt: replies[extract_company(prompt)]
    )
    inputs = make_df(spark, schemas.LEAD_SCORE, scores), Retriever(
        make_df(spark, schemas.CHUNK, [])
    )
    report = route.route_leads(
        warehouse,
        *inputs,
        AS_OF,
        min_score=50,
        limit=4,
        analyst=analyst,
        strategist=strategist,
    )
    assert report == {"total": 2, "valid": 1, "invalid": 1}
    assert collect_by_key(
        warehouse["routing_decisions"].read(), "lead_id", "score", "priority"
    ) == {"Overruled": (95, "low")}
