"""Tests for staging, enrichment, duplicate detection and reports on synthetic CRM rows."""

import random

import pytest

from leadloom import schemas
from leadloom.operators import components, duplicates, lead_reports, leads, lookups
from tests.support import AS_OF, collect_by_key, crm, make_df, make_rep_pools, records

INT_MAX = 2**31 - 1


def make_activity(days_inactive, visits, emails, demos, **fields):
    counters = {
        "num_website_visits": visits,
        "num_emails_opened": emails,
        "num_demo_requests": demos,
    }
    return {"last_activity_days": days_inactive, **counters, **fields}


def test_engagement_score_and_lead_temperature(spark):
    cases = {
        (7, 1, 1, 1): (48, "hot"),
        (8, 1, 1, 1): (38, "warm"),
        (14, 0, 0, 0): (10, "warm"),
        (30, 0, 1, 0): (5, "warm"),
        (90, 3, 5, 2): (74, "cool"),
        (91, INT_MAX, INT_MAX, INT_MAX): (100, "cold"),
        (91, -INT_MAX, 0, 0): (-INT_MAX - 1, "cold"),
        (-5, -10, 0, 0): (-10, "hot"),
        (None, 0, 0, 0): (0, "cold"),
        (400, None, 0, 0): (100, "cold"),
    }
    enriched = leads.enrich(
        leads.stage(crm(spark, *(make_activity(*case) for case in cases)), AS_OF)
    )
    assert collect_by_key(
        enriched, "row_no", "engagement_score", "lead_temperature"
    ) == dict(enumerate(cases.values(), 1))


def test_company_tier_revenue_band_and_icp_fit(spark):
    cases = {
        (None, None, None, "True"): ("startup", "micro", False),
        (49, 999_999, 30, " true "): ("startup", "micro", True),
        (50, 1_000_000, 31, "True"): ("smb", "small", False),
        (200, 10_000_000, 1, "yes"): ("mid_market", "mid", False),
        (1000, 100_000_000, 1, None): ("enterprise", "large", False),
    }
    columns = ("employee_count", "annual_revenue", "last_activity_days", "has_budget")
    raw_leads = crm(
        spark, *(dict(zip(columns, case), in_buying_stage="TRUE") for case in cases)
    )
    actual = collect_by_key(
        leads.enrich(leads.stage(raw_leads, AS_OF)),
        "row_no",
        "company_tier",
        "revenue_band",
        "is_icp_fit",
    )
    assert actual == dict(enumerate(cases.values(), 1))


def test_mart_keeps_only_active_leads(spark):
    active = [
        make_activity(180, 0, 0, 0),
        make_activity(999, 1, 0, 0),
        make_activity(999, None, 0, 0),
        make_activity(999, 0, -4, 1),
    ]
    inactive = [make_activity(181, 0, 0, 0), make_activity(None, 0, 0, 0)]
    assert sorted(
        collect_by_key(
            leads.build_mart(crm(spark, *active, *inactive), AS_OF), "row_no"
        )
    ) == [1, 2, 3, 4]


def test_lookup_matches_exact_id_and_returns_one_row_per_request(spark):
    mart = make_df(
        spark, "lead_id STRING, row_no BIGINT", [("815", 4), ("815", 2), (None, 1)]
    )
    requests = make_df(
        spark, "request_id INT, lead_id STRING", enumerate(["815", "815", "0815", None])
    )
    actual = collect_by_key(
        lookups.look_up_leads(requests, mart), "request_id", "found", "row_no"
    )
    assert actual == {0: (True, 2), 1: (True, 2), 2: (False, None), 3: (False, None)}


def test_call_list_uses_latest_active_row_and_raw_email_per_lead(spark):
    engaged = make_activity(1, 0, 0, 9)
    inactive = make_activity(999, 0, 0, 0)
    raw_leads = crm(
        spark,
        engaged | {"id": 9, "email": " "},
        inactive | {"id": 9},
        engaged | {"id": 10},
    )
    call_list = lead_reports.build_call_list(
        raw_leads, make_rep_pools(spark, []), AS_OF
    )
    expected = {
        "9": (1, 100, [], "unassigned"),
        "10": (2, 30, ["no_contact_info"], "unassigned"),
    }
    assert (
        collect_by_key(
            call_list, "lead_id", "position", "final_score", "rules_fired", "rep"
        )
        == expected
    )


def test_account_rollup_breaks_best_lead_ties_by_lowest_numeric_id(spark):
    companies = {10: "Nordo ", 9: "NORDO", 8: "nordo", 7: " "}
    raw_leads = crm(
        spark,
        *({"id": lead_id, "company": name} for lead_id, name in companies.items()),
    )
    scores = make_df(
        spark,
        schemas.LEAD_SCORE,
        [{"lead_id": lead_id, "final_score": 70} for lead_id in ("9", "10")],
    )
    rollup = lead_reports.account_rollup(raw_leads, scores, AS_OF)
    assert collect_by_key(
        rollup, "account", "leads", "scored_leads", "best_lead_id"
    ) == {"nordo": (3, 2, "9")}


def test_avg_days_inactive_rounds_half_away_from_zero(spark):
    raw_leads = crm(
        spark, *({"last_activity_days": days} for days in (-1, 0, 0, 0, None))
    )
    assert records(lead_reports.overview(raw_leads))[0]["avg_days_inactive"] == -0.3


def test_duplicates_are_linked_transitively_across_rows_with_same_id(spark):
    rows = [
        (10, " A@x.example", None),
        (9, "a@X.example ", None),
        (9, None, "+1 (555) 010-0000"),
        (100, "no at sign", "15550100000"),
        (4, "no at sign", "123456"),
        (5, "b@x.example", "123456"),
        (None, "b@x.example", "15550100000"),
    ]
    groups = duplicates.find_duplicate_groups(
        crm(spark, *(dict(zip(("id", "email", "phone"), row)) for row in rows))
    )
    expected = {
        "9": ("9", 3),
        "10": ("9", 3),
        "100": ("9", 3),
        "4": ("4", 1),
        "5": ("5", 1),
    }
    assert collect_by_key(groups, "lead_id", "group_id", "group_size") == expected


@pytest.mark.parametrize("links_seen_together", [3, 10_000])
def test_connected_components_on_long_chains_and_large_star_graph(
    spark, settings, monkeypatch, links_seen_together
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_seen_together)})
    monkeypatch.setattr(components, "SHORTCUT_BATCHES", 1)
    node_ids = random.Random(1).sample(range(-(2**62), 2**62, 2**40), 500)
    chains = [list(range(1, 60)), node_ids[:100], node_ids[100:102]]
    star = node_ids[102:]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (star[0], leaf) for leaf in star[1:]
    ]
    edges = make_df(
        spark, "high BIGINT, low BIGINT", [(max(pair), min(pair)) for pair in pairs * 2]
    )
    expected = {
        node: min(component)
        for component in (*chains, star)
        for node in component
        if node != min(component)
    }
    assert collect_by_key(components.connect(edges), "high", "low") == expected
