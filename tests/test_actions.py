"""Tests for action requests, their persisted results and activity reports. All people and requests are synthetic."""

import hashlib
import json
import random
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.models import offline
from leadloom.models.services import Service
from leadloom.operators import actions, activity_reports, reps, sequences
from leadloom.plans import dispatch
from tests.support import (
    POOLS,
    assert_same_rows,
    at,
    collect_by_key,
    make_df,
    make_rep_pools,
    records,
    make_action_request,
)

EPOCH_SECOND = int(at(0).timestamp())
ALL_ACTIONS = actions.ACTION_NAMES


def queue(spark, *requests):
    return make_df(spark, schemas.ACTION_REQUEST, requests)


def resolved(spark, *requests):
    return actions.resolve_requests(queue(spark, *requests), make_rep_pools(spark))


def test_every_request_and_action_gets_an_outcome(spark):
    action_types = ("alert", "fax", None, "assign", "alert")
    requests = queue(
        spark,
        make_action_request(1, None, *action_types),
        make_action_request(2, "a"),
        make_action_request(3, "a") | {"action_type": None},
    )
    below_threshold = ("alert", "skipped", "score 0 < threshold 70")
    assert sorted(
        map(tuple, actions.explode_actions(requests).drop("lead_id").collect())
    ) == [
        (1, 0, *below_threshold),
        (1, 1, "fax", "error", "unknown action type: fax"),
        (1, 2, "", "error", "unknown action type: "),
        (1, 3, "assign", "ok", None),
        (1, 4, *below_threshold),
        (2, -1, None, "skipped", "no action_type provided"),
        (3, -1, None, "skipped", "no action_type provided"),
    ]
    columns = ("lead_id", "status", "actions", "outcomes", "error_count")
    assert collect_by_key(actions.results(requests), "request_id", *columns) == {
        1: (
            "unknown",
            "dispatched",
            ["alert", "fax", "", "assign"],
            ["skipped", "error", "error", "ok"],
            2,
        ),
        2: ("a", "skipped", [], [], 0),
        3: ("a", "skipped", [], [], 0),
    }


@pytest.mark.parametrize(
    "inline_limit", [1000, 1], ids=["inline roster", "joined roster"]
)
@pytest.mark.parametrize(
    "roster", [POOLS[::-1], POOLS[:2]], ids=["all pools", "no low pool"]
)
def test_rep_assignment_is_deterministic_per_lead_and_pool(
    spark, monkeypatch, inline_limit, roster
):
    def get_expected_rep(lead, priority):
        pool = sorted(rep for rep, rep_priority in roster if rep_priority == priority)
        pool = pool or [rep for rep, rep_priority in roster if rep_priority == "low"]
        return (
            pool[int(hashlib.md5(lead.encode()).hexdigest()[:8], 16) % len(pool)]
            if pool
            else "unassigned"
        )

    monkeypatch.setattr(reps, "MAX_INLINE_REPS", inline_limit)
    cases = [
        (lead, priority)
        for lead in ("", "é", *"12345")
        for priority in ("high", "medium", "HIGH", None)
    ]
    requests = [
        make_action_request(n, lead, "assign", priority=priority, rep="")
        for n, (lead, priority) in enumerate(cases)
    ]
    assigned_reps = collect_by_key(
        actions.resolve_requests(
            queue(spark, *requests), make_rep_pools(spark, roster)
        ),
        "request_id",
        "rep",
    )
    assert assigned_reps == {
        request_id: get_expected_rep(*case) for request_id, case in enumerate(cases)
    }


def test_crm_record_splits_contact_name_and_includes_assigned_rep(spark):
    requests = resolved(
        spark,
        make_action_request(
            1, "a", "update_crm", "assign", contact="\xa0Ada  de\tLune "
        ),
        make_action_request(2, "a", "update_crm", contact="Ada", rep=""),
        make_action_request(3, "a", "update_crm", contact=" "),
        make_action_request(4, "a", "update_crm", "assign", rep="guest"),
    )
    payloads = {
        row["request_id"]: json.loads(row["payload"])
        for row in records(actions.with_crm_record(requests))
    }
    actual = [
        itemgetter("firstname", "lastname", "hubspot_owner_id")(payloads[key])
        for key in sorted(payloads)
    ]
    assert actual == [
        ("Ada", "de Lune", "intake"),
        ("Ada", "", ""),
        ("", "", "unassigned"),
        ("", "", "guest"),
    ]
    assert (len(payloads[4]), payloads[4]["lead_score"], payloads[4]["company"]) == (
        9,
        0,
        "",
    )


def test_alert_message_has_five_blocks(spark):
    eligible_request = make_action_request(
        1,
        "a",
        "alert",
        second=59.9,
        score=70,
        priority="very HIGH",
        contact="Ada",
        reason='{"50%"}',
    )
    [message] = records(
        actions.build_alert_messages(
            resolved(
                spark,
                eligible_request,
                make_action_request(2, "a", "alert", score=69, priority="high"),
            )
        )
    )
    fields = [
        "*Lead ID:*\n`a`",
        "*Score:*\n70/100",
        "*Assigned to:*\nunassigned",
        "*Priority:*\nVery high",
    ]
    header = ":white_circle: New VERY HIGH priority lead — a (Ada)"
    assert json.loads(message["payload"])["blocks"] == [
        {
            "type": "header",
            "text": {"type": "plain_text", "text": header, "emoji": True},
        },
        {
            "type": "section",
            "fields": [{"type": "mrkdwn", "text": field} for field in fields],
        },
        {"type": "section", "text": {"type": "mrkdwn", "text": '*Why:*\n{"50%"}'}},
        {"type": "divider"},
        {
            "type": "context",
            "elements": [
                {"type": "mrkdwn", "text": "Lead alerts · 2026-03-01 00:00 UTC"}
            ],
        },
    ]


def test_keeps_latest_request_per_second_across_batches(spark, warehouse):
    def make_request(request_id, second, reason):
        return make_action_request(
            request_id, "a", *ALL_ACTIONS, second=second, score=90, reason=reason
        )

    first_batch = queue(
        spark, make_request(2, 0.9, "winner"), make_request(1, 0.9, "lower id")
    )
    second_batch = queue(
        spark, make_request(3, 0.1, "logged late"), make_request(4, 1, "next second")
    )
    reports = [
        dispatch.dispatch(warehouse, batch, make_rep_pools(spark))
        for batch in (first_batch, second_batch, second_batch)
    ]

    assert [report["alert"] for report in reports] == [2, 2, 0]
    stored = collect_by_key(warehouse["rep_assignments"].read(), "id", "reason")
    assert stored == {
        f"asgn_a_{EPOCH_SECOND}": "winner",
        f"asgn_a_{EPOCH_SECOND + 1}": "next second",
    }
    assert warehouse.row_counts() == {
        "alert_outbox": 4,
        "crm_events": 2,
        "rep_assignments": 2,
    }


def test_failing_handler_does_not_block_other_handlers(spark, warehouse):
    def failing_handler(warehouse, requests):
        raise OSError("no paper")

    requests = queue(spark, make_action_request(1, "a", "fax", *ALL_ACTIONS, score=90))
    with pytest.raises(OSError, match="no paper"):
        dispatch.dispatch(
            warehouse,
            requests,
            make_rep_pools(spark),
            {"fax": failing_handler, **dispatch.HANDLERS},
        )
    assert warehouse.row_counts() == {
        "alert_outbox": 1,
        "crm_events": 1,
        "rep_assignments": 1,
    }


def test_alerts_are_posted_once_and_retried_only_with_retry_failed(
    spark, warehouse, tmp_path
):
    outage_marker = tmp_path / "outage"
    post_log = tmp_path / "posted"

    def post(payload):
        if "Unlucky" in payload and outage_marker.exists():
            raise ConnectionError("chat is down")
        with post_log.open("a") as log_file:
            print(
                json.loads(payload)["blocks"][0]["text"]["text"].split()[-1],
                file=log_file,
            )
        return 200

    companies = ["Lucky", "Lucky", "Unlucky"]
    requests = (
        make_action_request(request_id, "a", "alert", score=90, company=name)
        for request_id, name in enumerate(companies)
    )
    dispatch.store_alerts(warehouse, resolved(spark, *requests))
    chat = Service("chat", lambda: post, concurrency=1)

    outage_marker.touch()
    assert dispatch.deliver_alerts(warehouse, chat) == {"delivered": 2, "failed": 1}
    outage_marker.unlink()
    assert dispatch.deliver_alerts(warehouse, chat) == {"delivered": 0, "failed": 0}
    assert collect_by_key(
        warehouse["alert_deliveries"].read(), "request_id", "status"
    ) == {0: "ok", 1: "ok", 2: "error"}
    assert dispatch.deliver_alerts(warehouse, replace(chat, retry_failed=True)) == {
        "delivered": 1,
        "failed": 0,
    }
    assert collect_by_key(
        warehouse["alert_deliveries"].read(), "request_id", "status"
    ) == dict.fromkeys(range(3), "ok")
    assert post_log.read_text().split() == companies


def test_only_http_200_counts_as_delivered(spark, warehouse):
    requests = (
        make_action_request(minute, "a", "alert", score=90, second=60 * minute)
        for minute in (0, 2, 5, 6)
    )
    dispatch.store_alerts(warehouse, resolved(spark, *requests))
    assert dispatch.deliver_alerts(warehouse, offline.CHAT) == {
        "delivered": 1,
        "failed": 3,
    }
    deliveries = collect_by_key(
        warehouse["alert_deliveries"].read(), "request_id", "status", "response_code"
    )
    assert deliveries == {
        0: ("error", None),
        2: ("error", 500),
        5: ("error", 204),
        6: ("ok", 200),
    }


def test_decision_results_are_read_from_persisted_tables(spark, warehouse):
    def read_result():
        columns = ("rep", "stage", "event_id", "alert_status", "stored")
        return collect_by_key(
            dispatch.read_decision_results(warehouse, make_rep_pools(spark)),
            "lead_id",
            *columns,
        )["a"]

    def noop_handler(warehouse, requests):
        return requests

    decision = {
        "reply_id": 1,
        "lead_id": "a",
        "score": 70,
        "priority": "low",
        "created_at": at(0),
    }
    warehouse["routing_decisions"].replace(make_df(spark, schemas.DECISION, [decision]))
    assert read_result() == (None, None, None, "error", False)
    dispatch.dispatch_decisions(
        warehouse,
        make_rep_pools(spark),
        {**dispatch.HANDLERS, "update_crm": noop_handler},
    )
    assert read_result() == ("intake", None, None, "ok", False)
    dispatch.dispatch_decisions(warehouse, make_rep_pools(spark))
    assert read_result() == (
        "intake",
        "MQL — Marketing Qualified Lead",
        f"crm_a_{EPOCH_SECOND}",
        "ok",
        True,
    )


def test_wait_time_starts_at_scoring_and_ignores_null_lead_ids(spark):
    scores = [
        {"lead_id": lead, "final_score": 70, "scored_at": at(10.6)}
        for lead in ("a", "unknown")
    ]
    request_times = {1: ("a", 10.5), 3: ("a", 12.5), 2: ("a", 12.5), 4: (None, 11)}
    requests = queue(
        spark,
        *(
            make_action_request(n, lead, "assign", second=second)
            for n, (lead, second) in request_times.items()
        ),
    )
    wait_times = activity_reports.speed_to_assignment(
        make_df(spark, schemas.LEAD_SCORE, scores), requests, make_rep_pools(spark)
    )
    assert collect_by_key(wait_times, "lead_id", "request_id", "wait_seconds") == {
        "a": (2, 1),
        "unknown": (None, None),
    }


@pytest.fixture(scope="module")
def histories():
    """Generate ten days of events for a hot key, a key with a constant value, and several sparse keys."""
    rng = random.Random(5)
    key_specs = {
        "busy": (300, "xxxxy"),
        "steady": (30, "x"),
        **{f"sparse {n}": (n, "xy") for n in range(1, 15)},
    }
    return {
        key: [
            (at(second), rng.choice(values))
            for second in sorted(rng.sample(range(0, 864_000, 1800), size))
        ]
        for key, (size, values) in key_specs.items()
    }


def make_events_df(spark, histories):
    events = [(key, *event) for key, history in histories.items() for event in history]
    return make_df(spark, "key STRING, time TIMESTAMP, value STRING", events).orderBy(
        F.rand(1)
    )


def test_previous_values_cross_day_boundaries(spark, histories):
    expected = [
        {
            "key": key,
            "time": time,
            "value": value,
            "previous": history[i - 1][1] if i else None,
        }
        for key, history in histories.items()
        for i, (time, value) in enumerate(history)
    ]
    assert_same_rows(
        records(
            sequences.with_previous(
                make_events_df(spark, histories), "key", "time", "value"
            )
        ),
        expected,
    )


def test_consecutive_events_are_collapsed_across_days(spark, histories):
    expected = []
    for key, history in histories.items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(history, key=lambda event: event[1])
        ]
        adjacent_runs = zip([(None, None), *runs], runs, [*runs[1:], (None, [None])])
        for run_number, ((previous, _), (value, times), (_, next_times)) in enumerate(
            adjacent_runs, 1
        ):
            expected.append(
                dict(
                    enumerate(
                        (
                            key,
                            run_number,
                            value,
                            previous,
                            times[0],
                            next_times[0],
                            len(times),
                        )
                    )
                )
            )
    assert_same_rows(
        records(
            sequences.collapse_consecutive_events(
                make_events_df(spark, histories), "key", "time", "value"
            )
        ),
        expected,
    )
