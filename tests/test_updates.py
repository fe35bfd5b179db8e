"""Tests for merging lead updates and syncing to an external CRM. All leads and requests are synthetic."""

import json
from datetime import timedelta

import pytest

from leadloom import schemas
from leadloom.models.services import Service
from leadloom.operators import actions, leads
from leadloom.plans import crm_sync, dispatch, merge
from leadloom.sources.tables import Table
from tests.support import (
    AS_OF,
    CSV_HEADER,
    assert_same_rows,
    at,
    collect_by_key,
    crm,
    make_csv_record,
    make_df,
    make_rep_pools,
    records,
    make_action_request,
    write_files,
)

ZERO_ACTIVITY = {
    "num_website_visits": 0,
    "num_emails_opened": 0,
    "num_demo_requests": 0,
}


def make_csv_export(*updates):
    defaults = {"created_date": "", **ZERO_ACTIVITY}
    lines = (
        make_csv_record(
            **{name: str(value) for name, value in (defaults | update).items()}
        )
        for update in updates
    )
    return "\n".join([CSV_HEADER, *lines])


def inject_upsert_failure(patch, table_name, skip=0):
    """Make upserts to the named table fail after the first `skip` calls succeed."""
    original_upsert, calls = Table.upsert, []

    def upsert_or_fail(table, df):
        if table.path.endswith(table_name):
            calls.append(table_name)
            if len(calls) > skip:
                raise OSError("power cut")
        return original_upsert(table, df)

    patch.setattr(Table, "upsert", upsert_or_fail)


def test_merge_is_incremental_restartable_and_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    initial_leads = [
        {"id": 1, "name": "superseded"},
        {
            "id": 1,
            "name": "Ada",
            "email": "a@x.example",
            "phone": "555",
            "last_activity_days": 1,
        },
        {"id": 2, "name": "", "last_activity_days": 1},
        {"id": 3, "last_activity_days": 1},
        {"id": 4, "last_activity_days": 999},
        {"id": 5, "last_activity_days": 1},
        {"id": None},
    ]
    merge.initialize_lead_table(
        warehouse, crm(spark, *(ZERO_ACTIVITY | lead for lead in initial_leads)), AS_OF
    )
    other_updates = [
        {"id": lead_id, "last_activity_days": 999 if lead_id == 3 else 1}
        for lead_id in (2, 3, 4, 6, "", "x")
    ]
    files = {
        "a.csv": make_csv_export({"id": 1, "name": "earlier file"}, *other_updates),
        "b.csv": make_csv_export(
            {"id": 1, "name": "earlier line"},
            {"id": 1, "name": "ada", "last_activity_days": 1},
        ),
    }
    folder = write_files(tmp_path / "drop", files)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_upsert_failure(patch, "current_leads")
        merge.merge_updates(warehouse, folder, AS_OF)

    assert merge.merge_updates(warehouse, folder, AS_OF) == {
        "inserted": 1,
        "updated": 3,
        "unchanged": 1,
        "rejected": 2,
    }
    results_df = merge.read_merge_results(warehouse, AS_OF)
    assert collect_by_key(
        results_df, "lead_id", "change", "changed_fields", "filename", "in_mart"
    ) == {
        "1": ("updated", ["name", "email"], "b.csv", True),
        "2": ("unchanged", [], "a.csv", True),
        "3": ("updated", ["last_activity_days"], "a.csv", False),
        "4": ("updated", ["last_activity_days"], "a.csv", True),
        "5": ("unchanged", [], None, True),
        "6": ("inserted", [], "a.csv", True),
    }
    table = warehouse["current_leads"]
    mart = warehouse["current_mart"]
    stored_leads = collect_by_key(table.read(), "id", "name", "email", "phone")
    assert (stored_leads[1], stored_leads[2]) == (
        ("ada", None, "555"),
        (None, None, None),
    ) and mart.last_batch().count() == 5
    assert sorted(
        collect_by_key(warehouse["rejected_lead_updates"].read(), "reason")
    ) == ["no id", "unreadable id"]

    merged_leads = records(table.read())
    rebuilt_mart = records(
        leads.build_mart(table.read(), AS_OF).select(mart.read().columns)
    )
    assert_same_rows(records(mart.read()), rebuilt_mart)
    for days in (0, 1):
        assert (
            merge.merge_updates(warehouse, folder, AS_OF + timedelta(days=days))[
                "unchanged"
            ]
            == 5
        )
    assert_same_rows(
        records(merge.read_merge_results(warehouse, AS_OF)), records(results_df)
    )
    assert_same_rows(records(mart.read()), rebuilt_mart)
    assert_same_rows(records(table.read()), merged_leads)


@pytest.fixture
def outside_crm(tmp_path):
    """Return a fake CRM and a reader for its log of all posts. Posts fail while a file named after the company exists."""
    log_path = tmp_path / "posted"
    log_path.touch()

    def post(message):
        record = json.loads(message)
        company = record["properties"]["company"]
        with log_path.open("a") as log_file:
            print(f"{record['lead_id']}:{company}", file=log_file)
        if (tmp_path / company).exists():
            raise SystemExit("out of order")

    return Service("crm", lambda: post, concurrency=2), lambda: sorted(
        log_path.read_text().split()
    )


def store_events(warehouse, *events):
    rows = [
        make_action_request(
            second, lead_id, "update_crm", second=second, company=company
        )
        for lead_id, second, company in events
    ]
    spark = warehouse.spark
    dispatch.store_crm_events(
        warehouse,
        actions.resolve_requests(
            make_df(spark, schemas.ACTION_REQUEST, rows), make_rep_pools(spark)
        ),
    )


def sync_and_get_statuses(warehouse, service):
    """Run a sync and return each lead's status with the offsets, in seconds, of its latest and accepted events."""
    crm_sync.sync_crm(warehouse, service)
    statuses = collect_by_key(
        crm_sync.get_sync_status(warehouse),
        "lead_id",
        "status",
        "event_id",
        "accepted_event_id",
    )
    base_epoch_seconds = int(at(0).timestamp())
    return {
        lead_id: (
            status,
            *(
                event_id and int(event_id.split("_")[-1]) - base_epoch_seconds
                for event_id in event_ids
            ),
        )
        for lead_id, (status, *event_ids) in statuses.items()
    }


def test_sync_posts_only_changed_records_and_retries_failures_next_run(
    warehouse, tmp_path, outside_crm
):
    service, get_posts = outside_crm
    (tmp_path / "Flaky").touch()
    store_events(
        warehouse,
        ("a", 1, "Old"),
        ("a", 5, "Acme"),
        ("b", 5, "Bolt"),
        ("c", 5, "Cog"),
        ("d", 5, "Flaky"),
    )
    assert sync_and_get_statuses(warehouse, service) == {
        **dict.fromkeys("abc", ("ok", 5, 5)),
        "d": ("error", 5, None),
    }

    store_events(warehouse, ("a", 2, "Late"), ("b", 9, "Bolt"), ("c", 9, "Flaky"))
    unchanged = {"a": ("unchanged", 5, 5), "b": ("unchanged", 9, 5)}
    assert sync_and_get_statuses(warehouse, service) == unchanged | {
        "c": ("error", 9, 5),
        "d": ("error", 5, None),
    }
    assert (
        collect_by_key(crm_sync.get_sync_status(warehouse), "lead_id", "error")["c"]
        == "out of order"
    )

    (tmp_path / "Flaky").unlink()
    store_events(warehouse, ("c", 12, "Cog"))
    assert sync_and_get_statuses(warehouse, service) == unchanged | {
        "c": ("unchanged", 12, 5),
        "d": ("ok", 5, 5),
    }
    assert crm_sync.sync_crm(warehouse, service) == {
        "run": 4,
        "ok": 0,
        "error": 0,
        "unchanged": 0,
    }
    assert get_posts() == ["a:Acme", "b:Bolt", "c:Cog", "c:Flaky", *["d:Flaky"] * 3]
    assert warehouse["crm_posts"].read().count() == 7


@pytest.mark.parametrize("table, skip", [("crm_posts", 0), ("crm_sync_state", 1)])
def test_sync_resumes_interrupted_run_without_duplicate_posts(
    warehouse, tmp_path, monkeypatch, outside_crm, table, skip
):
    service, get_posts = outside_crm
    (tmp_path / "Flaky").touch()
    store_events(warehouse, ("a", 1, "Acme"), ("b", 1, "Flaky"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_upsert_failure(patch, table, skip)
        crm_sync.sync_crm(warehouse, service)
    store_events(warehouse, ("a", 2, "Newer"))
    assert sync_and_get_statuses(warehouse, service) == {
        "a": ("ok", 1, 1),
        "b": ("error", 1, None),
    } and get_posts() == ["a:Acme", "b:Flaky"]
    assert sync_and_get_statuses(warehouse, service)["a"] == ("ok", 2, 2)
