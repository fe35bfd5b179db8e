"""Streaming tests using synthetic late and duplicate rows, with a restart between batches and a final replay."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.operators import leads, reps
from leadloom.plans import dispatch, isolation
from leadloom.sources.dataset import INPUT_SCHEMAS, stream_table
from leadloom.sources.tables import MAX_BATCHES, Table
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming import activity, requests, updates
from tests.support import (
    AS_OF,
    SECRET,
    make_arrow_table,
    at,
    collect_by_key,
    crm,
    make_webhook_event,
    make_df,
    make_inbound_request,
    make_message,
    make_rep_pools,
    make_action_request,
    make_thread_json,
    measure_execution,
)

MINUTE, HOUR, DAY = 60, 3600, 86_400


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a streaming query once per batch. On the last batch, inject a failure right after the write and restart."""
    original_upsert = Table.upsert

    def upsert_then_fail(table, *args):
        original_upsert(table, *args)
        raise OSError("power cut")

    def run_batches(table_name: str, start_query, *batches):
        folder = Path(tmp_path, "inputs", f"{table_name}.parquet")
        folder.mkdir(parents=True)
        for batch_number, batch in enumerate(batches, 1):
            pq.write_table(
                make_arrow_table(INPUT_SCHEMAS[table_name], batch),
                folder / f"{batch_number}.parquet",
            )
            if batch_number == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Table, "upsert", upsert_then_fail)
                    start_query(
                        stream_table(spark, folder.parent, table_name)
                    ).awaitTermination()
            start_query(
                stream_table(spark, folder.parent, table_name)
            ).awaitTermination()

    return run_batches


def test_webhooks_are_dispatched_exactly_once(spark, warehouse, feed):
    action_types = ["assign", "fax", "update_crm", "alert"]
    latest_request = make_inbound_request(
        1, make_webhook_event(action_type=action_types, rep="ada"), second=0.9
    )
    forged_request = make_inbound_request(2, make_webhook_event(), signature="x")
    late_arrival = make_inbound_request(
        3, make_webhook_event(action_type=action_types), second=0.1
    )
    feed(
        "inbound_requests",
        lambda stream: requests.dispatch_webhooks(
            warehouse, stream, make_rep_pools(spark), SECRET
        ),
        [
            latest_request,
            latest_request,
            forged_request,
            make_inbound_request(9, make_webhook_event(), "/dispatch"),
        ],
        [late_arrival, latest_request, forged_request],
    )
    errors = ["unknown action type: fax"]
    receipts_df = warehouse["request_receipts"].read()
    assert collect_by_key(
        receipts_df, "request_id", "status", "lead_id", "rep", "alert_status", "errors"
    ) == {
        1: ("dispatched", "1", "ada", "ok", errors),
        2: ("invalid_signature", None, None, None, []),
        3: ("dispatched", "1", "intake", "ok", errors),
    }
    assert collect_by_key(warehouse["rep_assignments"].read(), "lead_id", "rep") == {
        "1": "ada"
    }
    assert collect_by_key(warehouse["crm_events"].read(), "lead_id", "rep") == {
        "1": "ada"
    }
    assert sorted(collect_by_key(warehouse["alert_outbox"].read(), "request_id")) == [
        1,
        3,
    ]
    quarantined = collect_by_key(
        warehouse["rejected_requests"].read(), "request_id", "reason", "body"
    )
    assert quarantined == {2: ("invalid_signature", forged_request["body"])}


def test_single_action_endpoints_ignore_listed_actions(spark, warehouse, feed):
    calls = [
        ("/assign", make_webhook_event(action_type=["alert"])["data"]),
        ("/crm-update", make_webhook_event(action_type=[], score=10)["data"]),
        ("/alert", make_webhook_event(score=69)["data"]),
        ("/dispatch", make_webhook_event(action_type="")["data"]),
        ("/assign", {"lead_id": "1", "score": 5}),
        ("/assign", b"[]"),
    ]
    batch = [
        make_inbound_request(request_id, body, endpoint, signature=None)
        for request_id, (endpoint, body) in enumerate(calls)
    ]
    feed(
        "inbound_requests",
        lambda stream: requests.dispatch_direct_calls(
            warehouse, stream, make_rep_pools(spark)
        ),
        batch,
    )
    assert collect_by_key(
        warehouse["request_receipts"].read(),
        "request_id",
        "status",
        "rep",
        "stage",
        "alert_status",
    ) == {
        0: ("dispatched", "intake", None, None),
        1: ("dispatched", None, "Lead", None),
        2: ("dispatched", None, None, "skipped"),
        3: ("skipped", None, None, None),
        4: ("bad_action_type", None, None, None),
        5: ("bad_body", None, None, None),
    }
    assert list(
        warehouse.row_counts("rep_assignments", "crm_events", "alert_outbox").values()
    ) == [1, 1, 0]


def test_handler_failure_is_isolated_and_recorded_on_receipt(spark, warehouse, feed):
    def failing_handler(warehouse, resolved_df):
        raise ConnectionError("CRM is down")

    handlers = {**dispatch.HANDLERS, "update_crm": failing_handler}
    feed(
        "inbound_requests",
        lambda stream: requests.dispatch_webhooks(
            warehouse, stream, make_rep_pools(spark), SECRET, handlers
        ),
        [
            make_inbound_request(
                1, make_webhook_event(action_type=["update_crm", "assign"])
            ),
            make_inbound_request(2, make_webhook_event(action_type="alert")),
        ],
    )
    assert collect_by_key(
        warehouse["request_receipts"].read(),
        "request_id",
        "rep",
        "event_id",
        "stage",
        "errors",
    ) == {
        1: ("intake", None, None, ["update_crm failed: CRM is down"]),
        2: (None, None, None, []),
    }


def test_rejected_action_does_not_insert_or_overwrite_rows(
    spark, warehouse, feed, monkeypatch
):
    monkeypatch.setattr(reps, "MAX_INLINE_REPS", 1)
    conditional_handler = isolation.make_conditional_handler(
        F.col("company") != "", "company required", dispatch.store_crm_events
    )
    handlers = {**dispatch.HANDLERS, "update_crm": conditional_handler}
    feed(
        "action_queue",
        lambda stream: requests.dispatch_queue(
            warehouse, stream, make_rep_pools(spark), handlers
        ),
        [
            make_action_request(
                1, "a", "update_crm", "assign", "alert", "assign", company=" "
            ),
            make_action_request(2, "a"),
        ],
        [
            make_action_request(
                3, "a", "update_crm", "assign", "alert", None, second=0.5, score=70
            )
        ],
    )
    outcomes_df = dispatch.read_action_outcomes(warehouse).drop(
        "lead_id", "requested_at"
    )
    epoch_seconds = int(at(0).timestamp())
    assert sorted(map(tuple, outcomes_df.collect())) == [
        (1, "alert", "skipped", "score 0 < threshold 70", None, False),
        (1, "assign", "ok", None, f"asgn_a_{epoch_seconds}", False),
        (1, "update_crm", "ok", None, f"crm_a_{epoch_seconds}", True),
        (3, "", "error", "unknown action type: ", None, False),
        (3, "alert", "ok", None, "3", True),
        (3, "assign", "ok", None, f"asgn_a_{epoch_seconds}", True),
        (3, "update_crm", "error", "company required", None, False),
    ]


def test_day_partitions_are_pruned_after_many_batches_and_compaction(spark, tmp_path):
    num_days, folder = 20, tmp_path / "arriving"
    folder.mkdir()
    for day in range(num_days):
        late_arrival = make_inbound_request(
            100 + day, make_webhook_event(), second=day // 2 * DAY
        )
        duplicate = make_inbound_request(0, make_webhook_event())
        batch = [
            make_inbound_request(day, make_webhook_event(), second=day * DAY),
            late_arrival,
            duplicate,
        ]
        pq.write_table(
            make_arrow_table(schemas.INBOUND_REQUEST, batch),
            folder / f"{day:02}.parquet",
        )
    stream = (
        spark.readStream.schema(schemas.INBOUND_REQUEST)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", retention_seconds=0)
    activity.track_signal_health(warehouse, stream, SECRET).awaitTermination()

    counts = collect_by_key(warehouse["signal_health"].read(), "hour_start", "requests")
    assert counts == {
        at(day * DAY): 3 if day < num_days // 2 else 1 for day in range(num_days)
    }
    verdicts = warehouse["webhook_verdicts"]
    pruned_df = verdicts.read_partitions_of(
        make_df(spark, "hour_start TIMESTAMP", [(at(3 * DAY),), (at(19 * DAY),)])
    )
    assert sorted(collect_by_key(pruned_df, "request_id")) == [3, 19, 106, 107]
    assert (
        measure_execution(pruned_df)[:2] == (2, 4)
        and measure_execution(verdicts.read()).scanned_files >= num_days
    )
    assert len(list(Path(verdicts.path, "_published").glob("[0-9]*"))) <= MAX_BATCHES
    assert verdicts.superseded_paths() == []


def test_older_delivery_does_not_overwrite_newer_chunk(warehouse, feed):
    feed(
        "transcript_files",
        lambda stream: updates.index_deliveries(warehouse, stream),
        [(1, "lead_1.txt", "n" * 100, at(DAY)), (2, "lead_1.json", "{", at(2 * DAY))],
        [
            (3, "lead_1.txt", "o" * 600, at(0)),
            (4, "lead_1.json", make_thread_json(5, make_message("t" * 300)), at(1)),
            (5, "lead_1.txt", "", at(3 * DAY)),
        ],
    )
    chunks = collect_by_key(
        warehouse["chunk_index"].read(), "chunk_i", "file_id", "lead_id"
    )
    assert chunks == {0: (1, "1"), 1: (4, "5"), 2: (3, "1")}
    assert collect_by_key(
        warehouse["rejected_deliveries"].read(), "file_id", "content"
    ) == {2: "{"}


def test_score_uses_latest_reply_even_if_it_failed(spark, warehouse, feed):
    crm_df = crm(
        spark, {"id": 1, "email": "e"}, {"id": 1}, {"id": 2, "email": "e"}, {"id": 3}
    )
    scoring_input_df = leads.build_scoring_input(crm_df, AS_OF)
    latest_reply = (1, 1, '{"score": 80}', None, at(DAY))
    feed(
        "judge_replies",
        lambda stream: updates.score_replies(warehouse, stream, scoring_input_df),
        [
            latest_reply,
            (2, 2, '{"score": 50}', None, at(5)),
            (3, 99, '{"score": 50}', None, at(5)),
        ],
        [
            latest_reply,
            (4, 1, '{"score": 1}', None, at(0)),
            (5, 2, None, "timed out", at(5)),
        ],
    )
    scores = collect_by_key(
        warehouse["lead_scores"].read(),
        "lead_id",
        "reply_id",
        "final_score",
        "tier",
        "scored_at",
    )
    assert scores == {"1": (1, 30, "Hot", at(DAY)), "2": (5, 0, "Error", at(5))}


def test_hourly_counts_deduplicate_requests_and_include_late_arrivals(warehouse, feed):
    first_request = make_inbound_request(
        1, make_webhook_event(score=40), second=HOUR - 0.001
    )
    feed(
        "inbound_requests",
        lambda stream: activity.track_signal_health(warehouse, stream, SECRET),
        [first_request, make_inbound_request(2, b"{", second=20 * DAY)],
        [
            first_request,
            make_inbound_request(3, make_webhook_event(score=99), signature=None),
            make_inbound_request(4, make_webhook_event(score=41, action_type="")),
        ],
    )
    columns = ("requests", "accepted", "unauthenticated", "invalid", "max_score")
    hourly_metrics = collect_by_key(
        warehouse["signal_health"].read(), "hour_start", *columns
    )
    assert hourly_metrics == {at(0): (3, 2, 1, 0, 41), at(20 * DAY): (1, 0, 0, 1, None)}


def test_lead_state_follows_event_time(spark, warehouse, feed):
    feed(
        "action_queue",
        lambda stream: activity.track_lead_state(
            warehouse, stream, make_rep_pools(spark)
        ),
        [
            make_action_request(1, "a", "assign", second=DAY, score=50, rep="ada"),
            make_action_request(2, "a", second=9 * DAY),
            make_action_request(3, None, rep="bo"),
        ],
        [make_action_request(4, "a", "assign", "alert", "alert", score=95, rep="late")],
    )
    columns = (
        "requests",
        "first_seen",
        "last_seen",
        "peak_score",
        "last_score",
        "current_rep",
        "alerts",
    )
    assert collect_by_key(warehouse["lead_state"].read(), "lead_id", *columns) == {
        "a": (3, at(0), at(9 * DAY), 95, 0, "ada", 1),
        "unknown": (1, at(0), at(0), 0, 0, None, 0),
    }


def test_late_request_merges_bursts_or_moves_burst_start(warehouse, feed):
    def make_request(request_id, minute, **fields):
        return make_action_request(request_id, "a", second=minute * MINUTE, **fields)

    just_past_session_gap = 100 * MINUTE + 0.000001
    feed(
        "action_queue",
        lambda stream: activity.track_bursts(warehouse, stream),
        [
            make_request(1, 10),
            make_request(2, 70, score=5),
            make_action_request(3, "a", second=just_past_session_gap),
            make_request(4, 600),
            make_request(5, 900),
            make_action_request(6, None),
        ],
        [make_request(7, 40), make_request(8, 40), make_request(9, 590)],
    )
    assert collect_by_key(
        warehouse["request_bursts"].read(),
        "burst_start",
        "burst_end",
        "requests",
        "peak_score",
    ) == {
        at(10 * MINUTE): (at(70 * MINUTE), 4, 5),
        at(just_past_session_gap): (at(just_past_session_gap), 1, None),
        at(590 * MINUTE): (at(600 * MINUTE), 2, None),
        at(900 * MINUTE): (at(900 * MINUTE), 1, None),
    }


def test_multi_day_burst_extends_at_both_ends(warehouse, feed):
    periodic_requests = [
        make_action_request(i, "a", second=i * 20 * MINUTE) for i in range(400)
    ]
    feed(
        "action_queue",
        partial(activity.track_bursts, warehouse),
        periodic_requests[1:-1],
        [periodic_requests[0], periodic_requests[-1]],
    )
    bursts = collect_by_key(
        warehouse["request_bursts"].read(), "burst_start", "burst_end", "requests"
    )
    assert bursts == {at(0): (at(399 * 20 * MINUTE), 400)}
