"""Tests for the ID range tracking that decides which micro-batches need deduplication. All requests are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from leadloom import schemas
from leadloom.sources.dataset import stream_table
from leadloom.sources.tables import TableSpec, Table
from leadloom.streaming import frontier
from leadloom.streaming.frontier import IdRangeTracker
from leadloom.streaming.requests import dispatch_webhooks
from tests.support import (
    SECRET,
    make_arrow_table,
    collect_by_key,
    make_webhook_event,
    make_df,
    make_inbound_request,
    make_rep_pools,
)

LOG_LAYOUT = TableSpec("request_id BIGINT, week BIGINT", partition="week")


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path / "log"), LOG_LAYOUT)


def extent(low, high, weeks=(0,)):
    return {
        "size": 1,
        "partitions": list(weeks),
        "column": "request_id",
        "low": low,
        "high": high,
    }


def get_scanned_partitions(tracker, *extent_args):
    with tracker.passing(extent(*extent_args)) as pruned_extent:
        return pruned_extent["partitions"]


def add(log, *rows):
    log.upsert(make_df(log.spark, LOG_LAYOUT.schema, rows))


def test_scans_only_partitions_with_overlapping_id_ranges(log):
    tracker = IdRangeTracker(log)
    disjoint_batches = [(20, 29, [0, 1]), (0, 9), (10, 19), (None, None), (0, 29, [2])]
    assert [get_scanned_partitions(tracker, *batch) for batch in disjoint_batches] == [
        []
    ] * len(disjoint_batches)
    assert get_scanned_partitions(tracker, 5, 5, [0, 1, 3]) == [
        0
    ] and get_scanned_partitions(tracker, 29, 40, [0, 1, 3]) == [0, 1]


def test_merged_ranges_still_cover_every_id(log, monkeypatch):
    monkeypatch.setattr(frontier, "MAX_SPANS", 2)
    tracker = IdRangeTracker(log)
    for low, high in [(0, 50), (10, 11), (70, 70), (60, 61)]:
        get_scanned_partitions(tracker, low, high)
    assert all(
        get_scanned_partitions(tracker, request_id, request_id)
        for request_id in (0, 11, 50, 61, 70)
    ) and not get_scanned_partitions(tracker, 71, 71)


def test_tracks_ids_written_by_previous_runs_and_other_jobs(log):
    add(log, (7, 0), (90, 1))
    tracker = IdRangeTracker(log)
    assert (
        get_scanned_partitions(tracker, 10, 19) == []
        and get_scanned_partitions(tracker, 7, 7) == [0]
        and get_scanned_partitions(tracker, 80, 90, [1]) == [1]
    )
    add(log, (25, 0))
    assert get_scanned_partitions(tracker, 20, 29) == [0]


def test_batch_retried_after_partial_write_is_checked_for_duplicates(log):
    tracker = IdRangeTracker(log)
    with pytest.raises(OSError, match="power cut"), tracker.passing(extent(1, 2)):
        add(log, (1, 0))
        raise OSError("power cut")
    assert get_scanned_partitions(tracker, 1, 2) == [0]


def test_receipts_and_rejects_are_joined_only_for_overlapping_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    joins_by_table, original_unseen = {}, Table.unseen

    def spy_unseen(table, rows, identity, within):
        if (new_rows := original_unseen(table, rows, identity, within)) is not rows:
            joins_by_table.setdefault(os.path.basename(table.path), []).append(
                within["low"]
            )
        return new_rows

    monkeypatch.setattr(Table, "unseen", spy_unseen)
    (input_dir := tmp_path / "arriving").mkdir()
    for batch_number, ids in enumerate([(5, 6), (1, 2), (7, 8), (2, 3, 4, 5)], 1):
        rows = [
            make_inbound_request(
                n, make_webhook_event(action_type=["alert"]) if n % 2 else b"{"
            )
            for n in ids
        ]
        pq.write_table(
            make_arrow_table(schemas.INBOUND_REQUEST, rows),
            input_dir / f"{batch_number}.parquet",
        )
        os.utime(input_dir / f"{batch_number}.parquet", (batch_number, batch_number))
    stream = (
        spark.readStream.schema(schemas.INBOUND_REQUEST)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    dispatch_webhooks(
        warehouse, stream, make_rep_pools(spark), SECRET
    ).awaitTermination()

    expected_ids = {
        "request_receipts": [*range(1, 9)],
        "alert_outbox": [1, 3, 5, 7],
        "rejected_requests": [2, 4, 6, 8],
    }
    assert {
        name: sorted(collect_by_key(warehouse[name].read(), "request_id"))
        for name in expected_ids
    } == expected_ids
    assert joins_by_table == {
        "request_receipts": [2],
        "rejected_requests": [2],
        "alert_outbox": [1, 7, 2],
    }


def test_alert_write_is_idempotent_when_retried_within_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    outbox, writes = warehouse["alert_outbox"], []

    def upsert_then_fail_once(*args):
        writes.append(Table.upsert(outbox, *args))
        if len(writes) == 1:
            raise OSError("no answer")
        return writes[-1]

    monkeypatch.setattr(outbox, "upsert", upsert_then_fail_once)
    rows = make_arrow_table(
        schemas.INBOUND_REQUEST,
        [make_inbound_request(1, make_webhook_event(action_type=["alert"]))],
    )
    pq.write_table(rows, tmp_path / "inbound_requests.parquet")
    stream = stream_table(spark, tmp_path, "inbound_requests")
    dispatch_webhooks(
        warehouse, stream, make_rep_pools(spark), SECRET
    ).awaitTermination()
    assert [written_df.count() for written_df in writes] == [
        1,
        0,
    ] and outbox.read().count() == 1
