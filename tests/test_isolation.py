"""Handler error isolation: only the offending requests fail, regardless of batching. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.operators import actions
from leadloom.plans import dispatch
from leadloom.plans.isolation import (
    WarehouseError,
    make_per_request_handler,
    make_bulk_handler,
    run_isolated,
)
from leadloom.sources.dataset import stream_table
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.requests import dispatch_queue
from tests.support import (
    make_arrow_table,
    collect_by_key,
    make_df,
    make_rep_pools,
    make_action_request,
)

# Each pair of requests has the same lead and second, so the later one supersedes the earlier if it succeeds.
COMPANIES = ["Acme", None, "", " ", "Bolt", "Cog", "Dyn", "Elm"]
REQUESTS = [
    make_action_request(
        request_id, "a", "update_crm", "assign", second=request_id / 2, company=company
    )
    for request_id, company in enumerate(COMPANIES)
]


def checked(company):
    if not company:
        raise ValueError("company required")
    return company


def raising_in_sql(warehouse, resolved):
    company = F.when(F.col("company") != "", F.col("company")).otherwise(
        F.raise_error("company required")
    )
    return dispatch.store_crm_events(warehouse, resolved.withColumn("company", company))


def raising_in_a_task(warehouse, resolved):
    return dispatch.store_crm_events(
        warehouse, resolved.withColumn("company", F.udf(checked)("company"))
    )


def raising_in_python(warehouse, resolved):
    for row in resolved.collect():
        checked(row["company"])
    return dispatch.store_crm_events(warehouse, resolved)


PER_REQUEST_HANDLER = make_per_request_handler(
    lambda request: checked(request["company"]), dispatch.store_crm_events
)
BULK_HANDLER = make_bulk_handler(
    lambda batch: [checked(request.pop("company")) for request in batch],
    dispatch.store_crm_events,
)


@pytest.fixture
def resolved(spark):
    return actions.resolve_requests(
        make_df(spark, schemas.ACTION_REQUEST, REQUESTS), make_rep_pools(spark)
    )


@pytest.mark.parametrize(
    "handle, batches",
    [
        *(
            (handle, 1)
            for handle in (
                PER_REQUEST_HANDLER,
                BULK_HANDLER,
                raising_in_sql,
                raising_in_a_task,
                raising_in_python,
            )
        ),
        *((handle, 8) for handle in (PER_REQUEST_HANDLER, raising_in_sql)),
    ],
)
def test_only_invalid_requests_fail_regardless_of_batching(
    spark, warehouse, tmp_path, scratch_left, handle, batches
):
    (input_dir := tmp_path / "arriving").mkdir()
    for batch_id in range(batches):
        pq.write_table(
            make_arrow_table(schemas.ACTION_REQUEST, REQUESTS[batch_id::batches]),
            input_dir / f"{batch_id}.parquet",
        )
    stream = (
        spark.readStream.schema(schemas.ACTION_REQUEST)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    dispatch_queue(
        warehouse,
        stream,
        make_rep_pools(spark),
        {**dispatch.HANDLERS, "update_crm": handle},
    ).awaitTermination()

    outcomes = dispatch.read_action_outcomes(warehouse)
    assert collect_by_key(
        outcomes.filter("action = 'update_crm'"),
        "request_id",
        "status",
        "detail",
        "stored",
    ) == {
        **dict.fromkeys((0, 3, 5, 7), ("ok", None, True)),
        **dict.fromkeys((4, 6), ("ok", None, False)),
        **dict.fromkeys((1, 2), ("error", "company required", False)),
    }
    assert collect_by_key(
        outcomes.filter("action = 'assign'"), "request_id", "status"
    ) == dict.fromkeys(range(8), "ok")
    assert sorted(collect_by_key(warehouse["crm_events"].read(), "company")) == [
        " ",
        "Acme",
        "Cog",
        "Elm",
    ]
    assert set(scratch_left()) == {False}


def test_batch_job_retains_failed_requests_until_next_run(spark, warehouse):
    requests = make_df(spark, schemas.ACTION_REQUEST, REQUESTS[:3])
    handlers = {"update_crm": raising_in_python}
    assert dispatch.dispatch(warehouse, requests, make_rep_pools(spark), handlers) == {
        "update_crm": 1,
        "update_crm_failed": 2,
    }
    failed = collect_by_key(
        warehouse["failed_actions"].read(), "request_id", "action", "error"
    )
    assert failed == dict.fromkeys((1, 2), ("update_crm", "company required"))
    dispatch.dispatch(warehouse, requests, make_rep_pools(spark))
    assert warehouse["failed_actions"].read().isEmpty()


@pytest.mark.parametrize("handle", [raising_in_sql, raising_in_python])
def test_dry_runs_write_nothing_and_valid_requests_share_one_write(
    warehouse, resolved, handle
):
    [written], [failures], _ = run_isolated(handle, warehouse, resolved)
    assert collect_by_key(failures, "request_id", "error") == dict.fromkeys(
        (1, 2), "company required"
    )
    assert (
        sorted(collect_by_key(written, "request_id")) == [0, 3, 5, 7]
        and warehouse["crm_events"].next_number() == 1
    )


def test_batch_is_split_when_it_exceeds_handler_size_limit(warehouse, resolved):
    def handle_with_size_limit(warehouse, requests):
        if requests.count() > 3:
            raise ValueError("too many records")
        return raising_in_python(warehouse, requests)

    results_by_action = {
        "update_crm": run_isolated(handle_with_size_limit, warehouse, resolved)
    }
    failed = dispatch.with_failures(resolved, results_by_action).selectExpr(
        "request_id", "explode(failures)"
    )
    assert collect_by_key(failed, "request_id", "value") == dict.fromkeys(
        (1, 2), "company required"
    )
    assert sorted(collect_by_key(warehouse["crm_events"].read(), "request_id")) == [
        0,
        3,
        5,
        7,
    ]


def test_per_request_handler_is_called_once_per_request(warehouse, resolved, tmp_path):
    def process_request(request):
        (tmp_path / str(request["request_id"])).touch(exist_ok=False)
        return 1 / (request["request_id"] % 4)

    [failures] = run_isolated(
        make_per_request_handler(process_request, dispatch.store_crm_events),
        warehouse,
        resolved,
    ).failures
    assert collect_by_key(failures, "request_id", "error") == dict.fromkeys(
        (0, 4), "division by zero"
    )


def test_bulk_handler_bisects_failed_batches_and_processes_valid_requests_once(
    spark, warehouse, tmp_path
):
    num_requests = 1024
    invalid_ids = range(5, 1024, 200)
    call_log = tmp_path / "calls"

    def process_batch(batch):
        ids = [request["request_id"] for request in batch]
        rejected_ids = [request_id for request_id in ids if request_id in invalid_ids]
        with call_log.open("a") as log_file:
            print(*([] if rejected_ids else ids), file=log_file)
        if rejected_ids:
            raise ValueError(f"record {rejected_ids[0]} is invalid")

    requests = make_df(
        spark,
        schemas.ACTION_REQUEST,
        [
            make_action_request(n, "a", "update_crm", second=n)
            for n in range(num_requests)
        ],
    )
    resolved = actions.resolve_requests(requests, make_rep_pools(spark)).coalesce(1)
    [written], [failures], _ = run_isolated(
        make_bulk_handler(process_batch, dispatch.store_crm_events, size=64),
        warehouse,
        resolved,
    )

    assert collect_by_key(failures, "request_id", "error") == {
        request_id: f"record {request_id} is invalid" for request_id in invalid_ids
    }
    valid_ids = [
        request_id
        for request_id in range(num_requests)
        if request_id not in invalid_ids
    ]
    assert (
        sorted(map(int, call_log.read_text().split()))
        == sorted(collect_by_key(written, "request_id"))
        == valid_ids
    )
    assert len(call_log.read_text().splitlines()) == num_requests // 64 + len(
        invalid_ids
    ) * (1 + 2 * 6)


def test_bulk_handler_makes_two_calls_per_batch_during_outage(
    warehouse, resolved, tmp_path
):
    def simulate_outage(batch):
        (tmp_path / f"call-with-{len(batch)}").touch(exist_ok=False)
        raise ConnectionError("CRM is down")

    [failures] = run_isolated(
        make_bulk_handler(simulate_outage, dispatch.store_crm_events),
        warehouse,
        resolved.coalesce(1),
    ).failures
    assert collect_by_key(failures, "request_id", "error") == dict.fromkeys(
        range(8), "CRM is down"
    )
    assert sorted(path.name for path in tmp_path.glob("call-*")) == [
        "call-with-0",
        "call-with-8",
    ]


def test_staged_outcomes_are_replaced_when_builtin_handler_fails(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_error(resolved):
        raise ValueError("no record")

    monkeypatch.setattr(actions, "crm_events", raise_error)
    pq.write_table(
        make_arrow_table(schemas.ACTION_REQUEST, REQUESTS[:1]),
        tmp_path / "action_queue.parquet",
    )
    dispatch_queue(
        warehouse, stream_table(spark, tmp_path, "action_queue"), make_rep_pools(spark)
    ).awaitTermination()
    outcomes = collect_by_key(
        warehouse["action_outcomes"].read(), "action", "status", "detail"
    )
    assert outcomes == {"assign": ("ok", None), "update_crm": ("error", "no record")}
    assert len(list(Path(warehouse["action_outcomes"].path).glob("write=*"))) == 1


def test_no_outcomes_are_persisted_when_handler_write_fails(spark, tmp_path):
    (tmp_path / "crm_events").write_text("a file where the table belongs")
    pq.write_table(
        make_arrow_table(schemas.ACTION_REQUEST, REQUESTS[:1]),
        tmp_path / "action_queue.parquet",
    )
    warehouse = Warehouse(spark, tmp_path)
    stream = stream_table(spark, tmp_path, "action_queue")
    with pytest.raises(StreamingQueryException, match="WarehouseError"):
        dispatch_queue(warehouse, stream, make_rep_pools(spark)).awaitTermination()
    assert not warehouse["action_outcomes"].exists() and not list(
        tmp_path.glob("action_outcomes/write=*")
    )


def test_handler_outage_fails_whole_batch_without_bisecting(warehouse, resolved):
    batch_sizes = []

    def simulate_outage(warehouse, requests):
        batch_sizes.append(requests.count())
        raise ConnectionError("CRM is down")

    [failures] = run_isolated(simulate_outage, warehouse, resolved).failures
    assert collect_by_key(failures, "request_id", "error") == dict.fromkeys(
        range(8), "CRM is down"
    ) and batch_sizes == [8, 0]


def test_warehouse_write_error_propagates_instead_of_failing_requests(
    spark, resolved, tmp_path
):
    (tmp_path / "crm_events").write_text("a file where the table belongs")
    with pytest.raises(WarehouseError):
        run_isolated(PER_REQUEST_HANDLER, Warehouse(spark, tmp_path), resolved)
