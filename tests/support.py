"""Helpers for building small tables and comparing results."""

import hmac
import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom import schemas

AS_OF = datetime(2026, 4, 1, tzinfo=UTC)

CSV_HEADER = ",".join(field.split()[0] for field in schemas.LEAD_RECORD.split(","))

# Dummy signing secret and sales reps, for tests only.
SECRET = "made-up-secret"
POOLS = [
    ("hana", "high"),
    ("hugo", "high"),
    ("mia", "medium"),
    ("milo", "medium"),
    ("intake", "low"),
]


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2026-03-01 00:00 UTC."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts. Dicts may omit columns."""
    fields = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(fields))


def make_df(spark, schema: str, rows):
    """Build a DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def crm(spark, *leads: dict):
    """Build a CRM export DataFrame from the given leads, with `row_no` starting at 1."""
    return make_df(
        spark,
        schemas.CRM_EXPORT,
        [{"row_no": row_no, **lead} for row_no, lead in enumerate(leads, 1)],
    )


def make_rep_pools(spark, reps=POOLS):
    """Build a DataFrame of rep pools."""
    return make_df(spark, schemas.REP_POOL, reps)


def records(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key: str, *columns: str) -> dict:
    """Map each key to its column value, or tuple of values, and assert that the keys are unique."""
    rows = records(df.select(key, *columns))
    by_key = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def evaluate(spark, expression, inputs, data_type: str = "STRING") -> list:
    """Evaluate a single-column expression on each input and return the results in input order."""
    df = make_df(spark, f"number INT, given {data_type}", enumerate(inputs))
    values = collect_by_key(
        df.withColumn("result", expression(df["given"])), "number", "result"
    )
    return [values[i] for i in range(len(values))]


def write_files(directory, files: dict[str, str]) -> str:
    """Write UTF-8 files without newline translation and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def normalize_rows(vectors) -> np.ndarray:
    """Stack the vectors into a matrix and L2-normalize each row."""
    matrix = np.array(list(vectors), np.float32).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def is_valid_vector(vector) -> bool:
    """Check that a vector from the sample tables is non-null, 384-dimensional, finite and nonzero."""
    return (
        vector is not None
        and len(vector) == 384
        and all(map(math.isfinite, vector))
        and any(vector)
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both lists contain the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        Counter(_to_hashable(list(row.values())) for row in rows)
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        samples = (sorted(map(repr, rows))[:2] for rows in (extra, missing))
        raise AssertionError(
            "{} surplus and {} missing rows:\n{}\n{}".format(
                len(extra), len(missing), *samples
            )
        )


def assert_matches_sql(df, duck, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB query result, which must be non-empty."""
    expected = duck.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(records(df), expected.to_pylist())


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ExecutionMetrics(NamedTuple):
    """Scan and shuffle metrics reported by Spark for one execution of a DataFrame."""

    scanned_files: int
    scanned_rows: int
    shuffled_rows: int


def _iter_plan_operators(plan):
    """Yield every operator in an executed physical plan, descending into adaptive query execution (AQE) wrappers."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_operators(plan.plan())
    for i in range(plan.children().size()):
        yield from _iter_plan_operators(plan.children().apply(i))


def measure_execution(df, table: str = "") -> ExecutionMetrics:
    """Execute the DataFrame and return its scan and shuffle metrics. `table`, if given, filters only the scans."""
    fresh_df = df.select("*")
    fresh_df.collect()
    operators = list(
        _iter_plan_operators(fresh_df._jdf.queryExecution().executedPlan())
    )
    scans = [scan for scan in operators if scan.nodeName().startswith("Scan parquet")]
    scans = [
        scan
        for scan in scans
        if f"{table}/" in scan.relation().location().rootPaths().mkString()
    ]
    shuffles = [shuffle for shuffle in operators if shuffle.nodeName() == "Exchange"]
    metric_specs = (
        (scans, "numFiles"),
        (scans, "numOutputRows"),
        (shuffles, "shuffleRecordsWritten"),
    )
    return ExecutionMetrics(
        *(
            sum(node.metrics().apply(name).value() for node in nodes)
            for nodes, name in metric_specs
        )
    )


def make_csv_record(**fields: str) -> str:
    """Build one lead export CSV line, overriding the defaults with the given raw CSV field values."""
    fields = {"id": "9", "created_date": "2025-01-01"} | fields
    return ",".join(fields.get(name, "") for name in CSV_HEADER.split(","))


def make_message(html: str, *headers: tuple[str, str | None]) -> dict:
    """Build an email message with the given HTML body and headers."""
    return {
        "payload": {
            "headers": [{"name": name, "value": value} for name, value in headers],
            "body": {"data": html},
        }
    }


def make_thread_json(lead_id: int | None, *messages: dict | None) -> str:
    """Build the JSON content of an email thread file."""
    return json.dumps(
        {"messages": messages, "_crm_enrichment": {"lead_id": lead_id}}, indent=1
    )


def make_action_request(
    request_id: int,
    lead_id: str | None,
    *action_type: str | None,
    second: float = 0,
    **fields,
) -> dict:
    """Build an action request record."""
    request = {
        "request_id": request_id,
        "lead_id": lead_id,
        "action_type": list(action_type),
    }
    return {**request, "requested_at": at(second), **fields}


def make_inbound_request(
    request_id: int,
    body: dict | bytes,
    endpoint: str = "/webhook",
    second: float = 0,
    **fields,
) -> dict:
    """Build an HTTP request record with a valid HMAC signature, unless `signature` overrides it."""
    body = body if isinstance(body, bytes) else json.dumps(body).encode()
    signature = "sha256=" + hmac.new(SECRET.encode(), body, "sha256").hexdigest()
    request = {
        "request_id": request_id,
        "endpoint": endpoint,
        "body": body,
        "signature": signature,
    }
    return {**request, "received_at": at(second), **fields}


def make_webhook_event(**overrides) -> dict:
    """Build a webhook body with valid defaults, applying `overrides` to its `data` object."""
    return {
        "event": "visit",
        "data": {"lead_id": "1", "score": 90, "action_type": "assign"} | overrides,
    }
