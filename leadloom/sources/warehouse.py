"""Table specs and access for the warehouse, which stores all job output under one root directory."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.functions.dates import DAY_SECONDS
from leadloom.session import run_concurrently, scratch_path
from leadloom.sources import filesystem
from leadloom.sources.tables import TableSpec, Table

log = logging.getLogger("leadloom")

# Request IDs are not unique across sources, so the alert key also includes the lead and timestamp.
ALERT_KEY = ("request_id", "lead_id", "requested_at")

# Number of adjacent cells, and of consecutive time slots, per partition.
CELLS_PER_PARTITION, SLOTS_PER_PARTITION = 8, 48

# Requests can arrive several days late. Weekly partitions keep a micro-batch to one or two files per log table.
DAYS_PER_PARTITION = 7

# How long a superseded batch of a running stream stays readable.
RETENTION_SECONDS = 3600


def _append_only_spec(
    schema: str,
    time_col: str,
    order: str = "request_id",
    days: int = DAYS_PER_PARTITION,
) -> TableSpec:
    """Build the spec for an append-only table, partitioned on `time_col` into intervals of `days` UTC days."""
    return TableSpec(
        schema,
        partition=f"unix_seconds({time_col}) DIV {days * DAY_SECONDS}",
        order=(order,),
    )


def _point_lookup_spec(schema: str, *key: str, **kwargs) -> TableSpec:
    """Build the spec for a keyed table optimized for point lookups."""
    return TableSpec(schema, key, order=key[:1], lookups=True, **kwargs)


TABLE_SPECS = {
    "raw_leads": TableSpec(
        schemas.RAW_LEAD,
        optional=("filename", "phone", "notes", "description", "last_activity_date"),
    ),
    "raw_transcripts": TableSpec(schemas.TRANSCRIPT),
    "leads_final": TableSpec(schemas.SCORING_INPUT, order=("lead_id",), lookups=True),
    "leads_enriched": TableSpec(schemas.LEAD_MART),
    "lead_mart": TableSpec(schemas.LEAD_MART),
    "current_leads": _point_lookup_spec(schemas.CRM_EXPORT, "id"),
    "current_mart": _point_lookup_spec(
        schemas.CURRENT_MART, "lead_id", tombstone="dead"
    ),
    # A retried merge detects no changes and must not overwrite those recorded by the first attempt.
    "lead_changes": TableSpec(
        schemas.LEAD_CHANGE,
        ("merged_at", "lead_id"),
        ("differs",),
        order=("merged_at",),
    ),
    "chunk_index": TableSpec(
        schemas.INDEXED_CHUNK,
        ("id",),
        ("current_at", "file_id"),
        optional=("encoder", "current_at", "file_id"),
    ),
    "cell_centres": TableSpec(schemas.CELL_CENTRE),
    "cell_directory": TableSpec(schemas.CELL_CENTRE),
    "cell_members": TableSpec(
        schemas.CELL_MEMBER,
        partition=f"cell DIV {CELLS_PER_PARTITION}",
        order=("cell",),
    ),
    "model_calls": _point_lookup_spec(schemas.MODEL_CALL, "call_id"),
    "lead_scores": _point_lookup_spec(
        schemas.STORED_SCORE, "lead_id", optional=("reply_id",)
    ),
    "routing_decisions": TableSpec(schemas.DECISION, format="json"),
    "rep_assignments": TableSpec(
        schemas.ASSIGNMENT,
        ("id",),
        ("assigned_at", "request_id"),
        order=("assigned_at",),
    ),
    "crm_events": TableSpec(
        schemas.CRM_EVENT,
        ("event_id",),
        ("created_at", "request_id"),
        order=("created_at",),
    ),
    "crm_posts": TableSpec(schemas.CRM_POST, ("run", "lead_id"), order=("run",)),
    "crm_sync_state": _point_lookup_spec(
        schemas.CRM_SYNC_STATE, "lead_id", optional=("error",)
    ),
    "alert_outbox": _append_only_spec(
        schemas.ALERT, "requested_at", order="requested_at"
    ),
    "alert_deliveries": _point_lookup_spec(schemas.ALERT_DELIVERY, *ALERT_KEY),
    "request_receipts": _append_only_spec(schemas.RECEIPT, "received_at"),
    "action_outcomes": _append_only_spec(schemas.ACTION_OUTCOME, "requested_at"),
    "failed_actions": TableSpec(schemas.FAILED_ACTION),
    "webhook_verdicts": _append_only_spec(
        schemas.WEBHOOK_VERDICT, "hour_start", days=1
    ),
    "signal_health": TableSpec(schemas.SIGNAL_HEALTH, ("hour_start",)),
    "lead_state": TableSpec(schemas.LEAD_STATE, ("lead_id",)),
    "request_slots": TableSpec(
        schemas.REQUEST_SLOT,
        ("lead_id", "slot"),
        partition=f"floor(slot / {SLOTS_PER_PARTITION})",
        order=("lead_id",),
    ),
    "request_bursts": TableSpec(
        schemas.BURST, ("lead_id", "slot"), tombstone="absorbed"
    ),
    "rejected_lead_records": TableSpec(schemas.REJECTED_FILE),
    "rejected_lead_updates": TableSpec(schemas.REJECTED_FILE),
    "rejected_lead_files": TableSpec(schemas.REJECTED_FILE),
    "rejected_threads": TableSpec(schemas.REJECTED_FILE),
    "rejected_deliveries": _append_only_spec(
        schemas.REJECTED_DELIVERY, "landed_at", order="file_id"
    ),
    "rejected_decisions": TableSpec(schemas.INVALID_DECISION, format="json"),
    "rejected_requests": _append_only_spec(schemas.REJECTED_REQUEST, "received_at"),
}


class JobOffset:
    """A monotonically increasing job offset that starts at 0, stored as the name of an empty marker file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def get(self) -> int:
        """Return the highest committed offset."""
        return max(map(int, filesystem.list_names(self.spark, self.folder)), default=0)

    def advance(self, offset: int) -> None:
        """Commit `offset` if it is greater than the current offset."""
        if offset > self.get():
            filesystem.create_file(self.spark, f"{self.folder}/{offset}")


class Warehouse:
    """The tables, stream checkpoints, trained models and job reports under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.retention_seconds = retention_seconds
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's scratch space for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", TABLE_SPECS[name]
            )
        return self._tables[name]

    def retire(self) -> None:
        """Delete batches written through this instance and superseded at least `retention_seconds` ago."""
        for table in list(self._tables.values()):
            table.retire(self.retention_seconds)

    def replace(self, **tables: DataFrame) -> dict[str, int]:
        """Overwrite the given tables concurrently and return the number of rows written to each."""

        def overwrite_table(name: str) -> int:
            return self[name].replace(tables[name]).count()

        return run_concurrently(
            self.spark, {name: partial(overwrite_table, name) for name in tables}
        )

    def table_names(self) -> list[str]:
        """Return the names of the tables that have been written."""
        folders = filesystem.list_names(self.spark, self.root)
        return [name for name in folders if name in TABLE_SPECS and self[name].exists()]

    def row_counts(self, *names: str) -> dict[str, int]:
        """Return the current row count of each named table, or of all tables if none are given."""
        names = names or self.table_names()
        if not names:
            return {}
        labels_df = reduce(
            DataFrame.union,
            (self[name].read().select(F.lit(name).alias("name")) for name in names),
        )
        return dict.fromkeys(names, 0) | dict(
            labels_df.groupBy("name").count().collect()
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def position(self, job: str) -> JobOffset:
        """Return the stored offset from which an incremental batch job resumes."""
        return JobOffset(self.spark, self.checkpoint_path(job))

    def new_model_path(self, name: str) -> str:
        """Return a unique path for a newly trained model. Paths for the same name sort chronologically."""
        return f"{self.root}/_models/{name}/{_make_unique_stamp()}"

    def report[Figures: dict](self, job: str, metrics: Figures) -> Figures:
        """Log a job's metrics and write them to a JSON file under `_reports`."""
        report_json = json.dumps({"job": job, **metrics}, default=str)
        log.info(report_json)
        filesystem.create_file(
            self.spark,
            f"{self.root}/_reports/{_make_unique_stamp()}-{job}.json",
            report_json + "\n",
        )
        return metrics


def _make_unique_stamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
