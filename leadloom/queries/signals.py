"""Queries on the log of webhook requests from external platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import signals
from leadloom.plans.dispatch import validate_webhooks
from leadloom.queries.settings import require_webhook_secret
from leadloom.sources.dataset import read_table
from leadloom.sources.warehouse import Warehouse


def verify_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each webhook request's signature against the shared secret."""
    requests = signals.filter_webhooks(read_table(spark, data_dir, "inbound_requests"))
    requests_with_status = signals.with_signature_status(
        requests, require_webhook_secret(spark)
    )
    return requests_with_status.select(
        "request_id", F.col("signature_status").alias("status")
    ).distinct()


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each webhook body into a typed action request, or report why it was quarantined."""
    parsed_requests = validate_webhooks(
        Warehouse.temporary(spark), read_table(spark, data_dir, "inbound_requests")
    )
    actions = F.col("action_type").alias("actions")
    return parsed_requests.select(
        "request_id",
        "reject_reason",
        "event",
        "lead_id",
        "score",
        actions,
        *signals.OPTIONAL_FIELDS,
    )
