"""Query settings read from the Spark session config. The defaults match the sample tables."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

RUN_TIME = "spark.leadloom.runTime"
TEST_FROM = "spark.leadloom.testFrom"
FIRST_SYNC = "spark.leadloom.firstSync"
# Spark redacts a config value from its logs when the key contains "secret".
WEBHOOK_SECRET = "spark.leadloom.webhookSecret"
WEBHOOK_SECRET_ENV_VAR = "LEADLOOM_WEBHOOK_SECRET"

SAMPLE_DEFAULTS = {
    RUN_TIME: "2026-04-01T00:00:00Z",
    TEST_FROM: "2026-01-01",
    FIRST_SYNC: "2026-03-16T00:00:00Z",
}


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def get_run_time(spark: SparkSession) -> datetime:
    """Return the logical run time used for age calculations and audit timestamps."""
    return parse_time(spark.conf.get(RUN_TIME, SAMPLE_DEFAULTS[RUN_TIME]))


def get_holdout_start_date(spark: SparkSession) -> date:
    """Return the creation date from which leads are held out of training."""
    return date.fromisoformat(spark.conf.get(TEST_FROM, SAMPLE_DEFAULTS[TEST_FROM]))


def get_first_sync_time(spark: SparkSession) -> datetime:
    """Return the time of the initial external CRM sync, truncated to seconds."""
    return parse_time(spark.conf.get(FIRST_SYNC, SAMPLE_DEFAULTS[FIRST_SYNC])).replace(
        microsecond=0
    )


def get_webhook_secret(spark: SparkSession) -> str | None:
    """Return the webhook signing secret from the session config, falling back to the environment, or None if unset."""
    return spark.conf.get(WEBHOOK_SECRET, os.environ.get(WEBHOOK_SECRET_ENV_VAR))


def require_webhook_secret(spark: SparkSession) -> str:
    """Return the secret from `get_webhook_secret`, raising if it is unset. Set it to '' to accept every request."""
    if (secret := get_webhook_secret(spark)) is None:
        raise LookupError(
            f"set {WEBHOOK_SECRET} or the variable {WEBHOOK_SECRET_ENV_VAR}"
        )
    return secret
