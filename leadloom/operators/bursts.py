"""Sessionization of lead requests. A session (burst) ends when the gap between requests exceeds 30 minutes.

Requests in the same 30-minute tumbling window (slot) always share a session. They are therefore
pre-aggregated per slot and only slots are sessionized: at most 48 rows per lead per day, regardless of volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import time_bucket
from leadloom.functions.text import fill_null

SESSION_GAP_SECONDS = 30 * 60


def aggregate_request_slots(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the first and last timestamps, request count and peak score per lead and `slot`."""
    return (
        requests.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id", time_bucket("requested_at", gap_seconds).alias("slot"))
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.count("*").alias("requests"),
            F.max("score").alias("peak_score"),
        )
    )


def merge_slots(existing_slots: DataFrame, incoming_slots: DataFrame) -> DataFrame:
    """Merge existing aggregates into the incoming slots. Replaying a slot's last `batch` does not double count."""
    existing_state = F.struct(
        "first_at", "last_at", "requests", "peak_score", "batch"
    ).alias("old")
    new_request_count = F.when(F.col("old.batch") == F.col("batch"), 0).otherwise(
        F.col("requests")
    )
    merged_cols = {
        "first_at": F.least("first_at", "old.first_at"),
        "last_at": F.greatest("last_at", "old.last_at"),
        "requests": fill_null("old.requests", 0) + new_request_count,
        "peak_score": F.greatest("peak_score", "old.peak_score"),
    }
    joined = incoming_slots.join(
        existing_slots.select("lead_id", "slot", existing_state),
        ["lead_id", "slot"],
        "left",
    )
    return joined.withColumns(merged_cols).drop("old")


def get_changed_sessions(
    slots: DataFrame, changed_slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize `slots` and return the sessions that contain a changed slot, with one row per slot.

    A session is keyed by its first slot. Its other slots are marked `absorbed`, which tombstones any
    session that started at one of them before a late-arriving request merged the two sessions.
    """
    change_flags = changed_slots.select(
        "lead_id", "slot", F.lit(True).alias("_changed")
    )
    affected_slots = slots.join(
        change_flags.select("lead_id"), "lead_id", "left_semi"
    ).join(change_flags, ["lead_id", "slot"], "left")

    lead_window = Window.partitionBy("lead_id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(lead_window)
    )
    session_window = Window.partitionBy("lead_id", "_burst")
    return (
        affected_slots.withColumn(
            "absorbed", fill_null(gap_micros <= gap_seconds * 1_000_000, False)
        )
        .withColumn("_burst", F.count_if(~F.col("absorbed")).over(lead_window))
        .select(
            "lead_id",
            "slot",
            F.min("first_at").over(session_window).alias("burst_start"),
            F.max("last_at").over(session_window).alias("burst_end"),
            F.sum("requests").over(session_window).alias("requests"),
            F.max("peak_score").over(session_window).alias("peak_score"),
            "absorbed",
            F.max("_changed").over(session_window).alias("_changed"),
        )
        .filter("_changed")
        .drop("_changed")
    )
