"""Streaming aggregations of request traffic.

Each micro-batch is partially aggregated before the shuffle, so a hot key (a lead or an hour) costs
one row per task. Only the lead state, one row per lead, is kept in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.functions.dates import utc_hour
from leadloom.operators import actions, activity_reports, bursts, signals
from leadloom.operators.relational import broadcast_if_small
from leadloom.session import cached, measured
from leadloom.sources.tables import Table
from leadloom.sources.warehouse import SLOTS_PER_PARTITION, Warehouse
from leadloom.streaming.runner import coalesce_to_cores, start, start_with_batch_id


def track_signal_health(
    warehouse: Warehouse,
    requests: DataFrame,
    secret: str | None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `signal_health`: hourly webhook request counts by validation result.

    Duplicates can arrive arbitrarily late, so deduplication needs the full request history. It is stored in
    `webhook_verdicts` rather than the state store, and the hours affected by a batch are recomputed from it.
    """
    verdicts_table = warehouse["webhook_verdicts"]
    screened_df = signals.screen_webhooks(requests, secret).withColumn(
        "hour_start", utc_hour("received_at")
    )

    def write_batch(batch_df: DataFrame) -> None:
        with measured(
            coalesce_to_cores(batch_df.distinct()),
            **verdicts_table.extent("request_id"),
        ) as (incoming_df, extent):
            verdicts_table.append_new(incoming_df, ["request_id"], extent)
            affected_verdicts_df = verdicts_table.read_partitions_of(
                incoming_df, "hour_start"
            )
            warehouse["signal_health"].upsert(
                activity_reports.signal_health(affected_verdicts_df)
            )

    return start(
        warehouse,
        "signal-health",
        screened_df.select(verdicts_table.schema.names),
        write_batch,
        every,
    )


def track_lead_state(
    warehouse: Warehouse,
    requests: DataFrame,
    pools_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `lead_state`: each lead's latest score, owner and alert count."""
    lead_state_df = activity_reports.lead_state(
        actions.resolve_requests(requests, pools_df)
    )
    return start(
        warehouse, "lead-state", lead_state_df, warehouse["lead_state"].upsert, every
    )


def track_bursts(
    warehouse: Warehouse,
    requests: DataFrame,
    gap_seconds: int = bursts.SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize requests into `request_bursts`, including open sessions. A late request may merge two sessions.

    Spark's session windows would require a watermark and would sort a hot lead's requests in a single task.
    Instead, each batch is merged into `request_slots`, and only the surrounding days are read back.
    """
    slots_table = warehouse["request_slots"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            bursts.aggregate_request_slots(batch_df, gap_seconds).withColumn(
                "batch", F.lit(batch_id)
            )
        ) as incoming_df:
            changed_df = slots_table.upsert(
                bursts.merge_slots(
                    slots_table.read_partitions_of(incoming_df), incoming_df
                )
            )
        warehouse["request_bursts"].upsert(
            bursts.get_changed_sessions(
                _find_affected_slots(slots_table, changed_df), changed_df, gap_seconds
            )
        )

    return start_with_batch_id(
        warehouse, "request-bursts", requests, write_batch, every
    )


def _find_affected_slots(slots_table: Table, changed_df: DataFrame) -> DataFrame:
    """Return all slots that could share a session with a slot in `changed_df`.

    A session can extend past an adjacent partition only by occupying every slot in it, so the full
    history is read only for leads that active, such as looping automations.
    """
    probe_slots = F.array(
        *(F.col("slot") + offset * SLOTS_PER_PARTITION for offset in (-1, 0, 1))
    )
    nearby_df = slots_table.read_partitions_of(
        changed_df.select(F.explode(probe_slots).alias("slot"))
    )
    slot_counts_df = nearby_df.groupBy(
        "lead_id", F.expr(slots_table.layout.partition)
    ).count()
    hot_keys_df = broadcast_if_small(
        slot_counts_df.filter(F.col("count") == SLOTS_PER_PARTITION)
        .select("lead_id")
        .distinct()
    )
    if hot_keys_df.isEmpty():
        return nearby_df
    history_df = slots_table.read_keys_of(hot_keys_df).join(
        hot_keys_df, "lead_id", "semi"
    )
    return nearby_df.join(hot_keys_df, "lead_id", "anti").unionByName(history_df)
