"""Lead activity reports: assignments, stage updates and incoming traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import utc_day
from leadloom.functions.scales import HIGH_ROUTE, HOT_SCORE, stage_for_score
from leadloom.operators import actions, signals
from leadloom.operators.relational import latest_per_key, skew_join
from leadloom.operators.sequences import collapse_consecutive_events, with_previous

WEEK_DAYS = 7

# Log2 of the number of buckets in a HyperLogLog sketch, giving a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def speed_to_assignment(
    scores: DataFrame, requests: DataFrame, pools: DataFrame, min_score: int = HOT_SCORE
) -> DataFrame:
    """Return each hot lead with its first assignment request at or after scoring, and the wait in seconds."""
    hot_leads = scores.filter(
        (F.col("final_score") >= min_score) & F.col("scored_at").isNotNull()
    )
    hot_leads = hot_leads.select("lead_id", "final_score", "scored_at")
    assignments = actions.resolve_requests(
        requests.filter(actions.lists(actions.ASSIGN) & F.col("lead_id").isNotNull()),
        pools,
    )
    first_assignments = (
        skew_join(assignments, hot_leads.drop("final_score"), "lead_id", "inner")
        .filter(F.col("requested_at") >= F.col("scored_at"))
        .groupBy("lead_id")
        .agg(
            F.min(
                F.struct(
                    F.col("requested_at").alias("assigned_at"), "request_id", "rep"
                )
            ).alias("first")
        )
    )
    wait_time = F.timestamp_micros(
        F.unix_micros("first.assigned_at") - F.unix_micros("scored_at")
    )
    return hot_leads.join(first_assignments, "lead_id", "left").select(
        *hot_leads.columns,
        "first.request_id",
        "first.assigned_at",
        "first.rep",
        F.unix_seconds(wait_time).alias("wait_seconds"),
    )


def rep_workload(assignments: DataFrame) -> DataFrame:
    """Count assignments, distinct leads and incoming reassignments per rep and day, with a rolling 7-day total."""
    week_window = (
        Window.partitionBy("rep")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        with_previous(
            assignments.select("lead_id", "assigned_at", "rep", "priority"),
            "lead_id",
            "assigned_at",
            "rep",
        )
        .groupBy("rep", utc_day("assigned_at").alias("day"))
        .agg(
            F.count("*").alias("assignments"),
            F.count_distinct("lead_id").alias("leads"),
            F.count_if(F.col("priority") == HIGH_ROUTE.priority).alias("high_priority"),
            F.count_if(F.col("previous") != F.col("rep")).alias("taken_over"),
        )
        .withColumn("week_assignments", F.sum("assignments").over(week_window))
    )


def find_ownership_conflicts(
    duplicate_groups: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Find duplicate lead groups with multiple current owners, along with the earliest-assigned of those owners."""
    owners = latest_per_key(
        assignments.select("lead_id", "assigned_at", "rep"),
        ["lead_id"],
        ["assigned_at"],
    )
    return (
        owners.join(duplicate_groups.filter(F.col("group_size") > 1), "lead_id")
        .groupBy("group_id", "group_size")
        .agg(
            F.count("*").alias("assigned_leads"),
            F.count_distinct("rep").alias("reps"),
            F.min(F.struct("assigned_at", "rep"))["rep"].alias("first_rep"),
        )
        .filter(F.col("reps") > 1)
    )


def stage_history(requests: DataFrame) -> DataFrame:
    """Build each lead's CRM stage history (SCD Type 2) from its update requests."""
    updates = actions.get_latest_per_second(
        actions.with_defaults(requests), actions.UPDATE_CRM, "score"
    )
    events = updates.select(
        "lead_id", "requested_at", stage_for_score(F.col("score")).alias("stage")
    )
    return collapse_consecutive_events(
        events, "lead_id", "requested_at", "stage"
    ).select(
        "lead_id",
        F.col("run_no").cast("int").alias("period_no"),
        "stage",
        F.col("previous").alias("previous_stage"),
        "valid_from",
        "valid_to",
        "event_count",
    )


def estimate_active_leads(requests: DataFrame) -> DataFrame:
    """Return each day's request count and approximate distinct lead counts for the day and its trailing week.

    Requests are scanned once into daily HyperLogLog sketches, which are unioned for the weekly estimates.
    """
    # Hash the IDs first because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("lead_id"), HLL_LG_CONFIG_K)
    daily_sketches = (
        requests.filter(F.col("lead_id").isNotNull())
        .groupBy(utc_day("requested_at").alias("own_day"))
        .agg(F.count("*").alias("requests"), sketch.alias("sketch"))
    )
    is_same_day = F.col("later") == 0
    return (
        daily_sketches.withColumn("later", F.explode(F.lit(list(range(WEEK_DAYS)))))
        .groupBy(F.date_add("own_day", "later").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("requests"))).alias("requests"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_leads"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_leads"),
        )
        .filter(F.col("requests").isNotNull())
    )


def lead_state(resolved_requests: DataFrame) -> DataFrame:
    """Aggregate each lead's request count, time span, peak and latest score, current owner and alert count.

    All aggregates are order-independent, so this works for both batch tables and streams with late-arriving data.
    """
    recency = F.struct("requested_at", "request_id")
    return resolved_requests.groupBy("lead_id").agg(
        F.count("*").alias("requests"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.max("score").alias("peak_score"),
        F.max_by("score", recency).alias("last_score"),
        F.max_by("rep", F.when(actions.lists(actions.ASSIGN), recency)).alias(
            "current_rep"
        ),
        F.count_if(actions.alert_is_due()).alias("alerts"),
    )


def signal_health(screened_requests: DataFrame) -> DataFrame:
    """Count accepted, unauthenticated and invalid requests per `hour_start`."""
    is_accepted = signals.is_accepted()
    is_unauthenticated = F.col("status").isin(*signals.UNAUTHENTICATED)
    return screened_requests.groupBy("hour_start").agg(
        F.count("*").alias("requests"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(is_unauthenticated).alias("unauthenticated"),
        F.count_if(~is_accepted & ~is_unauthenticated).alias("invalid"),
        F.max(F.when(is_accepted, F.col("score"))).alias("max_score"),
    )
