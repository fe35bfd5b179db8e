"""Assign sales reps to leads from per-priority pools."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.numbers import stable_hash
from leadloom.functions.scales import LOW_ROUTE
from leadloom.operators.relational import skew_join, with_position

# Rosters up to this size are inlined in the query plan as a literal; larger ones are joined.
MAX_INLINE_REPS = 1000

FALLBACK_POOL = LOW_ROUTE.priority


def with_pool_rep(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Add the `pool_rep` for each row's `lead_id` and `priority`, or null if no rep is available.

    A priority without reps falls back to the low-priority pool. A stable hash of `lead_id` indexes
    into the pool's reps, sorted by name, so assignments are deterministic across runs.
    """
    roster = pools.select("priority", "rep").limit(MAX_INLINE_REPS + 1).collect()
    if len(roster) > MAX_INLINE_REPS:
        return _join_roster(requests, pools)
    reps_by_priority = defaultdict(list)
    for priority, rep in sorted(roster):
        reps_by_priority[priority].append(rep)
    pool_map = F.from_json(
        F.lit(json.dumps(reps_by_priority)), "MAP<STRING, ARRAY<STRING>>"
    )
    pool = F.coalesce(
        F.try_element_at(pool_map, "priority"),
        F.try_element_at(pool_map, F.lit(FALLBACK_POOL)),
    )
    return requests.withColumn(
        "pool_rep",
        F.get(pool, (stable_hash("lead_id") % F.array_size(pool)).cast("int")),
    )


def _join_roster(requests: DataFrame, pools: DataFrame) -> DataFrame:
    indexed_reps = with_position(
        pools.select("priority", "rep"), [F.asc("priority"), F.asc("rep")]
    )
    range_agg = F.struct(F.min("position").alias("first"), F.count("*").alias("size"))
    pool_ranges = indexed_reps.groupBy("priority").agg(range_agg.alias("_span"))
    pool_range = F.coalesce(
        "_span",
        pool_ranges.filter(F.col("priority") == FALLBACK_POOL).select("_span").scalar(),
    )
    rep_index = pool_range["first"] + stable_hash("lead_id") % pool_range["size"]
    indexed_requests = skew_join(requests, pool_ranges, "priority").withColumn(
        "_seat", rep_index
    )
    rep_lookup = indexed_reps.select(
        F.col("position").alias("_seat"), F.col("rep").alias("pool_rep")
    )
    return skew_join(indexed_requests, rep_lookup, "_seat").select(
        *requests.columns, "pool_rep"
    )
