"""Skew-resistant window operations over each key's time-ordered events.

A window partitioned by key alone sorts the key's entire history in one task. These windows cover either one
day of a key or one summary row per day, and the results are joined. Timestamps must be unique within a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import DAY_SECONDS, time_bucket


def with_previous(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add `previous`: the non-null `value` of the key's preceding event, or null for its first event."""
    bucketed = events.withColumn("_day", time_bucket(time, DAY_SECONDS))
    daily_summary = bucketed.groupBy(key, "_day").agg(
        F.max_by(value, time).alias("_closing")
    )
    across_days = Window.partitionBy(key).orderBy("_day")
    previous_day_values = daily_summary.select(
        key, "_day", F.lag("_closing").over(across_days).alias("_carried")
    )
    intraday_lag = F.lag(value).over(Window.partitionBy(key, "_day").orderBy(time))
    previous = F.coalesce(intraday_lag, "_carried").alias("previous")
    return bucketed.join(previous_day_values, [key, "_day"]).select(
        *events.columns, previous
    )


def collapse_consecutive_events(
    events: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Collapse a key's consecutive events with the same non-null `value` into one row per run (gaps and islands).

    Each row has a 1-based `run_no`, the `previous` run's value, an `event_count`, and a validity interval
    from the run's first event (`valid_from`) to the next run's first event (`valid_to`).
    """
    within_day = Window.partitionBy(key, "_day").orderBy(time)
    intraday_runs = (
        events.withColumn("_day", time_bucket(time, DAY_SECONDS))
        .withColumn("previous", F.lag(value).over(within_day))
        .withColumn(
            "_piece",
            F.count_if(~F.col(value).eqNullSafe(F.col("previous"))).over(within_day),
        )
        .groupBy(key, "_day", "_piece", value)
        .agg(
            F.min(time).alias(time),
            F.min_by("previous", time).alias("previous"),
            F.count("*").alias("_events"),
        )
        .withColumn("_ends", F.lead(time).over(within_day))
    )

    across_days = Window.partitionBy(key).orderBy("_day")
    continues_run = F.col("_carried").eqNullSafe(F.col("_opening")).cast("long")
    daily_summary = (
        intraday_runs.groupBy(key, "_day")
        .agg(
            F.min_by(value, time).alias("_opening"),
            F.max_by(value, time).alias("_closing"),
            F.min(time).alias("_opens"),
            F.count("*").alias("_pieces"),
        )
        .withColumn("_carried", F.lag("_closing").over(across_days))
        .withColumn("_next_opens", F.lead("_opens").over(across_days))
        .withColumn(
            "_earlier_runs",
            F.sum(F.col("_pieces") - continues_run).over(across_days)
            - F.col("_pieces"),
        )
    )

    return (
        intraday_runs.join(daily_summary, [key, "_day"])
        .groupBy(key, (F.col("_earlier_runs") + F.col("_piece")).alias("run_no"), value)
        .agg(
            F.min_by(F.coalesce("previous", "_carried"), time).alias("previous"),
            F.min(time).alias("valid_from"),
            F.max_by(F.coalesce("_ends", "_next_opens"), time).alias("valid_to"),
            F.sum("_events").alias("event_count"),
        )
    )
