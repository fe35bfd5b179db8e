"""Warehouse read queries: batch lookups by lead id and listings of the most recent records."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null
from leadloom.operators.relational import top_n_rows, latest_per_key, skew_join

PAGE_SIZE = 50


class Feed(NamedTuple):
    """A named table of lead-related records, with its timestamp, key and detail columns."""

    name: str
    records: DataFrame
    time: Column
    key: str
    detail: str


def look_up(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Left join `requests` to `records` on `lead_id` and add a `found` flag. `records` must be unique on that key."""
    joined = skew_join(requests, records.withColumn("found", F.lit(True)), "lead_id")
    return joined.select(
        *requests.columns,
        fill_null("found", False).alias("found"),
        *records.drop("lead_id").columns,
    )


def look_up_leads(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Run `look_up` against the lead mart, deduplicated to the first exported row per `lead_id`."""
    return look_up(
        requests, latest_per_key(mart, ["lead_id"], [F.bitwise_not("row_no")])
    )


def get_recent_records(
    records: DataFrame, time_col: Column, key: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the `limit` most recent records with their `position`. Null timestamps sort last; `key` breaks ties."""
    return top_n_rows(records, [time_col.desc_nulls_last(), F.asc(key)], limit)


def get_recent_feed_records(feeds: Iterable[Feed], limit: int = PAGE_SIZE) -> DataFrame:
    """Apply `get_recent_records` to each feed and union the results under a common schema."""
    pages = (
        get_recent_records(feed.records, feed.time, feed.key, limit).select(
            F.lit(feed.name).alias("feed"),
            "position",
            F.col(feed.key).cast("string").alias("record_key"),
            "lead_id",
            feed.time.alias("record_time"),
            F.col(feed.detail).alias("detail"),
        )
        for feed in feeds
    )
    return reduce(DataFrame.unionByName, pages)
