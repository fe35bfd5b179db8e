"""Relational operators that are robust to key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate, batched
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.session import KEYS_PER_FILTER, materialize

# Maximum key counts for an IN filter pushed down to the scan, and for a broadcast of 8-byte hashes.
MAX_LISTED_KEYS = 16 * KEYS_PER_FILTER
MAX_BROADCAST_KEYS = 1_000_000

# A best-effort filter that drops non-matching rows when it is cheap to do so. False positives may remain.
DataFrameFilter = Callable[[DataFrame], DataFrame]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    When Catalyst pushes a filter down through a projection, it inlines the column's expression at
    every reference. It does not do this for the output of a generator such as `explode`.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order`. Each task shuffles one row per key."""
    # Passing the columns as a SQL string takes far fewer JVM calls per streaming micro-batch.
    non_key_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    latest = df.groupBy(*key).agg(
        F.max_by(F.expr(f"struct({non_key_cols_sql})"), F.struct(*order)).alias("_row")
    )
    return latest.selectExpr(
        *(f"`{name}`" if name in key else f"_row.`{name}`" for name in df.columns)
    )


def top_per_key(df: DataFrame, key: str, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows per key with a 1-based `rank`.

    Spark turns the rank filter into a limit that each task applies before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_n_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position`. Each task keeps only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global 1-based `position` without a single-partition sort. `order` must be a total ordering.

    Rows are numbered within sorted range partitions, then offset by the sizes of the preceding partitions.
    The partitions are materialised because their sampled bounds could change on recomputation.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    partitioned = materialize(df.orderBy(*order).withColumns(index_cols), "ranges")
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("_first")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    starts = list(accumulate(partition_stats["size"].to_pylist(), initial=1))[:-1]
    offsets = df.sparkSession.createDataFrame(
        partition_stats.drop("size").append_column("_start", pa.array(starts, "int64"))
    )
    position = F.col("_start") + F.col("_id") - F.col("_first")
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, position.alias("position")
    )


def with_change_type(
    after: DataFrame, before: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Add a `change` column marking each row of `after` as 'inserted', 'replaced' or 'kept' by the `batch` upsert."""
    replaced = before.select(key, F.lit("replaced").alias("change"))
    changes = (
        batch.select(key).join(replaced, key, "left").fillna({"change": "inserted"})
    )
    return after.join(changes, key, "left").fillna({"change": "kept"})


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to a `lookup` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. An aggregation on the same key, before or
    after the join, prevents that. Adding a hash of the key as a second join key forces a separate shuffle.
    """
    df, lookup = (side.withColumn("_hash", F.xxhash64(key)) for side in (df, lookup))
    return df.join(lookup, [key, "_hash"], how).drop("_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly collect and broadcast a narrow DataFrame if it has few enough rows; otherwise return it unchanged."""
    head = df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(head))
        if len(head) <= MAX_BROADCAST_KEYS
        else df
    )


def prefilter(df: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in `target_keys` before a shuffle, if the key set is small enough.

    Files and pages outside the keys' min/max range are skipped regardless of the key count. False positives
    may remain, so this is only an optimisation and must be followed by an exact match.
    """
    return build_key_filter(target_keys, key, KEYS_PER_FILTER)(df)


def build_key_filter(
    target_keys: DataFrame, key: str, max_listed_keys: int = MAX_LISTED_KEYS
) -> DataFrameFilter:
    """Build a reusable `prefilter`. With at most `max_listed_keys` keys, IN filters also skip pages between keys."""
    keys = target_keys.select(key).dropna()
    count, approx_distinct, *bounds = keys.agg(
        F.count("*"), F.approx_count_distinct(key, 0.2), F.min(key), F.max(key)
    ).first()
    # The estimate is only used to decide whether an exact distinct count is worth the shuffle.
    if (
        count > max_listed_keys >= approx_distinct / 2
        or count > MAX_BROADCAST_KEYS >= approx_distinct / 2
    ):
        keys = keys.distinct()
        count = keys.count()
    if count <= max_listed_keys:
        key_batches = batched(
            sorted({row[key] for row in keys.collect()}), KEYS_PER_FILTER
        )
        in_key_list = reduce(
            or_, (F.col(key).isin(*values) for values in key_batches), F.lit(False)
        )
        return lambda df: df.filter(in_key_list)
    in_range = F.col(key).between(*bounds)
    if count > MAX_BROADCAST_KEYS:
        return lambda df: df.filter(in_range)
    hashes = F.broadcast(keys.select(F.xxhash64(key).alias("_wanted")))
    return lambda df: df.filter(in_range).join(
        hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi"
    )
