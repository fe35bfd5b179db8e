"""Paths of message hashes, chunked by level so that row size does not grow with conversation length.

A level spans a fixed number of consecutive depths. Each deep chunk (one below the first level) starts with
an extra element, its stem, which is a hash of all preceding chunks. Two chunks therefore share a node if and
only if their conversations do, and the trie of all deep chunks has one subtree per stem. Any task can build any
subtree. `merge_trie_levels` then attaches them with a fixed number of joins, regardless of the number of levels.

The only data partitioned by conversation is one small row per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.relational import broadcast_if_small
from leadloom.session import materialize

HASH_BYTES = 16

_CHUNK_KEY = ["member", "level"]

# Node metrics that include contributions from deeper levels.
_ROLLUP_COLUMNS = ("n_children", "n_leaves", "saved_chars")


def short_hash(content: Column | str) -> Column:
    """Return the SHA-256 of a text or path, truncated to `HASH_BYTES`."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * HASH_BYTES))


def prefix_hashes(path: bytes) -> Iterator[bytes]:
    """Yield the `short_hash` of each prefix of a path, starting with the empty prefix."""
    digest = hashlib.sha256()
    for start in range(0, len(path) + 1, HASH_BYTES):
        yield digest.digest()[:HASH_BYTES]
        digest.update(path[start : start + HASH_BYTES])


def concat_paths(paths: Column | str) -> Column:
    """Concatenate an array of hashes or paths into a single path."""
    return F.unhex(F.array_join(F.transform(paths, lambda path: F.hex(path)), ""))


def chunk_paths(segments: DataFrame, turns_per_level: int) -> DataFrame:
    """Regroup variable-length segments, each with a unique `number`, into one chunk per `member` and `level`.

    A segment has a `conv_id`, a `path` and its `chars`. It is either a whole conversation or one `piece` of it.
    For a deep chunk, `top` is its stem node and `above` is the offset to add to its nodes' depths.
    """
    chunks = materialize(_regroup_by_level(segments, turns_per_level), "levels")
    # Use running sums of the chunk hashes because a window function cannot compute a hash chain.
    preceding = (
        Window.partitionBy("member")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    digest = F.sha2(
        F.concat(F.col("level").cast("string").cast("binary"), "path"), 256
    ).alias("digest")
    digest_parts = (
        F.conv(F.substring("digest", start, 16), 16, 10).cast("DECIMAL(20)")
        for start in range(1, 64, 16)
    )
    stem = short_hash(
        F.concat_ws(" ", *(F.sum(part).over(preceding) for part in digest_parts))
    )
    stems = chunks.select(*_CHUNK_KEY, digest).select(
        *_CHUNK_KEY, F.when(F.col("level") > 0, stem).alias("stem")
    )
    stem_cols = {
        "path": F.coalesce(F.concat("stem", "path"), "path"),
        "chars": F.when(F.col("level") > 0, F.array_prepend("chars", 0)).otherwise(
            F.col("chars")
        ),
        "above": F.greatest(F.col("level") * turns_per_level - 1, F.lit(0)),
        "top": short_hash("stem"),
    }
    return materialize(
        chunks.join(stems, _CHUNK_KEY).withColumns(stem_cols).drop("stem"), "pieces"
    )


def get_last_chunks(chunks: DataFrame) -> DataFrame:
    """Return the last chunk of each conversation."""
    return chunks.join(
        chunks.groupBy("member").agg(F.max("level").alias("level")), _CHUNK_KEY
    )


def merge_trie_levels(
    top_nodes: DataFrame, deep_nodes: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Merge the first level's `top_nodes` and the deep chunks' `deep_nodes` into the full trie.

    A stem node is a placeholder for its `joint`, the node where the previous chunk ends. Its children are
    reparented to that node.
    """
    prev_end = F.lag("end").over(Window.partitionBy("member").orderBy("level"))
    linked_chunks = chunks.select(
        *_CHUNK_KEY, "top", short_hash("path").alias("end")
    ).withColumn("joint", prev_end)
    links = (
        linked_chunks.filter("level > 0")
        .groupBy("top", "joint", "level")
        .agg(F.min("member").alias("member"))
    )
    is_stem = F.col("parent") == short_hash(F.lit(""))
    links = materialize(
        links.join(
            deep_nodes.filter(is_stem).select(
                F.col("node").alias("top"), *_ROLLUP_COLUMNS
            ),
            "top",
        ),
        "seams",
    )

    nodes = top_nodes.unionByName(deep_nodes.filter(~is_stem))
    parents = nodes.join(
        broadcast_if_small(links.selectExpr("joint AS node", "top")), "node"
    )
    parents = broadcast_if_small(
        parents.selectExpr("top AS parent", "node AS joint", "conv_id AS joint_conv_id")
    )
    deltas = broadcast_if_small(
        materialize(_roll_up_deep_levels(links, chunks), "gains")
    )
    is_reparented = F.col("joint").isNotNull()
    updates = {
        "parent": F.coalesce("joint", "parent"),
        "parent_conv_id": F.when(is_reparented, F.col("joint_conv_id")).otherwise(
            F.col("parent_conv_id")
        ),
        **{
            name: F.col(name) + F.zeroifnull(f"more_{name}") for name in _ROLLUP_COLUMNS
        },
    }
    return (
        nodes.join(parents, "parent", "left")
        .join(deltas, "node", "left")
        .withColumns(updates)
        .select(top_nodes.columns)
    )


def _regroup_by_level(segments: DataFrame, turns_per_level: int) -> DataFrame:
    """Split segments at level boundaries and concatenate the parts that share a conversation and level."""
    conv_window = Window.partitionBy(
        "conv_id", F.when(F.col("piece").isNull(), F.col("number"))
    )
    offsets = segments.withColumn("size", F.size("chars")).select(
        "number",
        F.min("number").over(conv_window).alias("member"),
        (
            F.sum("size").over(conv_window.orderBy("piece", "number")) - F.col("size")
        ).alias("before"),
    )

    def slice_level(level: Column) -> Column:
        boundary = (level * turns_per_level - F.col("before")).cast("int")
        start = F.greatest(boundary, F.lit(0))
        length = boundary + turns_per_level - start
        path = F.substring("path", start * HASH_BYTES + 1, length * HASH_BYTES).alias(
            "path"
        )
        content = F.struct(
            "before", path, F.slice("chars", start + 1, length).alias("chars")
        )
        return F.struct(level.alias("level"), content.alias("part"))

    levels = F.expr(
        f"sequence(before DIV {turns_per_level}, greatest(before + size(chars) - 1, 0) DIV {turns_per_level})"
    )
    with_offsets = segments.join(offsets, "number").filter(
        "size(chars) > 0 OR before = 0"
    )
    parts = with_offsets.select(
        "conv_id", "member", F.inline(F.transform(levels, slice_level))
    )
    grouped = parts.groupBy("conv_id", *_CHUNK_KEY).agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    return grouped.withColumns(
        {"path": concat_paths("parts.path"), "chars": F.flatten("parts.chars")}
    ).drop("parts")


def _roll_up_deep_levels(links: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the metric increments that deeper levels contribute to each `node`.

    Each stem's subtree metrics are propagated up the path of one representative member. One leaf is
    subtracted because the `joint` node has already been counted as a leaf.
    """
    subtree_metrics = links.selectExpr(
        "member", "level - 1 AS level", "n_leaves - 1 AS n_leaves", "saved_chars"
    )
    bottom_up = Window.partitionBy("member").orderBy(F.desc("level"))
    running_sums = (
        F.sum(name).over(bottom_up).alias(name) for name in ("n_leaves", "saved_chars")
    )
    totals = (
        chunks.select(_CHUNK_KEY)
        .join(subtree_metrics, _CHUNK_KEY, "left")
        .select(*_CHUNK_KEY, *running_sums)
    )

    @F.udf("ARRAY<BINARY>", useArrow=True)
    def get_path_nodes(path: bytes, level: int) -> list[bytes]:
        # Skip a deep chunk's first two nodes: the root shared by all deep chunks, and its stem.
        return list(prefix_hashes(path))[2 if level else 0 :]

    chunk_deltas = chunks.join(
        totals.filter("n_leaves > 0 OR saved_chars > 0"), _CHUNK_KEY
    )
    node_deltas = chunk_deltas.select(
        F.explode(get_path_nodes("path", "level")).alias("node"),
        "n_leaves",
        "saved_chars",
    )
    deltas = node_deltas.unionByName(
        links.selectExpr("joint AS node", "n_children"), allowMissingColumns=True
    )
    return deltas.groupBy("node").agg(
        *(F.sum(name).alias(f"more_{name}") for name in _ROLLUP_COLUMNS)
    )
