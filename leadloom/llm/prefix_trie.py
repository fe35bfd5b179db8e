"""Build a trie of conversations to find shared prefixes and the text saved by deduplicating them.

Each conversation is encoded as a path of 128-bit message hashes to avoid shuffling text. Paths are
range-partitioned and sorted with a tie-breaker, which avoids skew even if a third of all rows share a prefix.
Each task splits its partition into bounded shards, builds a z-fast trie per shard, and expands its edges
to one row per depth. A node's conversations are contiguous in sort order, so only boundary ("rim") nodes,
those on the paths of a shard's first and last conversation, can span shards. These few nodes are then
merged across shards. Very long conversations are never collected into one row: `trie_paths` chunks them.

A null role or text is treated as empty, and a conversation without messages ends at the root. Long texts
count in full. Every row is counted, including duplicates. A node's minimum id is null only if all its ids are.
Other columns are ignored. Empty input produces no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.conversations import (
    TURNS_PER_CHUNK,
    message_struct,
    fill_null_messages,
)
from leadloom.llm.trie_paths import (
    HASH_BYTES,
    chunk_paths,
    concat_paths,
    merge_trie_levels,
    get_last_chunks,
    prefix_hashes,
    short_hash,
)
from leadloom.llm.words import slice_by_size
from leadloom.llm.zfast import ROOT, ZFastTrie
from leadloom.operators.relational import broadcast_if_small, with_position
from leadloom.session import materialize

# Approximate maximum number of turns per shard. The trie uses a few hundred bytes per turn.
SHARD_TURNS = 200_000

_TIE_BREAKING_CHARS = 16

_SHARD_NODE_SCHEMA = """
    node BINARY, parent BINARY, depth BIGINT, conv_id BIGINT, parent_conv_id BIGINT, n_convs BIGINT,
    n_children BIGINT, n_leaves BIGINT, saved_chars BIGINT, chars BIGINT, shard BIGINT, on_rim BOOLEAN,
    below_rim BOOLEAN"""


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    A node is a prefix of `depth` messages, identified by the hash `node` and linked to the hash `parent`.
    `n_convs` counts the conversations with that prefix, `conv_id` is their minimum id, and
    `parent_conv_id` is the parent's minimum id. `n_children` counts direct children, and `chars` is the
    length of the last message's text in code points. For the subtree including the node itself,
    `n_leaves` counts leaves and `saved_chars` counts code points saved by storing each shared message once.
    """

    nodes: DataFrame
    ends: DataFrame


def hash_messages(conversations: DataFrame) -> DataFrame:
    """Return each row's `conv_id` and `steps`: the hash and text length in code points of each of its `messages`.

    `steps_piece` is always null, which marks an unchunked conversation.
    """
    steps = F.transform(fill_null_messages("messages"), _hash_message).alias("steps")
    return conversations.select(
        "conv_id", F.lit(None).cast("bigint").alias("steps_piece"), steps
    )


def hash_turns(turns: DataFrame, piece_turns: int = TURNS_PER_CHUNK) -> DataFrame:
    """Hash input with one row per turn into the same format as `hash_messages`.

    Turns are hashed before aggregation and sorted by `turn`, nulls first, with ties broken by role, text
    prefix and hash. Rows with a null id form one conversation. A conversation with more than `piece_turns`
    rows, regardless of their `turn` values, goes through a distributed sort and is returned as one row per
    chunk of `piece_turns` turns, with the 0-based chunk index in `steps_piece`.
    """
    message = message_struct(F.col("role"), F.col("text"))
    sort_keys = (
        F.col("turn"),
        message["role"].alias("role"),
        F.left(message["text"], F.lit(_TIE_BREAKING_CHARS)).alias("start"),
    )
    hashed = turns.select(
        "conv_id",
        F.struct(*sort_keys, _hash_message(message).alias("step")).alias("numbered"),
    )
    chunks = _with_chunk_index(hashed, piece_turns).groupBy(
        "conv_id", F.col("piece").alias("steps_piece")
    )
    return chunks.agg(F.sort_array(F.collect_list("numbered"))["step"].alias("steps"))


def build_trie(
    hashed: DataFrame,
    shard_turns: int = SHARD_TURNS,
    level_turns: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build a trie from `hash_messages` or `hash_turns` output. Shard and level sizes do not affect the metrics."""
    chunk_index = F.col("steps_piece").alias("piece")
    path = concat_paths("steps.hash").alias("path")
    paths = hashed.select(
        F.col("conv_id").cast("bigint"), chunk_index, path, "steps.chars"
    )
    paths = materialize(
        paths.withColumn("number", F.monotonically_increasing_id()), "paths"
    )
    is_long = F.col("piece").isNotNull() | (F.size("chars") > level_turns)
    short_paths = paths.filter(~is_long).selectExpr(
        "conv_id", "number AS member", "path", "chars", "0L AS above"
    )
    if paths.filter(is_long).isEmpty():
        return PrefixTrie(_build_nodes(short_paths, shard_turns), _ends(short_paths))

    chunks = chunk_paths(paths.filter(is_long), level_turns)
    top_nodes = _build_nodes(
        short_paths.union(chunks.filter("level = 0").select(short_paths.columns)),
        shard_turns,
    )
    deep_nodes = _build_nodes(
        chunks.filter("level > 0").select(short_paths.columns), shard_turns
    )
    return PrefixTrie(
        merge_trie_levels(top_nodes, deep_nodes, chunks),
        _ends(short_paths).union(_ends(get_last_chunks(chunks))),
    )


def _hash_message(message: Column) -> Column:
    content = F.concat_ws(
        " ", F.octet_length(message["role"]), message["role"], message["text"]
    )
    return F.struct(
        short_hash(content).alias("hash"), F.length(message["text"]).alias("chars")
    )


def _with_chunk_index(hashed: DataFrame, piece_turns: int) -> DataFrame:
    """Add each hashed turn's chunk index as `piece`, or null if its conversation fits in one chunk."""
    turn_counts = hashed.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        turn_counts.filter(F.col("count") > piece_turns).select("long_id")
    )
    unchunked = hashed.withColumn("piece", F.lit(None).cast("bigint"))
    if long_ids.isEmpty():
        return unchunked

    # A unique row id breaks ties, so the sort can spread even identical turns across partitions.
    join_condition = F.expr("conv_id <=> long_id")
    row_id = F.monotonically_increasing_id()
    long_convs = materialize(
        hashed.join(long_ids, join_condition, "semi").withColumn("number", row_id),
        "long-conversations",
    )
    ranked = with_position(
        long_convs, [F.asc("conv_id"), F.asc("numbered"), F.asc("number")]
    )
    starts = broadcast_if_small(
        ranked.groupBy(F.col("conv_id").alias("long_id")).agg(
            F.min("position").alias("first")
        )
    )
    chunk_index = F.expr(f"(position - first) DIV {piece_turns} AS piece")
    return unchunked.join(long_ids, join_condition, "anti").union(
        ranked.join(starts, join_condition).select(*hashed.columns, chunk_index)
    )


def _build_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    sorted_paths = paths.orderBy("path", "member").withColumn(
        "number", F.monotonically_increasing_id()
    )
    shards = materialize(
        sorted_paths.mapInArrow(
            partial(_build_shard_tries, shard_turns), _SHARD_NODE_SCHEMA
        ),
        "shard-tries",
    )
    boundary_df = materialize(_merge_boundary_nodes(shards.filter("on_rim")), "rims")

    parents = broadcast_if_small(
        boundary_df.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    )
    with_parents = (
        shards.filter("below_rim AND NOT on_rim")
        .select(boundary_df.columns)
        .union(boundary_df)
        .join(parents, "parent", "left")
    )
    return (
        shards.filter("NOT below_rim")
        .drop("shard", "on_rim", "below_rim")
        .unionByName(with_parents)
    )


def _ends(paths: DataFrame) -> DataFrame:
    return paths.select("conv_id", short_hash("path").alias("node"))


def _build_shard_tries(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["chars"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in slice_by_size(lengths + 1, shard_turns):
            prefixes = [
                digest
                for path in batch["path"][row_slice].to_pylist()
                for digest in prefix_hashes(path)
            ]
            yield _expand_edges(
                ZFastTrie(
                    pa.array(prefixes, pa.binary(HASH_BYTES)), lengths[row_slice]
                ),
                batch[row_slice],
            )


def _expand_edges(trie: ZFastTrie, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Expand each compressed edge to one row per depth, with shard-local metrics."""
    num_nodes = len(trie.depth)
    conv_counts = trie.over_subtrees(np.bincount(trie.end, minlength=num_nodes), np.add)
    child_counts = np.bincount(trie.parent[1:], minlength=num_nodes)
    leaf_counts = trie.over_subtrees((child_counts == 0).astype(np.int64), np.add)
    is_boundary = (
        trie.over_subtrees(np.bincount(trie.end[[0, -1]], minlength=num_nodes), np.add)
        > 0
    )
    min_conv_ids = _min_member_ids(trie, shard["conv_id"])
    depth_offsets = np.append(0, shard["above"].to_numpy()[trie.witness[1:]])

    # Positions index `trie.prefixes`. An edge covers (edge_end - edge_length, edge_end] on its witness path.
    chars = np.insert(
        shard["chars"].flatten().to_numpy().astype(np.int64),
        trie.starts - np.arange(len(shard)),
        0,
    )
    char_offsets = np.append(0, np.cumsum(chars))
    edge_end = trie.starts[trie.witness] + trie.depth
    edge_length = np.maximum(trie.depth - trie.depth[trie.parent], 1)
    edge_savings = (conv_counts - 1) * (
        char_offsets[edge_end + 1] - char_offsets[edge_end + 1 - edge_length]
    )
    descendant_savings = trie.over_subtrees(edge_savings, np.add) - edge_savings

    edge = np.arange(num_nodes).repeat(edge_length)
    steps_to_end = np.cumsum(edge_length)[edge] - 1 - np.arange(len(edge))
    position = edge_end[edge] - steps_to_end
    parent_edge = np.where(
        steps_to_end == edge_length[edge] - 1, trie.parent[edge], edge
    )
    return pa.record_batch(
        {
            "node": trie.prefixes.take(position).cast(pa.binary()),
            "parent": trie.prefixes.take(
                pa.array(position - 1, mask=edge == ROOT)
            ).cast(pa.binary()),
            "depth": depth_offsets[edge] + trie.depth[edge] - steps_to_end,
            "conv_id": min_conv_ids.take(edge),
            "parent_conv_id": min_conv_ids.take(parent_edge),
            "n_convs": conv_counts[edge],
            "n_children": np.where(steps_to_end == 0, child_counts[edge], 1),
            "n_leaves": leaf_counts[edge],
            "saved_chars": descendant_savings[edge]
            + (conv_counts[edge] - 1)
            * (char_offsets[edge_end[edge] + 1] - char_offsets[position]),
            "chars": chars[position],
            "shard": pa.repeat(shard["number"][0], len(edge)),
            "on_rim": is_boundary[edge],
            "below_rim": is_boundary[parent_edge],
        }
    )


def _min_member_ids(trie: ZFastTrie, ids: pa.Array) -> pa.Array:
    order = pc.sort_indices(ids).to_numpy()
    ranks = np.full(len(trie.depth), len(ids))
    np.minimum.at(ranks, trie.end[order], np.arange(len(ids)))
    return ids.take(order[trie.over_subtrees(ranks, np.minimum)])


def _merge_boundary_nodes(boundary_df: DataFrame) -> DataFrame:
    """Merge the per-shard rows of each boundary node into one row.

    To avoid double counting, a node that spans shards is counted only in the last one. Within a shard,
    the nodes that continue into a later shard form a path from the root, so each subtracts the
    contributions of the continuing nodes in its subtree.
    """
    in_later_shard = F.col("goes_on")
    subtree_window = Window.partitionBy("shard", "goes_on").orderBy(F.desc("depth"))
    overcounts = {
        "n_children": (F.row_number().over(subtree_window) > 1).cast("int"),
        "n_leaves": F.count_if(F.col("n_children") == 0).over(subtree_window),
        "saved_chars": -F.sum("chars").over(subtree_window),
    }
    flagged = boundary_df.withColumn(
        "goes_on", F.col("shard") < F.max("shard").over(Window.partitionBy("node"))
    )
    adjusted = {
        name: F.col(name) - F.when(in_later_shard, overcount).otherwise(0)
        for name, overcount in overcounts.items()
    }
    sums = (F.sum(name).alias(name) for name in ("n_convs", *adjusted))
    min_conv_id = F.min("conv_id").alias("conv_id")
    return (
        flagged.withColumns(adjusted)
        .groupBy("node", "parent", "depth", "chars")
        .agg(min_conv_id, *sums)
    )
