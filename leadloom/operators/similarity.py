"""Exact nearest-neighbour joins by cosine similarity.

Query-passage pairs are never materialized as rows. Each task multiplies a block of queries by a
block of passages and keeps the top k per query, then Spark merges the partial results. Similarities
are rounded to six decimals before ranking and ties are broken by the lower passage `id`, so results
do not depend on block boundaries.

Queries have a unique `query_id`. Passages have a unique `id`, and their additional columns are
returned with each hit. Both sides need a valid `embedding`, or a `text` if an encoder is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.functions.text import fill_null
from leadloom.functions.vectors import iter_blocks, mark_group_starts, unit_matrix
from leadloom.models.encoders import Encoder
from leadloom.operators.relational import broadcast_if_small, top_per_key

# Maximum row count and total size for broadcasting the queries of an unscoped search.
MAX_BROADCAST_QUERIES = 8192
MAX_BROADCAST_BYTES = 32 << 20

# Scopes exceeding these query or passage counts are split into tiles, up to about TILES_PER_TASK per task.
TILE_QUERIES, TILE_PASSAGES = 8192, 4096
TILES_PER_TASK = 4

# Split a tile across batches above this many passages per query, when repeating its queries is cheap.
PIECE_PASSAGES_PER_QUERY = 8

# Number of queries whose similarity scores a task keeps in memory at once.
QUERY_BLOCK_SIZE = 256

_MICRO = 1e6

Batches = Iterator[pa.RecordBatch]


def find_nearest(
    queries: DataFrame, passages: DataFrame, k: int, encoder: Encoder | None = None
) -> DataFrame:
    """Return each query's `k` nearest passages across all passages, with `similarity` and `rank`.

    Small query sets are broadcast so passages are scanned once without a shuffle. Larger sets are tiled.
    """
    content, content_bytes = (
        ("text", F.octet_length("text"))
        if encoder
        else ("embedding", 8 * F.size("embedding"))
    )
    queries = queries.select("query_id", content)
    query_count, total_bytes = queries.agg(
        F.count("*"), fill_null(F.sum(content_bytes), 0)
    ).first()
    if query_count > MAX_BROADCAST_QUERIES or total_bytes > MAX_BROADCAST_BYTES:
        single_scope_dfs = (
            df.withColumn("_all", F.lit(0)) for df in (queries, passages)
        )
        return find_nearest_within_scope(*single_scope_dfs, "_all", k, encoder).drop(
            "_all"
        )

    broadcast_queries = passages.sparkSession.sparkContext.broadcast(queries.toArrow())
    output_cols = [name for name in passages.columns if name != "embedding"]

    def scan_passages(batches: Batches) -> Batches:
        vectorize = encoder.vectorizer() if encoder else unit_matrix
        query_ids, query_contents = (
            column.combine_chunks() for column in broadcast_queries.value.columns
        )
        query_vectors = vectorize(query_contents)
        for batch in filter(len, batches):
            id_order = pc.sort_indices(batch["id"]).to_numpy()
            query_idx, passage_idx, similarity = top_k_matches(
                query_vectors, vectorize(batch[content])[id_order], k
            )
            yield _build_hit_batch(
                query_ids.take(query_idx),
                similarity,
                batch.select(output_cols).take(id_order[passage_idx]),
            )

    def search_partition(batches: Batches) -> Batches:
        return _running_top_k(scan_passages(batches), k)

    return _merge(
        passages.filter(F.lit(query_count > 0)).mapInArrow(
            search_partition, _hit_schema(queries, passages, output_cols)
        ),
        k,
    )


def find_nearest_within_scope(
    queries: DataFrame,
    passages: DataFrame,
    scope: str,
    k: int,
    encoder: Encoder | None = None,
    eligible: Column | bool = True,
) -> DataFrame:
    """Return each query's `k` nearest passages within the same `scope`, with `similarity` and `rank`.

    A query listed under several scopes gets the top `k` across all of them. With an `encoder`, texts
    are encoded inside the tasks, and only for scopes with both queries and passages. The `eligible`
    filter is applied after counting rows per scope, so that the count does not read any vectors.
    """
    content = "text" if encoder else "embedding"
    output_cols = [name for name in passages.columns if name != "embedding"]
    combined_df = (
        queries.select("query_id", scope, content, F.lit(False).alias("_passage"))
        .unionByName(
            passages.withColumn("_passage", F.lit(True)), allowMissingColumns=True
        )
        .filter(F.col(scope).isNotNull())
    )

    def search_partition(batches: Batches) -> Batches:
        vectorize = encoder.vectorizer() if encoder else unit_matrix

        def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            query_idx, passage_idx, similarity = _search_tiles(
                batch, scope, content, vectorize, k
            )
            return _build_hit_batch(
                batch["query_id"].take(query_idx),
                similarity,
                batch.select(output_cols).take(passage_idx),
            )

        for tile_batches in _group_by_tile(_rebatch_by_tile(batches, scope), scope):
            yield from _running_top_k(map(search_batch, tile_batches), k)

    tiled_df = _with_tiles(combined_df, scope).filter(F.lit(eligible))
    tiled_df = tiled_df.repartition(scope, "_tile").sortWithinPartitions(
        scope, "_tile", "_passage", "id"
    )
    return _merge(
        tiled_df.mapInArrow(
            search_partition, _hit_schema(queries, passages, output_cols)
        ),
        k,
    )


def find_nearest_in_cells(
    queries: DataFrame, passages: DataFrame, k: int, region_size: int
) -> DataFrame:
    """Return each query's `k` nearest passages whose `cell` is in its `cells`, with `similarity` and `rank`.

    Cells are grouped into regions of up to about `region_size` passages. A query has one row per `region`
    it probes, so its vector is shuffled once per region rather than once per cell. Each task buffers
    the queries of one tile and streams the passages one cell at a time.
    """
    output_cols = passages.drop("embedding", "cell", "region").columns
    combined_df = queries.select(
        "query_id",
        "region",
        "cells",
        "embedding",
        F.lit(-1).alias("cell"),
        F.lit(False).alias("_passage"),
    ).unionByName(
        passages.withColumn("_passage", F.lit(True)), allowMissingColumns=True
    )

    def search_partition(batches: Batches) -> Batches:
        for tile_batches in _group_by_tile(
            _split_on_key_change(batches, "region", "_tile", "cell"), "region"
        ):
            yield from _running_top_k(_search_cells(tile_batches, output_cols, k), k)

    tiled_df = _with_tiles(combined_df, "region", region_size)
    tiled_df = tiled_df.repartition("region", "_tile").sortWithinPartitions(
        "region", "_tile", "cell", "id"
    )
    return _merge(
        tiled_df.mapInArrow(
            search_partition, _hit_schema(queries, passages, output_cols)
        ),
        k,
    )


def find_nearest_per_scope(
    passages: DataFrame, scope: str, query: Column, k: int, encoder: Encoder
) -> DataFrame:
    """Return the `k` passages per `scope` nearest to a `query` text that depends only on the scope.

    This lets passages be scored map-side, so only each task's top `k` per scope are shuffled.
    """
    content = "embedding" if "embedding" in passages.columns else "text"
    passage_schema = passages.drop("embedding").schema

    def score_partition(batches: Batches) -> Batches:
        encode = encoder.vectorizer()
        vectorize = encode if content == "text" else unit_matrix
        for block in iter_blocks(batches):
            queries = block["_query"].dictionary_encode()
            cosines = np.einsum(
                "ij,ij->i",
                encode(queries.dictionary)[queries.indices],
                vectorize(block[content]),
            )
            yield block.select(passage_schema.names).append_column(
                "similarity", pa.array(np.rint(cosines * _MICRO) / _MICRO)
            )

    with_query_df = passages.filter(F.col(scope).isNotNull()).withColumn(
        "_query", query
    )
    return _merge(
        with_query_df.mapInArrow(
            score_partition, passage_schema.toNullable().add("similarity", "double")
        ),
        k,
        scope,
    )


def top_k_matches(
    queries: np.ndarray, passages: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, passage index and similarity of each query's top `k` matches, in query order.

    Both matrices must have L2-normalized rows. Ties are broken by the lower passage index.
    """
    k = min(k, len(passages))
    top_indices = np.empty((len(queries), k), int)
    top_scaled_scores = np.empty((len(queries), k))
    for start in range(0, len(queries), QUERY_BLOCK_SIZE):
        block = slice(start, start + QUERY_BLOCK_SIZE)
        scores = (queries[block] * _MICRO) @ passages.T
        np.rint(scores, out=scores)
        if k == len(passages):
            top_indices[block], top_scaled_scores[block] = np.arange(k), scores
            continue
        row_idx = np.arange(len(scores))
        for rank in range(k):
            best_idx = top_indices[block, rank] = scores.argmax(axis=1)
            top_scaled_scores[block, rank] = scores[row_idx, best_idx]
            scores[row_idx, best_idx] = -np.inf
    # Adding zero normalizes -0.0 to 0.0.
    return (
        np.arange(len(queries)).repeat(k),
        top_indices.ravel(),
        top_scaled_scores.ravel() / _MICRO + 0.0,
    )


def _with_tiles(df: DataFrame, scope: str, min_tile_size: int = 0) -> DataFrame:
    """Split each large scope into a grid of `_tile`s, with every query-passage pair in exactly one tile.

    A query is replicated across one grid row and a passage across one column. Small scopes use one tile.
    Each column requires a copy of the queries, while passages can stream through a task, so the
    column count is capped at what is needed to give every task a few tiles. A tile's capacity is at
    least `min_tile_size` queries and as many passages.
    """
    spark = df.sparkSession
    is_passage = F.col("_passage")
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    grids_df = (
        df.groupBy(F.xxhash64(scope).alias("_grid"))
        .agg(
            F.ceil(F.count_if(~is_passage) / max(TILE_QUERIES, min_tile_size)).alias(
                "_height"
            ),
            F.ceil(F.count_if(is_passage) / max(TILE_PASSAGES, min_tile_size)).alias(
                "_width"
            ),
        )
        .filter(F.greatest("_height", "_width") > 1)
        .withColumn(
            "_width",
            F.least(
                "_width",
                F.ceil(F.try_divide(F.lit(TILES_PER_TASK * num_tasks), "_height")),
            ),
        )
    )
    height = F.coalesce("_height", F.lit(1))
    width = F.coalesce("_width", F.lit(1))
    row_start = F.pmod(F.xxhash64("query_id"), height) * width
    grid_column = F.pmod(F.xxhash64("id"), width)
    tile_ids = (
        F.when(height * width == 0, F.array())
        .when(is_passage, F.sequence(grid_column, height * width - 1, width))
        .otherwise(F.sequence(row_start, row_start + width - 1))
    )
    joined_df = df.join(
        broadcast_if_small(grids_df), F.xxhash64(scope) == F.col("_grid"), "left"
    )
    return joined_df.select(*df.columns, F.explode(tile_ids).alias("_tile"))


def _rebatch_by_tile(batches: Batches, scope: str) -> Batches:
    """Align sorted batches to tile boundaries, splitting only oversized tiles and repeating their queries.

    Each row expands to a vector of several kilobytes, so output batches are about one block long regardless
    of Arrow's batch size. Only tiles with many queries produce larger batches.
    """
    buffered = []
    for block in iter_blocks(batches):
        batch = pa.concat_batches([*buffered, block])
        last_tile = batch[
            np.flatnonzero(mark_group_starts(batch[scope], batch["_tile"]))[-1] :
        ]
        passage_count = last_tile["_passage"].true_count
        if passage_count > min(
            PIECE_PASSAGES_PER_QUERY * (len(last_tile) - passage_count),
            2 * TILE_PASSAGES,
        ):
            buffered = [last_tile[:-passage_count]]
            yield batch
        else:
            buffered = [last_tile]
            yield batch[: len(batch) - len(last_tile)]
    yield from buffered


def _search_tiles(
    batch: pa.RecordBatch,
    scope: str,
    content: str,
    vectorize: Callable[[pa.Array], np.ndarray],
    k: int,
) -> Sequence[np.ndarray]:
    """Run `top_k_matches` on every tile in the batch, returning indices relative to the batch."""
    tile_ids = mark_group_starts(batch[scope], batch["_tile"]).cumsum()
    is_passage = batch["_passage"].to_numpy(zero_copy_only=False)
    searchable_tiles = np.intersect1d(tile_ids[is_passage], tile_ids[~is_passage])
    row_idx = np.flatnonzero(np.isin(tile_ids, searchable_tiles))
    vectors = vectorize(batch[content].take(row_idx))
    # Queries precede passages within a tile, so the key 2 * tile_ids + is_passage is already sorted.
    boundaries = np.searchsorted(
        2 * tile_ids[row_idx] + is_passage[row_idx],
        2 * searchable_tiles[:, None] + [0, 1, 2],
    )
    matches = [(row_idx[:0], row_idx[:0], np.empty(0))]
    for start, passage_start, end in boundaries.tolist():
        query_idx, passage_idx, similarity = top_k_matches(
            vectors[start:passage_start], vectors[passage_start:end], k
        )
        matches.append(
            (
                row_idx[start + query_idx],
                row_idx[passage_start + passage_idx],
                similarity,
            )
        )
    return [np.concatenate(arrays) for arrays in zip(*matches)]


def _split_on_key_change(batches: Batches, *columns: str) -> Batches:
    """Split sorted batches wherever the values of `columns` change."""
    for batch in filter(len, batches):
        starts = np.flatnonzero(
            mark_group_starts(*batch.select(columns).columns)
        ).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def _group_by_tile(batches: Batches, scope: str) -> Iterator[Batches]:
    """Group sorted batches by the scope and tile of their first row."""
    for _, group in groupby(
        filter(len, batches),
        lambda batch: (batch[scope][0].as_py(), batch["_tile"][0].as_py()),
    ):
        yield group


def _search_cells(tile_batches: Batches, output_cols: list[str], k: int) -> Batches:
    """Run `top_k_matches` on each cell of a tile. Expects query batches, then single-cell passage batches."""
    buffered_queries = []
    for batch in tile_batches:
        if not batch["_passage"][0].as_py():
            probe_counts = pc.list_value_length(batch["cells"]).to_numpy()
            buffered_queries.append(
                (
                    batch,
                    np.arange(len(batch)).repeat(probe_counts),
                    batch["cells"].flatten().to_numpy(),
                )
            )
            continue
        cell = batch["cell"][0].as_py()
        vectors = unit_matrix(batch["embedding"])
        passages = batch.select(output_cols)
        for queries, probe_query_idx, probe_cells in buffered_queries:
            for row_idx in iter_blocks(
                [pa.array(probe_query_idx[probe_cells == cell])]
            ):
                query_idx, passage_idx, similarity = top_k_matches(
                    unit_matrix(queries["embedding"].take(row_idx)), vectors, k
                )
                yield _build_hit_batch(
                    queries["query_id"].take(row_idx).take(query_idx),
                    similarity,
                    passages.take(passage_idx),
                )


def _build_hit_batch(
    query_ids: pa.Array, similarity: np.ndarray, passages: pa.RecordBatch
) -> pa.RecordBatch:
    return passages.add_column(0, "query_id", query_ids).add_column(
        1, "similarity", pa.array(similarity)
    )


def _hit_schema(
    queries: DataFrame, passages: DataFrame, output_cols: list[str]
) -> StructType:
    fields = StructType([queries.schema["query_id"]]).add("similarity", "double")
    return StructType(
        [*fields, *(passages.schema[name] for name in output_cols)]
    ).toNullable()


def _running_top_k(hits: Batches, k: int) -> Batches:
    """Yield the top `k` hits per query for a bounded query set, pruning the buffer whenever it triples in size."""
    buffered, row_count = [], 0
    for batch in hits:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) > 3 * len(buffered[0]):
            buffered = [_top_k_hits(buffered, k)]
            row_count = len(buffered[0])
    if buffered:
        yield _top_k_hits(buffered, k)


def _top_k_hits(batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    hits = pa.concat_batches(batches)
    order = pc.sort_indices(
        hits,
        [("query_id", "ascending"), ("similarity", "descending"), ("id", "ascending")],
    )
    positions = np.arange(len(hits))
    ranks = positions - np.maximum.accumulate(
        positions * mark_group_starts(hits["query_id"].take(order))
    )
    return hits.take(order.filter(ranks < k))


def _merge(hits: DataFrame, k: int, group_col: str = "query_id") -> DataFrame:
    return top_per_key(hits, group_col, [F.desc("similarity"), F.asc("id")], k)
