"""Tests for exact search, context retrieval, cell indexing and approximate search against a brute-force baseline."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest

from leadloom import schemas
from leadloom.functions.vectors import BLOCK_ROWS
from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.operators import (
    cells,
    centres,
    context,
    lookalikes,
    relational,
    search,
    similarity,
)
from leadloom.operators.vector_means import mean_vectors
from leadloom.plans import index
from leadloom.queries import search as search_queries
from leadloom.sources.dataset import read_table
from tests.support import (
    collect_by_key,
    get_executed_plan,
    make_df,
    is_valid_vector,
    records,
    normalize_rows,
    measure_execution,
)

EMBEDDING_DIM = 6
INVALID_EMBEDDINGS = [
    [0.0] * EMBEDDING_DIM,
    [1.0] * (EMBEDDING_DIM - 1),
    [math.nan] * EMBEDDING_DIM,
    [math.inf] * EMBEDDING_DIM,
]
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}


def generate_chunks(count: int = 240) -> list[dict]:
    """Generate skewed chunks: about a third belong to one lead, and a third are scaled copies of one vector."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, EMBEDDING_DIM)).astype(np.float32)
    vectors[: count // 3] = vectors[0] * rng.choice([1, 2, 4], (count // 3, 1))
    lead_ids = rng.choice(["hot"] * 6 + [*"abcdefghij", "", None], count)
    ids = [f"é{n}" if n % 2 else f"👍{n}" for n in range(count)]
    return [
        {"id": ids[n], "lead_id": lead_ids[n], "embedding": vectors[n].tolist()}
        for n in range(count)
    ]


def generate_queries(chunks: list[dict]) -> list[dict]:
    rng = np.random.default_rng(2)
    lead_ids = ["hot"] * 12 + [*"abcdefg", "unknown", "", None, None]
    vectors = [
        (
            chunks[0]["embedding"]
            if n % 3 == 0
            else rng.normal(size=EMBEDDING_DIM).tolist()
        )
        for n in range(len(lead_ids))
    ]
    return [
        {"query_id": n, "lead_id": lead_id, "embedding": vectors[n]}
        for n, lead_id in enumerate(lead_ids)
    ]


def brute_force_search(
    queries: list[dict], chunks: list[dict], by_lead: bool = False
) -> dict:
    cosines = (
        normalize_rows(q["embedding"] for q in queries)
        @ normalize_rows(c["embedding"] for c in chunks).T
    ).round(6)
    rankings = {}
    for query, row in zip(queries, cosines.tolist()):
        lead_id = query["lead_id"] if by_lead else None
        ranked = sorted(
            (-cosine, c["id"])
            for cosine, c in zip(row, chunks)
            if not lead_id or c["lead_id"] == lead_id
        )
        if ranked:
            rankings[query["query_id"]] = [
                (chunk_id, -neg_cosine) for neg_cosine, chunk_id in ranked
            ]
    return rankings


def get_top_five(rankings: dict) -> dict:
    return {query_id: ranking[:5] for query_id, ranking in rankings.items()}


def collect_rankings(hits_df, id_column: str = "id") -> dict:
    rankings = defaultdict(list)
    for hit in sorted(records(hits_df), key=lambda hit: hit["rank"]):
        rankings[hit["query_id"]].append((hit[id_column], hit["similarity"]))
        assert hit["rank"] == len(rankings[hit["query_id"]])
    return rankings


def assert_clusters_converged(members_df, chunks: list[dict]):
    assignments = collect_by_key(members_df, "id", "cell", "similarity")
    assert assignments.keys() == {chunk["id"] for chunk in chunks}
    unit_vectors = normalize_rows(chunk["embedding"] for chunk in chunks)
    target_cell_count = math.ceil(math.sqrt(len(chunks)))
    cell_ids, similarities = map(
        np.array, zip(*(assignments[chunk["id"]] for chunk in chunks))
    )
    unique_cells, cell_indices = np.unique(cell_ids, return_inverse=True)
    assert (
        unique_cells.min() >= 0
        and unique_cells.max() < target_cell_count
        and len(unique_cells) >= target_cell_count / 2
    )

    cosines = (
        unit_vectors
        @ normalize_rows(
            unit_vectors[cell_ids == cell].mean(axis=0) for cell in unique_cells
        ).T
    )
    assert similarities == pytest.approx(
        cosines[np.arange(len(chunks)), cell_indices], abs=1e-6
    )
    assert np.mean(cosines.max(axis=1) <= similarities + 0.001) >= 0.95
    vectors = [tuple(chunk["embedding"]) for chunk in chunks]
    assert len(set(zip(vectors, cell_ids))) == len(set(vectors))


@pytest.fixture(params=["broadcast centres", "joined centres"])
def centre_strategy(request, monkeypatch):
    if request.param == "joined centres":
        monkeypatch.setattr(centres, "MAX_BROADCAST_CENTRES", 2)
        monkeypatch.setattr(cells, "MAX_BROADCAST_CENTRES", 2)


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="as configured"),
        pytest.param(
            {"MAX_BROADCAST_QUERIES": 1, "TILE_QUERIES": 2, "TILE_PASSAGES": 9},
            id="tiled",
        ),
        pytest.param(
            {"MAX_BROADCAST_QUERIES": 1, "TILE_PASSAGES": 3, "TILES_PER_TASK": 0.01},
            id="streamed",
        ),
    ],
)
def test_search_by_lead_matches_brute_force_for_each_execution_strategy(
    spark, settings, monkeypatch, limits
):
    settings(SMALL_ARROW_BATCH_CONF if limits else {})
    monkeypatch.setattr(relational, "MAX_LISTED_KEYS", 0 if limits else 64)
    monkeypatch.setattr(
        relational, "MAX_BROADCAST_KEYS", 0 if "TILE_QUERIES" in limits else 1000
    )
    for name, value in limits.items():
        monkeypatch.setattr(similarity, name, value)
    chunks = generate_chunks()
    queries = generate_queries(chunks)
    invalid_chunks = [
        {"id": f"odd {n}", "lead_id": "hot", "embedding": vector}
        for n, vector in enumerate(INVALID_EMBEDDINGS)
    ]
    invalid_queries = [
        {"query_id": 100 + n, "lead_id": "hot", "embedding": v}
        for n, v in enumerate([*INVALID_EMBEDDINGS, None])
    ]
    queries_df = make_df(spark, schemas.SEARCH_REQUEST, queries + invalid_queries)
    input_dfs = queries_df, make_df(spark, schemas.CHUNK, chunks + invalid_chunks)
    assert collect_rankings(
        search.search_by_lead(*input_dfs, dimensions=EMBEDDING_DIM)
    ) == get_top_five(brute_force_search(queries, chunks, True))


def test_task_emits_only_top_k_hits_across_arrow_batches(spark, settings, monkeypatch):
    settings(SMALL_ARROW_BATCH_CONF)
    monkeypatch.setattr(similarity, "_merge", lambda hits, k: hits)
    queries = generate_queries(chunks := generate_chunks())
    input_dfs = make_df(spark, schemas.SEARCH_REQUEST, queries), make_df(
        spark, schemas.CHUNK, chunks
    ).coalesce(1)
    assert similarity.find_nearest(*input_dfs, k=5).count() == 5 * len(queries)


def test_task_vectorizes_in_bounded_blocks_regardless_of_batch_or_lead_size(
    spark, settings
):
    class SizeLimitedEncoder(Encoder):
        def vectorizer(self):
            def vectorize(texts):
                if len(texts) > 1.1 * BLOCK_ROWS:
                    raise MemoryError(f"{len(texts)} vectors at once")
                return HASHED_WORDS.vectorizer()(texts)

            return vectorize

    settings({"spark.sql.shuffle.partitions": "1"})
    lead_ids = ["hot"] * 3000 + [str(n // 3) for n in range(3000)]
    chunks = [
        {
            "id": f"{n:04}",
            "lead_id": lead_ids[n],
            "text": "apples" if n % 700 else "pears",
        }
        for n in range(6000)
    ]
    expected = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["text"], reverse=True):
        expected[chunk["lead_id"]].append(
            (chunk["id"], float(chunk["text"] == "pears"))
        )
    queries_df = make_df(
        spark,
        "query_id STRING, lead_id STRING, text STRING",
        [(lead_id, lead_id, "pears") for lead_id in expected],
    )
    chunks_df = make_df(spark, "id STRING, lead_id STRING, text STRING", chunks)
    hits_df = similarity.find_nearest_within_scope(
        queries_df,
        chunks_df,
        "lead_id",
        5,
        SizeLimitedEncoder("frugal", HASHED_WORDS.load),
    )
    assert collect_rankings(hits_df) == get_top_five(expected)


def test_search_leads_by_signal_deduplicates_leads_after_selecting_top_k_chunks(spark):
    lead_ids = ["a", None, "a", "0", "", "b", "c"]
    chunks = [
        (str(n), "👍" * 300, "transcript", lead_id, 0, [1.0, float(n)])
        for n, lead_id in enumerate(lead_ids)
    ]
    signal_df = make_df(
        spark, "query_id INT, embedding ARRAY<FLOAT>", [(1, [1.0, 0.0])]
    )
    chunks_df = make_df(spark, schemas.CHUNK, chunks)
    actual = collect_by_key(
        search.search_leads_by_signal(signal_df, chunks_df, dimensions=2),
        "lead_id",
        "lead_rank",
        "excerpt",
    )
    assert actual == {"a": (1, "👍" * 200), "0": (2, "👍" * 200)}
    larger_k_df = search.search_leads_by_signal(
        signal_df, chunks_df, k=7, leads=3, dimensions=2
    )
    assert collect_by_key(larger_k_df, "lead_id", "lead_rank") == {
        "a": 1,
        "0": 2,
        "b": 3,
    }


def test_add_context_is_per_row_including_duplicates_and_leads_without_chunks(spark):
    texts = {"b": " apples ", "c": "pears", "a": "👍"}
    chunks_df = make_df(
        spark,
        schemas.CHUNK,
        [
            {"id": chunk_id, "lead_id": "1", "text": text}
            for chunk_id, text in texts.items()
        ],
    )
    rows = [("1", "Pears", None, None)] * 2 + [
        ("1", None, "", "apples"),
        ("2", "Pears", "", ""),
    ]
    schema = (
        "row INT, lead_id STRING, company_name STRING, job_title STRING, notes STRING"
    )
    leads_df = make_df(
        spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    pears_first = (["c", "a", "b"], "  [1] pears\n\n  [2] 👍\n\n  [3] apples")
    assert collect_by_key(
        context.Retriever(chunks_df).add_context(leads_df, context.SCORING_STYLE),
        "row",
        "chunk_ids",
        "context",
    ) == {
        0: pears_first,
        1: pears_first,
        2: (["b", "a", "c"], "  [1] apples\n\n  [2] 👍\n\n  [3] pears"),
        3: ([], "  No transcript or context available for this lead."),
    }


def test_mean_vectors_aggregates_keys_across_batches(spark, settings):
    settings(SMALL_ARROW_BATCH_CONF)
    chunks = [chunk for chunk in generate_chunks() if chunk["lead_id"] is not None]
    means_df = mean_vectors(
        make_df(spark, schemas.CHUNK, chunks).repartition(3),
        "lead_id",
        "embedding",
        unit=True,
    )
    actual = collect_by_key(means_df, "lead_id", "members", "mean")
    assert actual.keys() == {chunk["lead_id"] for chunk in chunks}
    for lead_id, (member_count, mean) in actual.items():
        unit_vectors = normalize_rows(
            chunk["embedding"] for chunk in chunks if chunk["lead_id"] == lead_id
        )
        assert (member_count, mean) == (
            len(unit_vectors),
            pytest.approx(unit_vectors.mean(axis=0)),
        )


def test_affinity_weights_leads_equally_and_is_null_for_zero_or_missing_centroid(spark):
    vectors = {
        "won": [[5, 0]] * 3,
        "lost": [[0, 1]],
        "like": [[2, -2]],
        "torn": [[1, 3], [-1, -3]],
    }
    vectors |= dict.fromkeys([None, "stranger"], [[1, 1]])
    chunks = [(lead_id, vector) for lead_id in vectors for vector in vectors[lead_id]]
    chunks_df = make_df(spark, "lead_id STRING, embedding ARRAY<FLOAT>", chunks)
    outcomes = {"won": True, "lost": False, "like": None, "torn": None, "mute": None}
    outcomes_df = make_df(spark, "lead_id STRING, won BOOLEAN", outcomes.items())
    affinities_df = lookalikes.compute_affinities(outcomes_df, chunks_df)
    assert collect_by_key(affinities_df, "lead_id", "chunks", "affinity") == {
        "like": (1, 1.0),
        "torn": (2, None),
    }
    without_lost_df = lookalikes.compute_affinities(
        outcomes_df.filter("lead_id <> 'lost'"), chunks_df
    )
    assert collect_by_key(without_lost_df, "lead_id", "affinity") == {
        "like": None,
        "torn": None,
    }


def test_cell_training_converges_and_search_probes_nearest_cells(
    spark, warehouse, centre_strategy
):
    chunks = generate_chunks(90)
    queries = generate_queries(chunks)
    chunks_df = make_df(
        spark,
        schemas.CHUNK,
        chunks + [{"id": "odd", "embedding": INVALID_EMBEDDINGS[0]}],
    )
    assert_clusters_converged(
        index.train_cells(warehouse, chunks_df, EMBEDDING_DIM), chunks
    )

    cell_count = index.build_cell_index(warehouse, chunks_df, EMBEDDING_DIM)[
        "cell_directory"
    ]
    queries_df = make_df(spark, schemas.SEARCH_REQUEST, queries)
    exact = brute_force_search(queries, chunks)
    exhaustive_hits_df = index.search_cell_index(
        warehouse, queries_df, effort=cell_count, dimensions=EMBEDDING_DIM
    )
    assert collect_rankings(exhaustive_hits_df) == get_top_five(exact)

    cell_by_chunk = collect_by_key(warehouse["cell_members"].read(), "id", "cell")
    centroids = collect_by_key(warehouse["cell_directory"].read(), "cell", "centre")
    probed_cells = get_top_five(
        brute_force_search(
            queries,
            [
                {"id": cell, "embedding": centroid}
                for cell, centroid in centroids.items()
            ],
        )
    )
    candidates = {
        query_id: [
            hit
            for hit in exact[query_id]
            if cell_by_chunk[hit[0]] in dict(probed_cells[query_id])
        ]
        for query_id in exact
    }
    assert collect_rankings(
        index.search_cell_index(
            warehouse, queries_df, effort=1, dimensions=EMBEDDING_DIM
        )
    ) == get_top_five(candidates)


@pytest.mark.parametrize("width", [8, 32])
def test_measured_nprobe_maintains_recall_on_unclustered_vectors(
    spark, warehouse, width
):
    rng = np.random.default_rng(3)
    chunks = [
        {"id": str(n), "embedding": rng.normal(size=width).tolist()}
        for n in range(1600)
    ]
    queries = [
        {"query_id": n, "embedding": rng.normal(size=width).tolist()}
        for n in range(600)
    ]
    index.build_cell_index(warehouse, make_df(spark, schemas.CHUNK, chunks), width)
    queries_df = make_df(spark, schemas.SEARCH_REQUEST, queries)
    nprobe = index.measure_nprobe(
        warehouse, queries_df.filter("query_id < 200"), dimensions=width
    )
    actual = collect_rankings(
        index.search_cell_index(warehouse, queries_df, effort=nprobe, dimensions=width)
    )
    exact = get_top_five(brute_force_search(queries, chunks))
    recall = np.mean(
        [
            hit in actual[query_id]
            for query_id, ranking in exact.items()
            for hit in ranking
        ]
    )
    assert 0.93 <= recall < 1


def test_single_query_matches_batched_result_and_prunes_unprobed_cells(
    spark, warehouse
):
    queries = generate_queries(chunks := generate_chunks(4000))
    index.build_cell_index(
        warehouse, make_df(spark, schemas.CHUNK, chunks), EMBEDDING_DIM
    )
    single_hits_df, batch_hits_df = (
        index.search_cell_index(
            warehouse,
            make_df(spark, schemas.SEARCH_REQUEST, query_batch),
            effort=5,
            dimensions=EMBEDDING_DIM,
        )
        for query_batch in (queries[1:2], queries)
    )
    assert collect_rankings(single_hits_df)[1] == collect_rankings(batch_hits_df)[1]
    assert (
        0
        < measure_execution(single_hits_df, "cell_members").scanned_files
        <= 5
        < len(warehouse["cell_members"].read().inputFiles())
    )
    assert "dynamicpruning" in get_executed_plan(single_hits_df)


def generate_clustered_data(
    num_chunks: int, num_queries: int
) -> tuple[list[dict], list[dict]]:
    """Generate chunks and queries clustered around the standard basis vectors."""
    rng = np.random.default_rng(4)
    centroids = np.eye(EMBEDDING_DIM)[
        np.arange(num_chunks + num_queries) % EMBEDDING_DIM
    ]
    vectors = rng.normal(centroids, 0.1).astype(np.float32).tolist()
    chunks = [
        {"id": str(n), "embedding": vector}
        for n, vector in enumerate(vectors[:num_chunks])
    ]
    return chunks, [
        {"query_id": n, "embedding": vector}
        for n, vector in enumerate(vectors[num_chunks:])
    ]


def test_query_is_shuffled_once_per_region_regardless_of_nprobe(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    chunks, queries = generate_clustered_data(3600, 600)
    index.build_cell_index(
        warehouse, make_df(spark, schemas.CHUNK, chunks), EMBEDDING_DIM
    )
    queries_df = make_df(spark, schemas.SEARCH_REQUEST, queries)
    hits_df = index.search_cell_index(
        warehouse, queries_df, k=1, effort=30, dimensions=EMBEDDING_DIM
    )
    assert collect_rankings(hits_df) == {
        query_id: ranking[:1]
        for query_id, ranking in brute_force_search(queries, chunks).items()
    }
    # Each query is shuffled to at most six regions, each of which returns one hit.
    assert measure_execution(hits_df).shuffled_rows < len(chunks) + 2 * 6 * len(queries)


def test_large_regions_are_tiled_and_return_hits_only_from_probed_cells(
    spark, settings, monkeypatch
):
    settings(SMALL_ARROW_BATCH_CONF)
    monkeypatch.setattr(similarity, "TILE_QUERIES", 2)
    monkeypatch.setattr(similarity, "TILE_PASSAGES", 50)
    chunks = [
        chunk | {"cell": n % 6, "region": n % 2}
        for n, chunk in enumerate(generate_chunks())
    ]
    probes, expected = [], {}
    for query in generate_queries(chunks):
        probed_cells = {(query["query_id"] + offset) % 7 for offset in (0, 1, 4)}
        expected |= brute_force_search(
            [query], [chunk for chunk in chunks if chunk["cell"] in probed_cells]
        )
        probes += [
            query
            | {
                "region": region,
                "cells": [cell for cell in probed_cells if cell % 2 == region],
            }
            for region in (0, 1)
        ]
    probes_df = make_df(
        spark,
        "query_id BIGINT, region INT, cells ARRAY<INT>, embedding ARRAY<FLOAT>",
        probes,
    )
    members_df = make_df(
        spark, "id STRING, region INT, cell INT, embedding ARRAY<FLOAT>", chunks
    )
    assert collect_rankings(
        similarity.find_nearest_in_cells(probes_df, members_df, 5, region_size=15)
    ) == get_top_five(expected)


def test_regions_group_similar_cells_and_isolate_oversized_cells():
    unit_vectors = normalize_rows(
        chunk["embedding"]
        for chunk in generate_clustered_data(10 * EMBEDDING_DIM, 0)[0]
    )
    regions = centres._group_similar(
        unit_vectors, np.full(len(unit_vectors), 3), 30
    ).reshape(10, EMBEDDING_DIM)
    assert (regions == regions[0]).all() and len(set(regions[0])) == EMBEDDING_DIM
    skewed_regions = centres._group_similar(
        np.ones((4, 1)), np.array([1, 1, 50, 1]), 2
    ).tolist()
    assert (
        skewed_regions.count(skewed_regions[2]) == 1
        and max(map(skewed_regions.count, skewed_regions)) <= 2
    )


def test_cell_with_duplicate_vectors_returns_lowest_ids(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cells, "SWOLLEN_FACTOR", 3)
    chunks = generate_chunks()
    queries = [
        query
        for query in generate_queries(chunks)
        if query["embedding"] == chunks[0]["embedding"]
    ]
    index.build_cell_index(
        warehouse, make_df(spark, schemas.CHUNK, chunks), EMBEDDING_DIM
    )
    hits_df = index.search_cell_index(
        warehouse,
        make_df(spark, schemas.SEARCH_REQUEST, queries),
        effort=1,
        dimensions=EMBEDDING_DIM,
    )
    assert any("thinned" in file for file in hits_df.inputFiles())
    assert collect_rankings(hits_df) == get_top_five(
        brute_force_search(queries, chunks)
    )


def test_search_is_exact_after_interrupted_index_rebuild(spark, warehouse, monkeypatch):
    chunks = generate_chunks()
    queries = generate_queries(chunks)
    index.build_cell_index(
        warehouse, make_df(spark, schemas.CHUNK, chunks[100:]), EMBEDDING_DIM
    )
    monkeypatch.setattr(warehouse, "replace", lambda **tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        index.build_cell_index(
            warehouse, make_df(spark, schemas.CHUNK, chunks), EMBEDDING_DIM
        )
    hits_df = index.search_cell_index(
        warehouse,
        make_df(spark, schemas.SEARCH_REQUEST, queries),
        effort=1,
        dimensions=EMBEDDING_DIM,
    )
    assert collect_rankings(hits_df) == get_top_five(
        brute_force_search(queries, chunks)
    )


def load_sample_rows(spark, data_dir, table):
    return [
        row
        for row in records(read_table(spark, data_dir, table))
        if is_valid_vector(row["embedding"])
    ]


def test_cell_training_converges_on_sample_data(spark, data_dir):
    assert_clusters_converged(
        search_queries.train_index_cells(spark, data_dir),
        load_sample_rows(spark, data_dir, "stored_chunks"),
    )


def test_approximate_search_meets_recall_threshold_on_sample_data(
    spark, data_dir, caplog
):
    caplog.set_level("INFO", "leadloom")
    exact = brute_force_search(
        load_sample_rows(spark, data_dir, "search_requests"),
        load_sample_rows(spark, data_dir, "stored_chunks"),
    )
    actual = collect_rankings(
        search_queries.approximate_search(spark, data_dir), "chunk_id"
    )
    report = json.loads(caplog.messages[-1])
    assert actual.keys() == exact.keys() and report["effort"] < report["cells"]
    for query_id, ranking in actual.items():
        assert len(ranking) == 5 and ranking == [
            hit for hit in exact[query_id] if hit in ranking
        ]
    assert (
        np.mean(
            [
                cosine >= exact[query_id][4][1]
                for query_id, ranking in actual.items()
                for _, cosine in ranking
            ]
        )
        >= 0.9
    )
