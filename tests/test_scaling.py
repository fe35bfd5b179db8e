"""Scalability tests: skew handling, predicate pushdown, column pruning and minimal use of Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from leadloom.operators import similarity
from leadloom.operators.relational import (
    latest_per_key,
    prefilter,
    skew_join,
    top_per_key,
)
from leadloom.queries import actions, documents, leads, scoring, search, signals
from leadloom.sources.dataset import read_table
from tests.support import get_executed_plan

# Lower the thresholds so that a few megabytes are planned like terabytes under Spark's defaults.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have the key 'hot'."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, 60_000, 1, 8).select(
        "id", key.alias("key"), F.md5(F.col("id").cast("string")).alias("text")
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations(settings, skewed):
    settings(LARGE_SCALE_CONF)
    lookup = skewed.groupBy("key").agg(F.min("id").alias("first"))

    def uses_skew_join(joined):
        return "skew=true" in get_executed_plan(
            joined.groupBy("key").agg(F.max("text"), F.max("first"))
        )

    assert not uses_skew_join(skewed.join(lookup, "key", "left"))
    assert uses_skew_join(skew_join(skewed, lookup, "key"))


def test_latest_and_top_per_key_reduce_rows_before_shuffle(skewed):
    assert (
        "partial_max_by"
        in get_physical_plan(latest_per_key(skewed, ["key"], ["id"])).split("Exchange")[
            1
        ]
    )
    top_rows = top_per_key(skewed, "key", [F.asc("id")], 5)
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(top_rows).split("Exchange")[1]
    )


@pytest.mark.parametrize("tiles_per_task, columns", [(4, 18), (0.01, 3)])
def test_skewed_scope_is_partitioned_into_balanced_tiles(
    skewed, settings, monkeypatch, tiles_per_task, columns
):
    settings({"spark.sql.shuffle.partitions": "1000"})
    monkeypatch.setattr(similarity, "TILES_PER_TASK", tiles_per_task)
    monkeypatch.setattr(similarity, "TILE_QUERIES", 500)
    monkeypatch.setattr(similarity, "TILE_PASSAGES", 1000)
    df = skewed.withColumns(
        {"query_id": F.col("id"), "_passage": F.col("id") % 10 != 0}
    )
    tile_sizes = similarity._with_tiles(df, "key").groupBy("key", "_tile").count()
    num_hot_tiles, max_tile_size = tile_sizes.agg(
        F.count_if(F.col("key") == "hot"), F.max("count")
    ).first()
    assert num_hot_tiles == 4 * columns and max_tile_size < 1.2 * (
        500 + 18_000 / columns
    )


def test_prefilter_pushes_small_key_set_down_to_scan(spark, data_dir):
    lead_ids = spark.range(2).select(F.col("id").cast("string").alias("lead_id"))
    chunks = prefilter(
        read_table(spark, data_dir, "stored_chunks"), lead_ids, "lead_id"
    )
    assert "PushedFilters: [In(lead_id" in get_physical_plan(chunks)


@pytest.mark.parametrize(
    "query",
    [
        documents.chunk_documents,
        documents.context_coverage,
        scoring.tier_migration,
        actions.recent_records,
        actions.crm_stage_history,
        signals.verify_signatures,
    ],
)
def test_relational_queries_run_in_jvm_and_parse_json_at_most_once(
    spark, data_dir, settings, query
):
    settings(LARGE_SCALE_CONF | {"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_physical_plan(query(spark, data_dir))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|Broadcast", plan)
    assert plan.count("from_json(StructField") <= 1


def test_context_retrieval_does_not_read_embeddings(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert not re.search(
        "embedding|Cartesian|NestedLoop",
        get_physical_plan(search.lead_context_scoring(spark, data_dir)),
    )


def test_global_search_shuffles_only_hits(spark, data_dir):
    downstream_plan, upstream_plan = get_physical_plan(
        search.semantic_search(spark, data_dir)
    ).split("MapInArrow")
    assert (downstream_plan.count("Exchange"), upstream_plan.count("Exchange")) == (
        1,
        0,
    )


@pytest.mark.parametrize(
    "query", [scoring.hot_leads, leads.duplicate_lead_groups, search.lead_scoped_search]
)
def test_result_is_unchanged_after_losing_all_shuffle_files(
    spark, data_dir, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = query(spark, data_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert sorted(result.collect()) == sorted(expected)
