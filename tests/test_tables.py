"""Tests for warehouse tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leadloom.operators.relational import prefilter
from leadloom.session import (
    CHECKPOINT_DIR,
    materialize,
    run_concurrently,
    scratch_path,
    scratch_scope,
)
from leadloom.sources import tables
from leadloom.sources.tables import TableSpec, Table
from tests.support import at, collect_by_key, get_executed_plan, make_df, records

SCHEMA = "key STRING, time TIMESTAMP, value STRING"


@pytest.fixture
def rows(spark):
    return lambda *triples: make_df(
        spark, SCHEMA, [(key, at(second), value) for key, second, value in triples]
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), TableSpec(SCHEMA))
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["key", "time", "value"], 0)


@pytest.mark.parametrize(
    "recency, winner_of_a", [((), "written later"), (("time",), "happened later")]
)
def test_upsert_keeps_one_row_per_key(spark, tmp_path, rows, recency, winner_of_a):
    table = Table(spark, str(tmp_path), TableSpec(SCHEMA, ("key",), recency))
    table.upsert(rows(("a", 5, "happened later"), ("b", 1, "old"), ("c", 1, "kept")))
    table.upsert(rows(("a", 1, "written later"), ("b", 1, None), ("d", 1, "new")))
    assert collect_by_key(table.read(), "key", "value") == {
        "a": winner_of_a,
        "b": None,
        "c": "kept",
        "d": "new",
    }


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TableSpec(SCHEMA, ("key",)))
    table.upsert(rows(("0", 1, "safe")))
    value = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise("lost")
    failing_df = spark.range(0, 100, 1, 4).withColumns(
        {"key": F.col("id"), "time": F.lit(at(2)), "value": value}
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert collect_by_key(table.read(), "key", "value") == {"0": "safe"}


def test_write_is_not_committed_if_concurrent_write_commits_first(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path), TableSpec(SCHEMA))
    original_save = DataFrameWriter.save

    def save_after_concurrent_write(writer, *args):
        monkeypatch.undo()
        table.upsert(rows(("a", 1, "quick")))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_after_concurrent_write)
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(rows(("b", 1, "slow")))
    assert collect_by_key(table.read(), "key", "value") == {"a": "quick"}


def test_replace_preserves_old_files_for_existing_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TableSpec(SCHEMA))
    table.replace(rows(("a", 1, "first")))
    snapshot_df = table.read()
    table.replace(rows(("b", 1, "second")))
    assert (
        collect_by_key(snapshot_df, "key", "value"),
        collect_by_key(table.read(), "key", "value"),
    ) == ({"a": "first"}, {"b": "second"})
    assert [Path(path).exists() for path in table.superseded_paths()] == [True, True]


def test_compaction_after_many_upserts_preserves_rows(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCHES", 3)
    table = Table(
        spark,
        str(tmp_path),
        TableSpec(SCHEMA + ", gone BOOLEAN", ("key",), tombstone="gone"),
    )
    initial_rows = [(f"key {i}", 0, f"value {i}") for i in range(3000)]
    changes = [
        ("key 1", 1, "gone"),
        ("key 2", 2, "second"),
        ("new", 3, "third"),
        ("key 2", 4, "fourth"),
    ]
    for batch in (initial_rows, *zip(changes)):
        table.upsert(
            rows(*batch).coalesce(1).withColumn("gone", F.col("value") == "gone")
        )

    expected = {
        key: value for key, _, value in initial_rows + changes if key != "key 1"
    }
    assert collect_by_key(table.read(), "key", "value") == expected
    assert len(table.read().inputFiles()) == 3
    assert not any(
        Path(path).name.startswith("0" * 10) for path in table.superseded_paths()
    )
    table.compact()
    assert collect_by_key(table.read(), "key", "value") == expected


def test_append_new_skips_existing_keys(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), TableSpec(SCHEMA, partition="unix_seconds(time)")
    )
    batches = rows(("a", 1, "x")), rows(), rows(("a", 1, "x"), ("b", 2, "y"))
    assert [table.append_new(batch, ["key"]).count() for batch in batches] == [1, 0, 1]
    assert collect_by_key(table.read(), "key", "value") == {"a": "x", "b": "y"}


def test_append_new_deduplicates_rows_with_null_partition_value(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), TableSpec(SCHEMA, partition="unix_seconds(time)")
    )
    null_time_df = make_df(spark, SCHEMA, [("a", None, "x")])
    assert [table.append_new(null_time_df, ["key"]).count() for _ in range(2)] == [1, 0]


def test_retire_deletes_only_current_run_batches_after_grace_period(
    spark, tmp_path, rows
):
    Table(spark, str(tmp_path), TableSpec(SCHEMA)).replace(
        rows(("a", 1, "of an earlier run"))
    )
    table = Table(spark, str(tmp_path), TableSpec(SCHEMA))
    for value in ("old", "new"):
        table.replace(rows(("a", 1, value)))
    superseded = table.superseded_paths()
    table.retire(grace_seconds=3600)
    assert table.superseded_paths() == superseded
    table.retire(grace_seconds=0)
    assert [Path(path).exists() for path in superseded] == [True, True, False, False]
    assert collect_by_key(table.read(), "key", "value") == {"a": "new"}


def test_json_tables_preserve_nulls_empty_strings_and_timestamp_precision(
    spark, tmp_path, rows
):
    original_df = rows(
        ("a", 1.000001, None), ("b", -5e9, ""), ("c", 3, 'line\r\n"👍"\x00')
    )
    written_df = Table(spark, str(tmp_path), TableSpec(SCHEMA, format="json")).replace(
        original_df
    )
    assert records(written_df.orderBy("key")) == records(original_df)


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    preexisting_path = scratch_path(spark, "before")
    with scratch_scope(spark):
        [scoped_path] = run_concurrently(
            spark, {"step": lambda: scratch_path(spark, "within")}
        ).values()
    folders = preexisting_path, scoped_path, scratch_path(spark, "after")
    assert [Path(urlparse(folder).path).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    results = []
    steps = {
        "broken": lambda: 1 / 0,
        "sound": lambda: results.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps)
    with pytest.raises(ExceptionGroup, match="failed: broken, also broken"):
        run_concurrently(spark, steps | {"also broken": steps["broken"]})
    assert results == [3, 3]


def test_key_range_lookup_prunes_compacted_table_to_one_file(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "500",
        }
    )
    table = Table(
        spark,
        f"{tmp_path}/scores",
        TableSpec("lead_id STRING", ("lead_id",), order=("lead_id",)),
    )
    leads_df = spark.range(1000, 9000).selectExpr("CAST(id AS STRING) AS lead_id")
    table.upsert(leads_df.repartition(4))
    table.upsert(leads_df.filter("lead_id LIKE '%7'"))
    table.compact()

    file_ranges_df = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(F.min("lead_id"), F.max("lead_id"))
    )
    bounds = [
        bound
        for key_range in sorted(row[1:] for row in file_ranges_df.collect())
        for bound in key_range
    ]
    assert len(bounds) == 2 * 8 and bounds == sorted(bounds)
    filtered_df = prefilter(
        table.read(), leads_df.filter("lead_id < '1200'"), "lead_id"
    )
    assert (
        "LessThanOrEqual(lead_id,1199)" in get_executed_plan(filtered_df)
        and bounds[1] >= "1199"
        and filtered_df.count() == 200
    )
