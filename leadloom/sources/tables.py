"""File-based tables with atomic overwrite, append and upsert.

Parquet has no MERGE, and overwriting a directory deletes it before the new rows are durable. Each
write therefore goes to its own batch directory and is committed with an empty marker file. Partial
writes are never visible, and the cost of an upsert scales with the batch rather than the table.
Writes never delete committed data.

Directories use Hive-style partition names, so Spark's reader handles partition discovery and pruning.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.operators.relational import DataFrameFilter, build_key_filter
from leadloom.sources import filesystem

# Once this many batches are active, the next upsert compacts them to keep reads cheap.
MAX_BATCHES = 16

# Up to this many rows, writing from a single task is faster than shuffling.
MAX_UNSHUFFLED_ROWS = 4000

# JSON options that preserve null fields and full timestamp precision.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_FORMAT_OPTIONS = {"parquet": {}, "json": JSON_OPTIONS}
_BATCH, _PARTITION = "write", "part"

# The commit marker makes Hadoop's _SUCCESS file redundant.
_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Parquet options for point lookups on a column: small pages and an adaptively sized Bloom filter.
_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 256,
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.fpp#{}": 0.0001,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#{}": 10,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage layout and deduplication rules.

    key: primary key columns. Without them the table is append-only.
    recency: columns whose highest values select the latest row per key. Ties go to the later write.
    optional: columns that a writer may omit.
    tombstone: boolean soft-delete column. A key is hidden while its latest row has it set.
    partition: SQL expression for a row's integer partition value, such as its day. Null maps to 0.
        Rows with the same key must share a partition, and cardinality must be low enough to list the values.
    order: columns to sort files by, so that filters on them skip most pages. In an unpartitioned table,
        compacted batches are also range-partitioned by these columns, so that most files are skipped.
    lookups: whether to optimize files for point lookups on the first sort column.
    """

    schema: str
    key: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    tombstone: str | None = None
    format: str = "parquet"
    partition: str | None = None
    order: tuple[str, ...] = ()
    lookups: bool = False


class _Batch(NamedTuple):
    """A committed batch directory covering table versions `first` through `last`."""

    last: int
    first: int
    folder: str


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


def _is_small(extent: Mapping | None) -> bool:
    return extent is not None and extent["size"] <= MAX_UNSHUFFLED_ROWS


class Table:
    """A table at `path`, created on first write. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = spec
        self.schema = StructType.fromDDL(spec.schema)
        # Batches written by this instance, mapped to when each was first seen as superseded.
        self._own: dict[_Batch, float | None] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._published())

    def next_number(self) -> int:
        """Return the version number of the next write. Versions start at 0."""
        return max((batch.last + 1 for batch in self._published()), default=0)

    def read(self, scan_filter: DataFrameFilter = _no_filter) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later writes.

        `scan_filter` is applied before deduplication. It must not drop the latest row for a key while
        keeping an older one.
        """
        return self._visible(self._merge(self._live(), scan_filter))

    def read_since(self, number: int) -> DataFrame:
        """Read rows from version `number` onward, including any earlier versions compacted with them."""
        return self._visible(
            self._merge(
                [batch for batch in self._live() if batch.last >= number], _no_filter
            )
        )

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Read the rows that match `rows` on the first key column. The result may include other rows."""
        return (
            self.read(build_key_filter(rows, self.layout.key[0]))
            if self.exists()
            else self.read()
        )

    def read_partitions(self, partitions: list[int]) -> DataFrame:
        """Read the given partitions using partition pruning."""
        return self.read(lambda df: df.filter(F.col(_PARTITION).isin(partitions)))

    def read_partitions_of(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Read the rows that match `rows` on partition and on any `columns` (low-cardinality within a partition).

        The partition values are broadcast to enable dynamic partition pruning.
        """
        # Dynamic partition pruning requires a filter on the build side, even one that removes no rows.
        join_keys_df = F.broadcast(
            rows.groupBy(F.expr(self._partition()), *columns)
            .count()
            .filter("count > 0")
            .drop("count")
        )
        return self.read(
            lambda df: df.join(join_keys_df, join_keys_df.columns, "left_semi")
        )

    def extent(self, column: str) -> dict[str, Column]:
        """Return aggregate expressions for a batch's extent: row count, partitions and min/max of `column`."""
        bounds = {"column": F.lit(column), "low": F.min(column), "high": F.max(column)}
        return {
            "size": F.count("*"),
            "partitions": F.collect_set(F.expr(self._partition())),
            **bounds,
        }

    def unseen(
        self, rows: DataFrame, identity: Sequence[str], extent: Mapping | None = None
    ) -> DataFrame:
        """Anti-join `rows` against the table on the `identity` columns. Duplicates must share a partition.

        The scan is limited to `extent`, which is computed on the first identity column if not provided.
        """
        if extent and not extent["partitions"] or not (active_batches := self._live()):
            return rows
        if extent is None:
            aggregates = (
                expr.alias(name) for name, expr in self.extent(identity[0]).items()
            )
            [extent] = rows.agg(*aggregates).toArrow().to_pylist()
        in_range = F.col(extent["column"]).between(extent["low"], extent["high"])
        existing_df = self._scan(active_batches).filter(
            F.col(_PARTITION).isin(extent["partitions"]) & in_range
        )
        return rows.join(existing_df, list(identity), "left_anti")

    def last_batch(self) -> DataFrame:
        """Return the rows of the most recent write."""
        return self._as_written(self._live()[-1:])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._as_written([self._write(rows, supersede_from=0)])

    def upsert(self, rows: DataFrame, extent: Mapping | None = None) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return the written rows.

        If `extent` shows that the batch is small, it is written by a single task without a shuffle.
        """
        self.make_room()
        return self._as_written([self._write(rows, few=_is_small(extent))])

    def upsert_if(
        self,
        confirmed: Callable[[], bool],
        rows: DataFrame,
        extent: Mapping | None = None,
    ) -> bool:
        """Write `rows` like `upsert`, then commit only if `confirmed()` is true. Return whether it committed."""
        self.make_room()
        return self._write(rows, few=_is_small(extent), confirmed=confirmed) is not None

    def make_room(self) -> None:
        """Compact batches if there are too many, so that the next upsert is a single write."""
        if len(self._live()) >= MAX_BATCHES:
            self._consolidate()

    def append_new(
        self, rows: DataFrame, identity: Sequence[str], extent: Mapping | None = None
    ) -> DataFrame:
        """Append and return the rows whose `identity` is not yet in the table. `rows` must be distinct."""
        return self.upsert(self.unseen(rows, identity, extent), extent)

    def compact(self) -> None:
        """Rewrite the table as a single batch, so that reads become a plain scan."""
        self.replace(self._refiled(self._live()))

    def staging_path(self) -> str:
        """Return the staging directory for the next write. The path is stable until a write is committed."""
        return f"{self.path}/_staged/{self.next_number():010d}"

    def superseded_paths(self) -> list[str]:
        """List the directories and commit markers that new reads no longer use, for a retention policy to delete."""
        staging_paths = (
            f"{self.path}/_staged/{name}"
            for name in filesystem.list_names(self.spark, f"{self.path}/_staged")
        )
        batch_paths = (
            path
            for batch in self._superseded()
            for path in self._marker_and_folder(batch)
        )
        return [*batch_paths, *sorted(set(staging_paths) - {self.staging_path()})]

    def retire(self, grace_seconds: float) -> None:
        """Delete batches written by this instance that have been superseded for at least `grace_seconds`.

        The grace period lets in-flight reads finish. Batches from other runs are only listed by `superseded_paths`.
        """
        if all(batch.first == batch.last for batch in self._own):
            return
        now = time.monotonic()
        for batch in filter(self._own.__contains__, self._superseded()):
            self._own[batch] = superseded_at = self._own[batch] or now
            if now - superseded_at >= grace_seconds:
                for path in self._marker_and_folder(batch):
                    filesystem.remove_own(self.spark, path)
                del self._own[batch]

    def _marker_and_folder(self, batch: _Batch) -> tuple[str, str]:
        return f"{self.path}/_published/{batch.folder}", self._folder(batch)

    def _folder(self, batch: _Batch) -> str:
        return f"{self.path}/{_BATCH}={batch.folder}"

    def _partition(self) -> str:
        return f"CAST(coalesce({self.layout.partition}, 0) AS BIGINT) AS {_PARTITION}"

    def _superseded(self) -> list[_Batch]:
        return sorted(set(self._published()) - set(self._live()))

    def _visible(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.schema.names)
        tombstone = self.layout.tombstone
        return rows.filter(~F.col(tombstone)).drop(tombstone) if tombstone else rows

    def _published(self) -> list[_Batch]:
        folders = filesystem.list_names(self.spark, f"{self.path}/_published")
        return sorted(
            _Batch(*map(int, folder.split("-")[:2]), folder) for folder in folders
        )

    def _live(self) -> list[_Batch]:
        active_batches = []
        for batch in self._published():
            active_batches = [
                earlier
                for earlier in active_batches
                if not batch.first <= earlier.last < batch.last
            ] + [batch]
        return active_batches

    def _write(
        self,
        rows: DataFrame,
        supersede_from: int | None = None,
        few: bool = False,
        confirmed: Callable[[], bool] = lambda: True,
    ) -> _Batch | None:
        """Write rows to a new batch directory and commit it. The directory is deleted if the write is aborted."""
        last_version = self.next_number()
        first_version = last_version if supersede_from is None else supersede_from
        batch = _Batch(
            last_version,
            first_version,
            f"{last_version:010d}-{first_version:010d}-{uuid.uuid4().hex}",
        )
        marker_path, batch_path = self._marker_and_folder(batch)
        with ExitStack() as rollback:
            rollback.callback(filesystem.remove_own, self.spark, batch_path)
            self._save(rows, batch_path, few)
            if not confirmed():
                return None
            if self.next_number() != last_version:
                raise RuntimeError(
                    f"another writer changed {self.path} in the meantime; this write was not published"
                )
            rollback.pop_all()
        filesystem.create_file(self.spark, marker_path)
        self._own[batch] = None
        return batch

    def _save(self, rows: DataFrame, batch_path: str, few: bool) -> None:
        missing_columns = set(self.layout.optional) - set(rows.columns)
        cast_exprs = [
            f"CAST({'NULL' if field.name in missing_columns else field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        rows, sort_columns, options = (
            rows.selectExpr(*cast_exprs),
            self.layout.order,
            _FORMAT_OPTIONS[self.layout.format],
        )
        if self.layout.lookups:
            options = {
                name.format(sort_columns[0]): value
                for name, value in _LOOKUP_OPTIONS.items()
            }
        if self.layout.partition:
            # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
            rows = rows.selectExpr("*", self._partition())
            rows = rows.coalesce(1) if few else rows.hint("rebalance", _PARTITION)
            sort_columns, options = (_PARTITION, *sort_columns), {
                **options,
                "partitionBy": _PARTITION,
            }
        writer = (
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        ).write.option(_SUCCESS_FILE, False)
        writer.save(batch_path, self.layout.format, **options)

    def _as_written(self, batches: Sequence[_Batch]) -> DataFrame:
        return self._scan(batches).drop(_BATCH, _PARTITION)

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        """Scan `batches`, exposing the batch and partition directories as Spark partition columns."""
        schema = (
            f"{self.layout.schema}, {_BATCH} STRING"
            + f", {_PARTITION} BIGINT" * bool(self.layout.partition)
        )
        if not batches:
            return self.spark.range(0).selectExpr(
                f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
            )
        batch_paths = [filesystem.escape_glob(self._folder(batch)) for batch in batches]
        reader = self.spark.read.options(
            **_FORMAT_OPTIONS[self.layout.format], basePath=self.path
        )
        return reader.load(batch_paths, self.layout.format, schema)

    def _merge(
        self, batches: Sequence[_Batch], scan_filter: DataFrameFilter
    ) -> DataFrame:
        """Return the latest row per key. Keys that appear only in the oldest batch bypass the window."""
        key_columns = list(self.layout.key)
        recency_columns = self.layout.recency
        if not key_columns or len(batches) < 2:
            return scan_filter(self._scan(batches))
        version = F.substring_index(_BATCH, "-", 1).cast("long")
        base_df, candidates_df = (
            scan_filter(self._scan(subset)).withColumn(_BATCH, version)
            for subset in (batches[:1], batches[1:])
        )
        updated_keys_df = candidates_df.select(key_columns)
        if recency_columns:
            candidates_df = candidates_df.unionByName(
                base_df.join(updated_keys_df, key_columns, "left_semi")
            )
        # A key has at most one row per batch, so window partitions stay small.
        latest_first = Window.partitionBy(key_columns).orderBy(
            [F.desc(name) for name in (*recency_columns, _BATCH)]
        )
        latest_df = (
            candidates_df.withColumn("_rank", F.row_number().over(latest_first))
            .filter("_rank = 1")
            .drop("_rank")
        )
        return base_df.join(updated_keys_df, key_columns, "left_anti").unionByName(
            latest_df
        )

    def _consolidate(self) -> None:
        """Compact the newer batches, skipping old ones that are larger than all later batches combined."""
        active_batches = self._live()
        sizes = [
            filesystem.get_disk_usage(self.spark, self._folder(batch)).bytes
            for batch in active_batches
        ]
        start = 0
        while start < len(active_batches) // 2 and sizes[start] > sum(
            sizes[start + 1 :]
        ):
            start += 1
        self._write(
            self._refiled(active_batches[start:]),
            supersede_from=active_batches[start].first,
        )

    def _refiled(self, batches: Sequence[_Batch]) -> DataFrame:
        """Merge `batches` and repartition for even file sizes. Partitioned tables are rebalanced in `_save`."""
        merged_df = self._merge(batches, _no_filter).select(self.schema.names)
        if self.layout.partition:
            return merged_df
        if not self.layout.order:
            return merged_df.hint("rebalance")
        # Salt with a row hash so that a hot key can span several files.
        return merged_df.repartitionByRange(
            *self.layout.order, F.xxhash64(*merged_df.columns)
        )
