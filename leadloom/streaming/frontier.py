"""Track the request id ranges in a stream's log tables, so that only overlapping batches are checked for duplicates.

Ids increase in logging order, so each input file covers a disjoint range regardless of the order in which files are
processed. Most batches therefore overlap no stored range and can skip the anti-join against the log tables.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.sources.tables import Table

# Maximum number of id ranges per partition. Beyond this, the lowest two are merged.
MAX_SPANS = 256


class IdRangeTracker:
    """Track ranges that cover all ids in each partition of the identically partitioned `log_tables`.

    The stream's own batches are tracked without extra scans. Once another run or job writes to a table, each
    partition's bounds are recomputed on first use. This is an in-memory optimization and does not affect results.
    """

    def __init__(self, *log_tables: Table):
        self._logs = log_tables
        self._writes = [0] * len(log_tables)
        self._sole_writer = True
        self._spans: dict[int, list[tuple[float, int]]] = defaultdict(list)

    @contextmanager
    def passing(self, extent: dict) -> Iterator[dict]:
        """Yield the batch's `extent`, pruned to partitions that may already hold its ids, then record its range.

        The pruned extent is valid for one write per table. A write retried within the block needs the full extent.
        """
        if self._writes != self._count_writes():
            self._sole_writer = False
            self._spans.clear()
        low, high = extent["low"], extent["high"]
        partitions = [] if low is None else extent["partitions"]
        if not self._sole_writer and (
            untracked := [
                partition for partition in partitions if partition not in self._spans
            ]
        ):
            self._cover(
                untracked, -math.inf, self._bound(untracked, extent["column"], low)
            )
        yield {
            **extent,
            "partitions": [
                partition
                for partition in partitions
                if self._overlaps(partition, low, high)
            ],
        }
        self._cover(partitions, low, high)
        self._writes = self._count_writes()

    def _overlaps(self, partition: int, low: int, high: int) -> bool:
        return any(
            start <= high and low <= end for start, end in self._spans[partition]
        )

    def _cover(self, partitions: list[int], low: float, high: int) -> None:
        for partition in partitions:
            self._spans[partition] = ranges = sorted(
                [*self._spans[partition], (low, high)]
            )
            if len(ranges) > MAX_SPANS:
                ranges[:2] = [(ranges[0][0], max(ranges[0][1], ranges[1][1]))]

    def _count_writes(self) -> list[int]:
        return [table.next_number() for table in self._logs]

    def _bound(self, partitions: list[int], column: str, low: int) -> int:
        """Return an upper bound on the ids in `partitions`. Files whose ids are all below `low` are skipped."""
        ids_df = reduce(
            DataFrame.union,
            (table.read_partitions(partitions).select(column) for table in self._logs),
        )
        [max_id] = ids_df.filter(F.col(column) >= low).agg(F.max(column)).first()
        return low - 1 if max_id is None else max_id
