"""Incremental tables whose write cost scales with batch size rather than table size."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.sinks.parts import ManifestTable
from stockframe.sinks.snapshots import sheet_name

# All parts below this size belong to the lowest compaction tier.
SMALL_PART_BYTES = 1 << 20


def _select_parts_to_compact(
    table: ManifestTable,
    threshold: int,
    group_key_fn: Callable[[str], Hashable] = lambda _: None,
) -> list[str]:
    """Return the parts in every size tier that has at least ``threshold`` parts from the same group.

    Size-tiered compaction rewrites a row once each time the table grows by a factor of ``threshold``,
    so a few small batches never trigger a rewrite of large parts.
    """
    tiers = defaultdict(list)
    for name, size in table.sizes().items():
        tiers[
            group_key_fn(name),
            math.ceil(math.log(max(size / SMALL_PART_BYTES, 1), threshold)),
        ].append(name)
    return [
        name for names in tiers.values() if len(names) >= threshold for name in names
    ]


class UpsertTable:
    """A keyed merge-on-read table that stores each batch as a delta.

    ``merge`` reduces rows to one per key. It must be commutative, associative and idempotent so that
    batches can be replayed safely. Once ``max_deltas`` deltas of similar size exist, they are compacted into one.
    If ``sorted_by`` is set, files are sorted by that column so that filters on it benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        max_deltas: int = 8,
        sorted_by: str | None = None,
    ):
        self.table = ManifestTable(spark, root)
        self.merge = merge
        self.max_deltas = max_deltas
        self.sorted_by = sorted_by

    def upsert(self, df: DataFrame) -> None:
        parts_to_compact = _select_parts_to_compact(self.table, self.max_deltas)
        if parts_to_compact:
            df = df.unionByName(self.table.read(parts_to_compact))
        delta = self.merge(df)
        if self.sorted_by:
            delta = delta.repartition(self.sorted_by).sortWithinPartitions(
                self.sorted_by
            )
        self.table.put(f"delta-{uuid.uuid4().hex}", delta, drop=parts_to_compact)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame | None:
        """Return the merged rows. ``key_filter`` restricts the deltas to a subset of keys before the merge."""
        deltas = self.table.read()
        if deltas is None:
            return None
        return self.merge(key_filter(deltas) if key_filter else deltas)


class RunLog:
    """An append-only table partitioned by ``kind`` and ``run_ts``.

    A batch's results, rejects and metadata are appended together as different kinds. They are computed once,
    written to separate directories and committed atomically. Once a partition has ``max_parts`` parts
    of similar size, they are compacted into one.
    """

    _SEPARATOR = "--"

    def __init__(self, spark: SparkSession, root: str, max_parts: int = 16):
        self.table = ManifestTable(spark, root)
        self.max_parts = max_parts

    def append(self, df: DataFrame) -> None:
        parts_to_compact = _select_parts_to_compact(
            self.table, self.max_parts, self._kind_and_sheet
        )
        if parts_to_compact:
            df = df.unionByName(self.table.read(parts_to_compact))
        self.table.put_split(
            df, ["kind", "run_ts"], self._new_name, drop=parts_to_compact
        )

    def read(
        self, *kinds: str, runs_of: DataFrame | None = None, id_column: str = "run_ts"
    ) -> DataFrame | None:
        """Return the rows of the given kinds, or ``None`` before the first append.

        ``runs_of`` restricts the result to that batch's runs and ``id_column`` range. IDs increase over
        time, so the range filter skips most of a run's files.
        """
        part_names = [
            name
            for name in self.table.names()
            if self._kind_and_sheet(name)[0] in kinds
        ]
        if not part_names or runs_of is None:
            return self.table.read(part_names)
        id_ranges = (
            runs_of.groupBy("run_ts").agg(F.min(id_column), F.max(id_column)).collect()
        )
        sheet_names = {sheet_name(row.run_ts) for row in id_ranges}
        df = self.table.read(
            name for name in part_names if self._kind_and_sheet(name)[1] in sheet_names
        )
        if not id_ranges or id_column == "run_ts":
            return df
        return df.where(
            F.col(id_column).between(
                min(row[1] for row in id_ranges), max(row[2] for row in id_ranges)
            )
        )

    def _new_name(self, kind: str, run_ts: str) -> str:
        return self._SEPARATOR.join([kind, sheet_name(run_ts), uuid.uuid4().hex])

    def _kind_and_sheet(self, name: str) -> tuple[str, ...]:
        return tuple(name.split(self._SEPARATOR)[:2])
