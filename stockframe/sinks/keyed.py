"""Snapshots bucketed by key, so that any two can be diffed without a shuffle.

Each snapshot is shuffled once, at publish time, and written to these directories::

    rows/    bucketed and sorted by key
    keys/    same bucketing, one row per key: its value if all its rows agree, and a hot key flag
    loose/   rows with a missing or hot key, in unbucketed files that any number of tasks can read

A key is hot if it has more rows than the average bucket, so there are fewer hot keys than buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.times import time_literal
from stockframe.operators.diff import (
    CHANGED,
    DISAPPEARED,
    NEW,
    UNCHANGED,
    unique_value_or_null,
    normalize_key,
)
from stockframe.operators.relational import union_aligned
from stockframe.sinks.snapshots import SnapshotStore, sheet_name
from stockframe.storage import Files, run_in_parallel, stage


class KeyedSnapshots:
    """Snapshots indexed by run time and compared on ``key`` and ``value``. ``keep`` retains only the latest N runs.

    The first snapshot fixes the store's key, value and number of ``buckets``, which defaults to the session's
    shuffle partition count. A diff runs one task per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "code",
        value: str = "stock",
        buckets: int | None = None,
        keep: int | None = None,
    ):
        self.spark = spark
        self.key = key
        self.value = value
        self._store = SnapshotStore(spark, root, keep)
        self._table = self._store.table
        stored_layout = self._table.notes()
        self.buckets = (
            buckets
            or stored_layout.get("buckets")
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._layout = {"key": key, "value": value, "buckets": self.buckets}
        if stored_layout and stored_layout != self._layout:
            raise ValueError(
                f"The snapshots in {root} are laid out for {stored_layout}."
            )

    def runs(self) -> list[datetime]:
        """Return the stored run timestamps, oldest first."""
        return self._store.runs()

    def publish(self, run_ts: datetime, df: DataFrame) -> bool:
        """Atomically add or replace a run's snapshot. Return ``False`` if the run is too old to be retained."""
        if run_ts in (expired_runs := self._store.expired_by(run_ts)):
            return False
        write_fn = partial(self._write, df)
        self._table.put_folder(
            sheet_name(run_ts),
            write_fn,
            df.schema,
            map(sheet_name, expired_runs),
            self._layout,
        )
        return True

    def read(self, run_ts: datetime) -> DataFrame:
        paths = (self._path(run_ts, subdir) for subdir in ("rows", "loose"))
        return self.spark.read.schema(self._table.schema()).parquet(*paths)

    def diff(
        self,
        run_ts: datetime,
        previous_ts: datetime | None,
        disappeared_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Diff two stored runs like ``diff_snapshots``. Disappeared rows keep ``disappeared_columns`` (default: all)."""
        if previous_ts is None:
            return self.read(run_ts).withColumn("change", F.lit(UNCHANGED))
        new_keys = self._bucketed(run_ts, "keys")
        old_keys = self._bucketed(previous_ts, "keys")
        old_values = old_keys.selectExpr(
            "_key", "_value AS _old_value", "true AS _known"
        )
        label = (
            F.when(F.isnull("_known"), NEW)
            .when(F.expr("_value = _old_value"), UNCHANGED)
            .otherwise(CHANGED)
        )
        key_changes = new_keys.join(old_values, "_key", "left").withColumn(
            "change", label
        )
        disappeared_keys = old_keys.join(new_keys, "_key", "left_anti").withColumn(
            "change", F.lit(DISAPPEARED)
        )
        disappeared_df = self._labelled(previous_ts, disappeared_keys, DISAPPEARED)
        if disappeared_columns is not None:
            disappeared_df = disappeared_df.select(*disappeared_columns, "change")
        return union_aligned(self._labelled(run_ts, key_changes, NEW), disappeared_df)

    def history(
        self, runs: Sequence[datetime], disappeared_columns: Sequence[str] | None = None
    ) -> DataFrame | None:
        """Diff each of the given runs against its predecessor and union the results with a ``run_ts`` column.

        The oldest run reports no changes, and unlisted runs are skipped. Return ``None`` if ``runs`` is empty.
        """
        runs = sorted(set(runs))
        return _union_runs(
            {
                run: self.diff(run, previous_ts, disappeared_columns)
                for run, previous_ts in zip(runs, [None, *runs])
            }
        )

    def trace(self, keys: Sequence[str]) -> DataFrame | None:
        """Look up a small set of keys in every stored run using bucket pruning, and add a ``run_ts`` column.

        Keys are strings; null or empty keys match nothing. Return ``None`` if no runs are stored.
        """
        key_filter = F.col("_key").isin([key for key in keys if key])
        snapshots = {
            run: self._bucketed(run, "rows").unionByName(self._loose(run))
            for run in self.runs()
        }
        return _union_runs(
            {run: df.where(key_filter).drop("_key") for run, df in snapshots.items()}
        )

    def _labelled(
        self, run_ts: datetime, key_changes: DataFrame, null_key_label: str
    ) -> DataFrame:
        """Return a run's rows whose key is null or in ``key_changes``, with their ``change`` label."""
        label = F.when(F.isnull("_key"), null_key_label)
        hot_keys = key_changes.where("_hot").select("change", "_key").collect()
        for change in sorted({change for change, _ in hot_keys}):
            label = label.when(
                F.col("_key").isin(
                    [key for key_change, key in hot_keys if key_change == change]
                ),
                change,
            )
        unbucketed_df = self._loose(run_ts)
        bucketed_df = self._bucketed(run_ts, "rows").join(
            key_changes.selectExpr("_key", "change AS _change"), "_key"
        )
        labelled_df = bucketed_df.unionByName(
            unbucketed_df.withColumn("_change", label).where("_change IS NOT NULL")
        )
        return labelled_df.withColumn("change", F.col("_change")).drop(
            "_key", "_change"
        )

    def _write(self, df: DataFrame, snapshot_dir: str) -> None:
        staged_snapshot = stage(
            df.withColumn("_key", normalize_key(self.key)), count=F.count("*")
        )
        is_hot = F.count("*") * self.buckets > staged_snapshot.totals["count"]
        grouped_by_key = staged_snapshot.rows.where("_key IS NOT NULL").groupBy("_key")
        key_summary = grouped_by_key.agg(
            unique_value_or_null(df, self.value).alias("_value"), is_hot.alias("_hot")
        )
        staged_keys = stage(
            key_summary, hot=F.expr("collect_set(if(_hot, _key, NULL))")
        )
        is_unbucketed = F.isnull("_key") | F.col("_key").isin(staged_keys.totals["hot"])
        write_tasks = [
            partial(
                self._write_buckets,
                staged_snapshot.rows.where(~is_unbucketed),
                f"{snapshot_dir}/rows",
            ),
            partial(self._write_buckets, staged_keys.rows, f"{snapshot_dir}/keys"),
            partial(
                staged_snapshot.rows.where(is_unbucketed).write.parquet,
                f"{snapshot_dir}/loose",
            ),
        ]
        run_in_parallel(self.spark, write_tasks)
        staged_snapshot.release()
        staged_keys.release()

    def _write_buckets(self, df: DataFrame, path: str) -> None:
        writer = (
            df.repartition(self.buckets, "_key")
            .write.bucketBy(self.buckets, "_key")
            .sortBy("_key")
        )
        with self._table_name() as name:
            writer.saveAsTable(
                name, format="parquet", path=Files(self.spark, path).absolute_root()
            )

    def _loose(self, run_ts: datetime) -> DataFrame:
        return self.spark.read.schema(self._columns("loose")).parquet(
            self._path(run_ts, "loose")
        )

    def _bucketed(self, run_ts: datetime, subdir: str) -> DataFrame:
        path = Files(self.spark, self._path(run_ts, subdir)).absolute_root()
        layout = f"USING parquet CLUSTERED BY (_key) SORTED BY (_key) INTO {self.buckets} BUCKETS"
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self._columns(subdir)}) {layout} LOCATION ?",
                args=[path],
            )
            return self.spark.table(name).hint("merge")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
        name = f"stockframe_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _columns(self, subdir: str) -> str:
        schema = self._table.schema()
        ddl = (
            f"_value {schema[self.value].dataType.simpleString()}, _hot boolean"
            if subdir == "keys"
            else schema.toDDL()
        )
        return f"_key string, {ddl}"

    def _path(self, run_ts: datetime, subdir: str) -> str:
        return f"{self._table.location(sheet_name(run_ts))}/{subdir}"


def _union_runs(dfs_by_run: Mapping[datetime, DataFrame]) -> DataFrame | None:
    timestamped_dfs = [
        df.withColumn("run_ts", time_literal(run_ts))
        for run_ts, df in dfs_by_run.items()
    ]
    return union_aligned(*timestamped_dfs) if timestamped_dfs else None
