"""List and filter runs. A run is the set of rows in a table that share a ``run_ts``.

Run timestamps are collected to the driver first, one per run regardless of row count. Runs are
then filtered by literals, which Spark can push down to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.times import time_literal


def list_run_times(rows: DataFrame) -> list[datetime]:
    """Return the distinct run timestamps, oldest first."""
    return sorted(row.run_ts for row in rows.select("run_ts").distinct().collect())


def list_finished_run_times(
    rows: DataFrame, markers: DataFrame, feed: str, by_arrival: bool = False
) -> list[datetime]:
    """Return the timestamps of runs that have both rows and a completion marker.

    Results are sorted oldest first or, with ``by_arrival``, by each run's earliest marker.
    """
    feed_markers = markers.where(F.col("feed") == feed).select("run_ts", "marked_at")
    runs = (
        rows.selectExpr("run_ts", "true AS has_rows")
        .unionByName(feed_markers, allowMissingColumns=True)
        .groupBy("run_ts")
        .agg(F.expr("min(marked_at) AS marked_at"), F.expr("any(has_rows) AS has_rows"))
        .where("has_rows AND marked_at IS NOT NULL")
        .collect()
    )
    runs.sort(key=lambda run: (run.marked_at, run.run_ts) if by_arrival else run.run_ts)
    return [run.run_ts for run in runs]


def filter_runs(rows: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    return rows.where(F.col("run_ts").isin([time_literal(run) for run in runs]))


def _get_partition_times(rows: DataFrame) -> set[datetime]:
    """Parse run timestamps from partition paths. Return an empty set if not partitioned by ``run_ts``."""
    partition_values = {
        re.search(r"/run_ts=([^/]+)/|$", path)[1] for path in rows.inputFiles()
    }
    return (
        set()
        if None in partition_values
        else {
            datetime.fromisoformat(unquote(unquote(value)))
            for value in partition_values
        }
    )


class RunIndex:
    """An index of a table's runs, used to read a run without a full table scan.

    If the table is partitioned by run, the runs come from its partition paths. Otherwise, a run is also
    filtered by its row id range, because Spark skips Parquet row groups for integer filters but not for
    ``timestamp_ntz`` filters. Computing the ranges takes one pass over ``run_ts`` and the id column.
    """

    def __init__(self, rows: DataFrame, id_column: str = "row_id"):
        partition_times = _get_partition_times(rows)
        id_ranges = (
            []
            if partition_times
            else rows.groupBy("run_ts")
            .agg(F.min(id_column), F.max(id_column))
            .collect()
        )
        self._rows, self._id = rows, F.col(id_column)
        self._spans = {run_ts: (min_id, max_id) for run_ts, min_id, max_id in id_ranges}
        self.times = sorted(partition_times or self._spans)

    def rows(self, *runs: datetime) -> DataFrame:
        """Return the rows of the given runs."""
        id_bounds = [bound for run in runs for bound in self._spans.get(run, ())]
        run_rows = filter_runs(self._rows, runs)
        return (
            run_rows.where(self._id.between(min(id_bounds), max(id_bounds)))
            if id_bounds
            else run_rows
        )

    def newest(self) -> tuple[datetime, DataFrame]:
        """Return the latest run's timestamp and rows, or the current time and no rows if the table is empty."""
        run_ts = self.times[-1] if self.times else datetime.now()
        return run_ts, self.rows(run_ts)


def get_latest_run(rows: DataFrame) -> DataFrame:
    return RunIndex(rows).newest()[1]


def get_latest_and_previous_runs(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the latest and previous runs. The previous run is ``None`` if there are fewer than two."""
    index = RunIndex(rows)
    return index.newest()[1], (
        index.rows(index.times[-2]) if len(index.times) > 1 else None
    )


def filter_last_two_runs(rows: DataFrame) -> DataFrame:
    """Read the two latest runs in one scan, flagging the latest with a boolean ``is_newest``."""
    index = RunIndex(rows)
    latest_ts = time_literal(max(index.times, default=None))
    return index.rows(*index.times[-2:]).withColumn(
        "is_newest", F.col("run_ts") == latest_ts
    )


def with_run_sequence(rows: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Filter to ``runs`` and add each run's 0-based ``run_no`` and its ``next_run_ts``."""
    run_times = F.array(*map(time_literal, sorted(runs))).cast("array<timestamp_ntz>")
    position = F.array_position(run_times, F.col("run_ts")).cast("int")
    return filter_runs(rows, runs).withColumns(
        {"run_no": position - 1, "next_run_ts": F.get(run_times, position)}
    )
