"""Change feed that emits each run's catalog diff as soon as the run has fully landed."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators.catalog import select_reported_stock
from stockframe.operators.diff import build_change_history
from stockframe.operators.runs import RunIndex, filter_runs, list_run_times
from stockframe.sinks.snapshots import SnapshotStore
from stockframe.streaming.base import StreamJob


class ChangeFeed(StreamJob):
    """Streams run markers rather than items, because a deletion can only be detected from a complete run.

    ``read_items`` is called per batch to pick up runs that landed since the previous batch.
    Only newly marked runs and their adjacent runs are read. A late run also corrects the next run's diff.
    """

    source = "run_markers"

    def __init__(
        self, spark: SparkSession, output_dir: str, read_items: Callable[[], DataFrame]
    ):
        super().__init__(spark, output_dir)
        self.read_items = read_items
        self.feed = SnapshotStore(spark, f"{output_dir}/feed")

    def process(self, batch_df: DataFrame) -> None:
        processed_runs = self.feed.runs()
        marked_runs = set(list_run_times(batch_df.where("feed = 'assortment'"))) - set(
            processed_runs
        )
        if processed_runs and not marked_runs:
            return
        candidate_pairs = [
            pair
            for pair in pairwise(sorted([*processed_runs, *marked_runs]))
            if marked_runs.intersection(pair)
        ]
        index = RunIndex(
            filter_runs(self.read_items(), sorted(marked_runs.union(*candidate_pairs)))
        )
        ready_runs = marked_runs.intersection(index.times)
        if processed_runs and not ready_runs:
            return
        runs = sorted([*processed_runs, *ready_runs])
        diff_pairs = [pair for pair in pairwise(runs) if ready_runs.intersection(pair)]
        affected_runs = sorted(ready_runs.union(next_run for _, next_run in diff_pairs))
        stock_df = select_reported_stock(
            index.rows(*ready_runs.union(*diff_pairs))
        ).select("run_ts", "row_id", "code", "stock")
        self.feed.backfill(
            build_change_history(stock_df, runs, only=affected_runs),
            at_least=affected_runs,
        )

    def result(self) -> DataFrame | None:
        return self.feed.read()
