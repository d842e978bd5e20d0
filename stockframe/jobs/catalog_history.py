"""Catalog history jobs: per-run reports, diffs between any two runs, and a master table of all items."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockframe.functions.times import sheet_label
from stockframe.jobs.catalog_sync import PRODUCTS_TABLE
from stockframe.layout import apply_report_layout
from stockframe.operators.catalog import build_catalog_report, select_reported_stock
from stockframe.operators.diff import build_change_history, without_disappeared
from stockframe.operators.history import merge_into_master
from stockframe.operators.runs import RunIndex, filter_runs
from stockframe.sinks.keyed import KeyedSnapshots
from stockframe.sinks.parts import ManifestTable
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.sinks.sql_table import replace_table

_DISAPPEARED_ROW_COLUMNS = ["row_id", "code", "stock"]


def sync_catalog_history(
    items_df: DataFrame,
    runs: Sequence[datetime],
    output_dir: str,
    only_runs: Sequence[datetime] | None = None,
    table: str | None = PRODUCTS_TABLE,
) -> DataFrame:
    """Write a report with change labels, including Disappeared rows, for each of the completed ``runs``.

    A single job writes all sheets, or just those for ``only_runs``, leaving the rest unchanged.
    The SQL table and then the baseline are updated from the latest sheet. Returns the history.
    """
    spark = items_df.sparkSession
    target_runs = runs if only_runs is None else only_runs
    labelled_df = build_change_history(
        build_catalog_report(items_df).drop("ean13"), runs, only=target_runs
    )
    sheets_df = apply_report_layout(labelled_df.withColumn("sheet", sheet_label()))
    if not target_runs:
        return sheets_df
    history_store = SnapshotStore(spark, f"{output_dir}/history")
    history_store.backfill(sheets_df, at_least=target_runs)
    latest_df = without_disappeared(history_store.latest())
    if table:
        replace_table(latest_df, table, f"{output_dir}/table")
    BaselineStore(spark, f"{output_dir}/baseline").save(
        history_store.runs()[-1], latest_df
    )
    return history_store.read()


def diff_runs(
    run_index: RunIndex,
    store: KeyedSnapshots,
    run_ts: datetime,
    earlier_ts: datetime | None,
) -> DataFrame:
    """Diff any two runs for new items, removed items and stock changes, first backfilling either run if missing.

    Comparing today with stored runs from yesterday, last week and last month shuffles only today's rows, once.
    """
    _backfill_missing_runs(run_index, store, [run_ts, earlier_ts])
    return store.diff(run_ts, earlier_ts, _DISAPPEARED_ROW_COLUMNS)


def diff_all_runs(
    run_index: RunIndex, store: KeyedSnapshots, runs: Sequence[datetime]
) -> DataFrame:
    """Diff each of ``runs`` against the previous one. Only runs missing from the store are read from the source.

    A late-arriving run needs one shuffle of its own rows; the diffs against its adjacent runs need none.
    """
    if not runs:
        return build_change_history(select_reported_stock(run_index.rows()), runs)
    _backfill_missing_runs(run_index, store, runs)
    return store.history(runs, _DISAPPEARED_ROW_COLUMNS)


def _backfill_missing_runs(
    run_index: RunIndex, store: KeyedSnapshots, runs: Sequence[datetime | None]
) -> None:
    for run_ts in sorted(set(runs) - {None, *store.runs()}):
        store.publish(
            run_ts, select_reported_stock(run_index.rows(run_ts)).drop("run_ts")
        )


class MasterCatalog:
    """Master table with one row per item ever seen. Removed items are soft-deleted (marked inactive).

    The list of merged runs is committed atomically with the data, so an interrupted merge leaves both
    unchanged and a restart skips exactly the runs already merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = ManifestTable(spark, root)

    def merged_runs(self) -> list[datetime]:
        return [
            datetime.fromisoformat(run)
            for run in self.table.notes().get("merged_runs", [])
        ]

    def merge(self, items_df: DataFrame, run_ts: datetime) -> bool:
        """Upsert one completed run. Runs may arrive in any order. Returns False if it was already merged."""
        merged_runs = self.merged_runs()
        if run_ts in merged_runs:
            return False
        merged_runs = sorted([*merged_runs, run_ts])
        master_df = merge_into_master(
            self.read(), filter_runs(items_df, [run_ts]), latest_run=merged_runs[-1]
        )
        self.table.put(
            "items",
            master_df,
            notes={"merged_runs": [run.isoformat() for run in merged_runs]},
        )
        return True

    def read(self) -> DataFrame | None:
        return self.table.read()
