"""Stock sync jobs. Each adds one report sheet per run to a snapshot history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.times import sheet_label, time_literal
from stockframe.layout import apply_report_layout
from stockframe.operators.catalog import build_in_stock_report
from stockframe.operators.diff import (
    build_change_log,
    build_compact_change_log,
    mark_presence,
)
from stockframe.operators.relational import split_rejects
from stockframe.operators.runs import filter_runs
from stockframe.operators.stock import get_latest_item_details, build_stock_report
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.storage import run_in_parallel, stage


def sync_in_stock(
    items: DataFrame,
    details: DataFrame,
    output_dir: str,
    run_ts: datetime,
    initial_baseline: DataFrame | None = None,
    compact: bool = False,
) -> DataFrame:
    """Add one run's in-stock items, followed by their change log, to the history.

    Variants without a parent card are quarantined, and the baseline is saved last. A run with nothing
    in stock writes nothing. Returns the sheet. For data where many rows share a code, ``compact`` logs
    each changed row once and stores the ``classes`` from which its pairs can be reconstructed.
    """
    spark = items.sparkSession
    history = SnapshotStore(spark, f"{output_dir}/history")
    quarantine = SnapshotStore(spark, f"{output_dir}/quarantine")
    baselines = BaselineStore(spark, f"{output_dir}/baseline", initial_baseline)

    staged_report = stage(
        build_in_stock_report(filter_runs(items, [run_ts]), details),
        in_stock=F.count("*"),
    )
    report_df, orphans_df = split_rejects(staged_report.rows)
    run_ts_col = time_literal(run_ts)
    diff_inputs = report_df.drop("parent_href"), baselines.load(run_ts)
    change_log_df, classes_df = (
        build_compact_change_log(*diff_inputs)
        if compact
        else (build_change_log(*diff_inputs), None)
    )
    sheet_df = apply_report_layout(
        change_log_df.withColumns(
            {"run_ts": run_ts_col, "sheet": sheet_label(run_ts_col)}
        )
    )
    if not staged_report.totals["in_stock"]:
        return sheet_df
    if compact:
        SnapshotStore(spark, f"{output_dir}/classes").publish(run_ts, classes_df)
    run_in_parallel(
        spark,
        [
            lambda: history.publish(run_ts, sheet_df),
            lambda: quarantine.publish(run_ts, orphans_df),
        ],
    )
    baselines.save(run_ts, report_df)
    staged_report.release()
    return history.read([run_ts])


def sync_stock_report(
    stock_rows: DataFrame, details: DataFrame, output_dir: str
) -> DataFrame:
    """Add the enriched report of every run in ``stock_rows`` to the history.

    Rows without a link or an item card are quarantined with a reason. Returns the two latest stored
    sheets, with ``change`` set on the last row of each path that appears in only one of them.
    """
    spark = stock_rows.sparkSession
    history = SnapshotStore(spark, f"{output_dir}/history")
    quarantine = SnapshotStore(spark, f"{output_dir}/quarantine")

    staged_report = stage(
        build_stock_report(stock_rows, get_latest_item_details(details)),
        runs=F.collect_set("run_ts"),
    )
    report_df, rejects_df = split_rejects(staged_report.rows)
    sheets_df = apply_report_layout(
        report_df.drop("item").withColumn("sheet", sheet_label())
    )
    if runs := staged_report.totals["runs"]:
        run_in_parallel(
            spark,
            [
                lambda: history.backfill(sheets_df, runs),
                lambda: quarantine.backfill(rejects_df, runs),
            ],
        )
    if not history.runs():
        return mark_presence(sheets_df, None)
    staged_report.release()
    return get_marked_stock_sheets(spark, output_dir)


def get_marked_stock_sheets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the two latest sheets with added and removed paths marked. The history must not be empty."""
    history = SnapshotStore(spark, f"{output_dir}/history")
    return mark_presence(history.latest(), history.latest(before=history.runs()[-1]))


def is_published(spark: SparkSession, output_dir: str, run_ts: datetime) -> bool:
    """Return whether both the history and quarantine snapshots exist for a run."""
    return all(
        run_ts in SnapshotStore(spark, f"{output_dir}/{name}").runs()
        for name in ("history", "quarantine")
    )
