"""Change detection queries over the two latest runs or the full run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.functions.paths import folder_path
from stockframe.jobs.catalog_history import diff_all_runs, diff_runs
from stockframe.operators import diff, history
from stockframe.operators.catalog import select_reported_stock
from stockframe.operators.runs import (
    RunIndex,
    filter_last_two_runs,
    get_latest_and_previous_runs,
)
from stockframe.sinks.keyed import KeyedSnapshots
from stockframe.sinks.parts import ManifestTable
from stockframe.sources.tables import read_feed, read_table
from stockframe.storage import new_scratch_path


def _load_report_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    latest, previous = get_latest_and_previous_runs(
        read_table(spark, data_dir, "assortment")
    )
    report = select_reported_stock(latest).drop("run_ts")
    if previous is None:
        return report, None
    return report, select_reported_stock(previous).select("row_id", "code", "stock")


def _load_last_two_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the two latest reports. Both are empty on a first run, which has no changes."""
    report, baseline = _load_report_and_baseline(spark, data_dir)
    if baseline is None:
        return report.limit(0), report.select("row_id", "code", "stock").limit(0)
    return report, baseline


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that were added, were removed or had a stock change between the two latest runs."""
    return diff.diff_snapshots(
        *_load_report_and_baseline(spark, data_dir), key="code", value="stock"
    )


def stored_snapshot_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ``snapshot_diff`` from a bucketed snapshot store, shuffling each run only when it is first stored."""
    index = RunIndex(read_table(spark, data_dir, "assortment"))
    store = KeyedSnapshots(
        spark, output_dir or new_scratch_path(spark, "keyed-snapshots")
    )
    return diff_runs(
        index,
        store,
        index.newest()[0],
        index.times[-2] if len(index.times) > 1 else None,
    )


def change_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff of the two latest runs with a spreadsheet highlight colour for each row."""
    return diff.with_change_highlight(snapshot_diff(spark, data_dir))


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest report whose code is absent from the previous report."""
    return diff.find_new_rows(*_load_last_two_snapshots(spark, data_dir))


def disappeared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the previous report whose code is absent from the latest report."""
    return diff.find_disappeared_rows(*_load_last_two_snapshots(spark, data_dir))


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes whose stock differs between the two latest reports."""
    return diff.find_changed_keys(*_load_last_two_snapshots(spark, data_dir))


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest report for codes whose stock changed."""
    return diff.changed_rows(*_load_last_two_snapshots(spark, data_dir))


def changed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each row of the latest report with every previous stock value for its code that differs from the new one."""
    return diff.find_changed_pairs(*_load_last_two_snapshots(spark, data_dir))


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report, followed by one labelled row per difference from the previous report."""
    return diff.build_change_log(*_load_report_and_baseline(spark, data_dir))


def change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ``changed_pairs`` by code and stock, with each report's row count and the resulting pair count."""
    return diff.build_change_classes(*_load_last_two_snapshots(spark, data_dir))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log with one entry per changed row and a count of the previous rows that differ from it."""
    return diff.build_compact_change_log(*_load_report_and_baseline(spark, data_dir))[0]


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full change feed in one batch by diffing each completed run against the previous one."""
    items, completed_runs = read_feed(spark, data_dir, "assortment")
    return diff.build_change_history(
        select_reported_stock(items).drop("id", "name"), completed_runs
    )


def stored_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ``change_history`` from a bucketed snapshot store, adding only new runs on subsequent calls."""
    items, completed_runs = read_feed(spark, data_dir, "assortment")
    store = KeyedSnapshots(
        spark, output_dir or new_scratch_path(spark, "keyed-snapshots")
    )
    return diff_all_runs(RunIndex(items), store, completed_runs).select(
        "run_ts", "row_id", "code", "stock", "change"
    )


def presence_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder paths added to or removed from the stock report between its two latest runs."""
    stock_rows = read_table(spark, data_dir, "stock_rows")
    rows = stock_rows.select("run_ts", "row_id", folder_path().alias("path"), "code")
    return diff.diff_key_presence(*get_latest_and_previous_runs(rows), key="path").drop(
        "run_ts"
    )


def code_presence_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes added to or removed from the stock report between its two latest runs."""
    stock_rows = read_table(spark, data_dir, "stock_rows")
    rows = stock_rows.select("run_ts", "row_id", "code", "name", "stock")
    return diff.diff_key_presence(*get_latest_and_previous_runs(rows), key="code").drop(
        "run_ts"
    )


def item_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each item's name, code, path and archive flag."""
    table = ManifestTable(spark, output_dir or new_scratch_path(spark, "item-versions"))
    table.put(
        "versions", history.item_versions(*read_feed(spark, data_dir, "assortment"))
    )
    return table.read()


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes to name, code, path and archive flag between the two latest runs."""
    return history.field_changes(
        filter_last_two_runs(read_table(spark, data_dir, "assortment"))
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to the four reported prices across all runs."""
    return history.price_history(read_table(spark, data_dir, "assortment"))


def disappearance_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Disappeared row as deleted, recoded or no longer reported."""
    latest, previous = get_latest_and_previous_runs(
        read_table(spark, data_dir, "assortment")
    )
    return history.disappearance_reasons(
        latest, previous, read_table(spark, data_dir, "item_details")
    )


def returning_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that disappeared from the report and reappeared, which often indicates rows missed by a scan."""
    return history.returning_codes(*read_feed(spark, data_dir, "assortment"))


def serial_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers that were added, removed or moved to another item between the two latest runs."""
    return history.serial_movements(
        filter_last_two_runs(read_table(spark, data_dir, "assortment"))
    )


def serial_holder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serial movement's old and new holders in ~16 KB segments, to handle serials shared by many items."""
    return history.build_serial_holder_segments(
        filter_last_two_runs(read_table(spark, data_dir, "assortment"))
    )
