"""Recurring sync jobs that report on the latest run, compare it with earlier runs and store the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.prices import PRICE_COLUMNS
from stockframe.functions.times import sheet_label
from stockframe.jobs.catalog_history import MasterCatalog, sync_catalog_history
from stockframe.jobs.catalog_sync import PRODUCTS_TABLE, CatalogSync, sync_catalog
from stockframe.jobs.stock_sync import sync_in_stock, sync_stock_report
from stockframe.operators.catalog import (
    build_catalog_report,
    build_in_stock_report,
    select_reported_stock,
)
from stockframe.operators.diff import diff_snapshots
from stockframe.operators.history import merge_into_master
from stockframe.operators.relational import split_rejects
from stockframe.operators.runs import RunIndex, filter_last_two_runs
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.sinks.sql_table import replace_table
from stockframe.sources.baseline import BASELINE_COLUMNS, check_baseline_lines
from stockframe.sources.tables import read_feed, read_table, read_table_if_exists
from stockframe.storage import new_scratch_path, stage

_REPORT_COLUMNS = ["path", "name", "category", "code", "stock_days", "stock"]


def catalog_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: build the catalog report from the latest raw pages and diff it against the baseline."""
    run_ts, fetches = RunIndex(
        read_table(spark, data_dir, "page_fetches"), "fetch_id"
    ).newest()
    baseline_lines = read_table_if_exists(spark, data_dir, "baseline_lines")
    baseline = None if baseline_lines is None else check_baseline_lines(baseline_lines)
    diff = sync_catalog(
        fetches, output_dir or new_scratch_path(spark, "catalog-sync"), run_ts, baseline
    )
    return diff.select(
        *_REPORT_COLUMNS, "id", "ean13", *PRICE_COLUMNS, "change", "highlight"
    )


def catalog_sync_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync all completed runs, simulate a crash and restart during the last, and return the stored reports."""
    items, completed_runs = read_feed(spark, data_dir, "assortment")
    output_dir = output_dir or new_scratch_path(spark, "catalog-sync")
    columns = ["slot", "run_ts", "row_id", "id", "code", "name", "stock", "change"]
    if not completed_runs:
        empty_diff = diff_snapshots(select_reported_stock(items.limit(0)), None)
        return empty_diff.withColumn("slot", F.lit("current")).select(*columns)
    *earlier_runs, latest_run_ts = completed_runs
    index = RunIndex(items)
    sync = CatalogSync(spark, output_dir)
    for run_ts in earlier_runs:
        sync.run(index.rows(run_ts), run_ts)
    if sync.is_due(latest_run_ts):
        sync.publish(build_catalog_report(index.rows(latest_run_ts)), latest_run_ts)

    restarted_sync = CatalogSync(spark, output_dir)
    for _ in ("resume", "repeat"):
        restarted_sync.run(index.rows(latest_run_ts), latest_run_ts)
    return restarted_sync.reports.current_and_previous().select(*columns)


def catalog_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``products`` SQL table from the previous run, then fully refresh it from the latest run."""
    output_dir = output_dir or new_scratch_path(spark, "products")
    items = read_table(spark, data_dir, "assortment")

    def build_report_diff(
        run_items: DataFrame, baseline: DataFrame | None
    ) -> DataFrame:
        diff = diff_snapshots(
            build_catalog_report(run_items), baseline, with_disappeared=False
        )
        return diff.select("row_id", *_REPORT_COLUMNS, "id", *PRICE_COLUMNS, "change")

    index, table, baseline = RunIndex(items), None, None
    for run_ts in index.times[-2:]:
        run_items = index.rows(run_ts)
        table = replace_table(
            build_report_diff(run_items, baseline), PRODUCTS_TABLE, output_dir
        )
        baseline = select_reported_stock(run_items).select(*BASELINE_COLUMNS)
    return build_report_diff(items, None) if table is None else table


def catalog_history_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a catalog report with change labels for each completed run, including Disappeared rows."""
    items, completed_runs = read_feed(spark, data_dir, "assortment")
    history = sync_catalog_history(
        items, completed_runs, output_dir or new_scratch_path(spark, "catalog-history")
    )
    return history.select(
        "run_ts", "sheet", "row_id", *_REPORT_COLUMNS, "id", *PRICE_COLUMNS, "change"
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert completed runs, in arrival order, into the master table of all items seen so far."""
    items, completed_runs = read_feed(spark, data_dir, "assortment", by_arrival=True)
    master = MasterCatalog(
        spark, output_dir or new_scratch_path(spark, "master-catalog")
    )
    index = RunIndex(items)
    for run_ts in completed_runs:
        master.merge(index.rows(run_ts), run_ts)
    master_df = master.read()
    return (
        merge_into_master(None, items.limit(0), None)
        if master_df is None
        else master_df
    )


def in_stock_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest run's in-stock items, followed by a log of changes since the previous run."""
    index = RunIndex(read_table(spark, data_dir, "assortment"))
    details = read_table(spark, data_dir, "item_details")
    baseline = None
    if len(index.times) > 1:
        report, _ = split_rejects(
            build_in_stock_report(index.rows(index.times[-2]), details)
        )
        baseline = stage(report.select(*BASELINE_COLUMNS)).rows
    run_ts, items = index.newest()
    sheet = sync_in_stock(
        items,
        details,
        output_dir or new_scratch_path(spark, "in-stock"),
        run_ts,
        baseline,
    )
    return sheet.select(
        *_REPORT_COLUMNS, *PRICE_COLUMNS, "stock_current", "stock_previous", "change"
    )


def stock_report_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the two latest stock reports with category and prices, and flag added or removed paths."""
    sheets = sync_stock_report(
        filter_last_two_runs(read_table(spark, data_dir, "stock_rows")),
        read_table(spark, data_dir, "item_details"),
        output_dir or new_scratch_path(spark, "stock-report"),
    )
    return sheets.select("sheet", "row_id", *_REPORT_COLUMNS, *PRICE_COLUMNS, "change")


def write_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write baseline CSVs for the previous and latest runs in order, then read back the current baseline."""
    index = RunIndex(read_table(spark, data_dir, "assortment"))
    empty_baseline = select_reported_stock(index.rows()).select(*BASELINE_COLUMNS)
    store = BaselineStore(
        spark, output_dir or new_scratch_path(spark, "baseline"), initial=empty_baseline
    )
    for run_ts in index.times[-2:]:
        store.save(run_ts, select_reported_stock(index.rows(run_ts)))
    return store.load()


def rotate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish completed stock reports in arrival order, including late ones, and return the two retained snapshots."""
    stock_rows, completed_runs = read_feed(
        spark, data_dir, "stock_rows", by_arrival=True
    )
    index = RunIndex(stock_rows)
    columns = ["run_ts", "row_id", "code", "name", "stock"]
    store = SnapshotStore(
        spark, output_dir or new_scratch_path(spark, "stock-snapshots"), keep=2
    )
    for run_ts in completed_runs:
        store.publish(run_ts, index.rows(run_ts).select(*columns).distinct())
    snapshots = store.current_and_previous()
    if snapshots is None:
        snapshots = index.rows().withColumn("slot", F.lit("current"))
    return snapshots.select("slot", sheet_label().alias("sheet"), *columns)
