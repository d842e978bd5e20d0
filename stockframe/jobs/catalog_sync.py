"""Catalog sync: build a run's report, diff it against the baseline, and publish it.

The output directory holds the current and previous runs as ``reports`` (with change highlights) and as a
human-readable CSV ``sheet``, plus the ``baseline`` and each run's ``quarantine`` records and ``audit`` row.
The baseline is saved last, so it serves as the run's commit marker.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.links import is_reported
from stockframe.functions.times import time_literal
from stockframe.layout import SYNC_HEADERS, apply_report_layout, with_headers
from stockframe.operators.catalog import build_catalog_report
from stockframe.operators.diff import (
    DISAPPEARED,
    with_change_highlight,
    find_disappeared_rows,
    diff_snapshots,
)
from stockframe.operators.relational import union_aligned
from stockframe.operators.runs import filter_runs
from stockframe.operators.scans import find_missing_pages
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.sinks.sql_table import point_table_at
from stockframe.sources import pages
from stockframe.sources.baseline import (
    BASELINE_COLUMNS,
    get_baseline_entries,
    get_malformed_lines,
)
from stockframe.storage import run_in_parallel

PRODUCTS_TABLE = "products"

logger = logging.getLogger(__name__)


class CatalogSync:
    """Run the catalog sync steps and manage the state persisted between runs.

    ``table`` names an SQL table to keep in sync with the current report. ``initial_baseline_df`` is used
    for comparison until the sync has saved its own baseline.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        table: str | None = None,
        initial_baseline_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.reports = SnapshotStore(spark, f"{output_dir}/reports", keep=2)
        self.sheet = SnapshotStore(
            spark, f"{output_dir}/sheet", keep=2, file_format="csv"
        )
        self.baselines = BaselineStore(
            spark, f"{output_dir}/baseline", initial_baseline_df
        )
        self.table = table

    def run(self, items_df: DataFrame, run_ts: datetime) -> bool:
        """Sync one run of typed items. Returns False if it is empty or not newer than the last published run."""
        if not self.is_due(run_ts):
            return False
        run_df = filter_runs(items_df, [run_ts])
        if run_df.isEmpty():
            logger.warning(
                "The run of %s fetched nothing and is not published.", run_ts
            )
            return False
        self.publish(build_catalog_report(run_df), run_ts)
        self.finish(run_ts)
        return True

    def is_due(self, run_ts: datetime) -> bool:
        """Return whether a run is newer than all published runs, first completing any interrupted run."""
        last_published_ts = max(self.reports.runs(), default=None)
        if (
            last_published_ts is not None
            and last_published_ts != self.baselines.latest_run()
        ):
            logger.info("Finishing the interrupted run of %s.", last_published_ts)
            self.finish(last_published_ts)
        return last_published_ts is None or run_ts > last_published_ts

    def publish(self, report_df: DataFrame, run_ts: datetime) -> None:
        """Publish the report with change labels and blank review columns, retaining the previous report."""
        labelled_df = diff_snapshots(
            report_df, self.baselines.load(run_ts), with_disappeared=False
        )
        self.reports.publish(
            run_ts, with_change_highlight(apply_report_layout(labelled_df))
        )

    def finish(self, run_ts: datetime) -> None:
        """Update the sheet and SQL table from a published report, then save the baseline last."""
        report_df = self.reports.read([run_ts])
        tasks = [
            lambda: self.sheet.publish(run_ts, with_headers(report_df, SYNC_HEADERS))
        ]
        if self.table:
            tasks.append(
                lambda: point_table_at(
                    self.spark, self.table, self.reports.location(run_ts)
                )
            )
        run_in_parallel(self.spark, tasks)
        self.baselines.save(run_ts, report_df)

    def changes(self, run_ts: datetime) -> DataFrame:
        """Return the current report plus the rows that disappeared since its baseline.

        Those rows come from the previous report if available, as CSV cannot distinguish an empty code from null.
        """
        report_df = self.reports.read([run_ts])
        previous_df = self.reports.latest(before=run_ts)
        baseline_df = (
            self.baselines.load(run_ts)
            if previous_df is None
            else previous_df.select(*BASELINE_COLUMNS)
        )
        if baseline_df is None:
            return report_df
        disappeared_df = find_disappeared_rows(report_df, baseline_df).withColumn(
            "change", F.lit(DISAPPEARED)
        )
        return union_aligned(report_df, with_change_highlight(disappeared_df))


def sync_catalog(
    fetches_df: DataFrame,
    output_dir: str,
    run_ts: datetime,
    baseline_lines_df: DataFrame | None = None,
    table: str | None = PRODUCTS_TABLE,
) -> DataFrame:
    """Sync one run from its raw API pages, and return its diff with highlight colours.

    ``baseline_lines_df`` holds the validated lines of the initial baseline CSV. A run that is empty or
    is missing a page is diffed but not published, since it would report active items as disappeared.
    Rerunning the latest run is idempotent.
    """
    spark = fetches_df.sparkSession
    initial_baseline_df = (
        None if baseline_lines_df is None else get_baseline_entries(baseline_lines_df)
    )
    sync = CatalogSync(spark, output_dir, table, initial_baseline_df)

    def write_snapshot(name: str, df: DataFrame) -> None:
        SnapshotStore(spark, f"{output_dir}/{name}").publish(run_ts, df)

    parsed = pages.parse_fetches(filter_runs(fetches_df, [run_ts]))
    source_order = F.struct("scan_id", "page_offset", "page_index")
    items_df = pages.valid_items(parsed.rows).withColumn("row_id", source_order)
    report_df = build_catalog_report(items_df).drop("row_id")

    elements_df = parsed.rows.where("page_index >= 0").select("valid", "item.*")
    is_valid = F.col("valid")
    tasks = [
        elements_df.select(
            F.count("*"), F.count_if(~is_valid), F.count_if(is_valid & is_reported())
        ).first,
        find_missing_pages(parsed.rows.where("page_index < 0")).count,
        lambda: write_snapshot(
            "quarantine/items", pages.rejected_elements(parsed.rows)
        ),
    ]
    if baseline_lines_df is not None:
        tasks.append(
            lambda: write_snapshot(
                "quarantine/baseline", get_malformed_lines(baseline_lines_df)
            )
        )
    (fetched, rejected, produced), pages_lost, *_ = run_in_parallel(spark, tasks)
    publishable = not pages_lost and fetched > rejected
    counts = {
        "rows_fetched": fetched,
        "rows_rejected": rejected,
        "rows_produced": produced,
        "pages_lost": pages_lost,
    }
    write_snapshot("audit", _build_audit_row(spark, run_ts, counts, publishable))

    if not publishable:
        logger.warning(
            "The run of %s is empty or incomplete and is not published: %s",
            run_ts,
            counts,
        )
    elif sync.is_due(run_ts):
        sync.publish(report_df, run_ts)
        sync.finish(run_ts)
    if sync.baselines.latest_run() == run_ts:
        parsed.release()
        return sync.changes(run_ts)
    return with_change_highlight(
        diff_snapshots(apply_report_layout(report_df), sync.baselines.load(run_ts))
    )


def _build_audit_row(
    spark: SparkSession, run_ts: datetime, counts: dict[str, int], publishable: bool
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        time_literal(run_ts).alias("run_ts"),
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        F.lit(publishable).alias("publishable"),
    )
