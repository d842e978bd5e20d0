"""Streaming jobs over API responses: item ingestion and API health monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.operators.relational import lookup, union_aligned
from stockframe.operators.scans import (
    summarize_fetch_health,
    aggregate_fetches_by_minute,
)
from stockframe.sinks.incremental import RunLog
from stockframe.sources import pages
from stockframe.streaming.base import StreamJob


class PageIngest(StreamJob):
    """Ingests each page's items exactly once, despite retries and duplicate deliveries.

    A receipt records which fetch a page was ingested from. Another fetch of that page is ingested
    only if it is an earlier one, and its receipt then supersedes the previously ingested items.
    """

    source = "page_fetches"
    settings = pages.LARGE_ROW_SETTINGS

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = RunLog(spark, f"{output_dir}/pages")

    def process(self, batch_df: DataFrame) -> None:
        parsed = pages.parse_responses(batch_df.where("status = 200"))
        responses = parsed.select(*pages.PAGE_KEY, "fetch_id", "good", "body", "texts")
        receipts = self.log.read("receipts", runs_of=batch_df)
        new_elements = pages.stage_accepted_elements(
            responses, pages.parse_elements, receipts, keep_unreadable=True
        )
        kind_expr = """CASE WHEN NOT good THEN 'unreadable'
                       WHEN page_index < 0 THEN 'receipts'
                       WHEN valid THEN 'items'
                       ELSE 'rejects' END"""
        self.log.append(new_elements.rows.withColumn("kind", F.expr(kind_expr)))
        new_elements.release()

    def result(self) -> DataFrame | None:
        """Return the valid items from each page's accepted fetch."""
        stored = self._of_accepted_fetches("items")
        return None if stored is None else pages.valid_items(stored)

    def rejects(self) -> DataFrame | None:
        """Return the invalid elements from the accepted fetches, with their reject reason."""
        stored = self._of_accepted_fetches("rejects")
        return None if stored is None else pages.rejected_elements(stored)

    def unreadable_bodies(self) -> DataFrame | None:
        """Return the HTTP 200 responses whose body is not a complete JSON object."""
        stored = self.log.read("unreadable")
        return (
            None
            if stored is None
            else stored.select(*pages.PAGE_KEY, "fetch_id", "body").distinct()
        )

    def _of_accepted_fetches(self, kind: str) -> DataFrame | None:
        rows = self.log.read(kind)
        receipts = self.log.read("receipts")
        if rows is None:
            return None
        accepted = receipts.groupBy(*pages.PAGE_KEY).agg(
            F.expr("min(fetch_id) AS accepted_id")
        )
        superseded = receipts.join(accepted, pages.PAGE_KEY).where(
            "fetch_id > accepted_id"
        )
        return rows.join(superseded.select("fetch_id"), "fetch_id", "left_anti")


class FetchHealth(StreamJob):
    """Aggregates requests, throttling, failures and latency per minute, deduplicated by ``fetch_id``."""

    source = "page_fetches"
    ignores = ("body",)
    settings = pages.LARGE_ROW_SETTINGS

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = RunLog(spark, f"{output_dir}/health")

    def process(self, batch_df: DataFrame) -> None:
        new_fetches = batch_df.dropDuplicates(["fetch_id"])
        processed_fetches = self.log.read(
            "counted", runs_of=batch_df, id_column="fetch_id"
        )
        if processed_fetches is not None:
            new_fetches = lookup(
                new_fetches,
                processed_fetches.select("fetch_id"),
                "fetch_id",
                "left_anti",
            )
        self.log.append(
            union_aligned(
                aggregate_fetches_by_minute(new_fetches).withColumn(
                    "kind", F.lit("minutes")
                ),
                new_fetches.selectExpr("run_ts", "fetch_id", "'counted' AS kind"),
            )
        )

    def result(self) -> DataFrame | None:
        minute_totals = self.log.read("minutes")
        return None if minute_totals is None else summarize_fetch_health(minute_totals)
