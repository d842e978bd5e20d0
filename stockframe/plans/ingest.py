"""Validation queries for raw input: pages, scans, runs and the saved baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stockframe.jobs import landing
from stockframe.operators import audits, catalog, scans
from stockframe.schemas import TABLES
from stockframe.sinks.parts import ManifestTable
from stockframe.sources.baseline import check_baseline_lines, get_malformed_lines
from stockframe.sources.pages import stage_large_rows
from stockframe.sources.tables import read_table, read_table_if_exists
from stockframe.storage import new_scratch_path

logger = logging.getLogger(__name__)


def quarantine_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the valid page elements and return the rejected ones with their location and reject reason."""
    fetches = read_table(spark, data_dir, "page_fetches")
    _, rejects = landing.land_pages(
        fetches, output_dir or new_scratch_path(spark, "landing")
    )
    return rejects


def scan_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's outcome under the retry policy, with its attempt count and wait time."""
    return stage_large_rows(
        scans.compute_retry_outcomes(read_table(spark, data_dir, "page_fetches"))
    ).rows


def scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scan against its declared size, so that a partial read is not mistaken for the full catalog."""
    return scans.check_scan_completeness(read_table(spark, data_dir, "page_fetches"))


def read_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the saved baseline line by line, keeping codes as strings. Malformed lines are quarantined.

    A missing baseline is read as empty, but is logged and flagged as ``first_run`` in the quarantine notes.
    """
    lines = read_table_if_exists(spark, data_dir, "baseline_lines")
    if is_first_run := lines is None:
        logger.info("There is no baseline in %s, so this is a first run.", data_dir)
        lines = spark.createDataFrame([], TABLES["baseline_lines"]).limit(0)
    validated = check_baseline_lines(lines)
    quarantine = ManifestTable(
        spark, output_dir or new_scratch_path(spark, "quarantine")
    )
    quarantine.put(
        "baseline", get_malformed_lines(validated), notes={"first_run": is_first_run}
    )
    return validated.drop("line")


def dedupe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items within each run, removing duplicates caused by pagination drift."""
    return catalog.dedupe_items(read_table(spark, data_dir, "assortment"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per run with counts of fetched, reported and silently dropped rows."""
    markers = read_table(spark, data_dir, "run_markers")
    return audits.run_counts(read_table(spark, data_dir, "assortment"), markers)
