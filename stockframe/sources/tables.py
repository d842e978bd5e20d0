"""Readers for the input tables, stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators.runs import list_finished_run_times
from stockframe.schemas import TABLES
from stockframe.sinks.parts import ManifestTable
from stockframe.storage import Files

# These tables are not versioned by run: each pull is a full refresh.
MASTER_TABLES = ("item_details", "folders")


def master_store(spark: SparkSession, data_dir: str, name: str) -> ManifestTable:
    """Return the store for a master table's latest snapshot, which takes precedence over the plain table."""
    return ManifestTable(spark, f"{data_dir}/{name}.pulled")


def _read_master_snapshot(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    return master_store(spark, data_dir, name).read() if name in MASTER_TABLES else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from a single file or a directory partitioned by ``run_ts``."""
    return _read_master_snapshot(spark, data_dir, name) or spark.read.schema(
        TABLES[name]
    ).parquet(f"{data_dir}/{name}.parquet")


def read_table_if_exists(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    if Files(spark, data_dir).exists(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    return _read_master_snapshot(spark, data_dir, name)


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, by_arrival: bool = False
) -> tuple[DataFrame, list[datetime]]:
    """Return the ``assortment`` or ``stock_rows`` table and the timestamps of its finished runs."""
    feed_df = read_table(spark, data_dir, feed)
    markers = read_table(spark, data_dir, "run_markers")
    return feed_df, list_finished_run_times(feed_df, markers, feed, by_arrival)
