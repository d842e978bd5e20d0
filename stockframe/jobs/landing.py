"""Ingest raw input into typed tables, quarantining records that fail to parse for later repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.sinks.snapshots import SnapshotStore
from stockframe.sources import pages
from stockframe.storage import run_in_parallel


def land_pages(fetches: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the valid ``items`` and the ``rejects`` of every run in ``fetches``, and return both.

    Each table has one snapshot per run, and reprocessing a run overwrites only that snapshot. Items keep
    all their nested fields and their scan position. Response bodies are read and parsed only once.
    """
    spark = fetches.sparkSession
    parsed = pages.parse_fetches(fetches, runs=F.collect_set("run_ts"))
    items_df = pages.valid_items(parsed.rows)
    rejects_df = pages.rejected_elements(parsed.rows)
    runs = parsed.totals["runs"]
    if not runs:
        return items_df, rejects_df

    def write_snapshots(table_name: str, df: DataFrame) -> DataFrame:
        store = SnapshotStore(spark, f"{output_dir}/{table_name}")
        return store.read(store.backfill(df, at_least=runs))

    stored_dfs = run_in_parallel(
        spark,
        [
            lambda: write_snapshots("items", items_df),
            lambda: write_snapshots("rejects", rejects_df),
        ],
    )
    parsed.release()
    return tuple(stored_dfs)
