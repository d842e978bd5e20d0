"""Data quality queries for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators import audits, duplicates, sketches
from stockframe.operators.runs import RunIndex, get_latest_run, list_run_times
from stockframe.sinks.snapshots import SnapshotStore
from stockframe.sources.tables import read_table
from stockframe.storage import new_scratch_path


def _read_latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_run(read_table(spark, data_dir, "assortment"))


def duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes shared by multiple report rows, which can cause false stock changes in the diff."""
    return audits.duplicate_codes(read_table(spark, data_dir, "assortment"))


def barcode_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a barcode-to-item lookup that flags invalid EAN-13 values and shared barcodes."""
    return audits.barcode_index(_read_latest_items(spark, data_dir))


def variant_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants that would have no path in the report, and products with an incorrect variant count."""
    return audits.variant_link_audit(_read_latest_items(spark, data_dir))


def serial_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose serial numbers do not match their stock, are duplicated, or are shared with other items."""
    return audits.serial_audit(_read_latest_items(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-stock items with missing or zero prices, or a wholesale price above the retail price."""
    return audits.price_gaps(_read_latest_items(spark, data_dir))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and empty values in the fields required by the reports, per run and item type."""
    return audits.profile_fields(read_table(spark, data_dir, "assortment"))


def similar_product_names(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Find pairs of likely duplicate products by name similarity."""
    return duplicates.find_similar_product_names(
        _read_latest_items(spark, data_dir), exact=exact
    )


def similar_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with near-duplicate names for cleanup, listing each product once."""
    return duplicates.group_similar_names(_read_latest_items(spark, data_dir))


def duplicate_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items linked directly or transitively by shared codes or barcodes."""
    return duplicates.cluster_duplicate_items(_read_latest_items(spark, data_dir))


def approx_run_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of items, codes and serial numbers.

    A small sketch is stored for each run. Later calls with the same ``output_dir`` count the rows
    in each run and build sketches only for runs that are new or whose row count has changed.
    """
    items = read_table(spark, data_dir, "assortment")
    store = SnapshotStore(spark, output_dir or new_scratch_path(spark, "run-sketches"))
    if store.runs():
        row_counts = items.groupBy("run_ts").count()
        items = RunIndex(items).rows(
            *list_run_times(
                row_counts.subtract(store.read().select("run_ts", "row_count"))
            )
        )
    store.backfill(sketches.build_run_sketches(items))
    return sketches.estimate_run_cardinality(store.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per price type and run, to help detect bulk repricing or unit errors."""
    return sketches.estimate_price_quantiles(read_table(spark, data_dir, "assortment"))
