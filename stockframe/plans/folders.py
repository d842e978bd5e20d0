"""Queries over the folder hierarchy and the items assigned to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators import hierarchy, placement, subtrees
from stockframe.operators.runs import filter_last_two_runs, get_latest_run
from stockframe.sources.tables import read_table


def _read_folder_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.build_folder_nodes(read_table(spark, data_dir, "folders"))


def child_folders(
    spark: SparkSession, data_dir: str, parent: str | None = None
) -> DataFrame:
    """Return the direct children of ``parent``, or the root folders by default."""
    return hierarchy.get_child_folders(_read_folder_nodes(spark, data_dir), parent)


def folder_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group folders by parent in source order, with the roots in a separate group."""
    return hierarchy.summarize_folder_children(_read_folder_nodes(spark, data_dir))


def folder_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants of each folder, at any depth."""
    return hierarchy.get_folder_descendants(_read_folder_nodes(spark, data_dir))


def folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder tree with depth, full path and display order, as shown in a folder picker."""
    return hierarchy.build_folder_tree(_read_folder_nodes(spark, data_dir))


def folder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's preorder position and the position range of its subtree."""
    return subtrees.build_folder_intervals(_read_folder_nodes(spark, data_dir))


def folder_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that are unreachable from any root, along with the missing parent or cycle responsible."""
    return hierarchy.find_unreachable_folders(_read_folder_nodes(spark, data_dir))


def items_in_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's items covered by each export request, with each item's folder."""
    items = get_latest_run(read_table(spark, data_dir, "assortment"))
    requests = read_table(spark, data_dir, "export_requests")
    covered_items = placement.get_items_in_folders(
        items, _read_folder_nodes(spark, data_dir), requests, "id"
    )
    return covered_items.select("request_id", "row_id", "id", "folder_href")


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export requests covering each item in the latest run, to detect overlaps and gaps."""
    items = get_latest_run(read_table(spark, data_dir, "assortment"))
    requests = read_table(spark, data_dir, "export_requests")
    coverage = placement.compute_request_coverage(
        items, _read_folder_nodes(spark, data_dir), requests, "id", "code"
    )
    return coverage.select("row_id", "id", "code", "requests")


def folder_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest run's item counts and stock over each folder's subtree."""
    items = get_latest_run(read_table(spark, data_dir, "assortment"))
    return placement.folder_stock_rollup(items, _read_folder_nodes(spark, data_dir))


def folder_change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up added items, removed items and stock changes since the previous run over each subtree."""
    items = filter_last_two_runs(read_table(spark, data_dir, "assortment"))
    return placement.folder_change_rollup(items, _read_folder_nodes(spark, data_dir))


def folder_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item counts and stock moved into, out of or within each subtree since the previous run."""
    items = filter_last_two_runs(read_table(spark, data_dir, "assortment"))
    return placement.compute_folder_transfers(
        items, _read_folder_nodes(spark, data_dir)
    )


def stale_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items in the latest run whose stored path does not match the folder tree."""
    items = get_latest_run(read_table(spark, data_dir, "assortment"))
    return placement.stale_paths(items, _read_folder_nodes(spark, data_dir))
