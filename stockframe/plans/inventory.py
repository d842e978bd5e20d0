"""Queries over the stock report: inventory valuation, ageing and movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators import stock, stock_history, value_classes
from stockframe.operators.relational import split_rejects
from stockframe.operators.runs import filter_last_two_runs, get_latest_run, filter_runs
from stockframe.sources.tables import read_feed, read_table


def _read_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_run(read_table(spark, data_dir, "stock_rows"))


def stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock report with each item's folder path, category and prices, without publishing it."""
    details = stock.get_latest_item_details(read_table(spark, data_dir, "item_details"))
    report, _ = split_rejects(
        stock.build_stock_report(_read_latest_stock(spark, data_dir), details)
    )
    return report


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the stock on hand at each of the four prices, by root folder and category, with subtotals."""
    details = read_table(spark, data_dir, "item_details")
    return stock.inventory_value(_read_latest_stock(spark, data_dir), details)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock on hand into age bands for each folder path."""
    return stock.stock_ageing(_read_latest_stock(spark, data_dir))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock discrepancies between the item list and the stock report."""
    items = get_latest_run(read_table(spark, data_dir, "assortment"))
    return stock.reconcile_stock(items, _read_latest_stock(spark, data_dir))


def top_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest stock increases and decreases per root folder since the previous run."""
    return stock.top_stock_changes(
        filter_last_two_runs(read_table(spark, data_dir, "stock_rows"))
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's inflow, outflow and days of cover, which also identifies dead stock."""
    return stock_history.stock_movements(read_table(spark, data_dir, "stock_rows"))


def outflow_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each item's outflow at point-in-time retail prices and assign an ABC class by that value."""
    stock_rows, items = (
        filter_runs(*read_feed(spark, data_dir, feed))
        for feed in ("stock_rows", "assortment")
    )
    return value_classes.with_value_classes(
        value_classes.compute_outflow_values(stock_rows, items), "outflow_value"
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's stockout periods and whether it was restocked."""
    return stock_history.stockout_spells(*read_feed(spark, data_dir, "stock_rows"))


def daily_stock_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per folder path for every calendar day, filling in days without a completed run."""
    return stock_history.daily_stock_by_path(*read_feed(spark, data_dir, "stock_rows"))


def stock_pattern_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment items by stock movement pattern, such as steady sellers, slow movers and dead stock."""
    return stock_history.classify_stock_patterns(
        *read_feed(spark, data_dir, "stock_rows")
    )
