"""Flattened views of the latest catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.functions import links
from stockframe.functions.columns import or_default
from stockframe.functions.prices import first_price, pivot_prices
from stockframe.operators import catalog, placement
from stockframe.operators.relational import split_rejects
from stockframe.operators.runs import get_latest_run
from stockframe.sources.tables import read_table


def _read_latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_run(read_table(spark, data_dir, "assortment"))


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants and base products with their path, barcodes and prices, without publishing the report."""
    return catalog.build_catalog_report(_read_latest_items(spark, data_dir))


def in_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock items with their parent's path, their category and their prices."""
    details = read_table(spark, data_dir, "item_details")
    report, _ = split_rejects(
        catalog.build_in_stock_report(_read_latest_items(spark, data_dir), details)
    )
    return report.drop("parent_href")


def base_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that declare variants."""
    products = catalog.filter_base_products(_read_latest_items(spark, data_dir))
    return products.select(
        "row_id", "id", "code", "name", "path_name", "variants_count"
    )


def variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant with its parent product id."""
    parent_id = links.parent_id().alias("parent_id")
    return catalog.filter_variants(_read_latest_items(spark, data_dir)).select(
        "row_id", "id", "code", "name", parent_id
    )


def in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock items with their reserved and in-transit quantities."""
    on_hand = catalog.in_stock(_read_latest_items(spark, data_dir))
    return on_hand.select(
        "row_id", "id", "code", "name", "stock", "reserve", "in_transit"
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its first price and one column per reported price type."""
    prices = [first_price().alias("first_price"), *pivot_prices()]
    return _read_latest_items(spark, data_dir).select("row_id", "id", "code", *prices)


def cluster_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all catalog items for printing, grouped by path, with paths in order of first appearance."""
    category = or_default("path_name", "Unknown").alias("category")
    return placement.cluster_by_category(
        _read_latest_items(spark, data_dir).select("row_id", category, "code", "name")
    )


def variant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with the characteristic values of all its variants, in source order."""
    details = read_table(spark, data_dir, "item_details")
    products = catalog.get_latest_per_href(details, "meta.type", "id", "name").where(
        "type = 'product'"
    )
    enriched = catalog.with_variant_values(products, details)
    return enriched.select("href", "id", "name", "variant_count", "variant_values")


def variant_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's variant values in segments that fit a spreadsheet cell, regardless of variant count."""
    details = read_table(spark, data_dir, "item_details")
    products = catalog.get_latest_per_href(details, "meta.type", "id").where(
        "type = 'product'"
    )
    return catalog.with_value_segments(products.select("href", "id"), details)


def product_family_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up variant stock, reserved and in-transit quantities, and retail prices to the parent product."""
    return catalog.aggregate_product_families(_read_latest_items(spark, data_dir))
