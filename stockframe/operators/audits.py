"""Data-quality checks on the item list, for issues that would make a report or a diff misleading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stockframe.functions import links
from stockframe.functions.barcodes import EAN13, barcode_entries, ean13_status
from stockframe.functions.prices import price_map
from stockframe.functions.serials import non_empty_serials
from stockframe.operators.catalog import (
    in_stock,
    get_latest_per_id,
    select_reported_stock,
)
from stockframe.operators.relational import lookup

PROFILED_FIELDS = (
    "id",
    "name",
    "code",
    "path_name",
    "characteristics",
    "sale_prices",
    "barcodes",
    "stock",
    "stock_days",
)


def run_counts(
    items: DataFrame, markers: DataFrame, feed: str = "assortment"
) -> DataFrame:
    """Count the fetched, reported and excluded rows per run, and flag whether the run is publishable."""
    counts = items.groupBy("run_ts").agg(
        F.expr("count(*) AS rows_fetched"),
        F.count_if(links.is_base_product()).alias("base_products"),
        F.count_if(links.is_variant()).alias("variants"),
        F.count_if(links.is_reported()).alias("rows_reported"),
        F.count_if(~links.is_reported()).alias("rows_left_out"),
        F.expr("count_if(stock > 0) AS in_stock"),
        F.expr("count(DISTINCT id) AS distinct_ids"),
    )
    marked_runs = (
        markers.where(F.col("feed") == feed)
        .selectExpr("run_ts", "true AS marked")
        .distinct()
    )
    runs = marked_runs.join(counts, "run_ts", "full").fillna(0).fillna(False)
    return runs.withColumn("publishable", F.expr("marked AND rows_fetched > 0"))


def duplicate_codes(items: DataFrame) -> DataFrame:
    """Find codes shared by several report rows in a run. If their stock differs, they always appear changed."""
    return (
        select_reported_stock(items)
        .where("code != ''")
        .groupBy("run_ts", "code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT id) AS distinct_ids"),
            F.expr("min(stock) AS min_stock"),
            F.expr("max(stock) AS max_stock"),
        )
        .where("row_count > 1")
        .withColumn("always_changed", F.expr("min_stock != max_stock"))
    )


def barcode_index(items: DataFrame) -> DataFrame:
    """Build a barcode-to-item index for one run, with each barcode's item count and EAN-13 validation status."""
    entries = get_latest_per_id(items, "barcodes").select(
        "id", F.inline(barcode_entries()).alias("kind", "barcode")
    )
    duplicates = entries.groupBy("kind", "barcode").count().where("count > 1")
    status = F.when(F.col("kind") == EAN13, ean13_status("barcode")).otherwise(
        "unchecked"
    )
    return lookup(entries, duplicates, ["kind", "barcode"]).select(
        "kind",
        "barcode",
        "id",
        F.expr("coalesce(count, 1) AS holders"),
        status.alias("status"),
    )


def variant_link_audit(items: DataFrame) -> DataFrame:
    """Find one run's variants with no valid parent to inherit a path from, and products with a wrong variant count."""
    latest_items = get_latest_per_id(
        items,
        "code",
        links.is_variant().alias("is_variant"),
        links.parent_id().alias("parent_id"),
        F.expr("bigint(coalesce(variants_count, 0)) AS declared_count"),
    )
    variants = latest_items.where("is_variant").select("id", "code", "parent_id")
    parents = latest_items.selectExpr(
        "id AS parent_id", "declared_count > 0 AS is_base"
    )
    link_problem = """CASE WHEN parent_id IS NULL THEN 'no_link'
                           WHEN is_base IS NULL THEN 'parent_missing'
                           WHEN NOT is_base THEN 'parent_not_base' END AS problem"""
    invalid_links = (
        lookup(variants, parents, "parent_id", spread_by="id")
        .selectExpr("id", "code", link_problem, "parent_id")
        .where("problem IS NOT NULL")
    )
    variant_counts = variants.groupBy(F.col("parent_id").alias("id")).agg(
        F.expr("count(*) AS found_count")
    )
    count_mismatches = (
        latest_items.where("NOT is_variant")
        .join(variant_counts, "id", "left")
        .fillna({"found_count": 0})
        .where("declared_count != found_count")
        .selectExpr(
            "id", "code", "'count_differs' AS problem", "declared_count", "found_count"
        )
    )
    return invalid_links.unionByName(count_mismatches, allowMissingColumns=True)


def serial_audit(items: DataFrame) -> DataFrame:
    """Find one run's tracked items whose serials mismatch their stock, are duplicated or appear on other items."""
    tracked_items = (
        get_latest_per_id(items, "code", "stock", non_empty_serials().alias("serials"))
        .where("serials IS NOT NULL")
        .withColumn("unique_serials", F.array_distinct("serials"))
    )
    item_serials = tracked_items.select(
        "id", F.explode("unique_serials").alias("serial")
    )
    shared_serials = item_serials.groupBy("serial").count().where("count > 1")
    shared_per_item = (
        lookup(item_serials, shared_serials, "serial", "left_semi")
        .groupBy("id")
        .count()
    )
    return (
        tracked_items.join(shared_per_item, "id", "left")
        .selectExpr(
            "id",
            "code",
            "coalesce(stock, 0) AS stock",
            "bigint(size(serials)) AS listed",
            "bigint(size(unique_serials)) AS distinct_serials",
            "coalesce(count, 0) AS shared_serials",
        )
        .where(
            "distinct_serials != stock OR listed != distinct_serials OR shared_serials > 0"
        )
    )


def price_gaps(items: DataFrame) -> DataFrame:
    """Find missing or non-positive prices, and wholesale prices above retail, among one run's in-stock items."""
    problem = """CASE WHEN price IS NULL THEN 'missing'
                      WHEN price <= 0 THEN 'not_positive'
                      WHEN endswith(price_type, 'wholesale') AND price_retail > 0
                           AND price > price_retail THEN 'above_retail' END AS problem"""
    return (
        in_stock(get_latest_per_id(items, "code", "stock", price_map().alias("prices")))
        .selectExpr(
            "*",
            "prices['retail'] AS price_retail",
            "explode(prices) AS (price_type, price)",
        )
        .selectExpr(
            "id", "code", "stock", "price_type", "price", "price_retail", problem
        )
        .where("problem IS NOT NULL")
    )


def profile_fields(
    items: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Count null and empty values per run, item type and field, profiling all fields in a single pass."""

    def is_empty(field: str) -> str:
        data_type = items.schema[field].dataType
        if isinstance(data_type, ArrayType):
            return f"size({field}) = 0"
        return f"{field} = ''" if isinstance(data_type, StringType) else "false"

    counters = [
        F.expr(
            f"struct('{field}' AS field, count(*) AS row_count,"
            f" count_if({field} IS NULL) AS null_count, count_if({is_empty(field)}) AS empty_count)"
        )
        for field in fields
    ]
    return (
        items.groupBy("run_ts", F.expr("coalesce(meta.type, '') AS item_type"))
        .agg(F.array(*counters).alias("counters"))
        .select("run_ts", "item_type", F.inline("counters"))
        .withColumn(
            "filled_share", F.expr("(row_count - null_count - empty_count) / row_count")
        )
    )
