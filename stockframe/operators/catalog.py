"""Flatten nested items into catalog reports.

Items have a ``run_ts`` and a ``row_id`` of any orderable type that defines the source order.
Parents are looked up within a run, so many runs can be reported in one job.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions import links
from stockframe.functions.barcodes import format_ean13_list
from stockframe.functions.characteristics import (
    non_empty_values,
    first_characteristic,
    characteristic_by_name,
)
from stockframe.functions.columns import ColumnOrName, or_default
from stockframe.functions.prices import pivot_prices, retail_price
from stockframe.functions.times import parse_time
from stockframe.operators.relational import (
    concat_in_order,
    last_per_key,
    lookup,
    build_text_segments,
)

NO_VARIANT_VALUES = "No Category"
# Half the size limit of a spreadsheet cell.
SEGMENT_BYTES = 16 << 10
_STOCK_DEFAULTS = {"stock_days": 0.0, "stock": 0.0}
_ROW_BLOCK_BITS = 16


def filter_base_products(items: DataFrame) -> DataFrame:
    return items.where(links.is_base_product())


def filter_variants(items: DataFrame) -> DataFrame:
    return items.where(links.is_variant())


def in_stock(items: DataFrame) -> DataFrame:
    return items.where("stock > 0")


def project_items(
    items: DataFrame,
    *columns: ColumnOrName,
    defaults: Mapping[str, Any],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select ``columns`` unchanged, the fields in ``defaults`` with nulls filled, and the ``extra`` columns."""
    filled_columns = [
        or_default(name, value).alias(name) for name, value in defaults.items()
    ]
    extra_columns = [
        expression.alias(name) for name, expression in (extra or {}).items()
    ]
    return items.select(*columns, *filled_columns, *extra_columns)


def get_latest_per_id(items: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from the latest row per item and run. Pagination drift can produce duplicates."""
    return last_per_key(
        items.select("run_ts", "id", "row_id", *columns), ["run_ts", "id"]
    )


def get_latest_per_href(documents: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from the latest document per URL, with the URL as ``href``."""
    return last_per_key(documents.select(links.HREF, "row_id", *columns), "href")


def build_item_overview(items: DataFrame, *keys: str) -> DataFrame:
    """Summarise each item with ``keys``, its scalar fields, its parent id and its array sizes."""
    array_fields = {
        "price_count": "sale_prices",
        "barcode_count": "barcodes",
        "serial_count": "things",
    }
    return items.select(
        *keys,
        F.col("meta.type").alias("item_type"),
        "id",
        "name",
        "code",
        "path_name",
        "variants_count",
        "stock",
        or_default(links.href_id(links.PRODUCT_LINK), "").alias("parent_id"),
        parse_time("updated").alias("updated_at"),
        *(
            or_default(F.array_size(field), 0).alias(name)
            for name, field in array_fields.items()
        ),
    )


def select_reported_stock(items: DataFrame) -> DataFrame:
    """Return the catalog report's rows with only the columns a stock diff needs, which avoids any join."""
    reported = items.where(links.is_reported())
    return project_items(
        reported, "run_ts", "row_id", "id", "name", "code", defaults={"stock": 0.0}
    )


def inherit_parent_path(df: DataFrame, items: DataFrame) -> DataFrame:
    """Fill null ``path`` values from the base product in ``items`` that matches ``parent_id``.

    A variant whose parent is missing, or declares no variants, gets an empty path.
    """
    parents = get_latest_per_id(filter_base_products(items), "path_name").selectExpr(
        "run_ts", "id AS parent_id", "path_name AS parent_path"
    )
    return (
        lookup(df, parents, ["run_ts", "parent_id"], spread_by="row_id")
        .withColumn("path", F.expr("coalesce(path, parent_path, '')"))
        .drop("parent_id", "parent_path")
    )


def own_path() -> Column:
    """Return the item's own path, or null for a variant, which inherits its product's path."""
    return F.when(~links.is_variant(), F.col("path_name"))


def build_catalog_report(
    items: DataFrame,
    include_simple: bool = False,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one flat row per variant and base product, with path, category, stock, barcodes and prices.

    ``include_simple`` adds all other items. ``extra`` adds custom columns computed from the
    nested item. Arrays are flattened before the join, so only scalar values are shuffled.
    """
    flattened = project_items(
        items if include_simple else items.where(links.is_reported()),
        "run_ts",
        "row_id",
        "id",
        "name",
        "code",
        own_path().alias("path"),
        links.parent_id().alias("parent_id"),
        first_characteristic().alias("category"),
        format_ean13_list().alias("ean13"),
        *pivot_prices(),
        defaults=_STOCK_DEFAULTS,
        extra=extra,
    )
    return inherit_parent_path(flattened, items)


def resolve_parent_path(df: DataFrame, details: DataFrame) -> DataFrame:
    """Fill null ``path`` values from the detail record that matches ``parent_href``.

    Adds ``parent_found``. The path stays null if the detail record has none.
    """
    parents = get_latest_per_href(details, "path_name").selectExpr(
        "href AS parent_href", "path_name AS parent_path", "true AS parent_found"
    )
    resolved_columns = {
        "path": F.coalesce("path", "parent_path"),
        "parent_found": F.isnotnull("parent_found"),
    }
    joined = lookup(df, parents, "parent_href", spread_by="row_id")
    return joined.withColumns(resolved_columns).drop("parent_path")


def build_in_stock_report(items: DataFrame, details: DataFrame) -> DataFrame:
    """Return every in-stock item, of any type, with its named category and prices.

    ``reject_reason`` is set for variants whose parent has no detail record, and is null for valid rows.
    """
    flattened = project_items(
        in_stock(items),
        "run_ts",
        "row_id",
        "name",
        "code",
        own_path().alias("path"),
        links.is_variant().alias("is_variant"),
        links.parent_href().alias("parent_href"),
        characteristic_by_name().alias("category"),
        *pivot_prices(),
        defaults=_STOCK_DEFAULTS,
    )
    reject_reason = F.expr(
        "CASE WHEN is_variant AND NOT parent_found THEN 'parent_not_found' END"
    )
    resolved = resolve_parent_path(flattened, details)
    return resolved.withColumn("reject_reason", reject_reason).drop(
        "is_variant", "parent_found"
    )


def with_variant_values(
    products: DataFrame, details: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Add ``variant_count`` and ``variant_values`` to ``products``, joining on ``id``.

    The values of all the product's variants in ``details`` are concatenated in source order, keeping duplicates.
    For a small subset of products, pass their ids as ``only`` to avoid building strings for the rest.
    """
    variants = _format_variant_values(details)
    if only is not None:
        variants = lookup(variants, only.select("id").distinct(), "id", "left_semi")
    block_id = F.shiftright("row_id", _ROW_BLOCK_BITS)
    values_by_product = concat_in_order(
        variants, "id", "variant_values", "row_id", block_id, ", "
    )
    joined = lookup(
        products,
        values_by_product.withColumnRenamed("row_count", "variant_count"),
        "id",
    )
    return joined.fillna({"variant_count": 0, "variant_values": NO_VARIANT_VALUES})


def with_value_segments(
    products: DataFrame, details: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Like ``with_variant_values``, but scales to any variant count: one row per segment, with its ``byte_offset``."""
    segments = build_text_segments(
        _format_variant_values(details),
        "id",
        "variant_values",
        "row_id",
        ", ",
        segment_bytes,
    )
    matched = lookup(segments, products, "id", "inner")
    unmatched = lookup(products, segments.where("byte_offset = 0"), "id", "left_anti")
    combined = matched.unionByName(unmatched, allowMissingColumns=True).select(
        *products.columns, *segments.columns[1:]
    )
    return combined.fillna({"byte_offset": 0, "variant_values": NO_VARIANT_VALUES})


def _format_variant_values(details: DataFrame) -> DataFrame:
    """Return each variant's ``variant_values`` (null if it has none), keyed by its product's ``id``."""
    values = F.nullif(F.array_join(non_empty_values(), ", "), F.lit("")).alias(
        "variant_values"
    )
    return get_latest_per_href(details, links.parent_id().alias("id"), values).where(
        "id IS NOT NULL"
    )


def dedupe_items(items: DataFrame) -> DataFrame:
    """Return the latest row per item and run, with the number of ``copies`` and whether their stock differs."""
    has_conflict = (
        "count(stock) > 0 AND (count(stock) < count(*) OR min(stock) < max(stock))"
    )
    return (
        items.where("id IS NOT NULL")
        .groupBy("run_ts", "id")
        .agg(
            F.expr("max_by(struct(row_id, code, name, stock), row_id) AS last"),
            F.expr("count(*) AS copies"),
            F.expr(has_conflict).alias("stock_conflict"),
        )
        .select("run_ts", "id", "last.*", "copies", "stock_conflict")
    )


def aggregate_product_families(items: DataFrame) -> DataFrame:
    """Aggregate one run's variants by product: stock, reserves and retail price range."""
    quantity_columns = ["stock", "reserve", "in_transit"]
    latest_items = get_latest_per_id(
        items,
        links.parent_id().alias("product_id"),
        retail_price().alias("retail"),
        *quantity_columns,
    )
    totals = (
        latest_items.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("count_if(stock > 0) AS variants_in_stock"),
            *(F.sum(or_default(name, 0.0)).alias(name) for name in quantity_columns),
            F.expr("min(retail) AS min_retail"),
            F.expr("max(retail) AS max_retail"),
        )
    )
    product_names = get_latest_per_id(items, "name").selectExpr(
        "id AS product_id", "name AS product_name"
    )
    return lookup(totals, product_names, "product_id").select(
        "product_id", "product_name", *totals.columns[1:]
    )
