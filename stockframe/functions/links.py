"""Expressions for document links (hrefs) and item types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName

HREF = "meta.href"
FOLDER_LINK = "product_folder.meta.href"
PRODUCT_LINK = "product.meta.href"


def href_id(href: ColumnOrName) -> Column:
    """Extract the trailing id from an href. A null href yields a null id, which never matches in a join."""
    return F.substring_index(href, "/", -1)


def strip_query_string(href: ColumnOrName) -> Column:
    """Remove the query string, which the stock report appends to every item href."""
    return F.substring_index(href, "?", 1)


def is_variant() -> Column:
    return F.expr("meta.type <=> 'variant'")


def is_base_product() -> Column:
    """Return whether the item is a product that declares variants."""
    return F.expr("variants_count IS NOT NULL AND variants_count > 0")


def is_reported() -> Column:
    """Return whether the item belongs in the catalog report. Products without variants are excluded."""
    return is_variant() | is_base_product()


def parent_href() -> Column:
    """Return the href of a variant's parent product, or null for other items."""
    return F.when(is_variant(), F.col(PRODUCT_LINK))


def parent_id() -> Column:
    """Return the id of a variant's parent product, or null for other items."""
    return href_id(parent_href())
