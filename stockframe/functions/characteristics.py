"""Expressions for characteristics, the name-value pairs that distinguish a product's variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column, or_default

# Name of the characteristic that holds an item's grade, shown as its category in reports.
CATEGORY = "Категория"


def first_characteristic(
    characteristics: ColumnOrName = "characteristics", default: str = "base"
) -> Column:
    """Return the value of the first characteristic, regardless of its name."""
    return or_default(F.get(column(characteristics)["value"], 0), default)


def characteristic_by_name(
    characteristics: ColumnOrName = "characteristics",
    name: str = CATEGORY,
    default: str = "base",
) -> Column:
    """Return the value of the first characteristic matching ``name``."""
    entries = column(characteristics)
    index = F.array_position(entries["name"], name).cast("int") - 1
    return or_default(F.get(entries["value"], index), default)


def non_empty_values(characteristics: ColumnOrName = "characteristics") -> Column:
    """Return all non-null, non-empty values, preserving order."""
    return F.filter(column(characteristics)["value"], lambda value: value != "")
