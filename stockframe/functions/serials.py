"""Expressions for the serial numbers of an item's units on hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName


def non_empty_serials(serials: ColumnOrName = "things") -> Column:
    """Return the non-null, non-empty serial numbers, including duplicates."""
    return F.filter(serials, lambda serial: serial != "")
