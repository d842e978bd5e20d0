"""Expressions for tokenizing item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, or_default


def distinct_words(name: ColumnOrName) -> Column:
    """Return the distinct lowercase tokens, split on ASCII whitespace. No other normalization is applied."""
    return F.array_distinct(F.array_remove(F.split(F.lower(name), r"\s+"), ""))


def extract_terms(text: ColumnOrName) -> Column:
    """Extract distinct lowercase alphanumeric tokens as model features. Null text yields an empty array."""
    lowered = F.lower(or_default(text, ""))
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), 0))
