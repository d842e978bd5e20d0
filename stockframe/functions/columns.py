"""Shared helpers for building column expressions."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it no longer collides with a column in any of ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def or_default(value: ColumnOrName, default: Any) -> Column:
    """Replace null with ``default``. Empty strings are preserved."""
    return F.coalesce(value, F.lit(default))


def decode(value: ColumnOrName, mapping: dict[str, str]) -> Column:
    """Look up ``value`` in a small mapping, returning null if there is no match."""
    result = F.lit(None).cast("string")
    for key, mapped_value in mapping.items():
        result = F.when(column(value) == key, mapped_value).otherwise(result)
    return result
