"""Timestamp expressions. ERP timestamps have no time zone, and nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column

SECONDS_PER_DAY = 86_400


def time_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal that Spark can push down to prune partitions and row groups."""
    return F.expr(
        f"timestamp_ntz'{moment.isoformat()}'"
        if moment
        else "cast(NULL AS timestamp_ntz)"
    )


def parse_time(text: ColumnOrName) -> Column:
    """A real time written like ``2025-01-31 09:05:00.123``; anything else is null."""
    well_formed = column(text).rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"
    )
    return F.when(well_formed, column(text).try_cast("timestamp_ntz"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(20,6)").cast(
        "double"
    ) / SECONDS_PER_DAY


def export_label(prefix: Column, moment: ColumnOrName) -> Column:
    """``<prefix>_2025-01-31_09-05-00``."""
    return F.concat(
        prefix, F.lit("_"), F.translate(_format_to_seconds(moment), " :", "_-")
    )


def sheet_label(moment: ColumnOrName = "run_ts") -> Column:
    """Format a sheet label such as ``Export_20250131_090500``."""
    return F.concat(
        F.lit("Export_"), F.translate(_format_to_seconds(moment), " -:", "_")
    )


def _format_to_seconds(moment: ColumnOrName) -> Column:
    # Avoid date_format: it converts via the session time zone and shifts timestamps that fall in a DST gap.
    return F.substring(column(moment).cast("string"), 1, 19)
