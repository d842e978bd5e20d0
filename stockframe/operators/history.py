"""Item change history across runs: versions, fields, prices, codes and serial numbers.

Window functions here operate on one row per item and run, so partition size is bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.functions.links import FOLDER_LINK
from stockframe.functions.prices import PRICE_TYPES, pivot_prices
from stockframe.functions.serials import non_empty_serials
from stockframe.functions.times import time_literal
from stockframe.operators.catalog import get_latest_per_id, select_reported_stock
from stockframe.operators.diff import find_disappeared_rows
from stockframe.operators.relational import concat_in_order, lookup, build_text_segments
from stockframe.operators.runs import with_run_sequence
from stockframe.storage import stage

VERSIONED_FIELDS = ("name", "code", "path_name", "archived")
COMPARED_FIELDS = {
    "name": "name",
    "code": "code",
    "path_name": "path_name",
    "archived": "archived",
    "variants_count": "variants_count",
    "folder": FOLDER_LINK,
}


def item_versions(
    items: DataFrame, runs: Sequence[datetime], fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build SCD Type 2 history: one row per item and range of consecutive ``runs`` with unchanged ``fields``."""
    item_window = Window.partitionBy("id").orderBy("run_no")
    expected_next = F.struct((F.col("run_no") + 1).alias("run_no"), *fields)
    is_same_version = (
        F.lag(expected_next).over(item_window).eqNullSafe(F.struct("run_no", *fields))
    )
    return (
        with_run_sequence(get_latest_per_id(items, *fields), runs)
        .withColumn("opens_version", ~is_same_version)
        .withColumn(
            "version_no", F.count_if("opens_version").over(item_window).cast("int")
        )
        .groupBy("id", "version_no", *fields)
        .agg(
            F.expr("min(run_ts) AS valid_from"),
            F.expr("max_by(next_run_ts, run_no) AS valid_to"),
        )
    )


def field_changes(two_runs: DataFrame) -> DataFrame:
    """Return one row per item and field that changed between the runs from ``runs.filter_last_two_runs``."""
    values = F.array(
        *(F.col(source).cast("string") for source in COMPARED_FIELDS.values())
    )
    changed_items = (
        two_runs.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max_by(values, F.expr("if(is_newest, NULL, row_id)")).alias("old_value"),
            F.max_by(values, F.expr("if(is_newest, row_id, NULL)")).alias("new_value"),
        )
        .where("old_value != new_value")
        .withColumn("field", F.lit(list(COMPARED_FIELDS)))
    )
    by_field = changed_items.select(
        "id", F.inline(F.arrays_zip("field", "old_value", "new_value"))
    )
    return by_field.where("old_value IS DISTINCT FROM new_value")


def price_history(items: DataFrame) -> DataFrame:
    """Return each change in a reported price since the last run that contained the item."""
    item_window = Window.partitionBy("id").orderBy("run_ts")
    price_changes = (
        get_latest_per_id(items, F.array(*pivot_prices()).alias("new_price"))
        .withColumns(
            {
                "previous_run_ts": F.lag("run_ts").over(item_window),
                "old_price": F.lag("new_price").over(item_window),
            }
        )
        .where("old_price != new_price")
        .withColumn("price_type", F.lit(list(PRICE_TYPES)))
    )
    by_type = F.inline(F.arrays_zip("price_type", "old_price", "new_price"))
    return (
        price_changes.select("id", "run_ts", "previous_run_ts", by_type)
        .where("old_price IS DISTINCT FROM new_price")
        .selectExpr(
            "id",
            "run_ts",
            "price_type",
            "previous_run_ts",
            "old_price",
            "new_price",
            "try_divide(new_price, old_price) AS ratio",
        )
    )


def disappearance_reasons(
    current: DataFrame, previous: DataFrame | None, details: DataFrame
) -> DataFrame:
    """Assign a reason to each Disappeared row of the catalog diff. Only ``deleted`` indicates an actual deletion."""
    previous = current.limit(0) if previous is None else previous
    disappeared = find_disappeared_rows(
        select_reported_stock(current), select_reported_stock(previous)
    )
    current_codes = get_latest_per_id(current, "code").selectExpr(
        "id", "code AS new_code", "true AS listed"
    )
    detail_ids = details.selectExpr("id", "true AS has_card").distinct()
    reason = """CASE WHEN coalesce(code, '') = '' THEN 'no_code'
                     WHEN listed AND new_code IS DISTINCT FROM code THEN 'recoded'
                     WHEN listed THEN 'left_report'
                     WHEN has_card THEN 'unlisted'
                     ELSE 'deleted' END AS reason"""
    enriched = lookup(lookup(disappeared, current_codes, "id"), detail_ids, "id")
    return enriched.selectExpr("row_id", "id", "code", reason, "new_code")


def returning_codes(items: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Find the gaps in which a code was missing from the report before it reappeared.

    ``same_item`` is true if a returning id last had the code immediately before the gap. It is derived
    from each id's previous occurrence, which avoids joining the ids before and after the gap.
    """
    occurrences = (
        select_reported_stock(items)
        .where("code != ''")
        .select("code", "id", "run_ts")
        .distinct()
    )
    item_window = Window.partitionBy("code", "id").orderBy("run_ts")
    code_window = Window.partitionBy("code").orderBy("run_ts")
    last_seen = F.lag("run_ts").over(code_window)
    return (
        with_run_sequence(occurrences, runs)
        .withColumn(
            "item_last_seen",
            F.when(F.isnotnull("id"), F.lag("run_ts").over(item_window)),
        )
        .groupBy("code", "run_ts", "run_no")
        .agg(F.expr("max(item_last_seen) AS item_last_seen"))
        .select(
            "code",
            last_seen.alias("last_seen"),
            F.col("run_ts").alias("returned_at"),
            (F.col("run_no") - F.lag("run_no").over(code_window) - 1).alias(
                "missed_runs"
            ),
            last_seen.eqNullSafe(F.col("item_last_seen")).alias("same_item"),
        )
        .where("missed_runs > 0")
    )


def _get_moved_serial_holders(two_runs: DataFrame) -> DataFrame:
    """Return ``held_before`` and ``holds_now`` per ``serial`` and ``id``, for serials whose holders changed."""
    holders = (
        get_latest_per_id(two_runs, "is_newest", "things")
        .select("id", "is_newest", F.explode(non_empty_serials()).alias("serial"))
        .groupBy("serial", "id")
        .agg(
            F.expr("any(NOT is_newest) AS held_before"),
            F.expr("any(is_newest) AS holds_now"),
        )
    )
    # Keep only serials that moved, to avoid listing every holder of an unchanged placeholder serial.
    moved_serials = (
        holders.where("held_before != holds_now").select("serial").distinct()
    )
    return lookup(holders, moved_serials, "serial", "left_semi")


def serial_movements(two_runs: DataFrame) -> DataFrame:
    """Return the serial numbers whose holders changed between the runs from ``runs.filter_last_two_runs``."""
    holders = _get_moved_serial_holders(two_runs).selectExpr(
        "serial",
        "id",
        "if(held_before, id, NULL) AS old_ids",
        "if(holds_now, id, NULL) AS new_ids",
    )
    id_prefix = F.substring("id", 1, 2)
    return concat_in_order(
        holders, "serial", ["old_ids", "new_ids"], "id", id_prefix, ","
    ).selectExpr(
        "serial",
        """CASE WHEN old_ids IS NULL THEN 'arrived'
                WHEN new_ids IS NULL THEN 'left'
                ELSE 'moved' END AS movement""",
        "coalesce(old_ids, '') AS old_ids",
        "coalesce(new_ids, '') AS new_ids",
    )


def build_serial_holder_segments(
    two_runs: DataFrame, segment_bytes: int = 16_384
) -> DataFrame:
    """Return the id lists of ``serial_movements`` as ``ids`` segments with their ``byte_offset``.

    Segments are built per serial and ``side`` (``old`` or ``new``); a side without holders has none. No task
    materializes a full list, so a placeholder serial can be shared by any number of items.
    """
    side_expr = "explode(array_compact(array(if(held_before, 'old', NULL), if(holds_now, 'new', NULL)))) AS side"
    holders = _get_moved_serial_holders(two_runs).selectExpr("serial", "id", side_expr)
    staged_holders = stage(
        holders.selectExpr("struct(serial, side) AS list", "id", "id AS ids")
    )
    segments = build_text_segments(
        staged_holders.rows, "list", "ids", "id", ",", segment_bytes
    )
    staged_holders.release()
    return segments.select("list.*", "byte_offset", "ids")


def merge_into_master(
    master: DataFrame | None, run_items: DataFrame, latest_run: datetime | None
) -> DataFrame:
    """Upsert one run into the master table of all items ever seen. Runs may arrive out of order."""
    updates = run_items.where("id IS NOT NULL").selectExpr(
        "id",
        "row_id",
        "name",
        "code",
        "stock",
        "run_ts AS first_seen",
        "run_ts AS last_seen",
        "0L AS runs_seen",
    )
    merged = (
        (updates if master is None else updates.unionByName(master.drop("active")))
        .groupBy("id")
        .agg(
            F.expr(
                "max_by(struct(row_id, name, code, stock), struct(last_seen, row_id)) AS latest"
            ),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            # Count the run once, even if it has duplicate rows for the item.
            F.expr("max(runs_seen) + if(min(runs_seen) = 0, 1, 0) AS runs_seen"),
        )
        .select("id", "latest.*", "first_seen", "last_seen", "runs_seen")
    )
    return merged.withColumn("active", F.col("last_seen") == time_literal(latest_run))
