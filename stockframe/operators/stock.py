"""Stock report enrichment, plus inventory valuation and ageing for a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.functions.characteristics import characteristic_by_name
from stockframe.functions.columns import ColumnOrName, or_default
from stockframe.functions.links import HREF, strip_query_string
from stockframe.functions.paths import folder_path, top_folder
from stockframe.functions.prices import PRICE_TYPES, pivot_prices
from stockframe.operators.catalog import in_stock, get_latest_per_href, project_items
from stockframe.operators.relational import last_per_key, lookup, union_all

# Placeholder shown in the stock report when an item's detail record has no category.
NO_CATEGORY = "dNf"


def get_latest_per_item(stock_rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` from the latest row for each ``item`` in each run."""
    item_rows = stock_rows.select(
        "run_ts", strip_query_string(HREF).alias("item"), "row_id", *columns
    )
    return last_per_key(item_rows, ["run_ts", "item"])


def preview(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of the source, deduplicated by ``row_id``.

    Rows are selected using only their ids, so no other row is read in full.
    """
    first_ids = rows.select("row_id").distinct().orderBy("row_id").take(limit)
    return rows.where(
        F.col("row_id").isin([row.row_id for row in first_ids])
    ).dropDuplicates(["row_id"])


def get_latest_item_details(
    details: DataFrame, no_category: str = NO_CATEGORY
) -> DataFrame:
    """Return the category and prices from the latest detail record for each ``item``."""
    category = characteristic_by_name(default=no_category).alias("category")
    latest_details = get_latest_per_href(details, category, *pivot_prices())
    return latest_details.drop("row_id").withColumnRenamed("href", "item")


def build_stock_report(
    stock_rows: DataFrame, item_details: DataFrame, path_mode: str = "lenient"
) -> DataFrame:
    """Deduplicate stock rows, add their folder path and join the output of ``get_latest_item_details``.

    ``reject_reason`` is ``no_link`` or ``no_detail`` for rows that cannot be included in the report.
    """
    flattened = project_items(
        stock_rows,
        "run_ts",
        "row_id",
        strip_query_string(HREF).alias("item"),
        folder_path(mode=path_mode).alias("path"),
        "name",
        "code",
        defaults={"stock_days": 0.0, "stock": 0.0},
    ).distinct()
    reject_reason = "CASE WHEN item IS NULL THEN 'no_link' WHEN category IS NULL THEN 'no_detail' END"
    return lookup(flattened, item_details, "item", spread_by="row_id").withColumn(
        "reject_reason", F.expr(reject_reason)
    )


def build_preview_report(
    stock_rows: DataFrame, details: DataFrame, limit: int = 5
) -> DataFrame:
    """Run ``build_stock_report`` on the first ``limit`` rows, joining only their detail records."""
    preview_rows = preview(stock_rows, limit)
    item_keys = F.broadcast(preview_rows.select(strip_query_string(HREF).alias("item")))
    matched_details = details.join(item_keys, F.col(HREF) == F.col("item"), "left_semi")
    return build_stock_report(
        preview_rows,
        get_latest_item_details(matched_details, no_category="Unknown"),
        "strict",
    )


def inventory_value(stock_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Compute one run's stock value per price type by top folder and category, with subtotals and a grand total."""
    on_hand = in_stock(
        get_latest_per_item(stock_rows, "stock", top_folder().alias("top_folder"))
    )
    value_aggs = [
        F.expr(f"sum(stock * coalesce(price_{name}, 0)) AS value_{name}")
        for name in PRICE_TYPES
    ]
    totals = (
        lookup(on_hand, get_latest_item_details(details), "item")
        .fillna({"category": NO_CATEGORY})
        .rollup("top_folder", "category")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'category', 1, 'folder', 'total') AS level"
            ),
            F.expr("count(*) AS item_count"),
            F.expr("sum(stock) AS units"),
            F.expr("count_if(coalesce(price_retail, 0) = 0) AS unpriced_items"),
            *value_aggs,
        )
    )
    totals = totals.where("item_count > 0").fillna("", ["top_folder", "category"])
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def stock_ageing(stock_rows: DataFrame) -> DataFrame:
    """Aggregate one run's on-hand stock by folder path and age band."""
    on_hand = in_stock(
        get_latest_per_item(
            stock_rows,
            "stock",
            folder_path().alias("path"),
            or_default("stock_days", 0.0).alias("days"),
        )
    )
    age_band = """CASE WHEN days < 30 THEN 'under_30'
                   WHEN days < 90 THEN '30_to_90'
                   WHEN days < 180 THEN '90_to_180'
                   ELSE 'from_180' END AS band"""
    band_totals = on_hand.groupBy("path", F.expr(age_band)).agg(
        F.expr("count(*) AS item_count"),
        F.expr("sum(stock) AS units"),
        F.expr("sum(stock * days) / sum(stock) AS mean_days"),
    )
    path_units = F.sum("units").over(Window.partitionBy("path"))
    return band_totals.withColumn("unit_share", F.col("units") / path_units)


def reconcile_stock(items: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Return the items whose stock differs between an item list run and a stock report run."""
    stock = or_default("stock", 0.0).alias("stock")
    readings = union_all(
        items.select(
            F.col(HREF).alias("item"), "row_id", stock, F.lit(False).alias("reported")
        ),
        stock_rows.select(
            strip_query_string(HREF).alias("item"),
            "row_id",
            stock,
            F.lit(True).alias("reported"),
        ),
    )
    return (
        readings.where("item IS NOT NULL")
        .groupBy("item")
        .agg(
            F.expr("max_by(stock, if(reported, NULL, row_id)) AS assortment_stock"),
            F.expr("max_by(stock, if(reported, row_id, NULL)) AS report_stock"),
        )
        .selectExpr(
            "*",
            "coalesce(report_stock, 0) - coalesce(assortment_stock, 0) AS difference",
            """CASE WHEN report_stock IS NULL THEN 'only_assortment'
                    WHEN assortment_stock IS NULL THEN 'only_report'
                    ELSE 'differs' END AS status""",
        )
        .where("difference != 0")
    )


def top_stock_changes(last_two_runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` stock increases and decreases per top folder, from ``runs.filter_last_two_runs``.

    Spark applies the limit within each task before the shuffle, so a folder with many changes does
    not cause skew.
    """
    readings = get_latest_per_item(
        last_two_runs, "is_newest", "code", "stock", top_folder().alias("top_folder")
    )
    changes = (
        readings.groupBy("item")
        .agg(
            F.expr("max_by(struct(code, top_folder), run_ts) AS latest"),
            F.expr("coalesce(max(if(is_newest, NULL, stock)), 0) AS old_stock"),
            F.expr("coalesce(max(if(is_newest, stock, NULL)), 0) AS new_stock"),
        )
        .selectExpr(
            "item",
            "latest.*",
            "old_stock",
            "new_stock",
            "new_stock - old_stock AS delta",
        )
        .where("delta != 0")
        .withColumn("direction", F.expr("if(delta > 0, 'up', 'down')"))
    )
    rank_window = Window.partitionBy("top_folder", "direction").orderBy(
        F.abs("delta").desc(), "item"
    )
    return (
        changes.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= limit)
        .select(
            "top_folder",
            "direction",
            "place",
            "item",
            "code",
            "old_stock",
            "new_stock",
            "delta",
        )
    )
