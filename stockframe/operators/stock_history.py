"""Stock history analysis across runs.

Every operator first deduplicates to one row per item and run, so window size is bounded by the
number of runs regardless of how many duplicates the input contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockframe.functions.paths import folder_path
from stockframe.functions.times import days_between
from stockframe.operators.catalog import in_stock
from stockframe.operators.runs import filter_runs, with_run_sequence
from stockframe.operators.stock import get_latest_per_item

# Demand classification thresholds from Syntetos, Boylan and Croston (2005): the average demand
# interval (ADI) in periods, and the squared coefficient of variation (CV2) of demand sizes.
INTERMITTENT_ADI_THRESHOLD = 1.32
ERRATIC_CV2_THRESHOLD = 0.49


def item_history_window() -> WindowSpec:
    return Window.partitionBy("item").orderBy("run_ts")


def _with_previous_reading(readings: DataFrame) -> DataFrame:
    """Add the item's previous non-null stock reading and its run timestamp to each row."""
    preceding_window = item_history_window().rowsBetween(Window.unboundedPreceding, -1)
    return readings.withColumns(
        {
            "previous_run_ts": F.expr("max(if(stock IS NULL, NULL, run_ts))").over(
                preceding_window
            ),
            "previous_stock": F.last("stock", ignorenulls=True).over(preceding_window),
        }
    )


def stock_movements(stock_rows: DataFrame) -> DataFrame:
    """Compute each item's inflow, outflow, last change time and days of cover at its average outflow rate."""
    totals = (
        _with_previous_reading(
            get_latest_per_item(stock_rows, "stock").where("stock IS NOT NULL")
        )
        .groupBy("item")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(greatest(stock - previous_stock, 0)) AS inflow"),
            F.expr("sum(greatest(previous_stock - stock, 0)) AS outflow"),
            F.expr("max_by(stock, run_ts) AS last_stock"),
            F.expr("max(if(stock != previous_stock, run_ts, NULL)) AS last_change_ts"),
            days_between(F.min("run_ts"), F.max("run_ts")).alias("days"),
        )
    )
    days_of_cover = F.expr(
        "if(outflow > 0 AND last_stock >= 0, last_stock * days / outflow, NULL)"
    )
    return totals.withColumn("days_of_cover", days_of_cover).drop("days")


def flag_zero_crossings(readings: DataFrame) -> DataFrame:
    """Add an ``alert`` to ``get_latest_per_item`` rows: ``out`` for a stockout and ``back`` for a restock."""
    alert = """CASE WHEN previous_stock > 0 AND stock <= 0 THEN 'out'
                    WHEN previous_stock <= 0 AND stock > 0 THEN 'back' END AS alert"""
    return _with_previous_reading(readings).selectExpr(
        "item", "run_ts", alert, "stock", "previous_run_ts", "previous_stock"
    )


def get_in_stock_runs(stock_rows: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return one row per item and run in which it is in stock, with ``run_no`` and ``next_run_ts``."""
    return with_run_sequence(in_stock(get_latest_per_item(stock_rows, "stock")), runs)


def stockout_spells(stock_rows: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Find the periods of consecutive ``runs`` in which a previously stocked item was out of stock.

    Periods are the gaps between an item's in-stock runs, which avoids a cross join of items and runs.
    """
    next_in_stock_run_no = F.lead("run_no", default=len(runs)).over(
        item_history_window()
    )
    return (
        get_in_stock_runs(stock_rows, runs)
        .select(
            "item",
            F.col("next_run_ts").alias("out_from"),
            F.lead("run_ts").over(item_history_window()).alias("back_at"),
            (next_in_stock_run_no - F.col("run_no") - 1).alias("runs_out"),
            F.col("stock").alias("stock_before"),
        )
        .where("runs_out > 0")
    )


def daily_stock_by_path(stock_rows: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Compute stock per folder path for every calendar day, forward-filling days without a run."""
    last_run_per_day = list({run.date(): run for run in sorted(runs)}.values())
    totals = (
        get_latest_per_item(
            filter_runs(stock_rows, last_run_per_day),
            "stock",
            folder_path().alias("path"),
        )
        .groupBy("run_ts", "path")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count_if(stock > 0) AS in_stock"),
            F.expr("coalesce(sum(stock), 0) AS units"),
        )
    )
    date_range = "sequence(date(run_ts), coalesce(date(next_run_ts) - 1, date(run_ts)))"
    return (
        with_run_sequence(totals, last_run_per_day)
        .withColumn("stock_date", F.explode(F.expr(date_range)))
        .selectExpr(
            "stock_date",
            "path",
            "run_ts",
            "item_count",
            "in_stock",
            "units",
            "stock_date > date(run_ts) AS carried",
        )
    )


def classify_stock_patterns(
    stock_rows: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Classify each item into a demand ``segment`` over ``runs`` and return the supporting metrics.

    A stock decrease between two readings counts as a sale. Sold-out items stay in the report at zero
    for a long time, so an item's absence from a run is treated as missing data. Null stock values are
    forward-filled. Each item is tracked from the first run in which it appears.

    ================  ====================================================================
    too_new           seen only in the latest run, or first in stock at its last reading
    never_stocked     stock never above 0
    dead_stock        in stock, but stock never decreased
    steady_seller     sells in most of its in-stock runs, in similar quantities
    erratic_seller    sells in most of its in-stock runs, in highly variable quantities
    rare_mover        sells intermittently, in similar quantities
    lumpy_mover       sells intermittently, in highly variable quantities
    ================  ====================================================================
    """
    history_window = item_history_window()
    filled_stock = F.greatest(
        F.last("stock", ignorenulls=True).over(history_window), F.lit(0.0)
    )
    stock_changes = (
        with_run_sequence(get_latest_per_item(stock_rows, "stock"), runs)
        .withColumn("level", filled_stock)
        .withColumn("fall", F.col("level") - F.lead("level").over(history_window))
        .withColumn("sold", F.expr("if(fall > 0, fall, NULL)"))
    )
    demand_stats = stock_changes.groupBy("item").agg(
        F.expr(f"{len(runs)}L - min(run_no) AS runs_watched"),
        F.expr("count_if(level > 0) AS runs_in_stock"),
        F.expr("count_if(level > 0 AND fall IS NOT NULL) AS chances_to_sell"),
        F.expr("count(sold) AS sales"),
        F.expr("coalesce(sum(sold), 0) AS units_sold"),
        F.expr("max_by(level, run_ts) AS last_stock"),
        F.expr("round(var_pop(sold) / pow(avg(sold), 2), 9) AS size_variation"),
    )
    segment = f"""CASE
        WHEN chances_to_sell = 0 AND (runs_watched = 1 OR last_stock > 0) THEN 'too_new'
        WHEN chances_to_sell = 0 THEN 'never_stocked'
        WHEN sales = 0 THEN 'dead_stock'
        WHEN runs_per_sale < {INTERMITTENT_ADI_THRESHOLD}
            THEN if(size_variation < {ERRATIC_CV2_THRESHOLD}, 'steady_seller', 'erratic_seller')
        ELSE if(size_variation < {ERRATIC_CV2_THRESHOLD}, 'rare_mover', 'lumpy_mover') END AS segment"""
    return demand_stats.withColumn(
        "runs_per_sale", F.try_divide("chances_to_sell", "sales")
    ).selectExpr(
        "item",
        segment,
        "runs_watched",
        "runs_in_stock",
        "sales",
        "units_sold",
        "runs_per_sale",
        "size_variation",
        "last_stock",
    )
