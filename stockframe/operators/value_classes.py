"""Outflow valuation and ABC classification of items for the placement plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.functions.links import HREF
from stockframe.functions.prices import retail_price
from stockframe.operators.relational import (
    last_per_key,
    lookup,
    with_running_totals,
    union_aligned,
)
from stockframe.operators.stock import get_latest_per_item
from stockframe.storage import stage

# An item gets the first class whose threshold exceeds the cumulative value share of all higher-valued items.
CLASS_SHARES = {"A": 0.8, "B": 0.95}
LAST_CLASS = "C"


def compute_outflow_values(stock_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``outflow``, its ``unpriced_outflow`` portion and ``outflow_value`` for each item with a stock reading.

    A decrease between two readings is valued at the retail price from the latest item list containing the item,
    as of the second reading. Readings and prices are unioned into one timeline per item, at most two rows per run.
    """
    readings = get_latest_per_item(stock_rows, "stock").where("stock IS NOT NULL")
    # Wrap the price in a struct so that a withdrawn (null) price still overrides the previous one in the forward fill.
    price_struct = F.struct(retail_price().alias("price")).alias("offer")
    prices = last_per_key(
        items.select("run_ts", F.col(HREF).alias("item"), "row_id", price_struct),
        ["run_ts", "item"],
    )
    window = (
        Window.partitionBy("item")
        .orderBy("run_ts", F.isnull("offer"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outflow_cols = {
        "fall": F.greatest(
            F.last("stock", ignorenulls=True).over(window) - F.col("stock"), F.lit(0.0)
        ),
        "price": F.last("offer", ignorenulls=True).over(window)["price"],
    }
    outflows = (
        union_aligned(readings, prices).withColumns(outflow_cols).where("offer IS NULL")
    )
    return outflows.groupBy("item").agg(
        F.expr("sum(fall) AS outflow"),
        F.expr("sum(if(price IS NULL, fall, 0)) AS unpriced_outflow"),
        F.expr("sum(fall * coalesce(price, 0)) AS outflow_value"),
    )


def with_value_classes(df: DataFrame, value_col: str) -> DataFrame:
    """Add the ABC ``value_class`` and ``share_above``, the share of the ``value_col`` total in higher-valued rows.

    Ties share a rank and a class. If the total is 0, the share is null and every row gets the last class.
    """
    staged = stage(df, total=F.sum(value_col))
    value_totals = (
        staged.rows.groupBy(value_col)
        .agg(F.sum(value_col).alias("_held"))
        .withColumn("_rank", -F.col(value_col))
    )
    total = F.lit(staged.totals["total"] or None).cast("double")
    shares = with_running_totals(
        value_totals, {"_above": "_held"}, order="_rank"
    ).select(value_col, (F.least("_above", total) / total).alias("share_above"))
    class_exprs = (
        F.when(F.col("share_above") < threshold, name)
        for name, threshold in CLASS_SHARES.items()
    )
    joined = lookup(staged.rows, shares, value_col, "inner")
    return joined.select(
        *df.columns,
        "share_above",
        F.coalesce(*class_exprs, F.lit(LAST_CLASS)).alias("value_class"),
    )
