"""Approximate aggregates from small mergeable sketches, where exact results would shuffle every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.functions.prices import price_map

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
SKETCH_SIZE_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_COLUMNS = ("ids", "codes", "serials")


def build_run_sketches(items: DataFrame) -> DataFrame:
    """Return one row per run with its ``row_count`` and HyperLogLog sketches of its ids, codes and serials."""
    values = items.selectExpr(
        "run_ts",
        "id AS ids",
        "code AS codes",
        "posexplode_outer(things) AS (serial_no, serials)",
    )
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_SIZE_BITS
        ).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    row_count = F.expr("count_if(coalesce(serial_no, 0) = 0) AS row_count")
    return values.groupBy("run_ts").agg(row_count, *sketches)


def estimate_run_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts using only the output of ``build_run_sketches``."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("counted").orderBy("run_ts")
    )
    estimates = sketches.unpivot(
        ["run_ts", "row_count"], list(_SKETCH_COLUMNS), "counted", "sketch"
    ).withColumns(
        {
            "in_run": F.hll_sketch_estimate("sketch"),
            "so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
    )
    return estimates.groupBy("run_ts", "row_count").agg(
        *(
            F.expr(f"max(if(counted = '{name}', in_run, 0)) AS {name}")
            for name in _SKETCH_COLUMNS
        ),
        *(
            F.expr(f"max(if(counted = '{name}', so_far, 0)) AS {name}_so_far")
            for name in _SKETCH_COLUMNS
        ),
    )


def estimate_price_quantiles(items: DataFrame) -> DataFrame:
    """Return the count, range and approximate quantiles of positive prices per run and price type."""
    prices = items.select("run_ts", F.explode(price_map()).alias("price_type", "price"))
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        prices.where("price > 0")
        .groupBy("run_ts", "price_type")
        .agg(
            F.expr("count(*) AS price_count"),
            F.expr("min(price) AS min_price"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.expr("max(price) AS max_price"),
        )
    )
