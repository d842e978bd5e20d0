"""Nested-set (interval) encoding of the folder hierarchy, for subtree aggregation without a closure table.

A preorder traversal numbers the folders so that each subtree is a contiguous range of positions. A subtree
total is then the difference of two prefix sums. Every table here has one row per folder, and computing
the traversal takes O(log depth) passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.operators.hierarchy import find_unreachable_folders, sum_from_root
from stockframe.operators.relational import lookup, with_running_totals
from stockframe.storage import stage, stage_result

_EXACT_DIGITS = 32


def build_folder_intervals(nodes: DataFrame) -> DataFrame:
    """Return each ``href`` with its 1-based preorder ``position`` and its subtree's ``first`` and ``last`` positions.

    Siblings follow source order. A folder with a missing parent is treated as a root, as is the smallest href
    in a cycle. Folders in a cycle are all descendants of each other, so each gets the interval of that whole tree.
    """

    def compute_intervals() -> DataFrame:
        forest = nodes.join(
            find_unreachable_folders(nodes).drop("name"), "href", "left"
        ).selectExpr(
            "href",
            "row_id",
            "if(fault = 'missing_parent' OR href = cause_href, NULL, parent_href) AS parent_href",
            "if(fault = 'in_cycle', cause_href, href) AS top",
        )
        forest = stage(forest).rows
        with_sizes = stage(forest.join(_compute_subtree_sizes(forest), "href")).rows
        offsets = with_running_totals(
            with_sizes,
            {"skipped": "size"},
            order=["row_id", "href"],
            within="parent_href",
        )
        positions = sum_from_root(stage(offsets).rows, "skipped + 1").toDF(
            "href", "position"
        )
        with_positions = with_sizes.join(positions, "href")
        intervals = with_positions.selectExpr(
            "href AS top", "position AS first", "position + size - 1 AS last"
        )
        return lookup(with_positions, intervals, "top", "inner").select(
            "href", "position", "first", "last"
        )

    return stage_result(compute_intervals).rows


def _compute_subtree_sizes(forest: DataFrame) -> DataFrame:
    """Compute each folder's subtree size by pointer jumping, doubling the depth counted on every iteration."""
    counts = forest.selectExpr("href", "parent_href AS far", "1L AS size")
    previous_stage = None
    while True:
        pointers = counts.where("far IS NOT NULL").selectExpr(
            "href AS far", "far AS farther"
        )
        jumped = lookup(counts, pointers, "far", spread_by="href").select(
            "href", "farther", "size"
        )
        propagated = counts.where("far IS NOT NULL").selectExpr(
            "far AS href", "NULL AS farther", "size"
        )
        merged = (
            jumped.union(propagated)
            .groupBy("href")
            .agg(F.max("farther").alias("far"), F.sum("size").alias("size"))
        )
        current_stage = stage(merged, unfinished=F.count("far"))
        if previous_stage:
            previous_stage.release()
        if not current_stage.totals["unfinished"]:
            return current_stage.rows.drop("far")
        counts = current_stage.rows
        previous_stage = current_stage


def count_covering_selections(intervals: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each ``folder_href`` in ``intervals`` with ``covered_by``, the number of ``selections`` that cover it.

    A selection has a ``folder_href`` and an ``include_subfolders`` flag. It contributes +1 at the start of its
    interval and -1 just past the end, so a prefix sum counts nested selections without a range join to their
    folders. Duplicate selections all count, and selections of unknown folders are ignored.
    """
    counts = selections.groupBy(
        F.expr("folder_href AS href"), "include_subfolders"
    ).agg(F.expr("count(*) AS times"))
    start, end = (
        f"if(include_subfolders, {bound}, position)" for bound in ("first", "last")
    )
    events = counts.join(intervals, "href").selectExpr(
        f"stack(2, {start}, times, {end} + 1, -times) AS (at, step)"
    )
    deltas = events.groupBy(F.col("at").alias("position")).agg(
        F.expr("sum(step) AS step")
    )
    staged = stage(
        intervals.select("href", "position")
        .join(deltas, "position", "left")
        .fillna({"step": 0})
    )
    prefix_sums = with_running_totals(staged.rows, {"open": "step"}, order="position")
    staged.release()
    return prefix_sums.selectExpr("href AS folder_href", "open + step AS covered_by")


def find_lowest_common_ancestors(
    intervals: DataFrame, nodes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the lowest common ancestor (LCA), ``common_href``, of each distinct ``href_a`` and ``href_b`` pair.

    Between the two folders, the preorder traversal visits a child of the LCA and nothing shallower, so the LCA is
    the minimum parent position in that range. Minima are precomputed for aligned blocks of 1, 2, 4, ... positions,
    as in a segment tree. A range needs at most two blocks of each size, so one join resolves all pairs at any depth.

    Pairs in different trees, or with a null or unknown folder, are dropped. A cycle is represented by one member.
    """
    positions = intervals.select("href", "position")
    edges = lookup(
        nodes.join(positions, "href"),
        positions.toDF("parent_href", "above"),
        "parent_href",
        spread_by="href",
    )
    parents = edges.selectExpr("position", "if(above < position, above, 0) AS above")
    # Range-partition by position so that nearly all blocks are aggregated map-side, before the shuffle.
    staged = stage(parents.repartitionByRange("position"), folders=F.count("*"))
    levels = f"explode(sequence(0, {staged.totals['folders'].bit_length()})) AS level"
    blocks = staged.rows.selectExpr("*", levels).groupBy(
        "level", F.expr("shiftright(position, level) AS block")
    )
    block_minima = blocks.agg(F.expr("min(above) AS above")).hint("merge")

    pair_keys = ["href_a", "href_b"]
    pair_positions = pairs.select(*pair_keys).dropna().distinct()
    for href_col, position_col in zip(pair_keys, "ab"):
        pair_positions = lookup(
            pair_positions, positions.toDF(href_col, position_col), href_col, "inner"
        )
    ranges = stage(
        pair_positions.selectExpr(
            *pair_keys, "least(a, b) AS low", "greatest(a, b) AS high"
        )
    ).rows
    range_blocks = (
        ranges.selectExpr("*", levels)
        .selectExpr(
            "*",
            "shiftright(low, level) + 1 AS begin",
            "shiftright(high + 1, level) AS beyond",
        )
        .where("begin < beyond")
        .selectExpr(
            *pair_keys,
            "level",
            "stack(2, begin, begin % 2, beyond - 1, beyond % 2) AS (block, unpaired)",
        )
        .where("unpaired = 1")
    )
    candidates = lookup(range_blocks, block_minima, ["level", "block"], "inner").select(
        *pair_keys, "above"
    )
    lcas = (
        candidates.union(ranges.select(*pair_keys, "low"))
        .groupBy(*pair_keys)
        .agg(F.expr("min(above) AS position"))
    )
    with_hrefs = lookup(lcas.where("position > 0"), positions, "position", "inner")
    return with_hrefs.selectExpr(*pair_keys, "href AS common_href")


def sum_subtrees(intervals: DataFrame, metrics: DataFrame) -> DataFrame:
    """Sum ``metrics``, which has one row of finite values per ``folder_href``, over each subtree in ``intervals``.

    Nulls count as 0. Subtrees with no metric rows are omitted, and metrics for unknown folders are ignored.
    Floats are summed as decimals, so subtracting large prefix sums does not lose precision for small subtrees.
    """
    dtypes = {name: dtype for name, dtype in metrics.dtypes if name != "folder_href"}
    float_cols = [
        name for name, dtype in dtypes.items() if dtype in ("float", "double")
    ]
    ranges = intervals.withColumnRenamed("href", "folder_href")
    magnitudes = {name: F.sum(F.abs(name)) for name in float_cols}
    staged = stage(
        ranges.join(metrics.withColumn("_rows", F.lit(1)), "folder_href", "left"),
        **magnitudes,
    )
    integer_digits = {
        name: len(f"{total or 0:.0f}") for name, total in staged.totals.items()
    }
    scale_factors = {
        name: 10.0 ** max(count - _EXACT_DIGITS, 0)
        for name, count in integer_digits.items()
    }

    def to_exact_numeric(name: str) -> Column:
        value = F.coalesce(name, F.lit(0))
        if name not in float_cols:
            return value
        scale = max(_EXACT_DIGITS - integer_digits[name], 0)
        # Spark drops one digit of scale on each addition of max-precision decimals, so reserve extra digits.
        return (
            (value / scale_factors[name])
            .cast(f"decimal({_EXACT_DIGITS}, {scale})")
            .cast(f"decimal(38, {scale + 4})")
        )

    columns = [*dtypes, "_rows"]
    converted = staged.rows.withColumns(
        {name: to_exact_numeric(name) for name in columns}
    )
    prefix_sums = stage(
        with_running_totals(
            converted, {f"{name}_before": name for name in columns}, order="position"
        )
    ).rows
    staged.release()
    start_sums = prefix_sums.selectExpr(
        "position AS first", *(f"{name}_before" for name in columns)
    )
    end_sums = prefix_sums.selectExpr(
        "position AS last",
        *(f"{name}_before + {name} AS {name}_through" for name in columns),
    )
    sums = {
        name: F.col(f"{name}_through") - F.col(f"{name}_before") for name in columns
    }
    sums |= {
        name: sums[name].cast("double") * scale_factors[name] for name in float_cols
    }
    ranges = prefix_sums.select("folder_href", "first", "last")
    non_empty = lookup(
        lookup(ranges, start_sums, "first", "inner"), end_sums, "last", "inner"
    ).where(sums["_rows"] > 0)
    return non_empty.select("folder_href", *(sums[name].alias(name) for name in dtypes))
