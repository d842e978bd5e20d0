"""Mixing sources to target weights by hierarchical budgets, with built-in functions only.

Documents are the leaves' content in a tree such as domain, language, source. A token budget flows
down the tree by weight. What a node cannot supply goes to its siblings, and only what the whole
family cannot supply goes to the siblings of its parent. Each leaf then reads its documents epoch
after epoch, each epoch in its own seeded order, until its budget is met.

Texts are never sorted: a leaf's selection is a number of whole epochs and one cut-off hash.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockframe.functions.columns import (
    ColumnOrName,
    column,
    unique_column_name,
    quoted_col,
)
from stockframe.llm.expressions import collection_literal
from stockframe.operators.relational import lookup, lookup_by_size
from stockframe.storage import Stage, stage


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree. Siblings share by ``weights``; other values and null weigh ``default``."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """The tree from the top down, and the budget: ``tokens``, or else ``share`` times the corpus."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default, *level.weights.values())
        ]
        if not self.levels or not all(
            0 <= x < math.inf for x in (*weights, self.tokens or 0, self.share)
        ):
            raise ValueError(
                "A recipe needs a level, and weights and a budget that are finite and not negative."
            )
        if not 0 < self.max_epochs < math.inf:
            raise ValueError("max_epochs must be positive and finite.")


@dataclass(frozen=True)
class Mixture:
    """The chosen ``rows``, and for each leaf its ``path``, ``documents``, ``tokens`` and ``budget``."""

    rows: DataFrame
    budgets: DataFrame


def word_count(text: ColumnOrName) -> Column:
    """The words between white space: a measure of length that needs no tokenizer."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def sample_mixture(
    docs: DataFrame, recipe: MixtureConfig, tokens: ColumnOrName, id_col: str = "doc_id"
) -> Mixture:
    """Choose rows of ``docs``, which have ``tokens`` each, once for every ``epoch`` (from 0) that reads them.

    A leaf stops with the document that meets its budget, so it overshoots by less than one document
    and cuts none. A budget beyond ``max_epochs`` of the corpus is lowered to that. Weight 0 shuts a
    branch. Null is a branch of its own at any level, null or negative ``tokens`` are 0, and a leaf
    without tokens gives nothing. Rows of a leaf with one id, or with a null id, tie and are taken or
    left together. An earlier ``epoch`` is replaced, and an empty table gives no rows.
    """
    path = F.array(
        *(quoted_col(level.column).cast("string") for level in recipe.levels)
    )
    identity = F.xxhash64(F.lit(recipe.seed), quoted_col(id_col))
    size = F.greatest(column(tokens).cast("long"), F.lit(0))
    sizes = stage(
        docs.select(path.alias("path"), identity.alias("identity"), size.alias("size")),
        tokens=F.sum("size"),
    )
    budget = (
        recipe.share * (sizes.totals["tokens"] or 0)
        if recipe.tokens is None
        else recipe.tokens
    )
    leaves = stage(
        sizes.rows.groupBy("path").agg(
            F.count("*").alias("documents"), F.sum("size").alias("tokens")
        )
    )
    budgets = stage(
        _allocate_leaf_budgets(leaves.rows, recipe, budget),
        bytes=F.sum(F.octet_length(F.to_json("path")) + 128),
    )
    cuts = stage(_compute_sampling_cutoffs(sizes.rows, budgets)).rows
    sizes.release()
    leaves.release()

    key = unique_column_name("_path", docs)
    cut = unique_column_name("_cut", docs)
    cuts = cuts.select(
        F.col("path").alias(key), F.struct("whole_epochs", "last_draw").alias(cut)
    )
    whole_epochs = F.col(cut)["whole_epochs"]
    reads = whole_epochs + F.when(
        _sampling_key(identity, whole_epochs) <= F.col(cut)["last_draw"], 1
    ).otherwise(0)
    rows = (
        lookup_by_size(
            docs.withColumn(key, path), cuts, key, "inner", budgets.totals["bytes"]
        )
        .withColumn(
            "epoch", F.explode(F.when(reads > 0, F.sequence(F.lit(0), reads - 1)))
        )
        .drop(key, cut)
    )
    return Mixture(rows, budgets.rows)


def _allocate_leaf_budgets(
    leaves: DataFrame, recipe: MixtureConfig, budget: float
) -> DataFrame:
    """``leaves`` with their ``budget``. Supplies are summed up the tree, and budgets shared out down it."""
    weights = [
        F.coalesce(
            collection_literal(dict(level.weights), "map<string, double>")[
                F.col("path")[depth]
            ],
            F.lit(level.default),
        )
        for depth, level in enumerate(recipe.levels)
    ]
    open_leaves = leaves.where(
        (F.array_min(F.array(*weights)) > 0) & (F.col("tokens") > 0)
    )
    above = None
    for depth, weight in enumerate(weights):
        nodes = (
            open_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("tokens") * float(recipe.max_epochs)).alias("supply"))
            .withColumns({"weight": weight, "parent": F.slice("path", 1, depth)})
        )
        if above is None:
            nodes = nodes.withColumn("offer", F.lit(float(budget)))
        else:
            nodes = nodes.join(above.toDF("parent", "offer"), "parent")
        above = _allocate_sibling_budgets(nodes)
    return leaves.join(above, "path", "left").withColumn(
        "budget", F.expr("bigint(round(coalesce(budget, 0)))")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """``path`` and ``budget``: the lesser of a node's supply and its weight times the rate that spends the offer.

    Suppose that the scarcer siblings of a node give all they have and the others share the rest by
    weight. The true rate is the greatest of the rates that result.
    """
    family = Window.partitionBy("parent")
    plenty = F.col("supply") / F.col("weight")
    scarcer_supply = F.sum("supply").over(family.orderBy(plenty, "path")) - F.col(
        "supply"
    )
    sharing_weight = F.sum("weight").over(family.orderBy(plenty.desc(), F.desc("path")))
    rated = nodes.withColumn("rate", (F.col("offer") - scarcer_supply) / sharing_weight)
    return rated.select(
        "path",
        F.least("supply", F.col("weight") * F.max("rate").over(family)).alias("budget"),
    )


def _sampling_key(identity: Column, epoch: Column) -> Column:
    """A document's place in the order of an epoch, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(identity, epoch), 2)


def _compute_sampling_cutoffs(sizes: DataFrame, budgets: Stage) -> DataFrame:
    """For each funded leaf its ``whole_epochs``, and the ``last_draw`` that the epoch after them takes, if any.

    A leaf of n documents is cut into sqrt(n) ranges of draws. Only their sums, and then the documents
    of the one range in which the budget is met, pass through a window.
    """
    funded = budgets.rows.where("budget > 0").selectExpr(
        "path",
        "int(budget DIV tokens) AS whole_epochs",
        "budget % tokens AS wanted",
        f"{1 << 62} DIV ceil(sqrt(documents)) AS width",
    )
    drawn = (
        lookup_by_size(
            sizes, funded.where("wanted > 0"), "path", "inner", budgets.totals["bytes"]
        )
        .withColumn("draw", _sampling_key(F.col("identity"), F.col("whole_epochs")))
        .withColumn("range", F.expr("draw DIV width"))
    )
    in_last_range = lookup(
        drawn.drop("wanted"),
        _find_cumulative_cutoff(drawn, "range"),
        ["path", "range"],
        "inner",
    )
    last_draws = _find_cumulative_cutoff(in_last_range, "draw").selectExpr(
        "path", "draw AS last_draw"
    )
    return funded.join(last_draws, "path", "left")


def _find_cumulative_cutoff(rows: DataFrame, order: str) -> DataFrame:
    """Per path, the value of ``order`` at which the sizes reach ``wanted``, and what is still ``wanted`` there."""
    before = F.sum("size").over(Window.partitionBy("path").orderBy(order)) - F.col(
        "size"
    )
    return (
        rows.groupBy("path", "wanted", order)
        .agg(F.sum("size").alias("size"))
        .withColumn("wanted", F.col("wanted") - before)
        .where("wanted > 0 AND wanted <= size")
        .drop("size")
    )
