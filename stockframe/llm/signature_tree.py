"""Similarity self-join over shingle sets using dual-tree traversal of signature trees.

Each node stores the bitwise OR of its descendants' token bitmaps and their min and max set sizes. The
bits two nodes share give an upper bound on the overlap between any set in one and any set in the other,
so a node pair is pruned with its subtrees when the bound is too low for their sizes. Pairs whose sets
already belong to one group are pruned too, which avoids quadratic cost on large near-duplicate clusters.

A tree's lower levels cover one tile of sets and are traversed within a single task. The levels above
the tiles are stored as DataFrame rows and traversed with one Spark join per level.
"""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.llm.linking import union_components
from stockframe.llm.ragged import row_indices
from stockframe.operators.relational import lookup
from stockframe.storage import stage

Numbers = TypeVar("Numbers", np.ndarray, Column)

FAN_OUT_IN_TILE = 4
FAN_OUT_ABOVE_TILES = 16

# Bitmap size used by Spark's bitmap functions.
_SIGNATURE_BITS = 32768
_WORDS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 12


def meets_jaccard_threshold(
    overlap: Numbers, size_sum: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether ``overlap / (size_sum - overlap)`` is at least ``threshold``, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def find_tile_edges(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    groups: np.ndarray | None,
) -> np.ndarray:
    """Return a tile's similarity edges as a 3 x N array: the two set indices and their overlap.

    ``sizes`` holds the full set sizes, while ``tokens`` lists only those another set may share. Each token
    gets its own bit here, so the bound is exact at the leaves. Without ``groups``, all edges are
    returned; otherwise, only enough to connect the same groups as the full edge set.
    """
    unique_tokens, bit_indices = np.unique(tokens, return_inverse=True)
    bitmaps = np.zeros((len(sizes), len(unique_tokens) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (row_indices(offsets), bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    signatures = _build_tree_levels(bitmaps, np.bitwise_or)
    min_sizes = _build_tree_levels(sizes, np.minimum)
    max_sizes = _build_tree_levels(sizes, np.maximum)
    labels = np.arange(len(sizes))
    if groups is not None:
        _, first_indices, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        labels = first_indices[group_indices]
    min_labels = _build_tree_levels(labels, np.minimum)
    max_labels = _build_tree_levels(labels, np.maximum)

    batch_size = max(1, min(_PAIRS_PER_BATCH, _WORDS_PER_BATCH // bitmaps.shape[1]))
    child_offsets = np.indices((FAN_OUT_IN_TILE, FAN_OUT_IN_TILE)).reshape(2, 1, -1)
    edge_batches = [np.zeros((3, 0), np.int64)]
    stack = [(len(signatures) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        level, pairs = stack.pop()
        pairs = pairs[
            :,
            min_labels[level][pairs].min(axis=0)
            != max_labels[level][pairs].max(axis=0),
        ]
        shared_bits = np.bitwise_count(
            signatures[level][pairs[0]] & signatures[level][pairs[1]]
        ).sum(1, dtype=np.int64)
        overlap_bound = np.minimum(shared_bits, max_sizes[level][pairs].min(axis=0))
        is_candidate = meets_jaccard_threshold(
            overlap_bound, min_sizes[level][pairs].sum(axis=0), threshold
        )
        pairs = pairs[:, is_candidate]
        if level:
            child_pairs = (pairs[:, :, None] * FAN_OUT_IN_TILE + child_offsets).reshape(
                2, -1
            )
            child_pairs = child_pairs[
                :,
                (child_pairs[0] <= child_pairs[1])
                & (child_pairs[1] < len(signatures[level - 1])),
            ]
            stack += [
                (level - 1, child_pairs[:, start : start + batch_size])
                for start in range(0, child_pairs.shape[1], batch_size)
            ]
        elif pairs.size:
            edges = np.vstack([pairs, overlap_bound[is_candidate]])
            if groups is not None:
                edges, labels = _spanning_forest(edges, labels)
                min_labels = _build_tree_levels(labels, np.minimum)
                max_labels = _build_tree_levels(labels, np.maximum)
            edge_batches.append(edges)
    return np.hstack(edge_batches)


def _build_tree_levels(leaves: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Aggregate ``leaves`` bottom-up, returning one array of node values per level, from leaves to root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            combine.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT_IN_TILE))
        )
    return levels


def _spanning_forest(
    edges: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of ``edges`` over the current groups, and the updated component labels."""
    forest_edges = [edges[:, :0]]
    while (edges := edges[:, labels[edges[0]] != labels[edges[1]]]).size:
        first_edge_per_group = np.unique(
            labels[edges[:2]].max(axis=0), return_index=True
        )[1]
        forest_edges.append(edges[:, first_edge_per_group])
        labels = union_components(labels, *forest_edges[-1][:2])
    return np.hstack(forest_edges), labels


def find_candidate_tile_pairs(
    sets_df: DataFrame, max_tiles: int, threshold: Fraction
) -> DataFrame:
    """For each ``tree``, return the tile pairs (``left`` <= ``right``) that may contain an edge between two groups.

    ``sets_df`` must have ``tree``, a zero-based ``tile``, ``size``, ``shingles`` and ``group``. Above the tile
    level, tokens can hash to the same bit, so the bound adds back tokens lost to collisions within a set.
    """
    bound_aggs = [
        F.min("smallest"),
        F.max("largest"),
        F.max("hidden"),
        F.min("least"),
        F.max("greatest"),
    ]
    node_cols = [
        "tree",
        "node",
        "bitmap",
        "smallest",
        "largest",
        "hidden",
        "least",
        "greatest",
    ]
    nodes_df = (
        sets_df.withColumn(
            "bits",
            F.array_distinct(
                F.transform("shingles", lambda token: F.pmod(token, _SIGNATURE_BITS))
            ),
        )
        .withColumn("hidden", F.size("shingles") - F.size("bits"))
        .selectExpr(
            "*",
            "size AS smallest",
            "size AS largest",
            "group AS least",
            "group AS greatest",
        )
        .withColumn("bit", F.explode("bits"))
        .groupBy("tree", "tile")
        .agg(F.bitmap_construct_agg("bit"), *bound_aggs)
    )
    levels = [stage(nodes_df.toDF(*node_cols)).rows]
    while FAN_OUT_ABOVE_TILES ** len(levels) < max_tiles:
        nodes_by_parent = levels[-1].groupBy(
            "tree", F.expr(f"node DIV {FAN_OUT_ABOVE_TILES}")
        )
        levels.append(
            stage(
                nodes_by_parent.agg(F.bitmap_or_agg("bitmap"), *bound_aggs).toDF(
                    *node_cols
                )
            ).rows
        )

    def explode_children(side: str) -> Column:
        first_child = F.col(side) * FAN_OUT_ABOVE_TILES
        return F.explode(F.sequence(first_child, first_child + FAN_OUT_ABOVE_TILES - 1))

    overlap_bound = F.least(
        F.bitmap_count(F.bitmap_and_agg("bitmap")) + F.min("hidden"), F.min("largest")
    )
    is_candidate = (
        (F.count("*") == 2)
        & (F.min("least") != F.max("greatest"))
        & meets_jaccard_threshold(overlap_bound, F.sum("smallest"), threshold)
    )
    pairs_df = (
        levels[-1].where("node = 0").selectExpr("tree", "node AS left", "node AS right")
    )
    for level_df in reversed(levels):
        pair_nodes_df = (
            pairs_df.withColumn("left", explode_children("left"))
            .withColumn("right", explode_children("right"))
            .where("left <= right")
            .withColumn("node", F.explode(F.array("left", "right")))
        )
        pairs_df = (
            lookup(pair_nodes_df, level_df, ["tree", "node"], "inner")
            .groupBy("tree", "left", "right")
            .agg(is_candidate.alias("promising"))
            .where("promising")
            .drop("promising")
        )
    return pairs_df
