"""Exact top-k search by inner product with Fagin's threshold algorithm.

Rows and queries are hash-partitioned into blocks, and a task processes one block of each. It sorts
its rows once per dimension and scans the sorted lists, scoring each row when it first appears. The
values at the current depth give an upper bound on the score of any unseen row, so a query stops as
soon as that bound cannot beat its k-th result. Per-block results are then merged for each query.

Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.llm.vectors import as_matrix, finite_vectors
from stockframe.storage import stage

BLOCK_ROWS = 1 << 14

_QUERIES_PER_BATCH = 256
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 1024,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank`` (1-based), ``row_id`` and ``score``.

    Components are quantized to ``floor(scale * x)`` and scored by integer inner product; both are clamped
    to the int64 range. A query never matches the row with its own id, and ties go to the smaller id.
    Rows with a null id, a null vector, or a null or non-finite component are skipped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    quantized = F.transform(
        "vector", lambda x: F.floor(x.cast("double") * scale)
    ).alias("vector")
    staged_inputs = {
        name: stage(
            finite_vectors(df, id_col, vector_col).select("id", quantized),
            vectors=F.count("*"),
        )
        for name, df in (("query_block", queries), ("row_block", rows))
    }
    num_blocks = {
        name: max(1, math.ceil(staged.totals["vectors"] / block_rows))
        for name, staged in staged_inputs.items()
    }

    def assign_blocks(block_col: str, other_block_col: str) -> DataFrame:
        return staged_inputs[block_col].rows.select(
            "*",
            F.lit(block_col == "query_block").alias("is_query"),
            F.pmod(F.xxhash64("id"), num_blocks[block_col])
            .cast("int")
            .alias(block_col),
            F.explode(
                F.sequence(F.lit(0), F.lit(num_blocks[other_block_col] - 1))
            ).alias(other_block_col),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        matrix = as_matrix(tile["vector"], np.int64)
        index = SortedLists(ids[~is_query], matrix[~is_query])
        batches = np.array_split(
            np.flatnonzero(is_query), is_query.sum() // _QUERIES_PER_BATCH + 1
        )
        results = np.concatenate(
            [index.search(ids[batch], matrix[batch], k) for batch in batches], axis=1
        )
        return pa.table(list(results), ["query_id", "row_id", "score"])

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    )
    return (
        assign_blocks("query_block", "row_block")
        .unionByName(assign_blocks("row_block", "query_block"))
        .groupBy("query_block", "row_block")
        .applyInArrow(search_tile, "query_id long, row_id long, score long")
        .select("query_id", rank.alias("rank"), "row_id", "score")
        .where(F.col("rank") <= k)
    )


class SortedLists:
    """Index over one block of rows, with a sorted list per dimension. Rows must be in ascending id order."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.order = np.argsort(matrix, axis=0)
        self.values = np.take_along_axis(matrix, self.order, axis=0)
        self.scores_computed = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` results per query as a (3, n) array of query ids, row ids and scores.

        Each list is scanned in descending order for a positive query weight and ascending order for a
        negative one. Queries advance together, doubling the depth each iteration, and share candidate rows.
        """
        num_rows = len(self.ids)
        score_bound = (
            np.abs(queries.astype(float)).sum(axis=1).max(initial=1)
            * self._largest_value()
        )
        # float64 multiplication is fastest, and exact while sums stay below 2**53. Otherwise use Python integers.
        fits_native = score_bound < min(2.0**52, 2.0**61 / max(num_rows, 1))
        product_type, key_type, sentinel = (
            (float, np.int64, -(1 << 62))
            if fits_native
            else (object, object, -(1 << 127))
        )

        def compute_scores(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
            products = (
                weights.astype(product_type) @ vectors.astype(product_type).T
            ).astype(key_type)
            return np.clip(products, _INT64_INFO.min, _INT64_INFO.max)

        # Each sort key packs the score with the row index as a tiebreaker, so keys are unique and follow result order.
        top_keys = np.full((len(queries), k), sentinel, key_type)
        weights_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not seen.all():
            prev_depth = depth
            depth = min(num_rows, max(1, 2 * depth))
            entries = np.hstack(
                [self.order[::-1][prev_depth:depth], self.order[prev_depth:depth]]
            )
            is_candidate = np.full(num_rows, depth == num_rows)
            is_candidate[entries[:, weights_by_sign[active].any(axis=0)]] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            self.scores_computed += len(active) * len(new_rows)

            keys = compute_scores(queries[active], self.matrix[new_rows]) * num_rows + (
                num_rows - 1 - new_rows
            )
            keys[query_ids[active, None] == self.ids[new_rows]] = sentinel
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
            frontier = np.hstack(
                [self.values[num_rows - depth], self.values[depth - 1]]
            )
            # Use >= because an unseen row whose score equals the bound could still win the tiebreak.
            active = active[
                compute_scores(weights_by_sign[active], frontier)
                >= top_keys[active, 0] // num_rows
            ]

        query_idx, result_idx = np.nonzero(top_keys != sentinel)
        keys = top_keys[query_idx, result_idx]
        row_idx = num_rows - 1 - (keys % max(num_rows, 1)).astype(np.int64)
        return np.stack(
            [
                query_ids[query_idx],
                self.ids[row_idx],
                (keys // max(num_rows, 1)).astype(np.int64),
            ]
        )

    def _largest_value(self) -> float:
        return np.abs(np.vstack([self.values[:1], self.values[-1:]]).astype(float)).max(
            initial=1
        )
