"""Exact nearest-neighbour search over integer points using a geometric near-neighbour access tree (GNAT).

Each node (Brin, "Near Neighbor Search in Large Metric Spaces", 1995) partitions its points among a few split
points and stores the range of distances from each split point to each child. A single distance computation
then gives a lower bound on the distance to every child. Square roots are rounded outwards and a child is
pruned only if its bound strictly exceeds the search radius, so all ties are visited. The nearest entry is
chosen by exact integer squared distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Tolerances well above the rounding error of a double-precision square root and subtraction.
_DOWN, _UP = 1 - 2.0**-40, 1 + 2.0**-40


class _Node(NamedTuple):
    """``least[i, j]`` and ``most[i, j]`` bound the distances from split point i to split point j and its subtree."""

    splits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    children: list[_Node | None]


class NearestNeighbourResult(NamedTuple):
    """Each query's nearest entry index and squared distance, plus the total number of distance computations."""

    index: np.ndarray
    square: np.ndarray
    measured: int


class Gnat:
    """A GNAT index over the rows of ``entries``, which must not be empty."""

    def __init__(self, entries: np.ndarray, degree: int = 4):
        self.entries, self.degree = entries, degree
        # Deduplicate the entries, since only the first occurrence can be returned.
        self.root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, queries: np.ndarray) -> NearestNeighbourResult:
        """Find the nearest entry for every row of ``queries`` in one batch, breaking ties by lowest index."""
        queries = _upcast_if_overflow(queries, self.entries)
        best_idx = np.full(len(queries), -1)
        best_sq_dists = np.zeros(len(queries), queries.dtype)
        radius = np.full(len(queries), np.inf)
        num_distances = 0
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, bound = stack.pop()
            query_idx = query_idx[bound <= radius[query_idx]]
            lower_bounds = np.zeros((len(node.splits), len(query_idx)))
            for i, split in enumerate(node.splits):
                active = np.flatnonzero(lower_bounds[i] <= radius[query_idx])
                rows = query_idx[active]
                sq_dists = _squared_distances(queries[rows], self.entries[split])
                distances = np.sqrt(sq_dists.astype(float))
                improved = (
                    (best_idx[rows] < 0)
                    | (sq_dists < best_sq_dists[rows])
                    | ((sq_dists == best_sq_dists[rows]) & (split < best_idx[rows]))
                )
                (
                    best_idx[rows[improved]],
                    best_sq_dists[rows[improved]],
                    radius[rows[improved]],
                ) = (split, sq_dists[improved], distances[improved] * _UP)
                outer_gap = distances * _DOWN - node.most[i, :, None]
                inner_gap = node.least[i, :, None] - distances * _UP
                lower_bounds[:, active] = np.maximum(
                    lower_bounds[:, active], np.maximum(outer_gap, inner_gap)
                )
                num_distances += len(rows)
            stack += [
                (child, query_idx, bound)
                for child, bound in zip(node.children, lower_bounds)
                if child and len(query_idx)
            ]
        return NearestNeighbourResult(best_idx, best_sq_dists, num_distances)

    def _build(self, indices: np.ndarray) -> _Node | None:
        """Build a subtree over the entries at ``indices``, choosing split points by farthest-first traversal."""
        if not len(indices):
            return None
        points = _upcast_if_overflow(self.entries[indices])
        splits = []
        split_distances = []
        while len(splits) < min(self.degree, len(indices)):
            splits.append(
                int(np.min(split_distances, axis=0).argmax()) if split_distances else 0
            )
            split_distances.append(
                np.sqrt(_squared_distances(points, points[splits[-1]]).astype(float))
            )
        distances = np.array(split_distances)
        cells = [
            np.flatnonzero(distances.argmin(axis=0) == i) for i in range(len(splits))
        ]
        return _Node(
            indices[splits],
            np.column_stack([distances[:, cell].min(axis=1) for cell in cells]) * _DOWN,
            np.column_stack([distances[:, cell].max(axis=1) for cell in cells]) * _UP,
            [
                self._build(indices[cell[cell != split]])
                for cell, split in zip(cells, splits)
            ],
        )


def _squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre.astype(points.dtype)
    return np.einsum("ij,ij->i", diffs, diffs)


def _upcast_if_overflow(points: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Cast ``points`` to Python integers if a squared distance among them and ``others`` could overflow int64."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0)))
        for array in (points, *others)
    )
    return (
        points
        if (2 * max_abs) ** 2 * points.shape[1] < 1 << 63
        else points.astype(object)
    )
