"""Connected components over edges between integer ids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockframe.operators.components import connected_components

EDGES_PER_TASK = 1 << 20


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return new ``labels``, each the minimum index in its component."""
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def components(edges_df: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``component``, identified by the minimum id in it.

    ``edges_df`` is a materialized edge list with columns ``a`` and ``b``. Each task first reduces a bounded
    partition of the edges to star graphs, so components that span partitions need few join iterations.
    """

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            ids, indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
            roots = union_components(np.arange(len(ids)), *indices.reshape(-1, 2).T)
            yield pa.record_batch({"a": ids, "b": ids[roots]})

    num_partitions = max(1, math.ceil(edges_df.count() / EDGES_PER_TASK))
    star_edges_df = (
        edges_df.select("a", "b")
        .repartition(num_partitions)
        .mapInArrow(build_star_edges, "a long, b long")
    )
    return connected_components(star_edges_df).toDF("id", "component")
