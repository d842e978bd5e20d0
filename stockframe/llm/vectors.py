"""Helpers for reading embedding tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, quoted_col
from stockframe.llm.ragged import from_lists


def is_finite(vector: ColumnOrName) -> Column:
    """Check that no component is null, infinite or NaN. Returns null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop rows with nulls or non-finite components and deduplicate by integer ``id``, keeping the max ``vector``."""
    return (
        df.select(
            quoted_col(id_col).cast("long").alias("id"),
            quoted_col(vector_col).alias("vector"),
        )
        .where(F.col("id").isNotNull() & is_finite("vector"))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return a matrix with one row per vector and at least one column. Shorter vectors are zero-padded."""
    values, offsets = from_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
