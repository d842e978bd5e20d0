"""Small helpers for building Spark expressions."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single constant from a large array or map. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def session_constant(
    spark: SparkSession, values: Sequence, element_type: pa.DataType
) -> Column:
    """Store a very large array in a session variable, which the optimizer folds into a binary-encoded literal.

    Spark renders any other literal in full, many times per plan, and the driver retains those strings.
    """
    name = f"constant_{hashlib.sha256(repr((values, element_type)).encode()).hexdigest()[:24]}"
    value_df = spark.createDataFrame(
        pa.table({"value": pa.array([values], pa.list_(element_type))})
    )
    # The variable may already exist. Replacing it would briefly expose a null value to other threads.
    with suppress(AnalysisException):
        spark.sql(f"DECLARE VARIABLE {name} {value_df.dtypes[0][1]}")
    spark.sql(f"SET VARIABLE {name} = (SELECT value FROM {{holder}})", holder=value_df)
    return F.col(f"system.session.{name}")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, of an array of non-negative integers.

    The stride doubles with each pass. Appending one total at a time would copy the array for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def concat_pieces(
    spark: SparkSession, indices: ColumnOrName, pieces: Sequence[bytes]
) -> Column:
    """Concatenate the binary ``pieces`` selected by an array of ``indices``, skipping out-of-range indices."""
    lookup_table = session_constant(spark, pieces, pa.binary())
    # Spark can only join strings in a single pass. The casts preserve every byte, even in partial UTF-8 sequences.
    return F.array_join(
        F.transform(indices, lambda i: F.get(lookup_table, i).cast("string")), ""
    ).cast("binary")


def num_blocks(count: Column, block_size: int | Column) -> Column:
    """Return the number of blocks needed to hold ``count`` items."""
    return F.ceil(count / block_size)
