"""General-purpose relational operators designed to handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, unique_column_name
from stockframe.storage import Stage, stage

Keys = str | Sequence[str]

BROADCAST_BYTES = 32 << 20


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _all_not_null(keys: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into accepted rows (null ``reject_reason``) and rejected rows."""
    accepted = rows.where("reject_reason IS NULL").drop("reject_reason")
    return accepted, rows.where("reject_reason IS NOT NULL")


def last_per_key(
    rows: DataFrame,
    keys: Keys,
    order: ColumnOrName = "row_id",
    keep_null_keys: bool = False,
) -> DataFrame:
    """Return the full row with the highest ``order`` value for each key.

    Uses an aggregate so that each task reduces a hot key to one row before the shuffle. Every
    column is shuffled, so select only the required columns first.
    """
    keys = to_key_list(keys)
    value_columns = [name for name in rows.columns if name not in keys]
    if not keep_null_keys:
        rows = rows.where(_all_not_null(keys))
    last_row = F.max_by(F.struct(*value_columns), order).alias("_last")
    return rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a plan eligible for Spark's skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly
    from a shuffle. A table just aggregated by the join key does not, so a single task would process
    the hot key. Adding a hash of the key to the join keys forces that shuffle. It also lets the
    sort compare integers instead of URLs with a common prefix.

    Rows with a null key never match. If they are common, set ``spread_by`` to a high-cardinality
    column to use as a salt that distributes them evenly across partitions.
    """
    keys = to_key_list(on)
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[key] != table_types[key] for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides, or their digests differ."
        )
    key_hash = row_key_hash = F.xxhash64(*keys)
    if spread_by:
        row_key_hash = F.when(_all_not_null(keys), key_hash).otherwise(
            F.xxhash64(spread_by)
        )
    hash_col = unique_column_name("_digest", rows, table)
    return (
        rows.withColumn(hash_col, row_key_hash)
        .join(table.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def lookup_by_size(
    rows: DataFrame, table: DataFrame, on: Keys, how: str, table_bytes: int | None
) -> DataFrame:
    """Use a broadcast join for a small ``table`` to avoid shuffling ``rows``; otherwise use ``lookup``."""
    if (table_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), to_key_list(on), how)
    return lookup(rows, table, on, how)


def measured(table: DataFrame) -> Stage:
    """Stage ``table`` and record an upper estimate of its size as ``bytes`` for ``lookup_staged``."""
    return stage(
        table,
        bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16 * len(table.columns)),
    )


def lookup_staged(rows: DataFrame, table: Stage, on: Keys, how: str) -> DataFrame:
    return lookup_by_size(rows, table.rows, on, how, table.totals["bytes"])


def dedupe_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, shuffling full rows only for duplicate keys. Suits wide rows with few duplicates."""
    duplicate_keys = measured(rows.groupBy(key).count().where("count > 1").select(key))
    deduplicated = lookup_staged(rows, duplicate_keys, key, "left_semi").dropDuplicates(
        [key]
    )
    return lookup_staged(rows, duplicate_keys, key, "left_anti").unionByName(
        deduplicated
    )


def number_rows(
    rows: DataFrame, output_col: str, order: Keys, within: Keys = ()
) -> DataFrame:
    """Add a 1-based ``row_number()`` without requiring an entire group to fit in one task.

    Rows are range-partitioned evenly and sorted, so a group may span partitions. They are staged so
    that a task retry cannot change the partition boundaries. A row's number is its position within
    its group in the partition plus the group's row count in earlier partitions; only those
    per-partition counts pass through a window.
    """
    group_keys = to_key_list(within) or ["_everything"]
    sort_keys = [*to_key_list(within), *to_key_list(order)]
    partitioned = stage(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "true AS _everything",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    ).rows
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*group_keys, "_slice")
        .agg(F.expr("count(*) AS _size"), F.expr("max(_place) AS _end"))
        .select(
            F.struct(*group_keys, "_slice").alias("_cell"),
            (cumulative_count - F.col("_end")).alias("_shift"),
        )
    )
    with_offsets = lookup(
        partitioned.withColumn("_cell", F.struct(*group_keys, "_slice")),
        offsets,
        "_cell",
        "inner",
    )
    return with_offsets.select(
        *rows.columns, F.expr("_place + _shift").alias(output_col)
    )


def with_running_totals(
    rows: DataFrame, totals: Mapping[str, str], order: Keys, within: Keys = ()
) -> DataFrame:
    """Add running totals per group that exclude the current row, so the first row gets 0.

    ``totals`` maps output names to source columns. ``order`` must be unique within a group. As in
    ``number_rows``, rows are range-partitioned evenly, and only one sum per partition passes through the
    group-wide window.
    """
    group_keys = {name: F.col(name) for name in to_key_list(within)} or {
        "everything": F.lit(True)
    }
    partition_key = F.struct(
        F.struct(*(key.alias(name) for name, key in group_keys.items())).alias("group"),
        F.spark_partition_id(),
    )
    partitioned = stage(
        rows.repartitionByRange(*to_key_list(within), *to_key_list(order)).withColumn(
            "_cell", partition_key
        )
    ).rows
    zeros = {
        name: F.lit(0).cast(rows.schema[source].dataType)
        for name, source in totals.items()
    }

    def sum_preceding(name: str, source_col: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(source_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            zeros[name],
        )

    group_window = Window.partitionBy("_cell.group").orderBy("_cell")
    partition_window = Window.partitionBy("_cell").orderBy(order)
    partition_totals = partitioned.groupBy("_cell").agg(
        *(F.sum(source).alias(name) for name, source in totals.items())
    )
    offsets = partition_totals.withColumns(
        {name: sum_preceding(name, name, group_window) for name in totals}
    )
    running_totals = {
        name: F.col(name) + sum_preceding(name, source, partition_window)
        for name, source in totals.items()
    }
    return partitioned.join(offsets, "_cell").withColumns(running_totals).drop("_cell")


def build_text_segments(
    rows: DataFrame,
    key: str,
    text_col: str,
    order: str,
    separator: str,
    segment_bytes: int,
) -> DataFrame:
    """Concatenate each key's non-null ``text_col`` values in ``order`` into segments with a ``byte_offset``.

    A key's segments together form its full text, so no single task has to hold it. Each segment contains the
    values that start within the same range of ``segment_bytes`` UTF-8 bytes, so values are never split.
    """
    separator_bytes = len(separator.encode())
    with_sizes = rows.where(F.isnotnull(text_col)).select(
        key,
        order,
        text_col,
        (F.octet_length(text_col) + separator_bytes).alias("_bytes"),
    )
    delimited_text = F.concat(
        F.when(F.col("_start") > 0, separator).otherwise(""), text_col
    ).alias("piece")
    return (
        with_running_totals(with_sizes, {"_start": "_bytes"}, order, within=key)
        .groupBy(key, F.expr(f"_start DIV {segment_bytes}"))
        .agg(
            F.expr(f"greatest(min(_start) - {separator_bytes}, 0) AS byte_offset"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("_start", delimited_text)))[
                    "piece"
                ],
                "",
            ).alias(text_col),
        )
        .select(key, "byte_offset", text_col)
    )


def concat_in_order(
    rows: DataFrame,
    keys: Keys,
    text_cols: Keys,
    order: str,
    block: Column,
    separator: str,
) -> DataFrame:
    """Return each key's ``row_count`` and the non-null values of each text column concatenated in ``order``.

    ``block`` must be non-decreasing in ``order``. Blocks are sorted and concatenated in parallel, so
    the final task for a hot key only merges the partial results. A key without values gets null.
    """
    keys, text_cols = to_key_list(keys), to_key_list(text_cols)

    def build_concat_aggs(sort_col: str) -> list[Column]:
        sorted_values = F.sort_array(F.collect_list(F.struct(sort_col, *text_cols)))
        return [
            F.when(
                F.count(text_col) > 0, F.array_join(sorted_values[text_col], separator)
            ).alias(text_col)
            for text_col in text_cols
        ]

    blocks = rows.groupBy(*keys, block.alias("_block")).agg(
        F.count("*").alias("row_count"), *build_concat_aggs(order)
    )
    return blocks.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *build_concat_aggs("_block")
    )
