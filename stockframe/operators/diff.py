"""Compare snapshots to find new, disappeared and changed rows.

Keys are compared as strings, need not be unique, and never match when null or empty. ``previous`` is
``None`` on a first run, which reports no changes; an empty ``previous`` makes every row new.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column, decode
from stockframe.functions.times import time_literal
from stockframe.operators.relational import (
    lookup,
    measured,
    lookup_staged,
    union_aligned,
)
from stockframe.operators.runs import filter_runs, with_run_sequence
from stockframe.storage import stage

# Change labels and their spreadsheet fill colours.
NEW = "New"
DISAPPEARED = "Disappeared"
CHANGED = "Stock Changed"
UNCHANGED = ""
HIGHLIGHTS = {NEW: "C6EFCE", DISAPPEARED: "FFC7CE", CHANGED: "FFEB9C"}

PAIRS_PER_SALT = 20_000


def normalize_key(key: ColumnOrName) -> Column:
    """Cast the key to a string for matching, converting empty strings to null."""
    return F.nullif(column(key).cast("string"), F.lit(""))


def _with_join_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_key", normalize_key(key))


def _is_null_or_nan(df: DataFrame, value: str) -> Column:
    """Check for null or NaN, which the diff treats as unequal to every value, including itself."""
    is_float = dict(df.dtypes)[value] in ("float", "double")
    return F.isnull(value) | F.isnan(value) if is_float else F.isnull(value)


def unique_value_or_null(df: DataFrame, value: str) -> Column:
    """Aggregate a group to the ``value`` all its rows share, or null if any differ or are null or NaN."""
    return F.when(
        (F.min(value) == F.max(value)) & ~F.bool_or(_is_null_or_nan(df, value)),
        F.min(value),
    )


def _union_snapshots(current: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    if current.schema[key].dataType != previous.schema[key].dataType:
        current, previous = (
            df.withColumn(key, F.col(key).cast("string")) for df in (current, previous)
        )
    combined = union_aligned(
        current.withColumn("_current", F.lit(True)),
        previous.withColumn("_current", F.lit(False)),
    )
    return _with_join_key(combined, key)


def _classify_key_changes(
    combined: DataFrame, value: str, within: Sequence[str]
) -> DataFrame:
    """Return the ``change`` label of each new, disappeared or changed key.

    Some current value differs from some previous one if and only if the key's values are not all
    equal, so comparing the minimum and maximum avoids a pairwise comparison of the key's rows.
    """
    values_differ = unique_value_or_null(combined, value).isNull()
    change = (
        F.when(F.bool_and("_current"), NEW)
        .when(~F.bool_or("_current"), DISAPPEARED)
        .when(values_differ, CHANGED)
    )
    by_key = combined.where("_key IS NOT NULL").groupBy(*within, "_key")
    return by_key.agg(change.alias("change")).where("change IS NOT NULL")


def diff_snapshots(
    current: DataFrame,
    previous: DataFrame | None,
    key: str = "code",
    value: str = "stock",
    within: Sequence[str] = (),
    with_disappeared: bool = True,
) -> DataFrame:
    """Return every current row with its ``change`` label, plus the previous rows whose key disappeared.

    One differing pair of values marks all current rows of a key as changed. A disappeared row keeps
    the columns of ``previous`` and is null in the rest. ``within`` lists grouping columns; each
    group is compared independently.
    """
    if previous is None:
        return current.withColumn("change", F.lit(UNCHANGED))
    combined = _union_snapshots(current, previous, key)
    candidates = combined if with_disappeared else combined.where("_current")
    change = (
        F.when(F.isnotnull("_key"), F.coalesce("change", F.lit(UNCHANGED)))
        .when(F.col("_current"), NEW)
        .otherwise(DISAPPEARED)
    )
    return (
        lookup(
            candidates,
            _classify_key_changes(combined, value, within),
            [*within, "_key"],
        )
        .withColumn("change", change)
        .where(F.col("_current") | (F.col("change") == DISAPPEARED))
        .drop("_key", "_current")
    )


def build_change_history(
    snapshots: DataFrame,
    runs: Sequence[datetime],
    key: str = "code",
    value: str = "stock",
    only: Sequence[datetime] | None = None,
) -> DataFrame:
    """Apply ``diff_snapshots`` to each of ``runs`` and its predecessor in a single job.

    A disappeared row is reported under the newer run with its original ``row_id``. ``only`` limits
    the result to a subset of the runs; just those and their predecessors are read.
    """
    runs = sorted(runs)
    selected_runs = runs if only is None else sorted(only)
    predecessors = [
        earlier for earlier, later in pairwise(runs) if later in selected_runs
    ]
    previous = with_run_sequence(filter_runs(snapshots, predecessors), runs).select(
        F.col("next_run_ts").alias("run_ts"), "row_id", key, value
    )
    diff = diff_snapshots(
        filter_runs(snapshots, selected_runs), previous, key, value, within=["run_ts"]
    )
    is_first_run = F.col("run_ts") == time_literal(min(runs, default=None))
    return diff.withColumn(
        "change", F.when(is_first_run, UNCHANGED).otherwise(F.col("change"))
    )


def without_disappeared(diff: DataFrame) -> DataFrame:
    return diff.where(F.col("change") != DISAPPEARED)


def with_change_highlight(diff: DataFrame) -> DataFrame:
    """Add ``highlight``, the fill colour of each changed row."""
    return diff.withColumn("highlight", decode("change", HIGHLIGHTS))


def find_new_rows(
    current: DataFrame, previous: DataFrame, key: str = "code"
) -> DataFrame:
    """Return the current rows whose key is not in the previous snapshot."""
    previous_keys = previous.select(normalize_key(key).alias("_key")).distinct()
    return lookup(
        _with_join_key(current, key), previous_keys, "_key", "left_anti"
    ).drop("_key")


def find_disappeared_rows(
    current: DataFrame, previous: DataFrame, key: str = "code"
) -> DataFrame:
    """Return the previous rows whose key is not in the current snapshot."""
    return find_new_rows(previous, current, key)


def find_changed_keys(
    current: DataFrame, previous: DataFrame, key: str = "code", value: str = "stock"
) -> DataFrame:
    """Return the distinct keys, as strings, for which any current value differs from a previous one."""
    combined = _union_snapshots(
        current.select(key, value), previous.select(key, value), key
    )
    changed = _classify_key_changes(combined, value, within=()).where(
        F.col("change") == CHANGED
    )
    return changed.select(F.col("_key").alias(key))


def changed_rows(
    current: DataFrame, previous: DataFrame, key: str = "code", value: str = "stock"
) -> DataFrame:
    """Return each current row whose key is in ``find_changed_keys``, exactly once."""
    changed_keys = find_changed_keys(current, previous, key, value).toDF("_key")
    return lookup(_with_join_key(current, key), changed_keys, "_key", "left_semi").drop(
        "_key"
    )


def find_changed_pairs(
    current: DataFrame, previous: DataFrame, key: str = "code", value: str = "stock"
) -> DataFrame:
    """Return a copy of each current row per previous row with the same key and a different value.

    ``value`` is replaced by ``<value>_current`` and ``<value>_previous``. Previous rows are pre-aggregated
    by key and value, so equal pairs are never expanded and the cost scales with the output size.
    """
    classes = previous.groupBy(normalize_key(key).alias(key), value).agg(
        F.count("*").alias("previous_rows")
    )
    return expand_classes(current, classes, key, value)


def build_change_classes(
    current: DataFrame, previous: DataFrame, key: str = "code", value: str = "stock"
) -> DataFrame:
    """Return ``find_changed_pairs`` in factorised form: one row per key and value that occurs in a pair.

    Each class has ``current_rows`` and ``previous_rows`` counts. ``links`` counts the key's previous rows with a
    different value, and ``pairs`` counts the pairs its current rows would form. The output never has more rows
    than the input.
    """
    combined = _union_snapshots(
        current.select(key, value), previous.select(key, value), key
    ).where("_key IS NOT NULL")
    row_counts = F.expr("count_if(_current) AS current_rows"), F.expr(
        "count_if(NOT _current) AS previous_rows"
    )
    classes = stage(combined.groupBy("_key", value).agg(*row_counts)).rows
    totals = classes.groupBy("_key").agg(
        F.expr("sum(current_rows) AS _new"), F.expr("sum(previous_rows) AS _old")
    )
    is_comparable = (~_is_null_or_nan(classes, value)).cast("int")
    return (
        lookup(classes, totals, "_key", "inner")
        .withColumn("links", F.col("_old") - is_comparable * F.col("previous_rows"))
        .withColumn(
            "_back_links", F.col("_new") - is_comparable * F.col("current_rows")
        )
        .where(
            "least(current_rows, links) > 0 OR least(previous_rows, _back_links) > 0"
        )
        .withColumns({key: F.col("_key"), "pairs": F.expr("current_rows * links")})
        .select(key, value, "current_rows", "previous_rows", "links", "pairs")
    )


def expand_classes(
    current: DataFrame, classes: DataFrame, key: str = "code", value: str = "stock"
) -> DataFrame:
    """Expand ``build_change_classes`` output into the changed pairs for some or all current rows."""
    new_col = f"{value}_current"
    old_col = f"{value}_previous"
    value_counts = classes.where("previous_rows > 0").select(
        normalize_key(key), value, "previous_rows"
    )
    value_counts = value_counts.toDF("_key", old_col, "_copies")
    pairs = _salted_join(
        _with_join_key(current, key).withColumnRenamed(value, new_col), value_counts
    )
    values_differ = (
        (F.col(new_col) != F.col(old_col))
        | _is_null_or_nan(pairs, new_col)
        | _is_null_or_nan(pairs, old_col)
    )
    return _replicate_rows(pairs.where(values_differ), "_copies").drop("_key")


def _salted_join(df: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Join on ``_key``, salting hot keys to distribute their pairs across tasks.

    Adaptive query execution misses this skew because it sees only the small join input, not the output size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = f"least({16 * num_partitions}, ceil(count_if(_copies IS NULL) / {PAIRS_PER_SALT} * coalesce(sum(_copies), 0)))"
    combined = union_aligned(
        df.select("_key"), value_counts.select("_key", "_copies")
    ).where("_key IS NOT NULL")
    hot_keys = measured(
        combined.groupBy("_key")
        .agg(F.expr(f"{num_salts} AS _lanes"))
        .where("_lanes > 1")
    )
    if not hot_keys.totals["bytes"]:
        return lookup(df, value_counts, "_key", "inner")

    # Repartition both sides so the output stays distributed whichever side Spark broadcasts.
    def apply_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_staged(side, hot_keys, "_key", "inner")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )
        return salted.repartition(num_partitions, "_key", "_lane")

    row_salt = F.pmod(F.xxhash64(F.to_json(F.struct(*df.columns))), F.col("_lanes"))
    all_salts = F.expr("explode(sequence(0, _lanes - 1))")
    hot_pairs = (
        apply_salt(df, row_salt)
        .join(apply_salt(value_counts, all_salts), ["_key", "_lane"])
        .drop("_lane")
    )
    return lookup(
        lookup_staged(df, hot_keys, "_key", "left_anti"), value_counts, "_key", "inner"
    ).unionByName(hot_pairs)


def _replicate_rows(
    df: DataFrame, count_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two steps to keep the arrays small."""
    return (
        df.withColumn(
            "_from", F.expr(f"explode(sequence(1L, {count_col}, {chunk_size}L))")
        )
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(_from, least(_from + {chunk_size - 1}, {count_col})))"
            ),
        )
        .drop(count_col, "_from", "_copy")
    )


def build_change_log(
    current: DataFrame,
    previous: DataFrame | None,
    key: str = "code",
    value: str = "stock",
) -> DataFrame:
    """Return all current rows unlabelled, followed by one labelled row per difference."""
    if previous is None:
        null_value = F.lit(None).cast(current.schema[value].dataType)
        null_label = F.lit(None).cast("string")
        return current.withColumns(
            {
                "change": null_label,
                f"{value}_current": null_value,
                f"{value}_previous": null_value,
            }
        )
    return union_aligned(
        current,
        find_new_rows(current, previous, key).withColumn("change", F.lit(NEW)),
        find_disappeared_rows(current, previous, key).withColumn(
            "change", F.lit(DISAPPEARED)
        ),
        find_changed_pairs(current, previous, key, value).withColumn(
            "change", F.lit(CHANGED)
        ),
    )


def build_compact_change_log(
    current: DataFrame,
    previous: DataFrame | None,
    key: str = "code",
    value: str = "stock",
) -> tuple[DataFrame, DataFrame]:
    """Like ``build_change_log``, but with one entry per changed row, not per pair. Also returns the change classes.

    Each changed row has its pair count in ``links``, so the log size stays linear however many rows share a key.
    """
    compared, previous = (
        (current, previous)
        if previous
        else (current.limit(0), current.select(key, value).limit(0))
    )
    classes = build_change_classes(compared, previous, key, value)
    class_key = F.struct(normalize_key(key).alias("key"), value).alias("_class")
    changed = lookup(
        compared.select("*", class_key),
        classes.where("pairs > 0").select(class_key, "links"),
        "_class",
        "inner",
    )
    change_log = union_aligned(
        current,
        find_new_rows(compared, previous, key).withColumn("change", F.lit(NEW)),
        find_disappeared_rows(compared, previous, key).withColumn(
            "change", F.lit(DISAPPEARED)
        ),
        changed.drop("_class").withColumn("change", F.lit(CHANGED)),
    )
    return change_log, classes


def diff_key_presence(
    current: DataFrame, previous: DataFrame | None, key: str = "path"
) -> DataFrame:
    """Return the last row of each key present in only one snapshot. Values are not compared.

    Unlike in the other diffs, null and empty keys are treated as regular keys.
    """
    if previous is None:
        return current.limit(0).withColumn("change", F.lit(NEW))
    combined = union_aligned(
        current.withColumn("change", F.lit(NEW)),
        previous.withColumn("change", F.lit(DISAPPEARED)),
    )
    return (
        combined.groupBy(key)
        .agg(
            F.max_by(F.struct(*combined.columns), "row_id").alias("_last"),
            F.expr("min(change) = max(change) AS _one_sided"),
        )
        .where("_one_sided")
        .select("_last.*")
    )


def mark_presence(
    current: DataFrame, previous: DataFrame | None, key: str = "path"
) -> DataFrame:
    """Union both snapshots and set ``change`` on the rows returned by ``diff_key_presence``."""
    combined = current if previous is None else current.unionByName(previous)
    projected = [
        df and df.select("run_ts", "row_id", key) for df in (current, previous)
    ]
    labels = diff_key_presence(*projected, key).drop(key)
    return lookup(combined, labels, ["run_ts", "row_id"]).fillna({"change": UNCHANGED})
