"""Test that bucketed snapshot diffs match ``diff_snapshots`` without shuffles or task skew."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from stockframe.cli import main
from stockframe.jobs.catalog_history import diff_all_runs
from stockframe.operators.diff import diff_snapshots
from stockframe.operators.runs import RunIndex
from stockframe.sinks.keyed import KeyedSnapshots
from tests.building import day, collect_sorted_rows, table, variant
from tests.plans import executed_plans, largest_task_share, rows_moved


def count_rows(df) -> Counter:
    return Counter(map(repr, df.collect()))


def test_bucketed_diff_matches_diff_snapshots_with_hot_keys_on_either_side(
    spark, output_dir
):
    rng = random.Random(0)
    store = KeyedSnapshots(spark, output_dir, buckets=5)
    snapshots = {}
    codes = [None, "", "007", "7", "a", "b", *map(str, range(60))]
    stocks = [1.0] * 12 + [2.0, None, math.nan]
    hot_rows_by_run = {
        1: [("a", 1.0), ("gone", 1.0), ("same", 3.0)],
        2: [("b", 1.0), ("fresh", 1.0), ("same", 3.0)],
        3: [],
    }
    for run, hot_rows in hot_rows_by_run.items():
        rows = [
            (rng.choice(codes), rng.choice(stocks)) for _ in range(100 * bool(hot_rows))
        ] + hot_rows * 100
        snapshots[run] = spark.createDataFrame(
            [(*row, run) for row in rows], "code string, stock double, run int"
        )
        store.publish(day(run), snapshots[run])
    reopened_store = KeyedSnapshots(spark.newSession(), output_dir)
    for current_run, previous_run in [(2, 1), (3, 2), (1, 3), (1, None)]:
        expected = diff_snapshots(snapshots[current_run], snapshots.get(previous_run))
        assert count_rows(
            reopened_store.diff(day(current_run), previous_run and day(previous_run))
        ) == count_rows(expected)
    assert not spark.catalog.listTables(pattern="stockframe_*")


def test_bucketed_diff_avoids_shuffle_and_splits_hot_key(spark, output_dir, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    store = KeyedSnapshots(spark, output_dir, buckets=16)
    range_df = spark.range(0, 60_000, 1, 16)
    for run in (1, 2):
        code_expr = f"if(id % 3 = 0, 'hot', string(id + 3 * {run})) AS code"
        store.publish(day(run), range_df.selectExpr(code_expr, f"{run}D AS stock"))
    with executed_plans(spark) as plans:
        diff = store.diff(day(2), day(1))
        assert largest_task_share(diff) < 0.06
    assert plans.nodes("SortMergeJoin") and not plans.nodes("Exchange")
    assert collect_sorted_rows(diff.groupBy("change").count()) == [
        ("Disappeared", 2),
        ("New", 2),
        ("Stock Changed", 59_998),
    ]


def test_store_expires_old_runs_and_is_unchanged_by_failed_write_or_bucket_mismatch(
    spark, output_dir
):
    store = KeyedSnapshots(spark, output_dir, buckets=2, keep=1)
    df = spark.sql("SELECT '007' AS code, 1D AS stock")
    assert [store.publish(day(run), df) for run in (1, 3, 2)] == [True, True, False]
    with pytest.raises(Exception, match="made to fail"):
        store.publish(
            day(4),
            df.selectExpr("code", "double(raise_error('made to fail')) AS stock"),
        )
    with pytest.raises(ValueError, match="laid out for"):
        KeyedSnapshots(spark, output_dir, buckets=3)
    assert store.runs() == [day(3)] and collect_sorted_rows(store.read(day(3))) == [
        ("007", 1)
    ]


def test_late_arriving_run_updates_history_incrementally(spark, output_dir):
    def build_run_index(*rows: tuple[int, str, float]) -> RunIndex:
        return RunIndex(
            table(
                spark,
                "assortment",
                [variant(code, run=run, stock=stock) for run, code, stock in rows],
            )
        )

    store = KeyedSnapshots(spark, output_dir, buckets=2)
    columns = ["run_ts", "code", "change"]
    on_time_runs = build_run_index((1, "a", 1), (1, "b", 1), (3, "a", 2), (3, "b", 1))
    first_diff = [(day(1), "a", ""), (day(1), "b", "")]
    assert (
        store.history([]) is None
        and collect_sorted_rows(diff_all_runs(on_time_runs, store, []), *columns) == []
    )
    history = diff_all_runs(on_time_runs, store, [day(3), day(1)])
    assert collect_sorted_rows(history, *columns) == [
        *first_diff,
        (day(3), "a", "Stock Changed"),
        (day(3), "b", ""),
    ]

    history = diff_all_runs(
        build_run_index((2, "a", 2)), store, [day(1), day(2), day(3)]
    )
    with executed_plans(spark) as plans:
        late_diff = [(day(2), "a", "Stock Changed"), (day(2), "b", "Disappeared")]
        assert collect_sorted_rows(history, *columns) == [
            *first_diff,
            *late_diff,
            (day(3), "a", ""),
            (day(3), "b", "New"),
        ]
    assert not plans.nodes("Exchange")


def test_trace_reads_only_matching_bucket_of_each_run(spark, output_dir, tmp_path):
    store = KeyedSnapshots(spark, output_dir, buckets=16)
    code_expr = "if(id % 3 = 0, 'hot', lpad(id, 5, '0')) AS code"
    assert store.trace(["00007"]) is None
    for run in (1, 2):
        store.publish(
            day(run), spark.range(30_000).selectExpr(code_expr, f"{run}D AS stock")
        )
    with rows_moved(spark) as row_counts:
        assert collect_sorted_rows(store.trace(["00007", "", None])) == [
            ("00007", 1, day(1)),
            ("00007", 2, day(2)),
        ]
    assert row_counts["read"] < 60_000 / 16 and not row_counts["shuffled"]
    assert (store.trace(["hot", "7"]).count(), store.trace([]).count()) == (20_000, 0)

    save_path = str(tmp_path / "traced")
    main(
        [
            "trace-codes",
            "--store",
            output_dir,
            "--code",
            "00007",
            "00008",
            "--format",
            "parquet",
            "--save",
            save_path,
        ]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(save_path), "code")
        == [("00007",)] * 2 + [("00008",)] * 2
    )
