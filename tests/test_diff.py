from __future__ import annotations

from collections import Counter

import pytest

from stockframe.operators import diff
from stockframe.operators.diff import CHANGED, DISAPPEARED, NEW
from tests.building import collect_sorted_rows

# Maps each code to its stock values in the (previous, current) snapshots.
STOCKS = {
    "001": ([5.0], [5.0]),
    "002": ([5.0], [6.0]),
    "003": ([], [1.0]),
    "004": ([2.0], []),
    "005": ([1.0, 2.0], [1.0, 2.0]),
    "006": ([3.0, 3.0], [3.0]),
    "007": ([None], [None]),
    "7": ([], [4.0]),
    "008": ([1.0, 1.0], []),
    None: ([1.0], [1.0]),
}


@pytest.fixture(scope="module")
def snapshots(spark):
    def build_snapshot(index):
        rows = [
            (code, stock)
            for code, stocks_by_snapshot in STOCKS.items()
            for stock in stocks_by_snapshot[index]
        ]
        return spark.createDataFrame(rows, "code string, stock double")

    return build_snapshot(1), build_snapshot(0)


def test_diff_snapshots(snapshots):
    assert collect_sorted_rows(
        diff.diff_snapshots(*snapshots), "code", "stock", "change"
    ) == [
        (None, 1, DISAPPEARED),
        (None, 1, NEW),
        ("001", 5, ""),
        ("002", 6, CHANGED),
        ("003", 1, NEW),
        ("004", 2, DISAPPEARED),
        ("005", 1, CHANGED),
        ("005", 2, CHANGED),
        ("006", 3, ""),
        ("007", None, CHANGED),
        ("008", 1, DISAPPEARED),
        ("008", 1, DISAPPEARED),
        ("7", 4, NEW),
    ]


def test_change_classes_count_and_expand_to_changed_pairs(snapshots):
    classes_df = diff.build_change_classes(*snapshots)
    pairs = collect_sorted_rows(diff.find_changed_pairs(*snapshots))
    assert collect_sorted_rows(classes_df) == [
        ("002", 5, 0, 1, 0, 0),
        ("002", 6, 1, 0, 1, 1),
        ("005", 1, 1, 1, 1, 1),
        ("005", 2, 1, 1, 1, 1),
        ("007", None, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(diff.expand_classes(snapshots[0], classes_df)) == pairs
    change_log_df, _ = diff.build_compact_change_log(*snapshots)
    assert collect_sorted_rows(change_log_df.where("links > 0"), "code", "stock") == [
        pair[:2] for pair in pairs
    ]


def test_compact_change_log_size_is_linear_for_hot_key(spark):
    base_df = spark.range(100_000)
    current_df, previous_df = (
        base_df.selectExpr("id", "'hot' AS code", f"double(id % {levels}) AS stock")
        for levels in (4, 5)
    )
    change_log_df, classes_df = diff.build_compact_change_log(current_df, previous_df)
    assert collect_sorted_rows(classes_df, "stock", "pairs") == [
        *((level, 25_000 * 80_000) for level in range(4)),
        (4, 0),
    ]
    assert collect_sorted_rows(change_log_df.groupBy("change", "links").count()) == [
        (None, None, 100_000),
        (CHANGED, 80_000, 100_000),
    ]
    pair_counts_df = (
        diff.expand_classes(current_df.where("id = 1"), classes_df)
        .groupBy("stock_previous")
        .count()
    )
    assert collect_sorted_rows(pair_counts_df) == [
        (level, 20_000) for level in (0, 2, 3, 4)
    ]


def test_first_run_differs_from_empty_baseline(snapshots):
    current_df, previous_df = snapshots
    assert (
        collect_sorted_rows(diff.diff_snapshots(current_df, None), "change")
        == [("",)] * 9
    )
    assert (
        collect_sorted_rows(
            diff.diff_snapshots(current_df, previous_df.limit(0)), "change"
        )
        == [(NEW,)] * 9
    )


def test_diff_accepts_custom_columns_and_compares_keys_as_strings(spark):
    current_df = spark.createDataFrame([(7, "a"), (8, "b")], "sku int, shelf string")
    previous_df = spark.createDataFrame(
        [("007", "a"), ("8", "c"), ("x", "d")], "sku string, shelf string"
    )
    assert collect_sorted_rows(
        diff.diff_snapshots(current_df, previous_df, key="sku", value="shelf"),
        "sku",
        "change",
    ) == [
        ("007", DISAPPEARED),
        ("7", NEW),
        ("8", CHANGED),
        ("x", DISAPPEARED),
    ]


def test_nan_differs_from_itself(spark):
    snapshot_df = spark.createDataFrame(
        [("a", float("nan")), ("b", 1.0)], "code string, stock double"
    )
    assert collect_sorted_rows(diff.find_changed_keys(snapshot_df, snapshot_df)) == [
        ("a",)
    ]


def test_change_log_appends_one_row_per_difference(snapshots):
    change_counts = Counter(
        row.change for row in diff.build_change_log(*snapshots).collect()
    )
    assert change_counts == {None: 9, NEW: 3, DISAPPEARED: 4, CHANGED: 4}


def test_hot_key_generates_only_changed_pairs(spark):
    previous_df = spark.range(250_001).selectExpr("'hot' AS code", "1D AS stock")
    current_df = spark.range(250_001).selectExpr(
        "'hot' AS code", "if(id = 0, 2D, 1D) AS stock"
    )
    pair_counts_df = (
        diff.find_changed_pairs(current_df, previous_df)
        .groupBy("stock_current", "stock_previous")
        .count()
    )
    assert collect_sorted_rows(pair_counts_df) == [(2, 1, 250_001)]


def test_diff_key_presence_returns_last_row_per_unmatched_key(spark):
    schema = "row_id long, path string"
    previous_df = spark.createDataFrame(
        [(1, "A"), (2, "B"), (3, "B"), (6, None)], schema
    )
    current_df = spark.createDataFrame(
        [(9, "A"), (4, "C"), (5, "C"), (7, None), (8, "")], schema
    )
    assert collect_sorted_rows(diff.diff_key_presence(current_df, previous_df)) == [
        (3, "B", DISAPPEARED),
        (5, "C", NEW),
        (8, "", NEW),
    ]
