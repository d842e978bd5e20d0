"""Test query plans under data skew: one key has a third of all rows and no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockframe.operators.catalog import (
    build_catalog_report,
    with_value_segments,
    with_variant_values,
)
from stockframe.operators.diff import find_changed_pairs, diff_snapshots
from stockframe.operators.relational import (
    concat_in_order,
    last_per_key,
    lookup,
    number_rows,
    with_running_totals,
)
from stockframe.plans import changes, exports, ingest, inventory, syncs
from tests.building import product, collect_sorted_rows, table
from tests.plans import executed_plans, largest_task_share

ROWS = 60_000


@pytest.fixture
def as_if_large(configure):
    """Scale Spark's thresholds down so the test data behaves like a large dataset."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def skewed(spark):
    return spark.range(0, ROWS, 1, 16).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'hot', string(id)) AS code",
        "md5(string(id)) AS name",
        "1D AS stock",
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_lookup_splits_hot_key_across_tasks_unlike_plain_join(skewed):
    latest = last_per_key(skewed.select("code", "row_id"), "code").toDF(
        "code", "last_row"
    )
    assert largest_task_share(skewed.join(latest, "code", "left")) > 0.33
    assert largest_task_share(lookup(skewed, latest, "code")) < 0.05


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed, skewed.selectExpr("int(row_id) AS row_id"), "row_id")


@pytest.mark.usefixtures("as_if_large")
def test_diff_splits_hot_key_across_tasks(skewed):
    diff = diff_snapshots(skewed, skewed.selectExpr("code", "2D AS stock"))
    assert diff.where("change = 'Stock Changed'").count() == ROWS
    assert largest_task_share(diff) < 0.05


def test_find_changed_pairs_splits_hot_key_across_tasks(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    current = skewed.where("row_id < 6000").select("row_id", "code", "stock")
    pairs = find_changed_pairs(
        current, current.selectExpr("code", "double(2 + row_id % 2) AS stock")
    ).select("row_id")
    assert pairs.count() == 2_000 * 2_000 + 4_000
    assert largest_task_share(pairs) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_catalog_report_splits_skewed_product_across_tasks(spark, skewed):
    variants = skewed.selectExpr(
        "row_id + 1 AS row_id",
        "name",
        "timestamp_ntz'2025-01-01 09:05:00' AS run_ts",
        "named_struct('href', name, 'type', 'variant') AS meta",
        "named_struct('meta', named_struct('href', concat('product/', code))) AS product",
    )
    parent = table(
        spark, "assortment", [product("hot", variants_count=1, path_name="Busy")]
    )
    report = build_catalog_report(
        parent.unionByName(variants, allowMissingColumns=True)
    )
    assert report.where("path = 'Busy'").count() == ROWS // 3 + 1
    assert largest_task_share(report) < 0.05


@pytest.mark.usefixtures("as_if_large")
def test_number_rows_matches_window_function_and_avoids_skew(skewed):
    df = skewed.selectExpr("name", "if(code = 'hot', NULL, row_id % 50) AS shelf")
    numbered_df = number_rows(df, "number", order="name", within="shelf")
    expected = F.row_number().over(Window.partitionBy("shelf").orderBy("name"))
    assert collect_sorted_rows(
        numbered_df.select((expected == F.col("number")).alias("same"))
        .groupBy("same")
        .count()
    ) == [(True, ROWS)]
    assert largest_task_share(numbered_df) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_match_window_function_and_avoid_skew(skewed):
    df = skewed.selectExpr(
        "name", "row_id", "if(code = 'hot', NULL, row_id % 50) AS shelf"
    )
    totals_df = with_running_totals(
        df, {"before": "row_id"}, order="name", within="shelf"
    )
    expected = F.sum("row_id").over(
        Window.partitionBy("shelf").orderBy("name")
    ) - F.col("row_id")
    assert (
        totals_df.select((expected == F.col("before")).alias("same"))
        .where("same")
        .count()
        == ROWS
    )
    assert largest_task_share(totals_df) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_value_segments_are_bounded_and_concatenate_to_variant_values(spark, skewed):
    details = skewed.selectExpr(
        "row_id",
        "named_struct('href', name, 'type', 'variant') AS meta",
        "named_struct('meta', named_struct('href', concat('product/', code))) AS product",
        "array(named_struct('name', '', 'value', if(row_id % 7 = 0, '', 'Ж' || row_id))) AS characteristics",
    )
    products = spark.createDataFrame(
        [("hot",), ("1",), ("7",), ("childless",), (None,)], "id string"
    )
    segments = collect_sorted_rows(
        with_value_segments(products, details, segment_bytes=500)
    )
    concatenated = {}
    for key, byte_offset, text in segments:
        assert (
            byte_offset == len(concatenated.setdefault(key, "").encode())
            and len(text.encode()) < 520
        )
        concatenated[key] += text
    assert concatenated == dict(
        collect_sorted_rows(
            with_variant_values(products, details), "id", "variant_values"
        )
    )
    assert len(segments) > 300


def test_concat_preserves_order_across_blocks(spark):
    df = spark.range(-300, 300).selectExpr(
        "'hot' AS key", "id", "if(id % 7 = 0, NULL, string(id)) AS text"
    )
    concatenated = concat_in_order(
        df.repartition(5), "key", "text", "id", F.shiftright("id", 4), ","
    )
    assert collect_sorted_rows(concatenated) == [
        ("hot", 600, ",".join(str(n) for n in range(-300, 300) if n % 7))
    ]


def test_diff_pushes_down_filters_and_prunes_columns(spark, data_dir, capsys):
    scans = get_query_plan(changes.snapshot_diff(spark, data_dir), capsys).split("\n\n")
    scans = [scan for scan in scans if "ReadSchema" in scan]
    assert scans
    for scan in scans:
        assert "EqualTo(run_ts," in scan and "GreaterThanOrEqual(row_id," in scan
        assert not any(
            column in scan for column in ("sale_prices", "barcodes", "things", "href")
        )


def test_top_stock_changes_applies_limit_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        inventory.top_stock_changes(spark, data_dir), capsys
    )


@pytest.mark.parametrize(
    ("query", "never_shuffled"),
    [
        (syncs.catalog_sync, ["body", "texts", "raw", "item"]),
        (ingest.quarantine_items, ["body", "texts", "raw", "item"]),
        (ingest.scan_completeness, ["body", "texts", "raw"]),
        (exports.barcode_export, ["code", "barcode"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_wide_columns_are_not_shuffled(spark, data_dir, query, never_shuffled):
    with executed_plans(spark) as plans:
        query(spark, data_dir).count()
    shuffled_columns = {
        name
        for exchange in plans.nodes("Exchange")
        for name in re.findall(r"(\w+)#\d", exchange)
    }
    assert shuffled_columns and not shuffled_columns.intersection(never_shuffled)


def test_preview_filters_full_row_scans_by_row_id(spark, data_dir):
    with executed_plans(spark) as plans:
        exports.stock_report_preview(spark, data_dir).collect()
    scans = [scan for scan in plans.nodes("Scan parquet") if "stock_days" in scan]
    assert scans and all("In(row_id" in scan for scan in scans)


def test_variant_values_are_aggregated_only_for_exported_products(spark, data_dir):
    with executed_plans(spark) as plans:
        exports.category_export(spark, data_dir)
    assert any(", id#" in join and "LeftSemi" in join for join in plans.nodes("Join"))
