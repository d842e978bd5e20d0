from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockframe.functions.barcodes import barcode_digits, ean13_status
from stockframe.functions.paths import folder_path, safe_file_name, top_folder
from stockframe.functions.prices import first_price, price_map
from stockframe.functions.times import (
    export_label,
    parse_time,
    sheet_label,
    time_literal,
)
from stockframe.layout import HEADERS, apply_report_layout, with_headers
from stockframe.operators import catalog
from tests.building import prices, product, collect_sorted_rows, table, traits, variant

ITEMS = [
    product(
        "p1",
        variants_count=2,
        path_name="Laptops/Used",
        sale_prices=prices(("other", 999), ("retail", 150050)),
        barcodes=[{"ean13": "1001"}],
        stock=8,
    ),
    variant(
        "v1",
        "p1",
        characteristics=traits(("Категория", "A")),
        sale_prices=prices(("retail", 700000), ("small_wholesale", 0)),
        barcodes=[{"ean13": "1002"}, {"ean13": "1003"}],
        stock=1,
    ),
    variant(
        "v2",
        "p1",
        characteristics=traits(("Colour", "red"), ("Категория", "B")),
        sale_prices=prices(("retail", 100), ("retail", 200)),
        barcodes=[{"upc": "1", "code128": "X-1"}],
        stock=7,
    ),
    product(
        "p2",
        variants_count=0,
        path_name="Parts",
        sale_prices=[],
        barcodes=[{"ean13": "20-01"}, {"gtin": "9"}, {"ean13": "2002"}],
        stock=3,
    ),
    variant("v3", "p2", characteristics=[], sale_prices=prices(("retail", None))),
    variant(
        "v4",
        "gone",
        path_name="Ignored",
        characteristics=traits(("Категория", "C")),
        stock=2,
    ),
]


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, "assortment", ITEMS)


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_report_lists_variants_and_base_products(items):
    columns = [
        "code",
        "path",
        "category",
        "price_retail",
        "price_small_wholesale",
        "ean13",
        "stock",
    ]
    assert collect_sorted_rows(catalog.build_catalog_report(items), *columns) == [
        ("p1", "Laptops/Used", "base", 1500.5, None, "1001", 8),
        ("v1", "Laptops/Used", "A", 7000.0, 0.0, "1002,1003", 1),
        ("v2", "Laptops/Used", "red", 2.0, None, "upc,code128", 7),
        ("v3", "", "base", 0.0, None, "", 0),
        ("v4", "", "C", None, None, "", 2),
    ]


def test_report_can_include_simple_products_and_extra_columns(items):
    report_df = catalog.build_catalog_report(
        items, include_simple=True, extra={"kind": F.col("meta.type")}
    )
    assert ("p2", "Parts", "product") in collect_sorted_rows(
        report_df, "code", "path", "kind"
    )


def test_duplicate_parent_resolves_to_last_path_without_join_fanout(spark):
    parents = [
        product("p", variants_count=1, path_name=path) for path in ("Old", "New")
    ]
    report_df = catalog.build_catalog_report(
        table(spark, "assortment", [variant("v"), *parents])
    )
    assert collect_sorted_rows(report_df, "code", "path") == [
        ("p", "New"),
        ("p", "Old"),
        ("v", "New"),
    ]


def test_in_stock_report_flags_orphan_variants(spark, items):
    report_df = catalog.build_in_stock_report(
        items, table(spark, "item_details", ITEMS)
    )
    assert collect_sorted_rows(
        report_df, "code", "path", "category", "reject_reason"
    ) == [
        ("p1", "Laptops/Used", "base", None),
        ("p2", "Parts", "base", None),
        ("v1", "Laptops/Used", "A", None),
        ("v2", "Laptops/Used", "B", None),
        ("v4", None, "C", "parent_not_found"),
    ]


def test_variant_values_keep_source_order(spark, items):
    enriched_df = catalog.with_variant_values(
        items.where("id LIKE 'p%'"), table(spark, "item_details", ITEMS)
    )
    assert collect_sorted_rows(
        enriched_df, "id", "variant_count", "variant_values"
    ) == [
        ("p1", 2, "A, red, B"),
        ("p2", 1, "No Category"),
    ]


def test_first_price_and_barcode_digits(items):
    assert collect_sorted_rows(
        items.select(
            "id", first_price().alias("price"), barcode_digits().alias("digits")
        )
    ) == [
        ("p1", 9.99, "1001"),
        ("p2", 0.0, "2001, , 2002"),
        ("v1", 7000.0, "1002, 1003"),
        ("v2", 1.0, ""),
        ("v3", 0.0, ""),
        ("v4", 0.0, ""),
    ]


def test_price_types_are_configurable(items):
    prices_col = price_map(price_types={"special": "other", "unused": "it's absent"})
    assert items.where("id = 'p1'").select(prices_col).first()[0] == {
        "special": 9.99,
        "unused": None,
    }


def test_layout_has_every_header_in_order_and_blank_review_cells(items):
    report_df = apply_report_layout(catalog.build_catalog_report(items))
    assert with_headers(report_df).columns == list(HEADERS.values())
    assert set(
        collect_sorted_rows(
            report_df, "sequence_no", "in_placement_plan", "photo_on_server"
        )
    ) == {(None, "-", "-")}


@pytest.mark.parametrize(
    ("above", "name", "expected"),
    [
        ("P/Q", "N", ["P/Q/N", "P/Q/N", "N", "P"]),
        (None, "N", ["/N", None, "N", "N"]),
        (None, None, ["/", None, None, ""]),
    ],
)
def test_folder_paths(spark, above, name, expected):
    folder_col = F.struct(
        F.lit(above).cast("string").alias("path_name"),
        F.lit(name).cast("string").alias("name"),
    )
    paths = [folder_path(folder_col, mode) for mode in ("lenient", "strict", "leaf")]
    assert evaluate(spark, F.array(*paths, top_folder(folder_col))) == expected


@pytest.mark.parametrize(
    ("barcode", "status"),
    [
        ("4006381333931", "ok"),
        ("4006381333932", "bad_check_digit"),
        ("4006381333931\n", "bad_format"),
        ("４００６３８１３３３９３１", "bad_format"),
    ],
)
def test_ean13_status(spark, barcode, status):
    assert evaluate(spark, ean13_status(F.lit(barcode))) == status


def test_labels_and_file_names(spark):
    timestamp_col = time_literal(datetime(2025, 1, 31, 9, 5, 0, 123))
    assert evaluate(spark, sheet_label(timestamp_col)) == "Export_20250131_090500"
    file_name_col = safe_file_name(export_label(F.lit("../Крепёж 1/2"), timestamp_col))
    assert evaluate(spark, file_name_col) == "_Krepez_1_2_2025-01-31_09-05-00"


@pytest.mark.parametrize(
    "text",
    ["2025-02-30 09:05:00.123", "2025-01-31 09:05:00", "0000-01-01 00:00:00.000"],
)
def test_parse_time_returns_null_for_invalid_date_or_format(spark, text):
    assert evaluate(spark, parse_time(F.lit(text))) is None
