"""Tests for outflow valuation and ABC classification against hand-calculated results."""

from __future__ import annotations

from stockframe.operators.value_classes import (
    compute_outflow_values,
    with_value_classes,
)
from tests.building import prices, product, collect_sorted_rows, stock_row, table


def test_stock_decrease_uses_price_as_of_later_reading(spark):
    readings = {1: 20, 2: 19, 3: 17, 4: None, 5: 13, 6: 30, 8: 22}
    stock_rows = [
        *(stock_row("a", run, stock) for run, stock in readings.items()),
        stock_row("once", 1, 5),
    ]
    price_rows = [
        product("a", run, sale_prices=prices(("retail", price)))
        for run, price in ((3, 1), (3, 300), (7, 0))
    ]
    items_df = table(spark, "assortment", [*price_rows, product("never stocked", 4)])
    outflow_df = compute_outflow_values(
        table(spark, "stock_rows", [*stock_rows, stock_row("unread", 1, None)]),
        items_df,
    )
    assert [row[1:] for row in collect_sorted_rows(outflow_df)] == [
        (1 + 2 + 4 + 8, 1 + 8, (2 + 4) * 3),
        (0, 0, 0),
    ]


def test_tied_values_get_same_class_and_zero_total_gives_null_shares(spark):
    def classify(*values: int) -> list[tuple]:
        df = spark.createDataFrame(
            [(float(value),) for value in values], "value double"
        )
        return collect_sorted_rows(with_value_classes(df, "value"))[::-1]

    assert classify(40, 40, 15, 5, 0) == [
        (40, 0, "A"),
        (40, 0, "A"),
        (15, 0.8, "B"),
        (5, 0.95, "C"),
        (0, 1, "C"),
    ]
    assert classify(0, 0) == [(0, None, "C")] * 2 and classify() == []
