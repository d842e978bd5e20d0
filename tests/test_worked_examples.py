"""Test queries against hand-calculated expected results on small datasets.

Each dataset is a set of input tables whose rows are numbered from 0. Nulls, duplicates and ties
are intentional, and the documents are synthetic.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from stockframe.functions.prices import PRICE_TYPES
from stockframe.plans import entities
from stockframe.plans.index import get_builtin_queries
from stockframe.sinks.parts import ManifestTable
from tests.building import (
    day,
    folder,
    link,
    prices,
    product,
    collect_sorted_rows,
    stock_row,
    traits,
    variant,
    write_input_tables,
)

EAN, WRONG_EAN = "4006381333931", "4006381333932"
ITEM_ID_EXPR = "substring_index(item,'/',-1)"


class Example(NamedTuple):
    shop: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def markers(feed: str, *run_days: int) -> list[dict]:
    return [
        {"run_ts": day(run_day), "feed": feed, "marked_at": day(9)}
        for run_day in run_days
    ]


def review(
    run_day, code, path, sequence_no, in_placement_plan, photo_on_server
) -> dict:
    answers = {
        "sequence_no": sequence_no,
        "in_placement_plan": in_placement_plan,
        "photo_on_server": photo_on_server,
    }
    return {"run_ts": day(run_day), "code": code, "path": path, **answers}


def doc(entity_type: str, fetched_day: int = 1, **fields) -> dict:
    return {
        "entity_type": entity_type,
        "fetched_at": day(fetched_day),
        "doc": json.dumps(fields),
    }


def trade_doc(entity_type: str, key: str, amount, **fields) -> dict:
    return doc(entity_type, **{"id": key, "applicable": True, "sum": amount, **fields})


def booking_fields(agent_id: str, month_day: str) -> dict:
    return {
        "agent": link(f"counterparty/{agent_id}"),
        "moment": f"2025-{month_day} 09:05:00.000",
    }


DATA_QUALITY_TABLES = {
    "assortment": [
        product(
            "p",
            variants_count=2,
            name="Drill",
            stock=1,
            things=["s1"],
            barcodes=[{"ean13": EAN}],
            sale_prices=prices(*zip(PRICE_TYPES, [1000, None, 1200, 900])),
        ),
        variant("v1", code="7", stock=9),
        variant(
            "v1",
            code="7",
            name="",
            stock=2,
            reserve=1,
            things=["s1", "s2", "s2", "", None],
            barcodes=[{"ean13": EAN}, {"ean13": EAN, "upc": ""}],
            sale_prices=prices(*zip(PRICE_TYPES, [500] * 4)),
        ),
        variant(
            "v2",
            code="7",
            stock=-1,
            in_transit=4,
            things=[],
            barcodes=[{"ean13": WRONG_EAN}, {"ean13": "20-01"}, {"ean13": None}],
            sale_prices=prices(("retail", 900), ("retail", 0)),
        ),
        variant("v3", code="", sale_prices=prices(("retail", 700))),
        variant("v4", parent="gone", code=""),
        variant("v5", parent="simple", code="007"),
        variant("v6", product=None, code=None),
        product(
            "simple",
            stock=1,
            things=["s9"],
            sale_prices=prices(*zip(list(PRICE_TYPES)[1:], [5] * 3)),
        ),
        variant("nameless", id=None, code="007", stock=0),
        variant("v5", parent="simple", code="007", stock=0),
    ],
    "run_markers": [*markers("assortment", 1, 1, 2), *markers("stock_rows", 3)],
    "review_rows": [
        review(1, "7", "A", 4, "Да", "Нет"),
        review(2, "7", "A", None, "да", "Да"),
        review(2, "7", None, None, "-", "Нет"),
        review(2, "", "A", 1, "Да", " "),
        review(2, None, "A", None, "", None),
    ],
}

# Run 2 is incomplete.
HISTORY_TABLES = {
    "assortment": [
        variant("a", run=1, name="A", sale_prices=prices(("retail", 100))),
        variant("b", run=1),
        variant("c", run=1, code="x"),
        variant("a", run=2, name="unfinished", sale_prices=prices(("retail", None))),
        variant(
            "a",
            run=3,
            name="A",
            sale_prices=prices(("retail", 200)),
            stock=1,
            things=["s1", "s2"],
        ),
        variant("d", run=3, code="old", things=["s3", ""]),
        *(variant(item_id, run=3) for item_id in "efg"),
        variant("h", run=3, code=""),
        variant("a", run=4, name="superseded", stock=1),
        variant(
            "a",
            run=4,
            name="A ",
            archived=False,
            sale_prices=prices(("retail", 300)),
            stock=2,
            things=["s2", "s2"],
        ),
        variant("b", run=4, things=["s2", "s4"]),
        variant("d", run=4, code="x", things=["s3"]),
        product("e", run=4),
    ],
    "item_details": [product("f")],
    "run_markers": markers("assortment", 1, 3, 4),
}

# Run 2 is incomplete, there is no run on day 4, and row 7 was delivered twice.
LEAF = {"path_name": "Top/Mid", "name": "Leaf"}
ROOT = {"name": "Root"}
STOCK = {
    "stock_rows": [
        stock_row("a", 1, 10, folder=LEAF),
        stock_row("b", 1, 3, folder=ROOT),
        stock_row("a", 2, 4, folder=LEAF),
        stock_row("a", 3, 0, folder=LEAF),
        stock_row("b", 3, None, folder=ROOT),
        stock_row("c", 3, 6, folder=ROOT),
        stock_row("a", 5, 1, folder=LEAF),
        stock_row("a", 5, 6, folder=LEAF, stock_days=30),
        stock_row("b", 5, 2, folder=ROOT, stock_days=180),
        stock_row(None, 5, 5),
        stock_row("d", 5, 2, folder=ROOT, stock_days=29.5),
        stock_row("e", 5, -1),
        stock_row("a", 5, 6, folder=LEAF, stock_days=30, row_id=7),
    ],
    "item_details": [
        product("a", sale_prices=prices(("retail", 100))),
        product(
            "a",
            characteristics=traits(("Категория", "X")),
            sale_prices=prices(("retail", 250), ("marketplace", None)),
        ),
        product("b"),
        product("e"),
    ],
    "assortment": [
        product("a", stock=6),
        product("b"),
        product("y", stock=0),
        product("z", stock=3),
    ],
    "run_markers": markers("stock_rows", 1, 3, 5),
}

FOLDER_TABLES = {
    "folders": [
        folder("top", name="Top"),
        folder("sub", "top", name="Sub"),
        folder("loop1", "loop2"),
        folder("loop2", "loop1"),
        folder("empty"),
    ],
    "assortment": [
        product("p", 1, product_folder=link("sub"), stock=1),
        product("gone", 1, product_folder=link("top"), stock=5),
        product("p", 2, product_folder=link("top"), stock=9),
        product("p", 2, product_folder=link("sub"), stock=0, path_name="Top/Sub"),
        variant(
            "v",
            "p",
            2,
            product_folder=link("top"),
            stock=2,
            barcodes=[{"ean13": "00-1"}, {"upc": "5"}],
        ),
        product(
            "q", 2, product_folder=link("top"), stock=3, path_name="top", code=None
        ),
        product("r", 2, product_folder=link("loop1"), stock=-1),
        product("s", 2, product_folder=link("missing"), stock=1),
        product("t", 2, product_folder=link("sub")),
    ],
    "export_requests": [
        {
            "folder_href": folder_href,
            "include_subfolders": include_subfolders,
            "requested_at": day(3),
        }
        for folder_href, include_subfolders in [
            ("top", True),
            ("top", False),
            ("missing", True),
        ]
    ],
}

ORDER = trade_doc("customerorder", "007", 5, **booking_fields("1", "01-31"))
DOCUMENT_TABLES = {
    "entity_docs": [
        ORDER,
        doc(
            "customerorder",
            2,
            id=7,
            applicable=True,
            sum="5",
            **booking_fields("2", "02-30"),
        ),
        doc(
            "customerorder",
            3,
            applicable="true",
            sum=None,
            agent=link("counterparty/2"),
            positions=[link("x")],
        ),
        doc("customerorder"),
        {**ORDER, "doc": ORDER["doc"][:-1]},
        doc("counterparty", meta={"href": "counterparty/1"}),
        {**ORDER, "doc_id": 0},
    ]
}

TRADE_TABLES = {
    "entity_docs": [
        trade_doc("customerorder", "o", 100),
        trade_doc("purchaseorder", "o", "unknown"),
        trade_doc("customerorder", "cancelled", 1, updated="1"),
        trade_doc("customerorder", "cancelled", 1, updated="2", applicable=False),
        trade_doc(
            "demand",
            "d",
            60,
            updated="2",
            customerOrder=link("order/o"),
            **booking_fields("a", "01-01"),
        ),
        trade_doc(
            "demand",
            "d",
            999,
            updated="1",
            customerOrder=link("order/o"),
            **booking_fields("a", "01-01"),
        ),
        trade_doc(
            "demand", "draft", 5, applicable=False, customerOrder=link("order/o")
        ),
        trade_doc(
            "salesreturn",
            "r",
            10,
            demand=link("demand/d"),
            **booking_fields("a", "01-03"),
        ),
        trade_doc(
            "salesreturn",
            "broken",
            7,
            demand=link("demand/draft"),
            **booking_fields("a", "02-30"),
        ),
        trade_doc("invoiceout", "i", 100, customerOrder=link("order/o")),
        trade_doc(
            "paymentin",
            "m",
            30,
            invoiceOut=link("invoice/i"),
            **booking_fields("a", "01-03"),
        ),
        trade_doc(
            "paymentin",
            "n",
            -5,
            invoiceOut=link("invoice/i"),
            **booking_fields("stranger", "01-02"),
        ),
        trade_doc("supply", "d", 8, purchaseOrder=link("order/o")),
        trade_doc("paymentout", "x", None, invoiceIn=link("invoice/i")),
        doc("counterparty", id="a", name="Acme"),
    ]
}

EXAMPLES = {
    "run_counts": Example(
        DATA_QUALITY_TABLES,
        "run_ts marked rows_fetched base_products variants rows_reported rows_left_out "
        "in_stock distinct_ids publishable",
        [
            (day(1), True, 11, 1, 9, 10, 1, 4, 8, True),
            (day(2), True, 0, 0, 0, 0, 0, 0, 0, False),
        ],
    ),
    "dedupe_items": Example(
        DATA_QUALITY_TABLES,
        "id row_id stock copies stock_conflict",
        [("v1", 2, 2, 2, True), ("v3", 4, None, 1, False), ("v5", 10, 0, 2, True)],
        where="id IS NULL OR id IN ('v1', 'v3', 'v5')",
    ),
    "duplicate_codes": Example(
        DATA_QUALITY_TABLES,
        "code row_count distinct_ids min_stock max_stock always_changed",
        [("007", 3, 1, 0, 0, False), ("7", 3, 2, -1, 9, True)],
    ),
    "barcode_index": Example(
        DATA_QUALITY_TABLES,
        "kind barcode id holders status",
        [
            ("ean13", "20-01", "v2", 1, "bad_format"),
            ("ean13", EAN, "p", 2, "ok"),
            ("ean13", EAN, "v1", 2, "ok"),
            ("ean13", WRONG_EAN, "v2", 1, "bad_check_digit"),
            ("upc", "", "v1", 1, "unchecked"),
        ],
    ),
    "variant_link_audit": Example(
        DATA_QUALITY_TABLES,
        "id problem parent_id declared_count found_count",
        [
            ("p", "count_differs", None, 2, 3),
            ("simple", "count_differs", None, 0, 1),
            ("v4", "parent_missing", "gone", None, None),
            ("v5", "parent_not_base", "simple", None, None),
            ("v6", "no_link", None, None, None),
        ],
    ),
    "serial_audit": Example(
        DATA_QUALITY_TABLES,
        "id stock listed distinct_serials shared_serials",
        [("p", 1, 1, 1, 1), ("v1", 2, 3, 2, 1), ("v2", -1, 0, 0, 0)],
    ),
    "price_gaps": Example(
        DATA_QUALITY_TABLES,
        "id price_type price price_retail problem",
        [
            ("p", "marketplace", 0, 10, "not_positive"),
            ("p", "small_wholesale", 12, 10, "above_retail"),
            ("simple", "retail", None, None, "missing"),
        ],
    ),
    "catalog_profile": Example(
        DATA_QUALITY_TABLES,
        "item_type field row_count null_count empty_count filled_share",
        [
            ("product", "code", 2, 0, 0, 1),
            ("product", "name", 2, 1, 0, 0.5),
            ("variant", "code", 9, 1, 2, 6 / 9),
            ("variant", "name", 9, 8, 1, 0),
        ],
        where="field IN ('code', 'name')",
    ),
    "product_family_stock": Example(
        DATA_QUALITY_TABLES,
        "product_id product_name variants variants_in_stock stock reserve in_transit min_retail max_retail",
        [
            ("gone", None, 1, 0, 0, 0, 0, None, None),
            ("p", "Drill", 3, 1, 1, 1, 4, 5, 7),
            ("simple", None, 1, 0, 0, 0, 0, None, None),
        ],
    ),
    "check_review_flags": Example(
        DATA_QUALITY_TABLES,
        "row_id field answer state colour",
        [
            (0, "in_placement_plan", "Да", "yes", "C6E0B4"),
            (0, "photo_on_server", "Нет", "no", "F4B084"),
            (1, "in_placement_plan", "да", "invalid", None),
            (1, "photo_on_server", "Да", "yes", "C6E0B4"),
            (2, "in_placement_plan", "-", "unset", None),
            (2, "photo_on_server", "Нет", "no", "F4B084"),
            (3, "in_placement_plan", "Да", "yes", "C6E0B4"),
            (3, "photo_on_server", " ", "invalid", None),
            (4, "in_placement_plan", "", "unset", None),
            (4, "photo_on_server", None, "unset", None),
        ],
    ),
    "review_carry_forward": Example(
        DATA_QUALITY_TABLES,
        "row_id sequence_no in_placement_plan photo_on_server",
        [
            (0, None, "-", "-"),
            *((row_id, 4, "Да", "Нет") for row_id in (1, 2, 3)),
            *((row_id, None, "-", "-") for row_id in (4, 5, 6, 7, 9, 10)),
        ],
    ),
    "review_progress": Example(
        DATA_QUALITY_TABLES,
        "run_ts path row_count plan_yes plan_no photo_yes photo_no open_rows planned_without_photo",
        [
            (day(1), "A", 1, 1, 0, 0, 1, 0, 1),
            (day(2), "", 1, 0, 0, 0, 1, 1, 0),
            (day(2), "A", 3, 1, 0, 1, 0, 3, 1),
        ],
    ),
    "changed_rows": Example(
        HISTORY_TABLES, "row_id code stock", [(10, "a", 1), (11, "a", 2)]
    ),
    "item_versions": Example(
        HISTORY_TABLES,
        "id version_no name valid_from valid_to",
        [
            ("a", 1, "A", day(1), day(4)),
            ("a", 2, "A ", day(4), None),
            ("b", 1, None, day(1), day(3)),
            ("b", 2, None, day(4), None),
        ],
        where="id IN ('a', 'b')",
    ),
    "field_changes": Example(
        HISTORY_TABLES,
        "id field old_value new_value",
        [
            ("a", "archived", None, "false"),
            ("a", "name", "A", "A "),
            ("d", "code", "old", "x"),
        ],
    ),
    "price_history": Example(
        HISTORY_TABLES,
        "id run_ts price_type previous_run_ts old_price new_price ratio",
        [
            ("a", day(2), "retail", day(1), 1, 0, 0),
            ("a", day(3), "retail", day(2), 0, 2, None),
            ("a", day(4), "retail", day(3), 2, 3, 1.5),
        ],
    ),
    "disappearance_reasons": Example(
        HISTORY_TABLES,
        "row_id code reason new_code",
        [
            (5, "old", "recoded", "x"),
            (6, "e", "left_report", "e"),
            (7, "f", "unlisted", None),
            (8, "g", "deleted", None),
            (9, "", "no_code", None),
        ],
    ),
    "returning_codes": Example(
        HISTORY_TABLES,
        "code last_seen returned_at missed_runs same_item",
        [("b", day(1), day(4), 1, True), ("x", day(1), day(4), 1, False)],
    ),
    "serial_movements": Example(
        HISTORY_TABLES,
        "serial movement old_ids new_ids",
        [
            ("s1", "left", "a", ""),
            ("s2", "moved", "a", "a,b"),
            ("s4", "arrived", "", "b"),
        ],
    ),
    "stock_report_export": Example(
        STOCK,
        "row_id path category stock_days stock price_retail price_marketplace",
        [
            (6, "Leaf", "X", 0, 1, 2.5, 0),
            (7, "Leaf", "X", 30, 6, 2.5, 0),
            (8, "Root", "dNf", 180, 2, None, None),
            (11, None, "dNf", 0, -1, None, None),
        ],
        where="label = 'products_2025-01-05_09-05-00'",
    ),
    "stock_report_preview": Example(
        STOCK,
        "row_id path category stock",
        [
            (6, "Top/Mid/Leaf", "X", 1),
            (7, "Top/Mid/Leaf", "X", 6),
            (8, None, "Unknown", 2),
        ],
    ),
    "inventory_value": Example(
        STOCK,
        "level top_folder category item_count units unpriced_items value_retail",
        [
            ("category", "Root", "dNf", 2, 4, 2, 0),
            ("category", "Top", "X", 1, 6, 0, 15),
            ("folder", "Root", "", 2, 4, 2, 0),
            ("folder", "Top", "", 1, 6, 0, 15),
            ("total", "", "", 3, 10, 2, 15),
        ],
    ),
    "stock_ageing": Example(
        STOCK,
        "path band item_count units mean_days unit_share",
        [
            ("/Root", "from_180", 1, 2, 180, 0.5),
            ("/Root", "under_30", 1, 2, 29.5, 0.5),
            ("Top/Mid/Leaf", "30_to_90", 1, 6, 30, 1),
        ],
    ),
    "stock_reconciliation": Example(
        STOCK,
        f"{ITEM_ID_EXPR} assortment_stock report_stock difference status",
        [
            ("b", 0, 2, 2, "differs"),
            ("d", None, 2, 2, "only_report"),
            ("e", None, -1, -1, "only_report"),
            ("z", 3, None, -3, "only_assortment"),
        ],
    ),
    "top_stock_changes": Example(
        STOCK,
        "top_folder direction place code old_stock new_stock delta",
        [
            ("", "down", 1, "e", 0, -1, -1),
            ("Root", "down", 1, "c", 6, 0, -6),
            ("Root", "up", 1, "b", 0, 2, 2),
            ("Root", "up", 2, "d", 0, 2, 2),
            ("Top", "up", 1, "a", 0, 6, 6),
        ],
    ),
    "stock_movements": Example(
        STOCK,
        f"{ITEM_ID_EXPR} readings inflow outflow last_stock last_change_ts days_of_cover",
        [
            ("a", 4, 6, 10, 6, day(5), 2.4),
            ("b", 2, 0, 1, 2, day(5), 8),
            *(
                (item_id, 1, 0, 0, stock, None, None)
                for item_id, stock in [("c", 6), ("d", 2), ("e", -1)]
            ),
        ],
    ),
    "stockout_spells": Example(
        STOCK,
        f"{ITEM_ID_EXPR} out_from back_at runs_out stock_before",
        [
            ("a", day(3), day(5), 1, 10),
            ("b", day(3), day(5), 1, 3),
            ("c", day(5), None, 1, 6),
        ],
    ),
    "daily_stock_by_path": Example(
        STOCK,
        "day(stock_date) run_ts item_count in_stock units carried",
        [
            (1, day(1), 1, 1, 3, False),
            (2, day(1), 1, 1, 3, True),
            (3, day(3), 2, 1, 6, False),
            (4, day(3), 2, 1, 6, True),
            (5, day(5), 2, 2, 4, False),
        ],
        where="path = '/Root'",
    ),
    "barcode_stock_export": Example(
        FOLDER_TABLES,
        "request_id row_id code barcode stock",
        [
            (0, 2, "p", "", 9),
            (0, 4, "v", "001, ", 2),
            (0, 5, "", "", 3),
            (1, 2, "p", "", 9),
            (1, 5, "", "", 3),
        ],
        where="label = 'Top_2025-01-03_09-05-00'",
    ),
    "stale_paths": Example(
        FOLDER_TABLES,
        "code path_name tree_path problem",
        [
            (None, "top", "Top", "differs"),
            ("r", None, None, "unreachable_folder"),
            ("s", None, None, "unknown_folder"),
            ("t", None, "Top/Sub", "no_path"),
        ],
    ),
    "folder_stock_rollup": Example(
        FOLDER_TABLES,
        "folder_href own_items subtree_items subtree_in_stock subtree_stock",
        [
            ("empty", 0, 0, 0, 0),
            ("loop1", 1, 1, 0, -1),
            ("loop2", 0, 1, 0, -1),
            ("sub", 3, 3, 1, 2),
            ("top", 1, 4, 2, 5),
        ],
    ),
    "folder_change_rollup": Example(
        FOLDER_TABLES,
        "folder_href new_items disappeared_items changed_items stock_delta",
        [
            ("loop1", 1, 0, 0, -1),
            ("loop2", 1, 0, 0, -1),
            ("sub", 2, 0, 1, 1),
            ("top", 3, 1, 1, -1),
        ],
    ),
    "scan_entity": Example(
        DOCUMENT_TABLES,
        "doc_id id moment amount agent_href",
        [
            (0, "007", datetime(2025, 1, 31, 9, 5), 5, "counterparty/1"),
            (1, None, None, None, "counterparty/2"),
        ],
    ),
    "entity_key_profile": Example(
        DOCUMENT_TABLES,
        "field json_type docs share first_fetched last_fetched",
        [
            ("agent", "object", 3, 0.75, day(1), day(3)),
            ("sum", "null", 1, 0.25, day(3), day(3)),
            ("sum", "number", 1, 0.25, day(1), day(1)),
            ("sum", "string", 1, 0.25, day(2), day(2)),
        ],
        where="field IN ('agent', 'sum')",
    ),
    "entity_link_audit": Example(
        DOCUMENT_TABLES,
        "entity_type field links targets dangling_links dangling_targets",
        [("customerorder", "agent", 3, 2, 2, 1)],
    ),
    "order_fulfilment": Example(
        TRADE_TABLES,
        "entity_type id amount delivered returned invoiced paid documents",
        [
            ("customerorder", "o", 100, 60, 10, 100, 25, 5),
            ("purchaseorder", "o", 0, 8, 0, 0, 0, 1),
        ],
    ),
    "counterparty_ledger": Example(
        TRADE_TABLES,
        "agent_href posting_date agent_name postings debit credit balance",
        [
            ("counterparty/a", date(2025, 1, 1), "Acme", 1, 60, 0, 60),
            ("counterparty/a", date(2025, 1, 3), "Acme", 2, 0, 40, 20),
            ("counterparty/stranger", date(2025, 1, 2), None, 1, 0, -5, 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool, since they mostly wait on Spark query planning."""

    def run_query(name: str, input_dir: str) -> list[tuple]:
        result_df = get_builtin_queries()[name](spark.newSession(), input_dir)
        return collect_sorted_rows(
            result_df.where(EXAMPLES[name].where).selectExpr(
                *EXAMPLES[name].columns.split()
            ),
            "*",
        )

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    input_dirs = {
        name: write_input_tables(tmp_path_factory.mktemp(name), EXAMPLES[name].shop)
        for name in query_names
    }
    yield {
        name: pool.submit(run_query, name, input_dir)
        for name, input_dir in input_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].rows


def test_counterparty_ledger_quarantines_invalid_documents(spark, tmp_path, output_dir):
    entities.counterparty_ledger(
        spark, write_input_tables(tmp_path, TRADE_TABLES), output_dir
    )
    assert collect_sorted_rows(
        ManifestTable(spark, output_dir).read(), "entity_type", "reject_reason"
    ) == [
        ("paymentout", "no_sum"),
        ("salesreturn", "no_moment"),
        ("supply", "no_agent"),
    ]
