"""Test persisted job output, including after crashes, reruns and invalid input."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockframe.jobs import exports
from stockframe.jobs.catalog_history import MasterCatalog, sync_catalog_history
from stockframe.jobs.catalog_sync import CatalogSync, sync_catalog
from stockframe.jobs.landing import land_pages
from stockframe.jobs.stock_sync import sync_in_stock, sync_stock_report
from stockframe.layout import HEADERS
from stockframe.operators.diff import expand_classes
from stockframe.plans import ingest
from stockframe.sinks.parts import ManifestTable
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.sources.baseline import check_baseline_lines
from stockframe.sources.pages import read_pages
from stockframe.storage import Files
from tests.building import (
    day,
    fetch,
    folder,
    link,
    product,
    collect_sorted_rows,
    sent_variant,
    stock_row,
    table,
    variant,
    write_input_tables,
)
from tests.plans import executed_plans


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def stop(*_):
    raise SimulatedCrash


def read_snapshot(spark, output_dir, name):
    return SnapshotStore(spark, f"{output_dir}/{name}").read()


@pytest.fixture(scope="module")
def three_runs(spark):
    stocks = {1: {"a": 1, "b": 1}, 2: {"a": 2, "c": 1}, 3: {"a": 2, "d": 1}}
    items = [
        variant(code, run=run, stock=stock)
        for run in stocks
        for code, stock in stocks[run].items()
    ]
    return table(spark, "assortment", items)


def test_catalog_sync_publishes_all_outputs_idempotently(spark, output_dir):
    elements = [
        sent_variant("007", 2),
        sent_variant("new"),
        sent_variant("bad", "many"),
        {"id": "simple"},
    ]
    fetches = table(spark, "page_fetches", [fetch(None, status=429), fetch(elements)])
    lines = table(
        spark, "baseline_lines", [{"line": line} for line in ("007,1", "gone,3", "8;1")]
    )
    for _ in ("first time", "repeated"):
        diff = sync_catalog(
            fetches, output_dir, day(1), check_baseline_lines(lines), table="synced"
        )
        assert collect_sorted_rows(diff, "code", "change", "highlight") == [
            ("007", "Stock Changed", "FFEB9C"),
            ("gone", "Disappeared", "FFC7CE"),
            ("new", "New", "C6EFCE"),
        ]
    assert collect_sorted_rows(
        spark.table("synced"), "code", "change", "in_placement_plan"
    ) == [
        ("007", "Stock Changed", "-"),
        ("new", "New", "-"),
    ]
    assert collect_sorted_rows(
        BaselineStore(spark, f"{output_dir}/baseline").load()
    ) == [("007", 2), ("new", 1)]
    assert collect_sorted_rows(
        read_snapshot(spark, output_dir, "quarantine/items"), "id", "reason"
    ) == [("id-bad", "stock")]
    assert collect_sorted_rows(
        read_snapshot(spark, output_dir, "quarantine/baseline"), "line"
    ) == [("8;1",)]
    assert read_snapshot(spark, output_dir, "audit").first().asDict() == {
        "run_ts": day(1),
        "rows_fetched": 4,
        "rows_rejected": 1,
        "rows_produced": 2,
        "pages_lost": 0,
        "publishable": True,
    }


BROKEN_RUNS = {
    "empty": [fetch([])],
    "refused page": [
        fetch([sent_variant("a")], size=11),
        fetch(None, offset=10, status=500),
    ],
    "broken off": [fetch([sent_variant("a")], size=11)],
    "no first page": [fetch([sent_variant("a")], offset=10, size=11)],
}


@pytest.mark.parametrize("fault", BROKEN_RUNS)
def test_empty_or_incomplete_run_is_returned_but_not_published(
    spark, output_dir, fault
):
    diff = sync_catalog(
        table(spark, "page_fetches", BROKEN_RUNS[fault]),
        output_dir,
        day(1),
        table="unmade",
    )
    assert collect_sorted_rows(diff, "code") == ([] if fault == "empty" else [("a",)])
    assert {path.name for path in Path(output_dir).iterdir()} == {"audit", "quarantine"}
    assert not spark.catalog.tableExists("unmade")


@pytest.mark.parametrize("next_run", [2, 3])
def test_catalog_sync_recovers_from_crash_before_baseline_save(
    spark, output_dir, three_runs, monkeypatch, next_run
):
    assert CatalogSync(spark, output_dir).run(three_runs, day(1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BaselineStore, "save", stop)
        CatalogSync(spark, output_dir).run(three_runs, day(2))
    sync = CatalogSync(spark, output_dir)
    sync.run(three_runs, day(next_run))
    sync.run(three_runs, day(3))
    assert not any(sync.run(three_runs, day(run)) for run in (1, 3, 4))
    assert collect_sorted_rows(
        sync.reports.current_and_previous(), "slot", "code", "change"
    ) == [
        ("current", "a", ""),
        ("current", "d", "New"),
        ("previous", "a", "Stock Changed"),
        ("previous", "c", "New"),
    ]


def test_rewriting_old_sheet_keeps_table_and_baseline_at_latest_run(
    spark, output_dir, three_runs
):
    runs = [day(1), day(2), day(3)]
    initial_rows = collect_sorted_rows(
        sync_catalog_history(three_runs, runs, output_dir, table="latest")
    )
    history = SnapshotStore(spark, f"{output_dir}/history")
    initial_paths = [history.location(run) for run in runs]
    assert (
        collect_sorted_rows(
            sync_catalog_history(three_runs, runs, output_dir, [day(2)], table="latest")
        )
        == initial_rows
    )
    assert [
        history.location(run) == path for run, path in zip(runs, initial_paths)
    ] == [True, False, True]
    assert collect_sorted_rows(spark.table("latest"), "code") == [("a",), ("d",)]
    assert collect_sorted_rows(
        BaselineStore(spark, f"{output_dir}/baseline").load()
    ) == [("a", 2), ("d", 1)]


def test_master_catalog_merge_handles_crash_rerun_and_late_run(
    spark, output_dir, three_runs, monkeypatch
):
    master = MasterCatalog(spark, output_dir)
    master.merge(three_runs, day(3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Files, "write_text", stop)
        master.merge(three_runs, day(1))
    assert collect_sorted_rows(master.read(), "id") == [("a",), ("d",)]
    restarted = MasterCatalog(spark, output_dir)
    assert [restarted.merge(three_runs, day(run)) for run in (3, 1, 1)] == [
        False,
        True,
        False,
    ]
    assert collect_sorted_rows(
        restarted.read(), "id", "stock", "first_seen", "runs_seen", "active"
    ) == [
        ("a", 2, day(1), 2, True),
        ("b", 1, day(1), 1, False),
        ("d", 1, day(3), 1, True),
    ]


def test_in_stock_sync_persists_baseline_and_skips_run_without_stock(spark, output_dir):
    rows = [
        product("a", 1, stock=0),
        product("a", 2, stock=1),
        product("a", 3, stock=4),
    ]
    items = table(spark, "assortment", [*rows, variant("orphan", run=3, stock=1)])
    details = table(spark, "item_details", [product("a")])
    sync_in_stock(items, details, output_dir, day(1))
    assert not Path(output_dir).exists()
    sync_in_stock(items, details, output_dir, day(2))
    sheet = sync_in_stock(items, details, output_dir, day(3))
    assert collect_sorted_rows(sheet, "stock", "stock_current", "stock_previous") == [
        (None, 4, 1),
        (4, None, None),
    ]
    assert SnapshotStore(spark, f"{output_dir}/history").runs() == [day(2), day(3)]
    assert collect_sorted_rows(
        read_snapshot(spark, output_dir, "quarantine"), "code"
    ) == [("orphan",)]


def test_compact_in_stock_log_stores_classes_that_expand_to_changed_pairs(
    spark, output_dir
):
    items = table(spark, "assortment", [product("a", stock=4)])
    details = table(spark, "item_details", [product("a")])
    baseline = spark.createDataFrame(
        [("a", stock) for stock in (1.0, 1.0, 2.0, 4.0)], "code string, stock double"
    )
    changes_df = sync_in_stock(
        items, details, output_dir, day(1), baseline, compact=True
    ).where("change IS NOT NULL")
    assert collect_sorted_rows(changes_df, "stock", "change", "links") == [
        (4, "Stock Changed", 3)
    ]
    pairs = expand_classes(changes_df, read_snapshot(spark, output_dir, "classes"))
    assert collect_sorted_rows(pairs, "stock_current", "stock_previous") == [
        (4, 1),
        (4, 1),
        (4, 2),
    ]


def test_stock_report_is_diffed_against_stored_sheet(spark, output_dir):
    details = table(spark, "item_details", [product("a")])
    first_run = [
        stock_row("a", 1, 5, folder={"name": "Old"}),
        stock_row("x", 1, 5),
        stock_row(None, 1, 5),
    ]
    second_run = [stock_row("a", 2, 5, folder={"name": "New"}, row_id=9)]
    for rows in (first_run, second_run, second_run):
        sheets = sync_stock_report(
            table(spark, "stock_rows", rows), details, output_dir
        )
    assert collect_sorted_rows(sheets, "sheet", "path", "change") == [
        ("Export_20250101_090500", "/Old", "Disappeared"),
        ("Export_20250102_090500", "/New", "New"),
    ]
    assert collect_sorted_rows(
        read_snapshot(spark, output_dir, "quarantine"), "reject_reason"
    ) == [("no_detail",), ("no_link",)]


def test_reingesting_run_overwrites_only_that_run(spark, output_dir):
    invalid_item = {"id": 5, "stock": "many", "salePrices": [{"value": "ask"}]}
    fetches = [
        fetch([sent_variant("a")], run=1),
        fetch([None, sent_variant("b"), invalid_item, '{"id": "x"}'], run=2),
    ]
    items, rejects = land_pages(table(spark, "page_fetches", fetches), output_dir)
    assert collect_sorted_rows(items, "code", "page_index") == [("a", 0), ("b", 1)]
    assert collect_sorted_rows(rejects, "page_index", "reason", "id") == [
        (0, "not_object", None),
        (2, "salePrices", None),
        (3, "not_object", None),
    ]
    land_pages(
        table(spark, "page_fetches", [fetch([sent_variant("c")], run=2)]), output_dir
    )
    assert collect_sorted_rows(read_snapshot(spark, output_dir, "items"), "code") == [
        ("a",),
        ("c",),
    ]
    assert read_snapshot(spark, output_dir, "rejects").isEmpty()


def test_jobs_preserve_session_config(spark, output_dir, configure):
    configure({"spark.sql.parquet.columnarReaderBatchSize": "1000"})
    original_conf = spark.conf.getAll
    land_pages(table(spark, "page_fetches", [fetch([sent_variant("a")])]), output_dir)
    assert spark.conf.getAll == original_conf


def test_read_pages_returns_positions_and_rejects_truncated_json(spark, tmp_path):
    for offset, codes in [(0, ["007", 8]), (2, ["Ж"]), (4, None)]:
        page = {
            "meta": {"offset": offset},
            "rows": codes and [sent_variant(code) for code in codes],
        }
        (tmp_path / f"page-{offset}.json").write_text(json.dumps(page, indent=2))
    assert collect_sorted_rows(
        read_pages(spark, str(tmp_path)), "position", "item.code"
    ) == [(0, "007"), (1, "8"), (2, "Ж")]
    # Simulate a truncated response with synthetic data.
    (tmp_path / "page-6.json").write_text('{"rows": [{"id": "a"}, {"i')
    with pytest.raises(Exception, match="Not a whole JSON page.*page-6"):
        read_pages(spark, str(tmp_path)).count()


def test_catalog_is_exported_as_csv_json_and_parquet(spark, output_dir):
    items = table(
        spark, "assortment", [product("007", name='Two\n"lines"', path_name="Parts")]
    )
    exports.export_catalog(items, output_dir, day(2))
    exports.export_catalog(items, output_dir, day(1))
    name = "catalog_2025-01-01_09-05-00"
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        f"{name}.{suffix}" for suffix in ("csv", "json", "parquet")
    ]
    (part,) = Path(output_dir, f"{name}.csv").glob("*.csv")
    with part.open(encoding="utf-8", newline="") as csv_file:
        header, row = csv.reader(csv_file)
    assert header == list(HEADERS.values())
    assert row[:7] == ["Parts", 'Two\n"lines"', "base", "007", "", "-", "-"]


@pytest.fixture(scope="module")
def filed(spark):
    placements = [
        ("1", "top", "B"),
        ("2", "top", "A"),
        ("3", "top", "B"),
        ("4", "sub", "C"),
        ("5", "lost", "D"),
    ]
    items = [
        product(code, product_folder=link(key), path_name=path, stock=1)
        for code, key, path in placements
    ]
    folders = [folder("top", name="../Болты"), folder("sub", "top"), folder("bare")]
    requests = [
        {"folder_href": key, "include_subfolders": recursive, "requested_at": day(1)}
        for key, recursive in [
            ("top", True),
            ("top", False),
            ("bare", True),
            ("unknown", True),
        ]
    ]
    tables = {"assortment": items, "folders": folders, "export_requests": requests}
    return [table(spark, name, rows) for name, rows in tables.items()]


def test_each_non_empty_request_writes_dataset_with_sanitized_name(output_dir, filed):
    exported_df = exports.export_barcodes(*filed, output_dir, file_format="csv")
    assert collect_sorted_rows(exported_df.groupBy("request_id").count()) == [
        (0, 4),
        (1, 3),
    ]
    assert sorted(
        "/".join(path.parts[-2:]) for path in Path(output_dir).glob("*/request_id=*/*")
    ) == [
        "request_id=0/file_name=_Bolty_2025-01-01_09-05-00",
        "request_id=1/file_name=_Bolty_2025-01-01_09-05-00",
    ]


def test_category_parquet_export_preserves_line_order(spark, output_dir, filed):
    exports.export_categories(
        *filed, table(spark, "item_details", [product("1")]), output_dir
    )
    parts = sorted(Path(output_dir).glob("*/request_id=0/*/*.parquet"))
    assert [
        code
        for part in parts
        for code in pq.ParquetFile(part).read()["code"].to_pylist()
    ] == ["1", "3", "2"]


def test_category_csv_export_preserves_order_and_omits_line_numbers(
    spark, output_dir, filed
):
    exports.export_categories(
        *filed, table(spark, "item_details", [product("1")]), output_dir, "csv"
    )
    parts = sorted(Path(output_dir).glob("*/request_id=0/*/*.csv"))
    rows = [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert list(rows[0]) == [
        "Category",
        "Product Name",
        "Categories",
        "Code",
        "Price",
        "Stock",
    ]
    assert [row["Code"] for row in rows] == ["1", "3", "2"]


def test_unplaced_items_are_written_to_separate_partition(output_dir, filed):
    exports.export_by_root(*filed[:2], output_dir)
    top_dir, unplaced_dir = sorted(Path(output_dir).glob("*/file_name=*"))
    assert (
        top_dir.name.startswith("file_name=top_")
        and unplaced_dir.name == "file_name=unplaced"
    )
    assert pq.read_table(unplaced_dir)["code"].to_pylist() == ["5"]


def test_entities_are_exported_as_wide_tables_with_original_keys(spark, output_dir):
    json_docs = [
        '{"name": "007", "Name": 1.5, "a.b": true, "mixed": "5"}',
        '{"mixed": 5, "tags": ["x"]}',
        "[1]",
    ]
    docs = table(
        spark,
        "entity_docs",
        [
            {"entity_type": "store", "fetched_at": day(1), "doc": doc}
            for doc in json_docs
        ],
    )
    with pytest.raises(ValueError, match="Unregistered entity types: spaceship"):
        exports.export_entities(docs, output_dir, day(1), ["store", "spaceship"])
    exports.export_entities(docs, output_dir, day(1), ["store", "project"])
    rejects_dir, stores_dir = sorted(Path(output_dir).iterdir())
    assert stores_dir.name == "store_2025-01-01_09-05-00"
    assert pq.read_table(stores_dir).sort_by("doc_id").to_pylist() == [
        {
            "doc_id": 0,
            "Name": 1.5,
            "a.b": True,
            "mixed": '"5"',
            "name": "007",
            "tags": None,
        },
        {
            "doc_id": 1,
            "Name": None,
            "a.b": None,
            "mixed": "5",
            "name": None,
            "tags": '["x"]',
        },
    ]
    assert pq.read_table(rejects_dir)["doc"].to_pylist() == ["[1]"]


def entity_docs(spark, **docs_by_type):
    docs = [
        {"entity_type": name, "fetched_at": day(1), "doc": doc}
        for name in docs_by_type
        for doc in docs_by_type[name]
    ]
    return table(spark, "entity_docs", docs)


def test_entity_export_preserves_numeric_precision_and_prunes_partitions(
    spark, output_dir
):
    json_docs = [
        '{"a": 12345678, "b": 12345678.123456789012, "c": 1e21}',
        '{"a": 9007199254740993, "b": -1, "c": 5}',
    ]
    with executed_plans(spark) as plans:
        exports.export_entities(
            entity_docs(spark, store=json_docs, project=["{}"]),
            output_dir,
            day(1),
            file_format="csv",
        )
    lines = {
        line
        for part in Path(output_dir).glob("store*/*.csv")
        for line in part.read_text().splitlines()
    }
    assert lines == {
        "doc_id,a,b,c",
        "0,12345678,12345678.123456789012,1.0E21",
        "1,9007199254740993,-1.000000000000,5",
    }
    scans = [scan for scan in plans.nodes("Scan parquet") if "json_types" in scan]
    assert scans and all(
        "PartitionFilters: [isnotnull(target" in scan for scan in scans
    )


def test_entity_export_handles_50_000_keys_without_data_loss(spark, output_dir):
    docs = [
        {"id": f"store {n}", **{f"k{n}.{m}": [m, "x", None][m % 3] for m in range(100)}}
        for n in range(500)
    ]
    docs.append({key: value for doc in docs for key, value in doc.items()})
    exports.export_entities(
        entity_docs(spark, store=list(map(json.dumps, docs))), output_dir, day(1)
    )
    wide_rows, overflow_cells, keys = (
        pq.read_table(path).to_pylist() for path in sorted(Path(output_dir).iterdir())
    )
    assert len(keys) == 50_001 and {
        key["field"] for key in keys if key["has_column"]
    } == set(wide_rows[0]) - {"doc_id"}
    assert len(wide_rows[0]) == 1 + exports.MAX_COLUMNS and "id" in wide_rows[0]
    rebuilt_docs = {row.pop("doc_id"): row for row in wide_rows}
    for doc_id, field, text, json_type in map(dict.values, overflow_cells):
        rebuilt_docs[doc_id][field] = int(text) if json_type == "number" else text
    for i, doc in enumerate(docs):
        assert {
            key
            for key in {*doc, *rebuilt_docs[i]}
            if doc.get(key) != rebuilt_docs[i].get(key)
        } == set()


def test_long_label_is_split_across_path_segments_without_truncation(
    spark, output_dir, filed
):
    name = "".join(f"{i:03d}" for i in range(100))
    items, _, requests = filed
    exported_df = exports.export_barcodes(
        items, table(spark, "folders", [folder("top", name=name)]), requests, output_dir
    )
    (dataset,) = Path(output_dir).glob("*/request_id=0/*/*")
    assert (
        "".join(segment.partition("=")[2] for segment in dataset.parts[-2:])
        == f"{name}_2025-01-01_09-05-00"
    )
    assert exported_df.count() == 6


def test_label_exceeding_path_limit_is_stored_in_sidecar_file(spark, output_dir, filed):
    name, (items, _, requests) = "Ж" * 5_000, filed
    folders = table(spark, "folders", [folder("top", name=name)])
    assert (
        exports.export_barcodes(
            items, folders, requests, output_dir, file_format="csv"
        ).count()
        == 6
    )
    lines = [
        line
        for part in Path(output_dir).glob("*/_labels/*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert {json.loads(line)["label"] for line in lines} == {
        f"{name}_2025-01-01_09-05-00"
    }


def test_quarantine_preserves_json_types(spark, output_dir):
    elements = ["123", 123, "true", True, "[1]", [1], None]
    _, rejects = land_pages(table(spark, "page_fetches", [fetch(elements)]), output_dir)
    assert [
        json.loads(raw) for _, raw in collect_sorted_rows(rejects, "page_index", "raw")
    ] == elements


def test_first_run_is_flagged_for_missing_but_not_empty_baseline(
    spark, tmp_path, output_dir
):
    for tables in ({}, {"baseline_lines": []}):
        assert ingest.read_baseline(
            spark, write_input_tables(tmp_path, tables), output_dir
        ).isEmpty()
        assert ManifestTable(spark, output_dir).notes() == {"first_run": not tables}
