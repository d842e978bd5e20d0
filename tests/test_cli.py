from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from stockframe import cli
from stockframe.jobs.pull import pull_pages, list_unfinished_pulls
from stockframe.sinks.formats import create_writer
from stockframe.sinks.snapshots import sheet_name
from stockframe.sources.client import ScanError
from stockframe.sources.ledger import DocumentLedger
from stockframe.streaming.stock import LatestStock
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
    traits,
    variant,
)
from tests.shifting_api import URL, ShiftingApi


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def run(*arguments):
    cli.main([str(argument) for argument in arguments])


def test_list_shows_every_query_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].startswith("catalog_sync ") and all(
        len(line.split()) > 3 for line in lines
    )


def test_query_saves_results(spark, data_dir, output_dir):
    run(
        "query",
        "run_counts",
        "--data",
        data_dir,
        "--save",
        output_dir,
        "--format",
        "json",
    )
    assert "rows_fetched" in spark.read.json(output_dir).columns
    with pytest.raises(SystemExit, match="publishes nothing"):
        run("query", "run_counts", "--data", data_dir, "--output", output_dir)


def test_sync_catalog_reads_page_and_baseline_files(spark, tmp_path, output_dir):
    pages_dir = tmp_path / "pages"
    baseline_path = tmp_path / "baseline.csv"
    create_writer(
        table(spark, "page_fetches", [fetch([sent_variant("007", 2)])]), "json"
    ).save(str(pages_dir))
    baseline_path.write_text("007,1\n")
    run(
        "sync-catalog",
        "--pages",
        pages_dir,
        "--baseline",
        baseline_path,
        "--output",
        output_dir,
        "--run-ts",
        day(1),
    )
    assert collect_sorted_rows(spark.table("products"), "code", "change") == [
        ("007", "Stock Changed")
    ]


def test_barcodes_are_exported_for_selected_subtree(spark, tmp_path, output_dir):
    item = product("007", product_folder=link("sub"), barcodes=[{"ean13": "00-1"}])
    table(spark, "assortment", [item]).write.parquet(f"{tmp_path}/assortment.parquet")
    table(spark, "folders", [folder("top"), folder("sub", "top")]).write.parquet(
        f"{tmp_path}/folders.parquet"
    )
    options = ["--folder", "top", "--subfolders", "--format", "csv"]
    run("export-barcodes", "--data", tmp_path, "--output", output_dir, *options)
    (part_file,) = Path(output_dir).rglob("*.csv")
    assert part_file.read_text().splitlines() == ["Code,Name,Barcode", '007,"",001']


def test_categories_and_entities_are_exported_to_same_output_dir(
    spark, tmp_path, output_dir
):
    inputs = {
        "assortment": [product("007", product_folder=link("top"), stock=2)],
        "item_details": [variant("v", "007", characteristics=traits(("Size", "XL")))],
        "folders": [folder("top")],
        "entity_docs": [
            {"entity_type": "store", "fetched_at": day(1), "doc": '{"name": "Main"}'}
        ],
    }
    for name, rows in inputs.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    run(
        "export-categories",
        "--data",
        tmp_path,
        "--output",
        output_dir,
        "--folder",
        "top",
    )
    run(
        "export-entities",
        "--data",
        tmp_path,
        "--output",
        output_dir,
        "--types",
        "store",
    )
    categories_df, stores_df = (
        spark.read.parquet(str(path)) for path in sorted(Path(output_dir).iterdir())
    )
    assert collect_sorted_rows(categories_df, "code", "variant_values", "stock") == [
        ("007", "XL", 2)
    ]
    assert collect_sorted_rows(stores_df, "name") == [("Main",)]


def test_diff_runs_works_after_older_run_is_removed_from_source(
    spark, tmp_path, output_dir
):
    items = [
        variant("a", run=1, stock=1),
        variant("a", run=2, stock=1),
        variant("a", run=3, stock=5),
    ]

    def diff_runs(source_rows: list[dict], new_run: int, old_run: int) -> list[tuple]:
        table(spark, "assortment", source_rows).write.parquet(
            f"{tmp_path}/{new_run}/assortment.parquet"
        )
        options = [
            "--run-ts",
            day(new_run),
            "--earlier",
            day(old_run),
            "--save",
            tmp_path / f"diff-{new_run}",
        ]
        run(
            "diff-runs",
            "--data",
            tmp_path / str(new_run),
            "--store",
            output_dir,
            *options,
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/diff-{new_run}"), "code", "stock", "change"
        )

    assert diff_runs(items[:2], 2, 1) == []
    assert diff_runs(items[2:], 3, 1) == [("a", 5, "Stock Changed")]
    with pytest.raises(SystemExit, match="no run of 2025-01-04"):
        diff_runs(items, 4, 1)


def test_failed_pull_exits_with_resume_instructions(
    tmp_path, output_dir, monkeypatch, capsys
):
    detail_url = f"{URL}/a"
    erp = ShiftingApi(
        tmp_path / "journal",
        [[{"meta": {"href": detail_url}}]],
        lambda target: target == detail_url and 401,
        {detail_url: {}},
    )
    monkeypatch.setattr(cli, "_endpoint", lambda _: erp.endpoint())
    pull = partial(
        run, "pull-stock", "--url", URL, "--data", tmp_path, "--output", output_dir
    )
    with pytest.raises(
        SystemExit, match="401. To go on, start again with --run-ts"
    ) as exc_info:
        pull()
    erp.refuse = lambda _: None
    pull(*str(exc_info.value).split()[-2:])
    assert "Export_" in capsys.readouterr().out and len(erp.requests()) == 3


def test_stream_processes_available_data_and_terminates(spark, tmp_path, output_dir):
    create_writer(table(spark, "stock_rows", [stock_row("a", 1, 5)]), "json").save(
        f"{tmp_path}/inbox"
    )
    run(
        "stream",
        "latest-stock",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        output_dir,
        "--format",
        "json",
    )
    assert collect_sorted_rows(
        LatestStock(spark, output_dir).result(), "code", "stock"
    ) == [("a", 5)]


def test_interrupted_pulls_are_listed_with_progress_until_complete(
    spark, tmp_path, capsys
):
    data_path = str(tmp_path / "data")
    detail_url = f"{URL}/a"
    erp = ShiftingApi(
        tmp_path / "journal",
        [[{"meta": {"href": str(key)}} for key in range(50)]],
        cards={detail_url: {}},
    )
    assert list_unfinished_pulls(spark, data_path).isEmpty()
    for erp.refuse in (
        lambda offset: offset >= 20 and 401,
        lambda offset: offset >= 40 and 503,
    ):
        with pytest.raises(ScanError):
            pull_pages(spark, erp.endpoint(), data_path, day(1))
    erp.refuse = lambda _: None
    ledger = DocumentLedger(
        spark, erp.endpoint(), f"{data_path}/pulls/cards/{sheet_name(day(2))}"
    )
    ledger.fetch(spark.createDataFrame([(detail_url,)], "href string"))
    assert collect_sorted_rows(list_unfinished_pulls(spark, data_path)) == [
        ("cards", day(2), 1, 1, None, None),
        (
            "page_fetches",
            day(1),
            2,
            40,
            50,
            f"{URL} at offset 40 was refused with status 503.",
        ),
    ]
    pull_pages(spark, erp.endpoint(), data_path, day(1))
    run("pull-status", "--data", data_path)
    stdout = capsys.readouterr().out
    assert str(day(2)) in stdout and "page_fetches" not in stdout
