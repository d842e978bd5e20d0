"""Tests that API pulls never return partial scans or lose data on a crash. All responses are synthetic."""

from __future__ import annotations

import csv
import json
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from stockframe.jobs import pull
from stockframe.layout import SYNC_HEADERS
from stockframe.plans.folders import folder_tree
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.sources import api
from stockframe.sources.client import ApiResponse, Endpoint
from stockframe.sources.tables import read_feed, read_table
from tests.building import day, collect_sorted_rows, sent_variant, table
from tests.plans import executed_plans

ENTITIES = "https://erp.example/entity"
ERROR_RESPONSE_BODY = '{"errors": [{"error": "try again"}]}'


def erp(
    collections: dict[str, list],
    fault: tuple[int, str, int] | None = None,
    sizes: bool = True,
) -> Endpoint:
    """Build a fake endpoint that serves ``collections``, keyed by filter or last URL path segment.

    ``fault`` is a tuple of (page offset, response body to inject, number of times to inject it).
    """
    injected_faults = []

    def transport(url, headers, timeout):
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        offset = int(query["offset"])
        rows = collections[query.get("filter", urlsplit(url).path.split("/")[-1])]
        if (
            fault
            and (offset, query["limit"]) == (fault[0], "2")
            and len(injected_faults) < fault[2]
        ):
            injected_faults.append(url)
            return ApiResponse(200, fault[1])
        meta = {"size": len(rows)} if sizes else {}
        return ApiResponse(
            200,
            json.dumps(
                {"meta": meta, "rows": rows[offset : offset + int(query["limit"])]}
            ),
        )

    return Endpoint(
        ENTITIES, page_size=2, max_in_flight=2, wait_seconds=0, transport=transport
    )


def items(*codes: str, **options) -> Endpoint:
    return erp({"assortment": list(map(sent_variant, codes))}, **options).below(
        "assortment"
    )


def folder_payload(
    key: str, parent: str | None = None, name: str | None = None
) -> dict:
    return {
        "meta": {"href": key},
        "name": name or key,
        "productFolder": parent and {"meta": {"href": parent}},
    }


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def stop(*_):
    raise SimulatedCrash


@pytest.mark.parametrize("offset", [0, 2, 6])
def test_response_without_rows_is_retried_and_not_treated_as_last_page(
    spark, tmp_path, output_dir, offset
):
    recovered_df = api.scan_paged(
        spark, items(*"abcdefg", fault=(offset, ERROR_RESPONSE_BODY, 4))
    )
    assert collect_sorted_rows(recovered_df, "position", "item.code") == list(
        enumerate("abcdefg")
    )
    with pytest.raises(Exception, match="no whole page"):
        pull.pull_catalog(
            spark,
            items(*"abcdefg", fault=(offset, ERROR_RESPONSE_BODY, 5)),
            str(tmp_path),
            output_dir,
            day(1),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["pulls"]


@pytest.mark.parametrize(("offset", "sizes"), [(2, False), (6, True)])
def test_premature_empty_page_fails_scan(spark, offset, sizes):
    with pytest.raises(Exception, match="leave others out"):
        api.read_fetch_log(
            spark, items(*"abcdefg", fault=(offset, '{"rows": []}', 1), sizes=sizes)
        )


@pytest.mark.parametrize("sizes", [True, False])
def test_multi_folder_scan_returns_all_rows(spark, sizes):
    contents = {"none": "", "even": "ab", "long": "cdefghijk"}
    collections = {
        f"productFolder={key}": list(map(sent_variant, codes))
        for key, codes in contents.items()
    }
    folders_df = spark.createDataFrame(
        [(key,) for key in [*contents, "long"]], "folder_href string"
    )
    scanned_df = api.scan_folders(erp(collections, sizes=sizes), folders_df)
    expected = [
        (key, position, code)
        for key in sorted(contents)
        for position, code in enumerate(contents[key])
    ]
    assert (
        collect_sorted_rows(scanned_df, "folder_href", "position", "item.code")
        == expected
    )
    repaired_df = api.scan_folders(
        erp(collections, fault=(4, '{"rows": []}', 1), sizes=sizes), folders_df
    )
    assert (
        collect_sorted_rows(repaired_df, "folder_href", "position", "item.code")
        == expected
    )


@pytest.mark.parametrize(
    "stop_at", [(pull, "_append"), (BaselineStore, "save")], ids=["marker", "baseline"]
)
def test_crashed_daily_job_resumes_without_refetching(
    spark, tmp_path, output_dir, monkeypatch, stop_at
):
    data_dir = str(tmp_path / "data")
    pull.pull_catalog(spark, items("a", "b"), data_dir, output_dir, day(1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*stop_at, stop)
        pull.pull_catalog(spark, items("a", "007"), data_dir, output_dir, day(2))
    diff_df = pull.pull_catalog(spark, erp({}), data_dir, output_dir, day(2))
    assert collect_sorted_rows(diff_df, "code", "change") == [
        ("007", "New"),
        ("a", ""),
        ("b", "Disappeared"),
    ]
    stored_df, completed_runs = read_feed(spark, data_dir, "assortment")
    assert stored_df.count() == 4 and completed_runs == [day(1), day(2)]
    part_files = Path(
        SnapshotStore(spark, f"{output_dir}/sheet").location(day(2))
    ).glob("*.csv")
    sheet = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    assert list(sheet[0]) == list(SYNC_HEADERS.values())
    assert sorted((row["Код товара"], row["Change"]) for row in sheet) == [
        ("007", "New"),
        ("a", ""),
    ]


def test_full_pull_retires_deleted_folders_and_failed_pull_leaves_table_unchanged(
    spark, output_dir
):
    def pull_folders(run, *folders, **options):
        endpoint = erp({"productfolder": list(folders)}, **options).below(
            "productfolder"
        )
        return collect_sorted_rows(
            pull.pull_master_table(spark, endpoint, "folders", output_dir, day(run)),
            "href",
            "status",
        )

    initial_statuses = pull_folders(
        1, folder_payload("a"), folder_payload("b", "a"), folder_payload("c")
    )
    assert initial_statuses == [(key, "added") for key in "abc"]
    assert pull_folders(
        2,
        folder_payload("a"),
        folder_payload("c"),
        folder_payload("c", "a"),
        folder_payload("d"),
    ) == [
        ("a", "kept"),
        ("b", "retired"),
        ("c", "changed"),
        ("d", "added"),
    ]
    with pytest.raises(Exception, match="no whole page"):
        pull_folders(3, folder_payload("a"), fault=(0, ERROR_RESPONSE_BODY, 5))
    assert collect_sorted_rows(folder_tree(spark, output_dir), "path") == [
        ("a",),
        ("a/c",),
        ("d",),
    ]


def test_keeps_last_record_per_href_without_sorting_or_shuffling_full_records(
    spark, output_dir
):
    source_rows = [("a", "old"), ("b", "only"), (None, "nowhere"), ("a", "new")]
    details = [
        {"meta": {"href": key}, "name": name, "externalCode": name.upper()}
        for key, name in source_rows
    ]
    with executed_plans(spark) as plans:
        for run in (1, 2):
            pull.pull_master_table(
                spark,
                erp({"cards": details}).below("cards"),
                "item_details",
                output_dir,
                day(run),
            )
    stored_df = read_table(spark, output_dir, "item_details")
    assert collect_sorted_rows(stored_df, "row_id", "meta.href", "external_code") == [
        (1, "b", "ONLY"),
        (3, "a", "NEW"),
    ]
    assert not [
        node for node in plans.nodes("Sort|Exchange") if "external_code" in node
    ]


def test_fetches_only_requested_subtree(spark, output_dir):
    collections = {
        "productfolder": [
            folder_payload("top", name="Top"),
            folder_payload("sub", "top"),
            folder_payload("unwanted"),
        ],
        "productFolder=top": [],
        "productFolder=sub": [{**sent_variant("007"), "barcodes": [{"ean13": "00-1"}]}],
    }
    requests = [
        {"folder_href": "top", "include_subfolders": recursive, "requested_at": day(1)}
        for recursive in (True, False)
    ]
    pulled_df = pull.pull_subtrees(
        erp(collections),
        table(spark, "export_requests", requests),
        output_dir,
        day(1),
        "csv",
    )
    assert collect_sorted_rows(
        pulled_df, "folder_href", "position", "requests", "code"
    ) == [("sub", 0, 1, "007")]
    (part_file,) = Path(output_dir).rglob("*.csv")
    assert part_file.parts[-3:-1] == (
        "request_id=0",
        "file_name=Top_2025-01-01_09-05-00",
    )
    assert part_file.read_text().splitlines() == ["Code,Name,Barcode", '007,"",001']


def test_retries_include_query_parameters_and_documents_preserve_numeric_precision(
    spark, output_dir
):
    doc_template = '{"sum": 0.1234567890123456789012345678901234567890123, "rows": [null], "url": "%s"}'
    urls = []

    def transport(url, headers, timeout):
        urls.append(url)
        page = f' {{"context": {{"rows": [1]}}, "meta": {{"size": 1}}, "rows" : [\n{doc_template % " ".join(urls)} ]}}'
        return (
            ApiResponse(429, retry_after=0)
            if len(urls) == 1
            else ApiResponse(200, page)
        )

    endpoint = Endpoint(
        f"{ENTITIES}?order=id", parameters={"expand": "agent"}, transport=transport
    )
    pull.pull_documents(spark, endpoint, ["demand"], output_dir, day(1))
    url = f"{ENTITIES}/demand?order=id&limit=1000&offset=0&expand=agent"
    assert collect_sorted_rows(read_table(spark, output_dir, "entity_docs"), "doc") == [
        (doc_template % f"{url} {url}",)
    ]
