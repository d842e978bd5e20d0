"""Test that ledger cost is proportional to the number of requests. All API responses are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from stockframe.sources.client import ApiResponse, Endpoint
from stockframe.sources.ledger import PAGES_PER_FILE, DocumentLedger, PageLedger
from tests.building import href, collect_sorted_rows
from tests.shifting_api import URL, ShiftingApi


def first_page_requests(spark, num_scans: int):
    return spark.range(num_scans).selectExpr(
        "lpad(id, 4, '0') scan", "0 sweep", "0L page_offset", "20 page_limit"
    )


def test_requests_are_not_replanned_for_each_batch(spark, tmp_path, output_dir):
    erp = ShiftingApi(tmp_path / "journal", [["a"]])
    plans = []

    def plan_requests():
        plans.append(first_page_requests(spark, 14))
        return plans[-1]

    ledger = PageLedger(
        spark,
        erp.endpoint(max_in_flight=2),
        output_dir,
        Endpoint.below,
        pages_per_task=1,
    )
    ledger.fetch(plan_requests)
    assert [
        scan for _, scan in collect_sorted_rows(ledger.answers(), "page_id", "scan")
    ] == [f"{n:04d}" for n in range(14)]
    assert len(erp.requests()) == 14 and len(list(Path(output_dir).glob("wave-*"))) == 4
    assert len(plans) == 2


def test_small_responses_share_file_and_large_responses_split_across_row_groups(
    spark, output_dir
):
    def transport(url, headers, timeout):
        payload = random.Random(url).randbytes(200_000 if "/10" in url else 1).hex()
        return ApiResponse(200, json.dumps({"meta": {"size": 1}, "rows": [payload]}))

    ledger = PageLedger(
        spark,
        Endpoint(URL, max_in_flight=2, transport=transport),
        output_dir,
        Endpoint.below,
    )
    ledger.fetch(lambda: first_page_requests(spark, 1100))
    files = list(map(pq.ParquetFile, Path(output_dir).rglob("*.parquet")))
    row_groups = [
        file.read_row_group(i, ["scan"])
        for file in files
        for i in range(file.num_row_groups)
    ]
    large_page_counts = [
        sum(scan >= "1000" for scan in row_group["scan"].to_pylist())
        for row_group in row_groups
    ]
    assert (
        len(files) == 2
        and sum(large_page_counts) == 100
        and max(large_page_counts) <= PAGES_PER_FILE // 2
    )


def test_documents_are_requested_in_url_order(spark, tmp_path):
    urls = [
        href("product", str(product_id))
        for product_id in random.Random(0).sample(range(1000), 30)
    ]
    erp = ShiftingApi(tmp_path / "journal", [[]])
    links = spark.createDataFrame([(url,) for url in urls], "href string")
    assert (
        DocumentLedger(spark, erp.endpoint(max_in_flight=1))
        .fetch(links, cards_per_task=12)
        .count()
        == 30
    )
    assert [request["url"] for request in erp.requests()] == sorted(urls)
