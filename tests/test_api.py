"""Tests for the API client and the parallel scan, using fake transports instead of the network."""

from __future__ import annotations

import gzip
import io
import json
import time
import urllib.error
import urllib.request
from urllib.parse import parse_qs, urlsplit

import pytest

from stockframe.jobs.pull import pull_documents, pull_pages, pull_table
from stockframe.plans.changes import snapshot_diff
from stockframe.plans.ingest import scan_completeness, scan_with_retry
from stockframe.plans.syncs import catalog_sync
from stockframe.sources import api, client
from stockframe.sources.client import ApiResponse, Endpoint, ScanError
from stockframe.sources.tables import read_feed, read_table
from tests.building import day, collect_sorted_rows, sent_variant

URL = "https://erp.example/entity/assortment"
PAGE_RESPONSE = ApiResponse(200, '{"meta": {"size": 1}, "rows": [{"id": "a"}]}')
# Dummy credentials for the tests.
USERNAME = "clerk"
PASSWORD = "not-a-real-password"
BASIC_TOKEN = "Y2xlcms6bm90LWEtcmVhbC1wYXNzd29yZA=="


def make_scripted_transport(*responses):
    """Build a transport that returns the given responses in order, raising any that are exceptions."""
    remaining = list(responses)

    def transport(url, headers, timeout):
        transport.headers = headers
        if isinstance(response := remaining.pop(0), Exception):
            raise response
        return response

    return transport


def make_paginated_transport(records, broken_offset=None, tell_size=True):
    def transport(url, headers, timeout):
        query = parse_qs(urlsplit(url).query)
        offset = int(query["offset"][0])
        limit = int(query["limit"][0])
        meta = {"size": len(records)} if tell_size else {}
        page = json.dumps({"meta": meta, "rows": records[offset : offset + limit]})
        return ApiResponse(None) if offset == broken_offset else ApiResponse(200, page)

    return transport


@pytest.fixture
def waits(monkeypatch):
    delays = []
    monkeypatch.setattr(client, "sleep", delays.append)
    return delays


def test_transient_failures_are_retried_with_expected_delays(waits):
    transport = make_scripted_transport(
        ApiResponse(429, retry_after=7),
        ApiResponse(429),
        TimeoutError(),
        ApiResponse(200, "<html>"),
        PAGE_RESPONSE,
    )
    attempts = Endpoint(URL, transport=transport).fetch_page(0)
    assert [attempt.status for attempt in attempts] == [429, 429, None, 200, 200]
    assert (attempts[-1].body, len(attempts[-1].row_keys)) == (PAGE_RESPONSE.body, 1)
    assert waits == [7, 1, 1, 1]


def test_fetch_page_fails_after_five_attempts(waits):
    with pytest.raises(ScanError, match="5 attempts"):
        Endpoint(
            URL,
            backoff=2,
            transport=make_scripted_transport(*[ConnectionError()] * 5, PAGE_RESPONSE),
        ).fetch_page(0)
    assert waits == [1, 2, 4, 8]


def test_truncated_page_is_not_treated_as_last_page(waits):
    truncated_response = ApiResponse(200, '{"meta": {"size": 5000}, "rows": [{}]}')
    with pytest.raises(ScanError, match="no whole page"):
        Endpoint(
            URL, transport=make_scripted_transport(*[truncated_response] * 5)
        ).fetch_page(0)


@pytest.mark.parametrize("status", [401, 500])
def test_non_retryable_status_fails_fast_without_leaking_credentials(waits, status):
    transport = make_scripted_transport(ApiResponse(status))
    endpoint = Endpoint(URL, USERNAME, PASSWORD, transport=transport)
    with pytest.raises(ScanError, match=str(status)) as exc_info:
        endpoint.fetch_page(0)
    assert transport.headers == {"Authorization": f"Basic {BASIC_TOKEN}"} and not waits
    assert not any(
        secret in f"{endpoint!r} {exc_info.value}"
        for secret in (USERNAME, PASSWORD, BASIC_TOKEN)
    )


def test_credentials_are_read_from_environment_and_rejected_in_url(monkeypatch):
    monkeypatch.setenv(client.USERNAME_VARIABLE, USERNAME)
    monkeypatch.setenv(client.PASSWORD_VARIABLE, PASSWORD)
    transport = make_scripted_transport(PAGE_RESPONSE)
    Endpoint(URL, transport=transport).fetch_page(0)
    assert transport.headers == {"Authorization": f"Basic {BASIC_TOKEN}"}
    with pytest.raises(ValueError, match="not inside the address"):
        Endpoint(f"https://{USERNAME}:{PASSWORD}@erp.example/entity")


def test_http_transport_decompresses_gzip_and_parses_retry_after(monkeypatch):
    gzip_response = io.BytesIO(gzip.compress("Ж".encode()))
    gzip_response.status, gzip_response.headers = 200, {"Content-Encoding": "gzip"}
    server = make_scripted_transport(
        gzip_response, urllib.error.HTTPError(URL, 429, "", {"Retry-After": "3"}, None)
    )
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: server(URL, request.headers, timeout),
    )
    assert client.http_get(URL, {"Authorization": BASIC_TOKEN}, 1) == ApiResponse(
        200, "Ж"
    )
    assert (
        "Authorization" not in server.headers
    ), "these headers would follow a redirect"
    assert client.http_get(URL, {}, 1) == ApiResponse(429, retry_after=3)


@pytest.mark.parametrize(
    ("size", "readers", "tell_size"),
    [(0, 5, True), (9, 5, True), (60, 3, True), (135, 3, True), (70, 2, False)],
)
def test_scan_returns_each_row_exactly_once(spark, size, readers, tell_size):
    transport = make_paginated_transport(list(range(size)), tell_size=tell_size)
    endpoint = Endpoint(URL, page_size=10, max_in_flight=readers, transport=transport)
    scanned_df = api.scan_raw(spark, endpoint, pages_per_task=2)
    assert collect_sorted_rows(scanned_df) == [
        (i, i // 10 * 10, str(i)) for i in range(size)
    ]


def test_scan_respects_concurrency_limit(spark):
    base_transport = make_paginated_transport(list(range(30)))

    def slow_transport(url, headers, timeout):
        start = time.time()
        time.sleep(0.05)
        page = json.loads(base_transport(url, headers, timeout).body)
        page["rows"] = [
            {"id": f"row-{number}", "span": [start, time.time()]}
            for number in page["rows"]
        ]
        return ApiResponse(200, json.dumps(page))

    scanned_df = api.scan_raw(
        spark, Endpoint(URL, page_size=1, transport=slow_transport)
    )
    spans = [json.loads(row.raw)["span"] for row in scanned_df.collect()]
    assert len(spans) == 30
    assert (
        max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 5
    )


def test_filters_are_pushed_down_to_api(spark):
    def echo_transport(url, headers, timeout):
        row = {"name": parse_qs(urlsplit(url).query)["filter"][0]}
        return ApiResponse(200, json.dumps({"meta": {"size": 1}, "rows": [row]}))

    endpoint = Endpoint(
        f"{URL}?expand=owner",
        filters=("archived=false",),
        max_in_flight=1,
        transport=echo_transport,
    )
    scanned_df = api.scan_filtered(
        spark, endpoint, in_stock=True, folder_href="https://f/1", product_id="p"
    )
    assert (
        scanned_df.first().item.name
        == "archived=false;stockMode=positiveOnly;productFolder=https://f/1;product=p"
    )


def test_pulled_runs_can_be_diffed_and_failed_pull_appends_nothing(spark, output_dir):
    def pull(run, records, **transport_options):
        endpoint = Endpoint(
            URL,
            page_size=1,
            wait_seconds=0,
            transport=make_paginated_transport(records, **transport_options),
        )
        pull_table(spark, endpoint, "assortment", output_dir, day(run))

    pull(1, [sent_variant("a", 1), sent_variant("b", 1)])
    pull(2, [sent_variant("a", 2), sent_variant("c", "many")])
    with pytest.raises(Exception, match="no whole page"):
        pull(3, [sent_variant("a")] * 3, broken_offset=1)
    with pytest.raises(ValueError, match="already has rows"):
        pull(2, [])
    assert read_feed(spark, output_dir, "assortment")[1] == [day(1), day(2)]
    assert collect_sorted_rows(
        snapshot_diff(spark, output_dir), "row_id", "code", "change"
    ) == [
        (1, "b", "Disappeared"),
        (2, "a", "Stock Changed"),
    ]


def test_end_to_end_from_api_to_published_report(spark, tmp_path, output_dir):
    def pull_and_sync(run, records):
        base_transport = make_paginated_transport(records)
        requested_urls = set()

        def flaky_transport(url, headers, timeout):
            response = (
                base_transport(url, headers, timeout)
                if url in requested_urls
                else ApiResponse(200, '{"meta": {"size": 9}}')
            )
            requested_urls.add(url)
            return response

        endpoint = Endpoint(
            URL, page_size=1, max_in_flight=2, wait_seconds=0, transport=flaky_transport
        )
        pull_pages(spark, endpoint, str(tmp_path), day(run))
        return collect_sorted_rows(
            catalog_sync(spark, str(tmp_path), output_dir), "code", "change"
        )

    assert pull_and_sync(1, [sent_variant("a"), sent_variant("b")]) == [
        ("a", ""),
        ("b", ""),
    ]
    assert pull_and_sync(2, [sent_variant("a", 2), sent_variant("c")]) == [
        ("a", "Stock Changed"),
        ("b", "Disappeared"),
        ("c", "New"),
    ]
    assert (
        collect_sorted_rows(
            scan_with_retry(spark, str(tmp_path)), "outcome", "attempts"
        )
        == [("ok", 2)] * 4
    )
    assert (
        collect_sorted_rows(scan_completeness(spark, str(tmp_path)), "complete")
        == [(True,)] * 2
    )


def test_pulled_documents_get_increasing_ids(spark, output_dir):
    endpoint = Endpoint(
        "https://erp.example/entity", transport=make_paginated_transport([{"id": "a"}])
    )
    for entity_type in ("store", "project"):
        pull_documents(spark, endpoint, [entity_type], output_dir, day(1))
    with pytest.raises(ValueError, match="Unregistered"):
        pull_documents(spark, endpoint, ["spaceship"], output_dir, day(1))
    first, second = collect_sorted_rows(read_table(spark, output_dir, "entity_docs"))
    assert first[0] < second[0]
    assert [first[1:], second[1:]] == [
        ("store", day(1), '{"id": "a"}'),
        ("project", day(1), '{"id": "a"}'),
    ]
