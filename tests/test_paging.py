"""Tests for paginated scans under concurrent changes and for resuming failed pulls. All responses are synthetic."""

from __future__ import annotations

import base64
import csv
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from stockframe.jobs import pull
from stockframe.jobs.catalog_sync import CatalogSync
from stockframe.layout import SYNC_HEADERS
from stockframe.sinks.snapshots import SnapshotStore
from stockframe.sources import api
from stockframe.sources.client import ScanError
from stockframe.sources.data_source import PagedApi
from stockframe.sources.ledger import DocumentLedger, PageLedger
from stockframe.sources.paging import read_collections
from stockframe.sources.tables import read_feed, read_table
from tests.building import day, href, collect_sorted_rows, sent_variant
from tests.plans import executed_plans
from tests.shifting_api import URL, ShiftingApi

ROWS = [f"row-{number}" for number in random.Random(0).sample(range(1000), 200)]
NEW = [f"new-{number}" for number in range(200)]


def generate_churn_states(num_requests: int) -> list[list[str]]:
    """Generate fixed-size collection states, deleting one row and inserting another before each request."""
    rng, states = random.Random(1), [ROWS]
    for new_row in NEW[:num_requests]:
        rows = list(states[-1])
        del rows[rng.randrange(len(rows))]
        rows.insert(rng.randrange(len(rows) + 1), new_row)
        states.append(rows)
    return states


def generate_block_replacement_states(seed: int) -> list[list[str]]:
    """Generate collection states with three randomly timed changes, each deleting and inserting a random block."""
    rng = random.Random(seed)
    states = [ROWS[: 20 * (seed % 5) + seed % 3 + 40]]
    for step in range(3):
        rows = list(states[-1])
        start = rng.randrange(len(states[-1]) + 1)
        del rows[start : start + rng.choice([0, 1, 7, 30])]
        start = rng.randrange(len(rows) + 1)
        rows[start:start] = NEW[50 * step :][: rng.choice([0, 1, 7, 30])]
        states += [states[-1]] * rng.randrange(4) + [rows]
    return states


MOVED_ROWS = ["moved-a", "moved-b", "moved-c"]
CHANGES = {
    "nothing changes": [ROWS],
    "pages are deleted behind the readers": [ROWS] * 3 + [ROWS[:5] + ROWS[55:]],
    "rows are added at the head": [ROWS] * 8 + [NEW[:33] + ROWS],
    "the size stays the same": [ROWS] * 8 + [ROWS[25:] + NEW[:25]],
    "a block moves to the end": [ROWS[:10] + MOVED_ROWS + ROWS[10:], ROWS + MOVED_ROWS],
    "a row that was read long ago moves to the end": [
        ROWS[:3] + MOVED_ROWS[:1] + ROWS[3:]
    ]
    * 12
    + [ROWS + MOVED_ROWS[:1]],
    "everything is deleted": [ROWS] * 4 + [[]],
    "constant churn": generate_churn_states(200),
    **{
        f"upheavals {seed}": generate_block_replacement_states(seed)
        for seed in range(15)
    },
}
CASES = [
    f"{change}{size_suffix}"
    for change in CHANGES
    for size_suffix in ("", ", no size declared")
]


def scanned_ids(spark, endpoint) -> list[str]:
    positions, payloads = zip(
        *collect_sorted_rows(api.scan_raw(spark, endpoint), "position", "raw"),
        (None, None),
    )
    assert positions[:-1] == tuple(range(len(payloads) - 1))
    return [json.loads(raw)["id"] for raw in payloads[:-1]]


@pytest.fixture(scope="module")
def changing_lists(spark, tmp_path_factory):
    """Run one scan with a collection per case and return the fake APIs, scanned rows and executed plans."""
    journal_dir = tmp_path_factory.mktemp("journals")
    apis = {
        case: ShiftingApi(
            journal_dir / case, CHANGES[case.split(",")[0]], sizes="," not in case
        )
        for case in CASES
    }
    ledger = PageLedger(
        spark, apis[CASES[0]].endpoint(), narrow=lambda _, case: apis[case].endpoint()
    )
    with executed_plans(spark) as plans:
        elements_df = api.scan_elements(
            ledger, spark.createDataFrame([(case,) for case in CASES], "scan string")
        )
        scanned_rows = collect_sorted_rows(elements_df, "scan", "position", "raw")
    return apis, scanned_rows, plans


@pytest.mark.parametrize("case", CASES)
def test_rows_present_throughout_scan_are_returned_once_in_order(changing_lists, case):
    apis, scanned_rows, _ = changing_lists
    ids = [json.loads(raw)["id"] for scan, _, raw in scanned_rows if scan == case]
    served_states = apis[case].states[: len(apis[case].requests())]
    stable_ids = set.intersection(*map(set, served_states))
    assert [key for key in ids if key in stable_ids] == [
        key for key in served_states[-1] if key in stable_ids
    ]
    assert [position for scan, position, _ in scanned_rows if scan == case] == list(
        range(len(set(ids)))
    )


def test_gap_repair_does_not_shuffle_page_bodies(changing_lists):
    _, _, plans = changing_lists
    assert not plans.nodes("Cartesian|NestedLoop") and not any(
        "body#" in node for node in plans.nodes("Exchange")
    )


def test_static_collection_scan_preserves_duplicates_and_fetches_each_page_once(
    spark, tmp_path
):
    rows = ROWS[:38] + ROWS[30:38] + ["same"] * 30 + ROWS[:14]
    erp = ShiftingApi(tmp_path / "journal", [rows])
    assert scanned_ids(spark, erp.endpoint()) == rows
    requested = sorted(
        (request["limit"], request["offset"]) for request in erp.requests()
    )
    assert requested == [(16, boundary - 8) for boundary in range(20, 90, 20)] + [
        (20, offset) for offset in range(0, 90, 20)
    ]


def test_refetches_only_pages_near_gap(spark, tmp_path):
    rows = [f"row-{number}" for number in range(1000)]
    erp = ShiftingApi(tmp_path / "journal", [rows] * 49 + [rows[12:]])
    assert scanned_ids(spark, erp.endpoint(max_in_flight=1)) == rows
    assert 1 <= len(erp.requests()) - 99 <= 5


def test_deduplicates_moved_row_but_preserves_source_duplicates(spark, tmp_path):
    rows = [*ROWS[:45], "twice", *ROWS[45:150], "twice", *ROWS[150:]]
    erp = ShiftingApi(
        tmp_path / "journal",
        [[*rows[:3], "edited", *rows[3:]]] * 11 + [[*rows, "edited"]],
    )
    assert scanned_ids(spark, erp.endpoint(max_in_flight=1)) == [*rows, "edited"]


@pytest.mark.parametrize(
    ("read_before", "overtaken"),
    [(range(100), True), ({0, 12, 20, 32, 40, 52, 80, 92, 140, 160}, False)],
)
def test_rows_moved_forward_are_returned_once_regardless_of_reader_offsets(
    spark, tmp_path, read_before, overtaken
):
    before = MOVED_ROWS + ROWS
    after = ROWS[:170] + MOVED_ROWS + ROWS[170:]
    # A single reader requests offsets in this order. The responses simulate concurrent readers
    # that fetched the ``read_before`` offsets before the rows moved.
    offsets = sorted([*range(0, 203, 20), *range(12, 203, 20)])
    erp = ShiftingApi(
        tmp_path / "journal",
        [before if offset in read_before else after for offset in offsets],
    )
    assert scanned_ids(spark, erp.endpoint(max_in_flight=1)) == (
        after if overtaken else before
    )


def test_unrepairable_gap_fails_scan(spark, tmp_path):
    erp = ShiftingApi(
        tmp_path / "journal",
        [[f"{state}-{key}" for key in ROWS[:50]] for state in range(100)],
    )
    with pytest.raises(ScanError, match="still leave rows out"):
        read_collections(
            PageLedger(spark, erp.endpoint()),
            spark.sql("SELECT '' AS scan"),
            max_sweeps=1,
        )


def test_daily_job_does_not_report_shifted_items_as_disappeared(
    spark, tmp_path, output_dir
):
    items = list(map(sent_variant, ROWS[:70]))
    data_dir = str(tmp_path / "data")
    pull.pull_catalog(
        spark,
        ShiftingApi(tmp_path / "first", [items]).endpoint(),
        data_dir,
        output_dir,
        day(1),
    )
    shrinking_api = ShiftingApi(tmp_path / "second", [items, items[12:]])
    diff_df = pull.pull_catalog(
        spark, shrinking_api.endpoint(), data_dir, output_dir, day(2)
    )
    assert set(collect_sorted_rows(diff_df, "code", "change")) >= {
        (code, "") for code in ROWS[12:70]
    }


def test_failed_pull_resumes_from_saved_pages_and_publishes_both_sheets(
    spark, tmp_path, output_dir
):
    items = list(map(sent_variant, ROWS[:110]))
    data_dir = str(tmp_path / "data")
    updated_items = [sent_variant("007"), sent_variant(ROWS[0], 5), *items[1:]]

    def run_pull(
        name: str, rows: list, run: int, get_error_status=lambda _: None
    ) -> list[int]:
        erp = ShiftingApi(tmp_path / name, [rows], get_error_status)
        try:
            endpoint = erp.endpoint(
                username="clerk", password=name, parameters={"token": "made-up-token"}
            )
            pull.pull_catalog(spark, endpoint, data_dir, output_dir, day(run))
        except ScanError:
            assert (
                read_feed(spark, data_dir, "assortment")[1]
                == sync.sheet.runs()
                == [sync.baselines.latest_run()]
            )
            persisted_text = str(
                spark.read.parquet(f"{data_dir}/pulls/assortment/*/wave-*").collect()
            )
            persisted_text += "".join(
                path.read_text() for path in Path(data_dir).rglob("_manifest*.json")
            )
            secrets = [
                name,
                base64.b64encode(f"clerk:{name}".encode()).decode(),
                "made-up-token",
            ]
            assert not any(secret in persisted_text for secret in secrets)
        return sorted(
            request["offset"] for request in erp.requests() if request["limit"] == 20
        )

    sync = CatalogSync(spark, output_dir)
    run_pull("yesterday", items, 1)
    assert run_pull(
        "expired-secret", updated_items, 2, lambda offset: offset >= 40 and 401
    )[:2] == [0, 20]
    assert run_pull(
        "renewed-secret", updated_items, 2, lambda offset: offset == 100 and 503
    ) == [40, 60, 80, 100]
    assert run_pull("third", updated_items, 2) == [100]
    assert (
        run_pull("fourth", updated_items, 2) == []
        and not (tmp_path / "fourth").exists()
    )
    provenance_df = pull.get_provenance_store(spark, data_dir, "assortment").read(
        [day(2)]
    )
    assert collect_sorted_rows(provenance_df, "position", "fetched_in") == list(
        enumerate([1] * 40 + [2] * 60 + [3] * 11)
    )
    assert not list(Path(data_dir, "pulls").rglob("*.parquet"))

    run_pull("tomorrow", updated_items, 3)
    highlighted_df = sync.reports.current_and_previous().where("highlight IS NOT NULL")
    assert collect_sorted_rows(highlighted_df, "slot", "code", "highlight") == [
        ("previous", "007", "C6EFCE"),
        ("previous", ROWS[0], "FFEB9C"),
    ]
    for run, expected_counts in (
        (2, {"": 109, "New": 1, "Stock Changed": 1}),
        (3, {"": 111}),
    ):
        part_files = Path(sync.sheet.location(day(run))).glob("*.csv")
        sheet = [
            row
            for path in part_files
            for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
        ]
        assert (
            list(sheet[0]) == list(SYNC_HEADERS.values())
            and Counter(row["Change"] for row in sheet) == expected_counts
        )


def test_resume_repairs_offset_shift_and_rejects_different_collection(
    spark, tmp_path, output_dir
):
    failing_api = ShiftingApi(
        tmp_path / "first", [ROWS], lambda offset: offset > 100 and 401
    )
    with pytest.raises(ScanError, match="401"):
        api.scan_elements(
            PageLedger(spark, failing_api.endpoint(), output_dir, pages_per_task=1)
        )
    erp = ShiftingApi(tmp_path / "second", [ROWS[15:]])
    with pytest.raises(ValueError, match="another address"):
        PageLedger(spark, erp.endpoint().where("archived=false"), output_dir)
    elements = collect_sorted_rows(
        api.scan_elements(PageLedger(spark, erp.endpoint(), output_dir)),
        "position",
        "raw",
    )
    assert [json.loads(raw)["id"] for _, raw in elements] == ROWS
    assert min(request["offset"] for request in erp.requests()) > 80


def test_raw_page_pull_fails_on_offset_shift_and_restarts_from_scratch(
    spark, tmp_path, output_dir
):
    erp = ShiftingApi(tmp_path / "journal", [ROWS[:30], ROWS[1:31]])
    with pytest.raises(ScanError, match="do not join"):
        pull.pull_pages(spark, erp.endpoint(), output_dir, day(1))
    pull.pull_pages(spark, erp.endpoint(), output_dir, day(1))
    pages = collect_sorted_rows(
        read_table(spark, output_dir, "page_fetches"), "page_offset", "body"
    )
    assert [row["id"] for _, body in pages for row in json.loads(body)["rows"]] == ROWS[
        1:31
    ]


def test_document_pull_resumes_and_excludes_types_no_longer_requested(
    spark, tmp_path, output_dir
):
    failing_api = ShiftingApi(
        tmp_path / "first", [ROWS[:30]], lambda offset: offset == 20 and 401
    )
    with pytest.raises(ScanError, match="401"):
        pull.pull_documents(
            spark, failing_api.endpoint(), ["store", "project"], output_dir, day(1)
        )
    erp = ShiftingApi(tmp_path / "second", [ROWS[:30]])
    docs_df = pull.pull_documents(spark, erp.endpoint(), ["store"], output_dir, day(1))
    assert collect_sorted_rows(docs_df, "entity_type", "position") == [
        ("store", position) for position in range(30)
    ]
    assert [request["offset"] for request in erp.requests()] == [20]


def test_stock_job_fetches_details_once_per_linked_item_and_resumes(
    spark, tmp_path, output_dir
):
    a, b, missing, malformed, external = (
        *(href("product", key) for key in "abcd"),
        "https://elsewhere.example/e",
    )
    detail = {"characteristics": [{"name": "Категория", "value": "A"}]}
    details = {
        a: detail,
        b: {},
        malformed: {"salePrices": 5},
        external: {},
        href("product", "unlinked"): detail,
    }
    data_dir = str(tmp_path / "data")

    def run_pull(
        folder_name: str, run: int, links: list, get_error_status=lambda _: None
    ):
        rows = [
            {"meta": {"href": link}, "code": str(i), "folder": {"name": folder_name}}
            for i, link in enumerate(links)
        ]
        erp = ShiftingApi(
            tmp_path / f"journal-{len(list(tmp_path.glob('journal-*')))}",
            [rows],
            get_error_status,
            details,
        )
        log_readers.append(erp.requests)
        return pull.pull_stock_report(
            spark, erp.endpoint(username="clerk"), data_dir, output_dir, day(run)
        )

    log_readers = []
    links = [f"{a}?expand=owner", a, b, missing, malformed, external, "", None]
    run_pull("Old", 1, [a])
    with pytest.raises(ScanError, match="401"):
        run_pull("New", 2, links, lambda url: url == b and 401)
    assert SnapshotStore(spark, f"{output_dir}/history").runs() == [day(1)]
    for _ in ("resume", "repeat"):
        assert collect_sorted_rows(
            run_pull("New", 2, links), "path", "code", "category", "change"
        ) == [
            ("/New", "0", "A", ""),
            ("/New", "1", "A", ""),
            ("/New", "2", "dNf", ""),
            ("/New", "5", "dNf", "New"),
            ("/Old", "0", "A", "Disappeared"),
        ]
    requests = [request for read_log in log_readers[1:] for request in read_log()]
    request_counts = Counter(request["url"].partition("?")[0] for request in requests)
    assert request_counts == {URL: 1, a: 1, b: 2, missing: 1, malformed: 1, external: 1}
    assert [
        request["url"] for request in requests if "Authorization" not in request
    ] == [external]
    rejected_df = SnapshotStore(spark, f"{output_dir}/quarantine").read()
    assert collect_sorted_rows(rejected_df, "code", "reject_reason") == [
        *zip("3467", ["no_detail"] * 2 + ["no_link"] * 2)
    ]
    malformed_df = SnapshotStore(spark, f"{data_dir}/quarantine/cards").read()
    assert collect_sorted_rows(malformed_df, "href", "reason") == [
        (malformed, "salePrices")
    ]


def test_fetches_details_in_batches_and_fails_after_five_throttled_attempts(
    spark, tmp_path
):
    details = {href("product", key): {"id": key} for key in ROWS[:30]}
    links_df = spark.createDataFrame(
        [(url,) for url in [*details, *details, None]], "href string"
    )
    erp = ShiftingApi(tmp_path / "journal", [[]], cards=details)
    fetched_df = DocumentLedger(spark, erp.endpoint()).fetch(links_df, cards_per_task=4)
    assert {
        url: json.loads(raw) for url, raw in fetched_df.collect()
    } == details and len(erp.requests()) == 30
    throttled_api = ShiftingApi(tmp_path / "throttled", [[]], lambda _: 429)
    with pytest.raises(ScanError, match="no whole document"):
        throttled_api.endpoint().fetch_document(href("product", "a"))
    assert len(throttled_api.requests()) == 5


def test_listed_item_with_malformed_details_is_not_retired(spark, tmp_path, output_dir):
    def pull_item_details(run: int, **details: dict):
        rows = [{"meta": {"href": key}, **detail} for key, detail in details.items()]
        endpoint = ShiftingApi(tmp_path / "journal", [rows]).endpoint()
        return collect_sorted_rows(
            pull.pull_master_table(
                spark, endpoint, "item_details", output_dir, day(run)
            ),
            "href",
            "status",
        )

    pull_item_details(1, a={"name": "good"}, b={})
    assert pull_item_details(
        2, a={"name": "bad", "archived": "no"}, c={"archived": 1}
    ) == [("a", "kept"), ("b", "retired")]
    assert collect_sorted_rows(
        read_table(spark, output_dir, "item_details"), "meta.href", "name"
    ) == [("a", "good")]


def read_source(spark, erp: ShiftingApi, **options):
    class Source(PagedApi):
        transport = erp

    spark.dataSource.register(Source)
    return spark.read.format("paged_api").load(
        URL, page_size=20, wait_seconds=0, **options
    )


@pytest.mark.parametrize(
    ("size", "sizes", "tasks"),
    [(0, True, 1), (40, False, 1), (125, True, 4), (200, True, 5)],
)
def test_data_source_returns_same_rows_as_scan(spark, tmp_path, size, sizes, tasks):
    erp = ShiftingApi(tmp_path / "journal", [ROWS[:size]], sizes=sizes)
    elements_df = read_source(spark, erp, filter="archived=false")
    assert collect_sorted_rows(elements_df.where("position = 3"), "position") == [
        (3,)
    ] * bool(size)
    assert collect_sorted_rows(elements_df) == [
        (i, i // 20 * 20, json.dumps({"id": key})) for i, key in enumerate(ROWS[:size])
    ]
    assert elements_df.rdd.getNumPartitions() == tasks
    assert all(
        request["url"].endswith("filter=archived%3Dfalse") for request in erp.requests()
    )


@pytest.mark.parametrize(
    ("fault", "options", "message"),
    [
        (
            {"refuse": lambda offset: offset == 60 and 401},
            {},
            "refused with status 401",
        ),
        (
            {"refuse": lambda offset: offset == 60 and 429},
            {},
            "no whole page in 5 attempts",
        ),
        ({"states": [ROWS] * 6 + [ROWS[1:] + NEW[:1]]}, {}, "shifted"),
        ({}, {"password": "made-up"}, "Unknown options: password"),
    ],
)
def test_data_source_fails_instead_of_dropping_rows(
    spark, tmp_path, fault, options, message
):
    with pytest.raises(Exception, match=message):
        read_source(
            spark,
            ShiftingApi(tmp_path / "journal", **{"states": [ROWS], **fault}),
            **options,
        ).collect()
