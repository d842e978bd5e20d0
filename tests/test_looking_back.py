"""Test that lookback passes recover rows moved to already fetched pages. All API responses are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from stockframe.jobs import pull
from stockframe.sources import api
from stockframe.sources.ledger import PageLedger
from tests.building import day, collect_sorted_rows, sent_variant
from tests.plans import executed_plans
from tests.shifting_api import ShiftingApi

ROWS = [f"row-{i}" for i in random.Random(0).sample(range(1000), 200)]
LONG_ROWS = [f"row-{i}" for i in range(1000)]


def moved(rows: list, source: int, target: int, count: int = 1) -> list:
    remaining = rows[:source] + rows[source + count :]
    return remaining[:target] + rows[source : source + count] + remaining[target:]


def generate_reordered_states(seed: int) -> list[list[str]]:
    """Return API states where rows move from the last pages to the first at one point in the initial pass."""
    rng, rows = random.Random(seed), ROWS
    for _ in range(rng.randint(1, 5)):
        rows = moved(
            rows, rng.randrange(150, 200), rng.randrange(60), rng.choice([1, 1, 4])
        )
    return [ROWS] * rng.randint(3, 14) + [rows]


# A single reader has fetched 100 rows after nine requests.
EDITS = {
    "nothing changes": [ROWS],
    "one row moves back": [ROWS] * 9 + [moved(ROWS, 150, 30)],
    "one row moves to the head": [ROWS] * 9 + [moved(ROWS, 150, 0)],
    "the last row moves onto a border": [ROWS] * 9 + [moved(ROWS, 199, 40)],
    "more than a page moves back": [ROWS] * 9 + [moved(ROWS, 140, 5, count=33)],
    "a deletion hides the shift": [ROWS] * 9 + [moved(ROWS[1:], 150, 50)],
    "a second row moves during the first look back": (
        [ROWS] * 9
        + [moved(ROWS, 150, 30)] * 19
        + [moved(moved(ROWS, 150, 30), 170, 10)]
    ),
    "everything is deleted": [ROWS] * 4 + [[]],
    "a long list": [LONG_ROWS] * 49 + [moved(LONG_ROWS, 900, 130)],
    **{f"reshuffled {seed}": generate_reordered_states(seed) for seed in range(8)},
}
CASES = [
    *EDITS,
    *(f"{edit}, no size declared" for edit in EDITS if "hides" not in edit),
]


def read_all(spark, journal_dir, cases: list[str], look_backs: int):
    """Read all cases in one scan, one collection each, and return the fake API and ordered IDs for each case."""
    apis = {
        case: ShiftingApi(
            journal_dir / case, EDITS[case.split(",")[0]], sizes="," not in case
        )
        for case in cases
    }
    endpoint = apis[cases[0]].endpoint(max_in_flight=1, look_backs=look_backs)
    ledger = PageLedger(spark, endpoint, narrow=lambda _, case: apis[case].endpoint())
    elements = api.scan_elements(
        ledger, spark.createDataFrame([(case,) for case in cases], "scan string")
    )
    ids = {case: [] for case in cases}
    for case, position, raw in collect_sorted_rows(elements, "scan", "position", "raw"):
        assert position == len(ids[case])
        ids[case].append(json.loads(raw)["id"])
    return apis, ids


@pytest.fixture(scope="module")
def edited_lists(spark, tmp_path_factory):
    with executed_plans(spark) as plans:
        apis, ids = read_all(
            spark, tmp_path_factory.mktemp("journals"), CASES, look_backs=2
        )
    return apis, ids, plans


@pytest.mark.parametrize("case", CASES)
def test_scan_returns_each_row_once_in_final_order(edited_lists, case):
    apis, ids, _ = edited_lists
    final_ids = apis[case].states[-1]
    assert [key for key in ids[case] if key in final_ids] == final_ids and len(
        set(ids[case])
    ) == len(ids[case])


def test_lookback_probes_one_row_per_page_and_skips_unchanged_collections(edited_lists):
    apis, _, plans = edited_lists
    limits = [request["limit"] for request in apis["a long list"].requests()]
    assert limits.count(1) == 2 * 51 and limits.count(20) <= 50 + 8
    assert len(apis["nothing changes"].requests()) == 19
    assert not plans.nodes("Cartesian|NestedLoop") and not any(
        "body#" in node for node in plans.nodes("Exchange")
    )


def test_scan_misses_moved_row_when_lookback_is_disabled(spark, tmp_path):
    _, ids = read_all(spark, tmp_path, ["one row moves back"], look_backs=0)
    assert set(ROWS) - set(ids["one row moves back"]) == {ROWS[150]}


def test_pull_catalog_reports_moved_item_as_unchanged_and_stops_lookback_early(
    spark, tmp_path, output_dir
):
    items = list(map(sent_variant, ROWS))
    data_path = str(tmp_path / "data")
    pull.pull_catalog(
        spark,
        ShiftingApi(tmp_path / "first", [items]).endpoint(),
        data_path,
        output_dir,
        day(1),
    )
    erp = ShiftingApi(tmp_path / "second", [items] * 9 + [moved(items, 150, 3)])
    diff = pull.pull_catalog(
        spark,
        erp.endpoint(max_in_flight=1, look_backs=5),
        data_path,
        output_dir,
        day(2),
    )
    assert collect_sorted_rows(diff, "code", "change") == [
        (code, "") for code in sorted(ROWS)
    ]
    assert sum(request["limit"] == 1 for request in erp.requests()) == 2 * 11
