"""Tests for counting the requests that cover a folder without materializing request-folder pairs."""

from __future__ import annotations

import random

from stockframe.operators.hierarchy import build_folder_nodes
from stockframe.operators.placement import compute_request_coverage
from stockframe.operators.subtrees import count_covering_selections
from tests.building import folder, link, product, collect_sorted_rows, table, variant
from tests.plans import rows_moved


def test_coverage_matches_ancestor_traversal_including_cycles(spark):
    rng = random.Random(0)
    names = [f"f{number}" for number in range(25)]
    parents = {name: rng.choice([None, "deleted", *names]) for name in names} | {
        "x": "y",
        "y": "x",
        "z": "y",
    }
    folder_hrefs = [*parents, "deleted", None]
    selections = (
        [(rng.choice(folder_hrefs), rng.random() < 0.6) for _ in range(30)]
        + [("x", True)] * 2
        + [("y", False)]
    )

    def count_covering_requests(href: str | None) -> int:
        ancestor_path = []
        while href in parents and href not in ancestor_path:
            ancestor_path.append(href)
            href = parents[href]
        return sum(
            root in (ancestor_path if include_subfolders else ancestor_path[:1])
            for root, include_subfolders in selections
        )

    items = [product(f"in-{href}", product_folder=link(href)) for href in folder_hrefs]
    items += [variant("of-z", "in-z"), variant("orphan")]
    nodes_df = build_folder_nodes(
        table(spark, "folders", [folder(*pair) for pair in parents.items()])
    )
    requests_df = spark.createDataFrame(
        selections, "folder_href string, include_subfolders boolean"
    )
    coverage_df = compute_request_coverage(
        table(spark, "assortment", items), nodes_df, requests_df, "id"
    )
    expected = [
        (f"in-{href}", count_covering_requests(href)) for href in folder_hrefs
    ] + [("of-z", count_covering_requests("z")), ("orphan", 0)]
    assert collect_sorted_rows(coverage_df, "id", "requests") == sorted(expected)


def test_selecting_every_folder_in_long_chain_scales_linearly(spark):
    length = 100_000
    chain_df = spark.range(1, length + 1).selectExpr(
        "string(id) href", "id position", "id first", f"{length}L last"
    )
    selections_df = chain_df.selectExpr(
        "href AS folder_href", "true AS include_subfolders"
    )
    with rows_moved(spark) as row_counts:
        assert (
            count_covering_selections(chain_df, selections_df)
            .where("covered_by = bigint(folder_href)")
            .count()
            == length
        )
    assert row_counts["shuffled"] < 12 * length
    assert (
        count_covering_selections(chain_df.limit(3), selections_df.limit(0))
        .select("covered_by")
        .collect()
        == [(0,)] * 3
    )
