"""Test the folder hierarchy operators against a naive ancestor traversal."""

from __future__ import annotations

import random

import pytest

from stockframe.operators import hierarchy, subtrees
from tests.building import folder, collect_sorted_rows, table


def build_chain(prefix: str, length: int, parent: str | None) -> dict[str, str | None]:
    return {f"{prefix}{i}": f"{prefix}{i - 1}" if i else parent for i in range(length)}


def build_random_parent_map(size: int) -> dict[str, str | None]:
    choice = random.Random(size).choice
    return {
        f"t{i}": choice([None, *(f"t{j}" for j in range(size + 2))])
        for i in range(size)
    }


FORESTS = {
    "tangled": build_random_parent_map(80),
    **{
        f"{depth} deep": {
            **build_chain("a", depth, None),
            **build_chain("b", depth - 1, "gone"),
            **build_chain("ring", depth, f"ring{depth - 1}"),
        }
        for boundary_depth in (hierarchy.GROWTH, hierarchy.GROWTH**2)
        for depth in (boundary_depth, boundary_depth + 1)
    },
    "only orphans": build_chain("b", hierarchy.GROWTH, "gone"),
    "long tails on cycles": {
        **build_chain("deep", 150, None),
        **build_chain("ring", 70, "ring69"),
        **build_chain("a", 90, "ring5"),
        **build_chain("b", 70, "self"),
        "self": "self",
    },
}


@pytest.fixture(scope="module", params=FORESTS)
def forest(request, spark):
    entries = list(FORESTS[request.param].items())
    random.Random(0).shuffle(entries)
    nodes = hierarchy.build_folder_nodes(
        table(spark, "folders", [folder(*entry) for entry in entries])
    )
    return dict(entries), nodes


def walk_ancestors(parents: dict, start: str) -> list[str]:
    visited = [start]
    while parents[visited[-1]] in parents and parents[visited[-1]] not in visited:
        visited.append(parents[visited[-1]])
    return visited


def test_descendants_match_ancestor_traversal(forest):
    parents, nodes = forest
    expected = [
        (ancestor, key, depth)
        for key in parents
        for depth, ancestor in enumerate(walk_ancestors(parents, key))
    ]
    assert collect_sorted_rows(hierarchy.get_folder_descendants(nodes)) == sorted(
        pair for pair in expected if pair[2]
    )


def test_folder_tree_matches_preorder_traversal(forest):
    parents, nodes = forest
    expected = []

    def visit(ancestors: list[str]) -> None:
        for key in (
            key
            for key in parents
            if parents[key] == (ancestors[-1] if ancestors else None)
        ):
            path = [*ancestors, key]
            expected.append(
                (key, key, path[0], len(ancestors), "/".join(path), len(expected) + 1)
            )
            visit(path)

    visit([])
    assert collect_sorted_rows(hierarchy.build_folder_tree(nodes)) == sorted(expected)


def test_detects_cycles_and_missing_parents(forest):
    parents, nodes = forest
    expected = []
    for key in parents:
        visited = walk_ancestors(parents, key)
        next_parent = parents[visited[-1]]
        if next_parent in visited:
            cycle = visited[visited.index(next_parent) :]
            expected.append(
                (key, key, "in_cycle" if key in cycle else "below_cycle", min(cycle))
            )
        elif next_parent is not None:
            expected.append(
                (
                    key,
                    key,
                    "missing_parent" if visited == [key] else "below_missing",
                    next_parent,
                )
            )
    assert collect_sorted_rows(hierarchy.find_unreachable_folders(nodes)) == sorted(
        expected
    )


def test_subtree_sums_count_each_folder_once(spark, forest):
    parents, nodes = forest
    folder_amounts = {key: amount for amount, key in enumerate([*parents][::3], 1)}
    expected = {}
    for key, amount in folder_amounts.items():
        for ancestor in walk_ancestors(parents, key):
            expected[ancestor] = expected.get(ancestor, 0) + amount
    amounts_df = spark.createDataFrame(
        [*folder_amounts.items(), ("gone", 5), (None, 5)],
        "folder_href string, amount long",
    )
    intervals = subtrees.build_folder_intervals(nodes)
    assert collect_sorted_rows(subtrees.sum_subtrees(intervals, amounts_df)) == sorted(
        expected.items()
    )
    spans = {row.href: row for row in intervals.collect()}
    assert sorted(span.position for span in spans.values()) == list(
        range(1, len(parents) + 1)
    )
    for key, folder_span in spans.items():
        ancestors = {
            href
            for href, span in spans.items()
            if span.first <= folder_span.position <= span.last
        }
        assert ancestors == set(walk_ancestors(parents, key))


def test_subtree_sums_handle_100_000_node_chain_with_cycle(spark):
    size = 100_000
    range_df = spark.range(size)
    nodes = range_df.selectExpr(
        "string(id) href",
        "id row_id",
        "'' name",
        "string(if(id = 0, 2, id - 1)) parent_href",
    )
    amounts_df = range_df.selectExpr(
        "string(id) AS folder_href", "1L AS folders", "if(id = 1, 1e20, 0.1D) AS stock"
    )
    sums = (
        subtrees.sum_subtrees(subtrees.build_folder_intervals(nodes), amounts_df)
        .toArrow()
        .to_pylist()
    )
    assert len(sums) == size
    for key, folders, stock in map(dict.values, sums):
        assert (folders, stock) == (
            (size, 1e20 + 1e4)
            if int(key) <= 2
            else (size - int(key), (size - int(key)) / 10)
        )


def test_folder_deduplication_keeps_latest_record(spark):
    rows = [
        folder("b", "a"),
        folder("a"),
        folder("c", "a"),
        folder("b", "a", name="renamed"),
        {"name": "x"},
    ]
    nodes = hierarchy.build_folder_nodes(table(spark, "folders", rows))
    assert collect_sorted_rows(hierarchy.summarize_folder_children(nodes)) == [
        ("a", "a", None, 1, 2),
        ("b", "renamed", "a", 2, 0),
        ("c", "c", "a", 1, 0),
    ]
    assert collect_sorted_rows(hierarchy.get_child_folders(nodes), "href") == [("a",)]
    assert collect_sorted_rows(hierarchy.get_child_folders(nodes, "a"), "href") == [
        ("b",),
        ("c",),
    ]
