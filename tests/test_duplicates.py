"""Tests comparing the similarity join and clustering with brute-force results."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from stockframe.operators.components import connected_components
from stockframe.operators.duplicates import (
    cluster_duplicate_items,
    find_similar_product_names,
)
from stockframe.operators.similarity import (
    _find_long_set_candidates,
    group_similar_sets,
    find_similar_sets,
)
from tests.building import product, collect_sorted_rows, table, variant
from tests.plans import rows_moved


def generate_near_duplicate_sets(seed: int) -> dict[int, set[str]]:
    """Generate groups of token sets, from empty to large, whose members differ by a few tokens."""
    rng = random.Random(seed)
    vocabulary = [f"w{number}" for number in range(90)]
    sets = []
    for size in [0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 12, 13, 14, 15, 16, 20, 45]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(14):
            sampled_tokens = rng.sample(
                base_tokens, max(0, size - rng.choice([0, 0, 1, 1, 2, 3]))
            )
            sets.append(
                {*sampled_tokens, *rng.sample(vocabulary, rng.choice([0, 0, 0, 1, 2]))}
            )
    return dict(enumerate(sets))


@pytest.mark.parametrize(
    ("threshold", "exact"), [(0.5, False), (0.8, False), (0.8, True), (0.9, False)]
)
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold, exact):
    sets = generate_near_duplicate_sets(seed=int(threshold * 10))
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    sets_df = spark.createDataFrame(
        [(key, [*words]) for key, words in sets.items()], "id int, words array<string>"
    )
    assert collect_sorted_rows(find_similar_sets(sets_df, threshold, exact)) == expected


def test_group_similar_sets_matches_brute_force_link_counts_and_components(spark):
    sets = generate_near_duplicate_sets(seed=3)
    adjacency = {
        a: {
            b
            for b in sets
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
        }
        for a in sets
    }

    def find_component_id(visited: set[int]) -> int:
        expanded = set.union(*map(adjacency.get, visited))
        return min(visited) if expanded == visited else find_component_id(expanded)

    sets_df = spark.createDataFrame(
        [(key, [*words]) for key, words in sets.items()], "id int, words array<string>"
    )
    assert collect_sorted_rows(group_similar_sets(sets_df, 0.8, exact=True)) == [
        (
            a,
            min(b for b in neighbors if sets[b] == sets[a]),
            len(neighbors) - 1,
            find_component_id(neighbors),
        )
        for a, neighbors in adjacency.items()
        if len(neighbors) > 1
    ]


def test_heavily_duplicated_similar_names_yield_one_row_per_product(spark):
    sets_df = spark.range(90_000).selectExpr(
        "id", "split('steel bolt pro 8' || if(id % 3 = 2, ' mm', ''), ' ') AS words"
    )
    with rows_moved(spark) as row_counts:
        class_counts_df = (
            group_similar_sets(sets_df, 0.8)
            .groupBy("class_id", "n_links", "group_id")
            .count()
        )
        assert collect_sorted_rows(class_counts_df) == [
            (0, 89_999, 0, 60_000),
            (2, 89_999, 0, 30_000),
        ]
    assert row_counts["shuffled"] < 2 * 90_000


def test_names_with_common_tokens_below_threshold_are_not_matched(spark):
    sets_df = spark.range(150_000).selectExpr(
        "id", "array('steel', 'bolt', 'pro', '8', 'mm', string(id)) AS words"
    )
    assert find_similar_sets(sets_df, 0.8).count() == 0


def test_long_names_from_small_vocabulary_yield_few_candidates(spark):
    rng = random.Random(0)
    names = [
        sorted(f"w{number}" for number in rng.sample(range(300), 16))
        for _ in range(4_000)
    ]
    near_duplicates = [[*name[:-1], "twin"] for name in names[:500]]
    sets_df = spark.createDataFrame(
        [(name,) for name in names + near_duplicates], "words array<string>"
    )
    assert 500 <= _find_long_set_candidates(sets_df, Fraction(4, 5), 15).count() < 520


def test_name_matching_ignores_case_word_order_and_spacing(spark):
    items = [
        product("a", name="Болт  М8 про"),
        product("b", name="про\tБОЛТ м8 м8"),
        product("c", name="Болт М8 про"),
        variant("d", name="Болт М8 про"),
        product("e", name=" "),
        product("f", name=" "),
    ]
    assert collect_sorted_rows(
        find_similar_product_names(table(spark, "assortment", items))
    ) == [("a", "b", 1.0)]


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(170)),
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_clustering_is_transitive_and_never_matches_code_to_barcode(spark):
    ean = "4006381333931"
    items = [
        product("a", code="1"),
        product("b", code="1", barcodes=[{"ean13": ean}]),
        product("c", code="", barcodes=[{"ean13": ean}, {"ean13": "short"}]),
        product("d", code="", barcodes=[{"ean13": "short"}]),
        product("e", code=ean),
    ]
    clusters_df = cluster_duplicate_items(table(spark, "assortment", items))
    assert collect_sorted_rows(clusters_df, "id", "cluster_id", "cluster_size") == [
        (key, "a", 3) for key in "abc"
    ]
