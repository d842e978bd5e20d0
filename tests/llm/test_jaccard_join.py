"""Tests that the signature-tree Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stockframe.llm.jaccard_join import JaccardJoin
from stockframe.llm.ragged import lengths_to_offsets
from stockframe.llm.signature_tree import find_tile_edges, find_candidate_tile_pairs
from tests.llm.samples import (
    create_documents_df,
    create_df,
    find_connected_components,
    with_conflicting_columns,
)

FOUR_FIFTHS = Fraction(4, 5)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold) -> dict[tuple[int, int], int]:
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n and n >= threshold * (len(sets[a]) + len(sets[b]) - n)
    }


def make_numbered_text(prefix: str, numbers: range) -> str:
    return " ".join(f"{prefix}{number}" for number in numbers)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate clusters with outliers, a transitive chain, shared boilerplate, pairs around 0.8 similarity and edge cases."""
    rng = random.Random(0)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    texts = [
        apply_random_edits(
            make_numbered_text("crowd", range(90)), rng.choice([0, 1, 1, 2, 3])
        )
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(
            make_numbered_text(f"small{n // 3}x", range(60)), rng.randint(0, 2)
        )
        for n in range(45)
    ]
    texts += [
        make_numbered_text("chain", range(start, start + 54))
        for start in range(0, 150, 5)
    ]
    texts += [
        make_numbered_text("passage", range(70))
        + " "
        + make_numbered_text(f"own{n}x", range(n % 30))
        for n in range(60)
    ]
    texts += [make_numbered_text("edge", range(size)) for size in (104, 84, 67)]
    texts += [
        make_numbered_text("long", range(60_000)),
        make_numbered_text("long", range(5_000, 62_000)),
        make_numbered_text("long", range(30_000)),
    ]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["la " * 9, "la " * 50]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", range(8))
def test_find_tile_edges_returns_all_edges_or_spanning_forest(seed):
    rng = random.Random(seed)
    base_sets = [
        rng.sample(range(300), rng.randint(1, 40)) for _ in range(rng.randint(1, 12))
    ]
    sets = [
        {t for t in rng.choice(base_sets) if rng.random() < 0.93} | {0}
        for _ in range(rng.randint(1, 300))
    ]
    sizes = np.array(list(map(len, sets)))
    tile = (
        np.array([token for token_set in sets for token in token_set]),
        lengths_to_offsets(sizes),
        sizes,
    )
    expected = brute_force_similar_pairs(sets, FOUR_FIFTHS)
    nodes = range(len(sets))
    assert {
        (a, b): n for a, b, n in find_tile_edges(*tile, FOUR_FIFTHS, None).T.tolist()
    } == expected

    known_edges = list(expected)[::50]
    groups = np.array(list(find_connected_components(nodes, known_edges).values()))
    forest = [
        (a, b) for a, b, _ in find_tile_edges(*tile, FOUR_FIFTHS, groups).T.tolist()
    ]
    assert set(forest) <= set(expected) and len(forest) < len(sets)
    assert find_connected_components(
        nodes, known_edges + forest
    ) == find_connected_components(nodes, expected)


def test_tiles_are_pruned_by_bitmap_size_and_group(spark):
    tokens = list(range(10))
    rows = [(0, tile, 10, tokens, 0) for tile in range(40)]
    rows += [
        (0, 40, 10, tokens, 1),
        (0, 41, 10, list(range(50, 60)), 2),
        (0, 42, 30, tokens, 3),
    ]
    # These two sets are equal, but all their tokens collide on a single bitmap bit.
    rows += [(1, tile, 10, [32_768 * n for n in range(10)], tile) for tile in range(2)]
    sets_df = create_df(
        spark, rows, "tree long, tile long, size long, shingles array<long>, group long"
    )
    pairs_df = find_candidate_tile_pairs(sets_df, 43, FOUR_FIFTHS)
    assert sorted(pairs_df.collect()) == [*((0, n, 40) for n in range(40)), (1, 0, 1)]


@pytest.mark.parametrize("tile_sets", [512, 3])
def test_groups_match_brute_force_components(spark, tile_sets):
    texts = generate_near_duplicate_texts()
    sets = list(map(shingles, texts))
    expected = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(sets, FOUR_FIFTHS)
    )
    groups_df = JaccardJoin(tile_sets=tile_sets).groups(
        with_conflicting_columns(create_documents_df(spark, texts), "set", "digest")
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in expected.items()
    ]


def test_pairs_match_brute_force_for_distinct_sets(spark):
    texts = generate_near_duplicate_texts()
    sets = [shingles(text, 3) for text in texts]
    representative_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    edges_df, members_df = JaccardJoin(words=3, threshold=0.7, tile_sets=40).pairs(
        create_documents_df(spark, texts)
    )
    assert sorted(members_df.collect()) == list(enumerate(representative_ids))
    assert sorted(edges_df.collect()) == [
        (a, b, overlap / len(sets[a] | sets[b]))
        for (a, b), overlap in brute_force_similar_pairs(sets, Fraction(7, 10)).items()
        if (representative_ids[a], representative_ids[b]) == (a, b)
    ]


def test_concatenated_documents_are_not_replicated_to_each_source_tree(
    spark, monkeypatch
):
    original_walk = JaccardJoin._walk
    shingle_counts = []

    def spy_walk(self, candidates_df, sets_df, every_link):
        shingle_counts.append(
            candidates_df.join(sets_df, "id")
            .selectExpr("sum(size(shingles))")
            .first()[0]
        )
        return original_walk(self, candidates_df, sets_df, every_link)

    monkeypatch.setattr(JaccardJoin, "_walk", spy_walk)
    texts = [make_numbered_text(f"short{n}x", range(100)) for n in range(1_000)]
    groups_df = JaccardJoin().groups(
        create_documents_df(spark, [*texts, " ".join(texts), " ".join(reversed(texts))])
    )
    assert groups_df.where("doc_id != component_id").select(
        "doc_id", "component_id"
    ).collect() == [(1_001, 1_000)]
    assert sum(shingle_counts) <= 3 * 100 * 1_000


def test_deduplicate_keeps_one_row_per_group(spark):
    text = make_numbered_text("w", range(100))
    other_text = make_numbered_text("v", range(100))
    rows = [(5, text), (5, text), (7, text + " more"), (8, text), (None, text)]
    rows += [(9, None), (10, None), (11, other_text), (11, "x")]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "_id", "stays"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id for row in deduplicated_df.collect()),
        key=lambda doc_id: doc_id or 0,
    ) == [None, 5, 9, 10, 11]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []
