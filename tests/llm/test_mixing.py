"""Tests that token budgets are allocated hierarchically and each leaf samples an exact prefix of its seeded epoch order."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from stockframe.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    sample_mixture,
    word_count,
)
from tests.llm.samples import create_documents_df, create_df, with_conflicting_columns

SCHEMA = "doc_id long, domain string, lang string, source string, n long"
LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)


def create_corpus_df(spark, tokens_by_leaf):
    rows = [
        (*leaf, 10)
        for leaf, tokens in tokens_by_leaf.items()
        for _ in range(tokens // 10)
    ]
    return create_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)


def collect_budgets(mixture):
    return {tuple(row.path): row.budget for row in mixture.budgets.collect()}


def test_shortfall_is_redistributed_to_siblings_first(spark):
    supply_and_budget = {
        ("web", "en", "tiny"): (100, 100),
        ("web", "en", "big"): (9_000, 550),
        ("web", "en", "bigger"): (20_000, 550),
        ("web", "de", "big"): (5_000, 600),
        ("books", "en", "tiny"): (50, 50),
        ("books", "de", "small"): (150, 150),
        ("spam", "en", "big"): (5_000, 0),
    }
    docs_df = create_corpus_df(
        spark, {leaf: supply for leaf, (supply, _) in supply_and_budget.items()}
    )
    mixture = sample_mixture(docs_df, MixtureConfig(LEVELS, tokens=2_000), "n")
    expected = {leaf: budget for leaf, (_, budget) in supply_and_budget.items()}
    sampled_tokens = {
        row[:3]: row[3]
        for row in mixture.rows.groupBy("domain", "lang", "source").sum("n").collect()
    }
    assert collect_budgets(mixture) == expected
    assert sampled_tokens == {
        leaf: budget for leaf, budget in expected.items() if budget
    }


def test_budgets_match_iterative_shortfall_redistribution(spark):
    rng = random.Random(4)
    level_values = (["web", "books", "spam", "news"], ["en", "de", "fr"], "abc")
    tokens_by_leaf = {
        leaf: rng.choice([10, 50, 400, 3_000])
        for leaf in product(*level_values)
        if rng.random() < 0.8
    }

    def allocate_budget(path: tuple, budget: float) -> dict[tuple, float]:
        if len(path) == len(LEVELS):
            return {path: budget}
        level, supply, allocated = LEVELS[len(path)], defaultdict(int), {}
        for leaf in (leaf for leaf in tokens_by_leaf if leaf[: len(path)] == path):
            supply[leaf[len(path)]] += tokens_by_leaf[leaf]
        while pending_weights := {
            name: level.weights.get(name, level.default)
            for name in supply
            if name not in allocated
        }:
            rate = (budget - sum(allocated.values())) / sum(pending_weights.values())
            capped = {
                name: supply[name]
                for name, weight in pending_weights.items()
                if supply[name] < rate * weight
            }
            allocated |= capped or {
                name: rate * weight for name, weight in pending_weights.items()
            }
        return {
            leaf: tokens
            for name in allocated
            for leaf, tokens in allocate_budget((*path, name), allocated[name]).items()
        }

    mixture = sample_mixture(
        create_corpus_df(spark, tokens_by_leaf),
        MixtureConfig(LEVELS, tokens=9_000),
        "n",
    )
    assert collect_budgets(mixture) == pytest.approx(
        allocate_budget((), 9_000), abs=0.51
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_sample_matches_sequential_epoch_scan(spark, seed):
    rng = random.Random(seed)
    leaves = [("web", "en", "hot")] * 12
    leaves += [
        ("web", "de", "a"),
        ("web", None, None),
        ("books", "en", "a"),
        (None, "en", "a"),
    ]
    docs_df = create_df(
        spark,
        [(doc_id, *rng.choice(leaves), rng.randint(1, 300)) for doc_id in range(2_000)],
        SCHEMA,
    )
    mixture = sample_mixture(
        docs_df, MixtureConfig(LEVELS, share=0.9, max_epochs=2.5, seed=seed), "n"
    )

    rows_by_leaf = defaultdict(list)
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.xxhash64(F.lit(seed), "doc_id"), "epoch"), 2
    )
    for row in (
        docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
        .orderBy("epoch", sort_key)
        .collect()
    ):
        rows_by_leaf[row.domain, row.lang, row.source].append(row)
    expected = []
    for leaf, remaining_budget in collect_budgets(mixture).items():
        for row in rows_by_leaf[leaf]:
            if remaining_budget > 0:
                expected.append((row.doc_id, row.epoch))
            remaining_budget -= row.n
    assert sorted(mixture.rows.select("doc_id", "epoch").collect()) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert sum(collect_budgets(mixture).values()) == pytest.approx(
        0.9 * docs_df.agg(F.sum("n")).first()[0], abs=3
    )


def test_handles_edge_case_rows_and_budget_exceeding_corpus(spark):
    rows = [(1, "web", "en", "a", 5)] * 2 + [
        (None, None, None, None, 10**10),
        (2, "web", "en", "a", None),
    ]
    rows_without_tokens = [(3, "web", "en", "b", -4), (4, "web", "en", "b", 0)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + rows_without_tokens, SCHEMA),
        "epoch",
        "path",
        "_path",
        "_cut",
        "draw",
    )
    sampled_df = sample_mixture(
        docs_df, MixtureConfig(LEVELS, share=100, max_epochs=2), "n"
    ).rows
    assert sorted(sampled_df.columns) == sorted(docs_df.columns)
    assert sorted(
        map(tuple, sampled_df.select("doc_id", "epoch", "_path").collect()), key=repr
    ) == sorted(
        [(row[0], epoch, "extra") for row in rows for epoch in (0, 1)], key=repr
    )


def test_keeps_tied_duplicates_and_handles_empty_input(spark):
    config = MixtureConfig([MixtureLevel("source")], tokens=1)
    assert (
        sample_mixture(
            create_df(spark, [(1, "web", "en", "a", 5)] * 3, SCHEMA), config, "n"
        ).rows.count()
        == 3
    )
    assert (
        sample_mixture(create_df(spark, [], SCHEMA), config, "n").rows.collect() == []
    )


def test_word_count_splits_on_whitespace(spark):
    counts_df = (
        create_documents_df(spark, [None, "", " a  b\nc ", "w " * 500_000])
        .orderBy("doc_id")
        .select(word_count("text"))
    )
    assert [row[0] for row in counts_df.collect()] == [0, 0, 3, 500_000]


@pytest.mark.parametrize(
    "faults",
    [
        {"levels": []},
        {"levels": [MixtureLevel("a", {"x": -1})]},
        {"tokens": -1},
        {"max_epochs": 0},
    ],
)
def test_rejects_invalid_config(faults):
    with pytest.raises(ValueError):
        MixtureConfig(**{"levels": LEVELS, **faults})
