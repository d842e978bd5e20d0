"""Tests for language identification and toxicity scoring on held-out data and edge cases. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from stockframe.llm import toxicity
from stockframe.llm.language_id import fit_dictionaries, identify_language
from stockframe.llm.text import character_classes
from stockframe.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.samples import create_documents_df, create_df, with_conflicting_columns

SYLLABLES = {
    "aa": "ka lo mi tu re".split(),
    "bb": "sch ung ei pf är".split(),
    "cc": "жу ми да ст ол".split(),
}
WORDS = [
    f"{prefix}{suffix}"
    for prefix in "bcdfghjklmnp"
    for suffix in ("ar", "el", "im", "ot", "us", "ay", "oo")
]


def generate_text(lang: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def predict_languages(spark, dictionaries, texts, **options):
    predictions_df = identify_language(
        create_documents_df(spark, texts), dictionaries, **options
    ).orderBy("doc_id")
    return predictions_df.select("lang_pred", "lang_margin", "lang_rejected").collect()


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, seed), lang)
        for lang, count in (("aa", 30), ("bb", 60), ("cc", 20))
        for seed in range(count)
    ]
    return create_df(
        spark,
        [*rows, *rows[:5], (None, "aa"), ("123", "dd"), ("words", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(
        with_conflicting_columns(labelled, "hash", "place", "count"),
        dictionary_bytes=8_000,
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert all(1_000 < len(content) <= 8_000 for content in dictionaries.values())
    assert (
        fit_dictionaries(labelled.repartition(7), dictionary_bytes=8_000)
        == dictionaries
    )


def test_dictionaries_sample_entire_text_and_share_model_size_limit(spark):
    long_text_df = create_df(
        spark,
        [("dawn " * 400 + "noon " * 2_000 + "dusk " * 400, "aa")],
        "text string, lang string",
    )
    assert set(fit_dictionaries(long_text_df)["aa"].split()) == {
        b"dawn",
        b"noon",
        b"dusk",
    }
    multilingual_df = create_df(
        spark,
        [(generate_text("aa", n, 20), f"l{n}") for n in range(40)],
        "text string, lang string",
    )
    capped_dictionaries = fit_dictionaries(multilingual_df, model_bytes=2_000)
    assert (
        len(capped_dictionaries) == 40
        and sum(map(len, capped_dictionaries.values())) <= 2_000
    )


def test_predicted_language_minimizes_reference_zstandard_size(spark, dictionaries):
    def compressed_size(lang: str, text: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(
            zstandard.ZstdCompressor(level=19, dict_data=zstd_dict).compress(
                text.encode()
            )
        )

    cases = [
        (primary, secondary, seed)
        for primary in SYLLABLES
        for secondary in SYLLABLES
        for seed in range(800, 820)
    ]
    texts = [
        f"{generate_text(primary, seed, 50)} {generate_text(secondary, -seed, seed % 10)}"
        for primary, secondary, seed in cases
    ]
    num_compared = 0
    for text, row in zip(texts, predict_languages(spark, dictionaries, texts)):
        (best_size, lang), (second_best_size, _), _ = sorted(
            (compressed_size(lang, text), lang) for lang in dictionaries
        )
        # The two compressors use different settings, so they may disagree when either margin is small.
        if min(row.lang_margin, 1 - best_size / second_best_size) > 0.05:
            assert row.lang_pred == lang
            num_compared += 1
    assert num_compared > 120


def test_dictionaries_filter_out_foreign_language_passages(spark, labelled):
    mixed_language_df = create_df(
        spark,
        [(f"{generate_text('aa', 700)} {generate_text('cc', 701)}", "aa")],
        "text string, lang string",
    )
    assert (
        fit_dictionaries(labelled.union(mixed_language_df))["aa"].decode().count("жу")
        < generate_text("cc", 701).count("жу") / 3
    )


def test_identifies_language_of_held_out_texts_despite_case_and_markup(
    spark, dictionaries
):
    cases = [
        (lang, generate_text(lang, seed, 12))
        for lang in SYLLABLES
        for seed in range(1_000, 1_040)
    ]
    cases += [(lang, text.upper().replace(" ", " 12 *** ")) for lang, text in cases]
    cases.append(
        ("cc", generate_text("aa", 1, 3_000) + " " + generate_text("cc", 2, 200_000))
    )
    rows = predict_languages(spark, dictionaries, [text for _, text in cases])
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(0 < row.lang_margin <= 1 and not row.lang_rejected for row in rows)


def test_rejects_unknown_scripts_and_evenly_mixed_languages(spark, dictionaries):
    (unknown,) = predict_languages(
        spark, dictionaries, ["".join(map(chr, range(0x4E00, 0x4E80)))]
    )
    assert unknown == ("bb", 0.0, True)
    texts = [
        f"{generate_text('aa', 901)} {generate_text('bb', 902)}",
        generate_text("aa", 901),
    ]
    mixed, monolingual = predict_languages(spark, dictionaries, texts, min_margin=0.15)
    assert mixed.lang_rejected and not monolingual.lang_rejected


def test_handles_texts_without_letters_and_empty_or_single_language_models(
    spark, labelled, dictionaries
):
    assert (
        predict_languages(spark, dictionaries, [None, "", " 12 + 3 😀"])
        == [("und", 0.0, True)] * 3
    )
    assert fit_dictionaries(labelled.limit(0)) == {}
    assert predict_languages(spark, {}, ["words"]) == [("und", 0.0, True)]
    known, unknown = predict_languages(
        spark,
        {"aa": dictionaries["aa"]},
        [generate_text("aa", 900), generate_text("cc", 900)],
    )
    assert (known.lang_pred, known.lang_rejected, unknown.lang_rejected) == (
        "aa",
        False,
        True,
    )


def test_identify_language_preserves_columns_and_duplicate_rows(spark, dictionaries):
    docs_df = with_conflicting_columns(
        create_df(
            spark, [(None, generate_text("aa", 5))] * 2, "doc_id long, text string"
        ),
        "_verdict",
        "lang_pred",
    )
    first, second = identify_language(docs_df, dictionaries).collect()
    assert first == second and (first["_verdict"], first.lang_pred) == ("extra", "aa")
    assert predict_languages(spark, dictionaries, []) == []


def generate_labeled_comment(seed: int) -> tuple[str, int]:
    """Generate a (text, label) pair. Positive examples contain a toxic unigram, bigram or skip-gram."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=rng.randint(10, 150))
    toxic_phrases = ["grumblesnout", "go away", f"you {rng.choice(WORDS)} fool"]
    benign_phrases = ["away go", "you", "fool", "go", "away", "fool you", ""]
    label = int(rng.random() < 0.25)
    words.insert(
        rng.randrange(len(words)),
        rng.choice(toxic_phrases if label else benign_phrases),
    )
    return " ".join(words), label


def get_toxicity_scores(spark, model, texts):
    return [
        row.toxicity
        for row in score_toxicity(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def remarks(spark):
    edge_cases = [
        (None, "no id", 1),
        (-1, None, 0),
        (-2, "no label", None),
        (-3, "other label", 7),
        (0, *generate_labeled_comment(0)),
    ]
    rows = [(seed, *generate_labeled_comment(seed)) for seed in range(1_500)]
    return create_df(spark, rows + edge_cases, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(remarks):
    return fit_toxicity(
        with_conflicting_columns(remarks, "label"),
        with_conflicting_columns(remarks, "label"),
    )


def test_learns_sparse_weights_for_unigrams_bigrams_and_skip_grams(spark, model):
    held_out = [generate_labeled_comment(seed) for seed in range(5_000, 5_600)]
    predictions = [
        score >= TOXICITY_THRESHOLD
        for score in get_toxicity_scores(spark, model, [text for text, _ in held_out])
    ]
    assert sum(
        prediction == label for prediction, (_, label) in zip(predictions, held_out)
    ) >= 0.98 * len(held_out)
    assert 3 <= len(model.weights) < 100


def test_feature_hashing_preserves_pairwise_overlap():
    def extract_unhashed_features(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = {
            (gap > 1, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])
        }
        return pairs | {
            (prefix_len, word[:prefix_len])
            for word in words
            for prefix_len in (None, 5, 6)
        }

    texts = [
        "You utter, utter FOOL!",
        "you are no fool",
        "foolish fools utterly fooled",
        "",
        "Go away 2 você",
    ]
    row_indices, features = toxicity._extract_features(
        pa.array(texts), character_classes()
    )
    hashed = [set(features[row_indices == i]) for i in range(len(texts))]
    unhashed = list(map(extract_unhashed_features, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_ftrl_matches_published_scalar_update_rule():
    rng = random.Random(3)
    config = toxicity.FtrlConfig(l1=0.5, l2=0.1, epochs=2)
    examples = [np.array(rng.sample(range(30), 5)) for _ in range(200)]
    targets = [int(min(example) < 2) for example in examples]
    prior = (sum(targets) + 0.1) / 201
    counts = Counter(
        (feature, target)
        for example, target in zip(examples, targets)
        for feature in example
    )
    bias, bias_grad_sq_sum, z, n = (
        math.log(prior / (1 - prior)),
        0.0,
        defaultdict(float),
        defaultdict(float),
    )
    x = [
        abs(
            math.log((counts[i, 1] + 10 * prior) / (counts[i, 0] + 10 * (1 - prior)))
            - bias
        )
        for i in range(30)
    ]

    def weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else (math.copysign(config.l1, z[i]) - z[i]) / denominator
        )

    shuffle_rng = np.random.default_rng(config.seed)
    for example_idx in np.concatenate(
        [shuffle_rng.permutation(200) for _ in range(config.epochs)]
    ):
        error = (
            1
            / (
                1
                + math.exp(-bias - sum(weight(i) * x[i] for i in examples[example_idx]))
            )
            - targets[example_idx]
        )
        for i in examples[example_idx]:
            gradient = error * x[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * weight(i)
            n[i] += gradient**2
        bias_grad_sq_sum += error**2
        bias -= config.alpha * error / (config.beta + math.sqrt(bias_grad_sq_sum))
    learned_bias, learned_weights = toxicity._train_ftrl(examples, targets, config)
    assert [learned_bias, *learned_weights[:30]] == pytest.approx(
        [bias, *(weight(i) * x[i] for i in range(30))], abs=1e-3
    )


def test_detects_insult_at_end_of_long_text_and_when_inflected(spark, model):
    clean_text = " ".join(random.Random(0).choices(WORDS[:10], k=400_000))
    clean_score, insult_score, inflected_score = get_toxicity_scores(
        spark, model, [clean_text, f"{clean_text} GRUMBLESNOUT!", "grumblesnouts"]
    )
    assert clean_score < TOXICITY_THRESHOLD < min(insult_score, inflected_score)


def test_score_toxicity_handles_edge_cases(spark, model):
    null_score, empty_score, symbols_score = get_toxicity_scores(
        spark, model, [None, "", "?!"]
    )
    assert 0 < null_score == empty_score == symbols_score < TOXICITY_THRESHOLD
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "go away")] * 2, "doc_id long, text string"),
        "toxicity",
    )
    first, second = score_toxicity(docs_df, model).collect()
    assert (
        first == second
        and first.toxicity > TOXICITY_THRESHOLD
        and list(first.asDict()) == docs_df.columns
    )
    assert get_toxicity_scores(spark, model, []) == []


def test_training_sample_is_bounded_and_deterministic(spark, remarks, model):
    sampled_model = fit_toxicity(remarks, remarks, max_rows=300)
    assert (
        model
        != sampled_model
        == fit_toxicity(
            remarks.repartition(5), remarks.orderBy(F.desc("doc_id")), max_rows=300
        )
    )
    byte_limited_model = fit_toxicity(remarks.where("doc_id > 0"), remarks, max_bytes=1)
    for untrained_model in (
        byte_limited_model,
        fit_toxicity(remarks, remarks.limit(0)),
    ):
        assert get_toxicity_scores(spark, untrained_model, ["grumblesnout"]) == [
            pytest.approx(0.1)
        ]
