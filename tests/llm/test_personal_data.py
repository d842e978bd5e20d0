"""Tests that PII detection rules match reference regexes and the span model trains without labeled data.

All names, addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockframe.llm.personal_data import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    labeler_report,
    mask_spans,
)
from stockframe.llm.queries import personal_data_spans
from stockframe.llm.span_labelers import ENTITY_TYPES
from stockframe.llm.weak_labels import estimate_reliabilities
from tests.llm.samples import create_documents_df, create_df, with_conflicting_columns
from tests.plans import executed_plans


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"ab_%@@..  --+()\né😀٣",
    "0",
    "25",
    "255",
    "256",
    "0007",
    "1.2.3",
    "x@y.z",
    "+49 30",
    "4111 1111 1111 1111",
]


def plain_spans(text: str | None) -> list[str]:
    return [
        f"{entity_type}:{match.start()}:{match.end()}"
        for entity_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mask_all(spark, model, texts) -> list[str]:
    spans_df = find_personal_data(create_documents_df(spark, texts), model)
    return [
        text for _, text in sorted(spans_df.select("doc_id", mask_spans()).collect())
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_model(create_documents_df(spark, []))


def test_rule_based_spans_match_reference_regexes_without_python_udfs(
    spark, data_dir, tmp_path
):
    rng = random.Random(0)
    sample_texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    texts = [*sample_texts, None, "", "a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8 999.1.1.1.1"]
    texts += ["0" * 30 + "1.2.3.4", "+4111111111119"]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(4000)
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with executed_plans(spark) as plans:
        rows = sorted(personal_data_spans(spark, str(tmp_path)).collect())
    assert not plans.nodes("Python|Arrow|Pandas|RDD|Join")
    for row, expected in zip(rows, map(plain_spans, texts), strict=True):
        counts = Counter(span.partition(":")[0] for span in expected)
        assert row[1:6] == (
            *(counts[entity_type] for entity_type in RULES),
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert row.spans.split(",")[: len(expected)] == expected
    assert all(sum(row[column] for row in rows) > 40 for column in range(1, 5))
    assert not any(
        row.spans
        for row, text in zip(rows, sample_texts)
        if not re.search("[0-9]{2}|@", text)
    )


def test_labelers_detect_pii_missed_by_rules_without_false_positives(spark, untrained):
    cases = {
        "Dear Jane Smith, call 030 1234567.": "Dear [NAME], call [LOCAL_PHONE].",
        "😀 Frau Quandelbaum wohnt Lindenstraße 12": "😀 Frau [NAME] wohnt [ADDRESS]",
        "write to jo.doe [at] mailhost [dot] org": "write to [SPELT_EMAIL]",
        "IBAN GB82 WEST 1234 5698 7654 32, SSN 078-05-1120": "IBAN [IBAN], SSN [NATIONAL_ID]",
        "card 4111 1111 1111 1111 12 times": "card [CARD_LIKE] 12 times",
        "login from 2001:db8::8a2e:370:7334 at 12:30:45": "login from [LONG_IP] at 12:30:45",
        "+1 (555) 555-0100 or a@b.example, 4111111111111111": "[PHONE] or [EMAIL], [CARD]",
        "x@10.0.0.1 y": "[EMAIL][IP] y",
    }
    negative_cases = [
        None,
        "",
        "the General Public License",
        "Blue Monday",
        "order 9000123412341234",
        "ab4000123412341235cd",
    ]
    assert mask_all(spark, untrained, [*cases, *negative_cases]) == [
        *cases.values(),
        *negative_cases,
    ]


def test_masks_all_mentions_of_detected_entity_within_document(spark, untrained):
    cases = {
        "so Quorb Zellit left; ask Dr. Quorb Zellit on Blue Monday": "so [NAME] left; ask Dr. [NAME] on Blue Monday",
        "call 030 1234567, I repeat: 030 1234567": "call [LOCAL_PHONE], I repeat: [LOCAL_PHONE]",
    }
    negative_cases = [
        "so Quorb Zellit left",
        "I repeat: 030 1234567",
        "Blue Monday after Blue Monday",
    ]
    assert mask_all(spark, untrained, [*cases, *negative_cases]) == [
        *cases.values(),
        *negative_cases,
    ]


def test_report_counts_votes_and_conflicts_per_labeler(spark, untrained):
    texts = [
        None,
        "",
        "write to jo@gmail.example",
        "write to jo@gmail.example",
        "info@shop.example",
    ]
    report_df = labeler_report(
        with_conflicting_columns(create_documents_df(spark, texts), "kind", "votes"),
        untrained,
    )
    assert sorted(report_df.collect()) == [
        ("email", "cue", 0.8, 3, 2, 0, 0),
        ("email", "layout", 0.8, 3, 3, 0, 1),
        ("email", "provider", 0.8, 3, 2, 0, 0),
        ("email", "role", 0.8, 3, 0, 1, 1),
    ]


def test_reliabilities_are_recovered_from_votes_alone():
    rng = random.Random(1)
    true_reliabilities = [0.95, 0.85, 0.7, 0.6]
    vote_patterns = Counter(
        tuple(
            (rng.random() < 0.6) * (label if rng.random() < reliability else -label)
            for reliability in true_reliabilities
        )
        + (0,)
        for label in rng.choices([1, -1], k=30_000)
    )
    assert estimate_reliabilities(vote_patterns, 5) == pytest.approx(
        [*true_reliabilities, 0.8], abs=0.02
    )


def test_classifier_detects_held_out_names_when_all_labelers_abstain(spark, untrained):
    rng = random.Random(2)

    def random_name() -> str:
        return "Q" + "".join(rng.choices("bcdfgklmnprstvz", k=6))

    known_names = [
        f"says reporter {rng.choice(['Jane', 'Hans', 'Luis'])} {random_name()} Smith today"
        for _ in range(300)
    ]
    places = [f"we visited {random_name()} City Museum today" for _ in range(300)]
    boilerplate = ["says reporter General Public License today"] * 3000
    model = fit_span_model(
        create_documents_df(spark, known_names + places + boilerplate)
    )
    held_out_names, held_out_places = (
        [f"{prefix} {random_name()} {random_name()} today" for _ in range(50)]
        for prefix in ("reporter", "visited")
    )
    assert model.reliabilities["name"]["given_name"] > 0.9
    assert mask_all(spark, untrained, held_out_names) == held_out_names
    assert (
        mask_all(spark, model, held_out_names + held_out_places)
        == ["reporter [NAME] today"] * 50 + held_out_places
    )


def test_handles_long_texts_and_many_spans(spark, untrained):
    fillers = [
        "a" * 400_000,
        "7" * 400_000,
        "1 " * 200_000,
        "b." * 200_000,
        "+1" + "(" * 400_000,
        "Ab" * 200_000,
    ]
    texts = [f"{filler}\nz@y.x" for filler in fillers] + [
        "é a@b.c " * 30_000,
        "a@" + "b." * 200_000 + "c",
    ]
    expected = [f"{filler}\n[EMAIL]" for filler in fillers] + [
        "é [EMAIL] " * 30_000,
        "[EMAIL]",
    ]
    assert mask_all(spark, untrained, texts) == expected


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, untrained):
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "version 1.2.3.4")] * 2, "doc_id long, body string"),
        "spans",
        "kind",
    )
    spans_df = find_personal_data(docs_df, untrained, "body")
    assert spans_df.columns == docs_df.columns
    assert (
        spans_df.select(F.inline("spans")).collect()
        == [("ip", 8, 15, pytest.approx(0.2), True)] * 2
    )
    assert mask_all(spark, untrained, []) == []


def test_saved_model_round_trips_and_rejects_mismatched_labelers(
    spark, untrained, output_dir
):
    model = fit_span_model(
        create_documents_df(
            spark, [f"write to jo{number}@gmail.example" for number in range(20)]
        ),
        passes=1,
    )
    model.save(spark, output_dir)
    assert SpanModel.load(spark, output_dir) == model != untrained
    with pytest.raises(FileExistsError):
        untrained.save(spark, output_dir)
    reordered = replace(
        ENTITY_TYPES[0], labelers=dict(reversed(ENTITY_TYPES[0].labelers.items()))
    )
    for entity_types in (ENTITY_TYPES[:-1], (reordered, *ENTITY_TYPES[1:])):
        with pytest.raises(ValueError, match="other kinds or labelers"):
            SpanModel.load(spark, output_dir, entity_types)
