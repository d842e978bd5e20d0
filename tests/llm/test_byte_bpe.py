"""Tests that byte-level BPE matches tiktoken and decodes losslessly."""

from __future__ import annotations

import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from stockframe.llm.byte_bpe import ByteBpe
from stockframe.llm.corpus import load_multilingual_bpe
from stockframe.llm.merging import merge_word
from stockframe.llm.text import character_classes, split_for_bpe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_random_texts,
    with_conflicting_columns,
)
from tests.plans import executed_plans

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_reference_encoding(bpe: ByteBpe) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )


def small_bpe(*tokens: bytes) -> ByteBpe:
    return ByteBpe(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([value]) for value in range(256)), *tokens]
            )
        }
    )


@pytest.fixture(scope="module")
def bpe():
    return load_multilingual_bpe()


def test_pretokenization_matches_split_regex():
    texts = generate_random_texts(20_000)
    words, counts = split_for_bpe(pa.array(texts), character_classes())
    matches = [regex.findall(PATTERN, text) for text in texts]
    assert counts.tolist() == list(map(len, matches))
    assert words.cast(pa.string()).to_pylist() == [
        word for text_matches in matches for word in text_matches
    ]


def test_heap_merge_matches_tiktoken(bpe):
    reference = build_reference_encoding(bpe)
    for word in {
        word
        for text in generate_random_texts(2_000)
        for word in regex.findall(PATTERN, text)
    }:
        assert [
            bpe.ranks[token] for token in merge_word(word.encode(), bpe.ranks)
        ] == reference.encode_ordinary(word)


@pytest.mark.parametrize("table_bytes", [2_000, 1 << 20])
def test_encode_matches_tiktoken_and_round_trips_regardless_of_table_size(
    spark, bpe, table_bytes
):
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(2_000)]
    reference = build_reference_encoding(bpe)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "word", "ids", "_stretches"
    )
    encoded_df = bpe.encode(docs_df, packed=True, table_bytes=table_bytes)
    actual = encoded_df.select("*", bpe.decode("token_ids")).toArrow().sort_by("doc_id")
    expected = [reference.encode_ordinary(text or "") for text in texts]
    assert actual.column_names == [*docs_df.columns, "packed_ids", "decoded"]
    assert actual["token_ids"].to_pylist() == expected
    assert actual["packed_ids"].to_pylist() == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in expected
    ]
    assert actual["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_vocabulary_is_not_inlined_in_plan_text(spark, bpe):
    with executed_plans(spark) as plans:
        encoded_df = bpe.encode(
            create_documents_df(spark, ["one two two"]), packed=True
        )
        assert (
            encoded_df.select("packed_ids", bpe.decode("token_ids")).first().decoded
            == b"one two two"
        )
    assert sum(map(len, plans)) < 100_000


def test_encode_handles_out_of_order_ranks_and_unreachable_tokens(spark):
    tokenizer = small_bpe(b"abc", b"aaa", b"bc", b"aa", b"ab", b"xyz", b"abcabc")
    texts = ["abc", "abcabcab", "aaaaaaa", "xyz", "xyzxyz xyz", "aabc"]
    rows = tokenizer.encode(
        create_df(spark, [(None, text) for text in texts], "doc_id long, body string"),
        "body",
    ).collect()
    assert {row.body: row.token_ids for row in rows} == {
        text: build_reference_encoding(tokenizer).encode_ordinary(text)
        for text in texts
    }


def test_encode_handles_empty_input_and_invalid_utf8(spark):
    tokenizer = small_bpe()
    assert tokenizer.encode(create_documents_df(spark, [])).collect() == []
    # This text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bytes(tokenizer.encode(malformed_df).select("token_ids").first()[0]).decode()
        == "a�b"
    )


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(spark):
    ids_df = create_df(
        spark,
        enumerate([[0xC3], [97, None, -1, 9999, 256], None, []]),
        "n int, ids array<int>",
    )
    decoded = ids_df.orderBy("n").select(small_bpe(b"xy").decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"\xc3", b"axy", None, b""]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
