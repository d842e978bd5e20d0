"""Tests that token counts match the SentencePiece library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from stockframe.llm.text import tokenizer_file
from stockframe.llm.token_counts import PieceCounter, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_random_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(library):
    return PieceCounter(library)


def test_counts_random_texts_and_space_runs_with_tied_merges(library, counter):
    texts = [
        *generate_random_texts(20_000),
        *(prefix + " " * n + "the" for n in range(300) for prefix in ("", "a")),
    ]
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_counts_single_and_concatenated_vocabulary_pieces(library, counter):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    texts = [*pieces, *map(str.__add__, pieces, reversed(pieces))]
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


@pytest.mark.parametrize("texts", [[""], ["", ""], ["a" * 999]])
def test_counts_batches_without_short_words(library, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_counts_edge_case_texts_and_preserves_columns(spark, library, model_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    result = count_tokens(docs_df, model_path).toArrow().sort_by("doc_id")
    assert result.column_names == docs_df.columns
    assert result["n_tokens"].to_pylist() == [
        len(library.encode(text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model_path):
    duplicates_df = create_df(spark, [(None, "the")] * 2, "doc_id long, text string")
    assert count_tokens(duplicates_df, model_path).collect() == [(None, "the", 1)] * 2
    assert count_tokens(create_documents_df(spark, []), model_path).collect() == []
