"""Tests that the Huffman code is optimal and token files round-trip losslessly."""

from __future__ import annotations

import itertools
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockframe.llm.huffman import HuffmanCode, code_lengths
from stockframe.llm.packed_ids import ID_TYPES, pack_ids, tokenize
from stockframe.llm.ragged import lengths_to_offsets
from stockframe.llm.text import tokenizer_file
from stockframe.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_random_texts,
    with_conflicting_columns,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def write(spark, rows, path, **options):
    docs_df = create_df(spark, rows, "doc_id long, ids array<int>").withColumn(
        "token_ids", pack_ids("ids")
    )
    write_token_files(
        with_conflicting_columns(docs_df, "start", "part", "n_tokens"), path, **options
    )


def read(spark, path, **options):
    rows = sorted(
        read_token_files(spark, path, **options).collect(),
        key=lambda row: (row.start, row.n_tokens),
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    ]


@deterministic_settings
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == (decodable @ counts).min()


def test_codes_are_canonical_and_packed_msb_first():
    (data, offsets), (checkpoints, _) = HuffmanCode([3, 1, 0, 3, 2], 2).encode(
        np.array([1, 4, 0, 3]), np.array([0, 4])
    )
    assert data[: offsets[-1]].tolist() == [0b0_10_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError, match="cannot be coded"):
        code_lengths(np.ones(5, int), 2)


@deterministic_settings
@given(
    rows=st.lists(st.lists(st.integers(0, 39), max_size=70), min_size=1),
    block_tokens=st.integers(1, 20),
    max_bits=st.sampled_from([6, 12, 25]),
)
def test_rows_and_single_blocks_round_trip(rows, block_tokens, max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits), block_tokens)
    ids = np.array([token_id for row in rows for token_id in row], int)
    sizes = np.array(list(map(len, rows)))
    (data, offsets), (checkpoints, block_offsets) = code.encode(
        ids, lengths_to_offsets(sizes)
    )
    assert code.decode(data, offsets, checkpoints, sizes).tolist() == ids.tolist()
    if rows[-1]:
        last_block = rows[-1][
            (block_offsets[-1] - block_offsets[-2] - 1) * block_tokens :
        ]
        decoded_block = code.decode_blocks(
            data[offsets[-2] : offsets[-1]],
            checkpoints[-1:],
            np.array([len(last_block)]),
        )
        assert decoded_block.tolist() == last_block


def test_files_are_sorted_by_doc_id_and_compressed_near_entropy(spark, output_dir):
    rng = np.random.default_rng(0)
    doc_ids = (rng.permutation(300) - 50).tolist()
    docs = {
        doc_id: (rng.zipf(1.4, rng.integers(1, 400)) % 70_000).tolist()
        for doc_id in doc_ids
    }
    docs[1_000] = (rng.zipf(1.4, 300_000) % 70_000).tolist()
    write(spark, docs.items(), output_dir, tokens_per_part=60_000)
    start_offsets = itertools.accumulate(
        (len(docs[doc_id]) for doc_id in sorted(docs)), initial=0
    )
    expected = [
        (doc_id, start, docs[doc_id])
        for doc_id, start in zip(sorted(docs), start_offsets)
    ]
    assert read(spark, output_dir) == expected

    tables = [
        pq.read_table(path) for path in sorted(Path(output_dir).rglob("*.parquet"))
    ]
    assert len(tables) > 3 and [
        doc_id for table in tables for doc_id in table["doc_id"].to_pylist()
    ] == sorted(docs)
    counts = np.unique(np.concatenate(list(docs.values())), return_counts=True)[1]
    stored_bits = 8 * sum(
        len(payload) for table in tables for payload in table["payload"].to_pylist()
    )
    assert stored_bits < 1.02 * -(counts * np.log2(counts / counts.sum())).sum()

    token_range = range(expected[40][1], expected[200][1] + 1)
    assert read(spark, output_dir, tokens=token_range) == expected[40:201]


def test_handles_null_empty_and_duplicate_rows_with_single_token_id(spark, output_dir):
    write(
        spark, [(2, [7, 7]), (None, [7]), (2, [7, 7]), (1, None), (3, [])], output_dir
    )
    assert read(spark, output_dir) == [
        (None, 0, [7]),
        (1, 1, []),
        (2, 1, [7, 7]),
        (2, 3, [7, 7]),
        (3, 5, []),
    ]


def test_empty_table_round_trips_and_is_not_overwritten(spark, output_dir):
    write(spark, [], output_dir)
    with pytest.raises(Exception, match="already exists"):
        write(spark, [(1, [1])], output_dir)
    assert read(spark, output_dir) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(2_000)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids_col, id_bytes = tokenize("text", tokenizer_file(name), end_id=0)
    buffers = (
        create_documents_df(spark, texts)
        .select("doc_id", ids_col.alias("ids"))
        .toArrow()
        .sort_by("doc_id")["ids"]
        .to_pylist()
    )
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [
        np.frombuffer(buffer, ID_TYPES[id_bytes]).tolist() for buffer in buffers
    ] == [[*encoding.ids, 0] for encoding in expected]
