"""Tests for the built-in queries and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from stockframe import storage
from stockframe.llm import corpus, queries
from stockframe.llm.text import tokenizer_file
from stockframe.storage import stage
from tests.comparing import assert_same_rows
from tests.llm.samples import create_df, with_conflicting_columns
from tests.llm.test_byte_bpe import build_reference_encoding
from tests.plans import executed_plans

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sort_by_doc_id(table: pa.Table) -> list[dict]:
    return table.sort_by("doc_id").to_pylist()


def run_sql(statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


@pytest.fixture(scope="module")
def docs(data_dir):
    return sort_by_doc_id(pq.read_table(f"{data_dir}/documents.parquet"))


@pytest.fixture(scope="module")
def toxic(data_dir):
    return {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def test_bpe_round_trip(spark, data_dir, docs):
    reference = build_reference_encoding(corpus.load_multilingual_bpe())
    ids_per_doc = [
        np.array(reference.encode_ordinary(doc["text"]), "<u4") for doc in docs
    ]
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == [
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )
        for doc, ids in zip(docs, ids_per_doc)
    ]


def test_token_file_index(spark, data_dir, docs):
    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoded = reference.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    ids_per_doc = [np.array([*encoding.ids, 0], "<u4") for encoding in encoded]
    assert sorted(queries.token_file_index(spark, data_dir).collect()) == [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, ids, offset in zip(
            docs, ids_per_doc, itertools.accumulate(map(len, ids_per_doc), initial=0)
        )
    ]


def test_document_lengths(spark, data_dir, docs):
    reference = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    encoded = reference.encode([doc["text"] for doc in docs])
    assert sorted(queries.document_lengths(spark, data_dir).collect()) == [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 4096)
        for doc, ids in zip(docs, encoded)
    ]


def test_null_and_empty_texts_have_zero_bytes_and_tokens(spark, tmp_path):
    blank_df = create_df(spark, [(1, None), (2, "")], DOCUMENT_SCHEMA)
    empty_digest = hashlib.sha256().hexdigest()
    blank_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row[1:] for row in queries.bpe_round_trip(spark, str(tmp_path)).collect()
    } == {(0, empty_digest, empty_digest)}
    assert {
        row[1:] for row in queries.document_lengths(spark, str(tmp_path)).collect()
    } == {(0, 0, False)}
    assert {
        row[1:3] for row in queries.document_shards(spark, str(tmp_path)).collect()
    } == {(1, 0)}
    output_columns = ["token_ids", "n_tokens", "round_trip"]
    encoded_df = corpus_pipeline.encode(
        spark, with_conflicting_columns(blank_df, *output_columns), str(tmp_path)
    )
    assert encoded_df.select(*output_columns).collect() == [([], 0, True)] * 2


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, docs):
    rows = sorted(queries.document_languages(spark, data_dir).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, docs)
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, data_dir, toxic):
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in toxic
    ]
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if toxic[row.doc_id] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.85
    assert np.mean([row.predicted == toxic[row.doc_id] for row in rows]) >= 0.9


def test_shards_are_balanced_contiguous_and_built_without_python_udfs(
    spark, data_dir, docs, output_dir
):
    with executed_plans(spark) as plans:
        rows = sorted(queries.document_shards(spark, data_dir, output_dir).collect())
    assert [row[:3] for row in rows] == [
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    ]
    shards = [[row for row in rows if row.shard == shard] for shard in range(8)]
    sizes = [sum(row.size for row in shard) for shard in shards]
    assert max(sizes) < 1.01 * min(sizes)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    assert not plans.nodes("Python|Arrow|Pandas|RDD")
    assert (
        sorted(queries.document_shards(spark, data_dir, output_dir).collect()) == rows
    )


def test_training_mixture_matches_target_weights_without_python_udfs(spark, data_dir):
    with executed_plans(spark) as plans:
        token_counts = dict(
            queries.training_mixture(spark, data_dir)
            .groupBy("domain")
            .sum("n_tokens")
            .collect()
        )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(corpus.MIX_LEVELS[0].weights, abs=0.03)
    assert not plans.nodes("Python|Arrow|Pandas|RDD")


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL, "documents"),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, "embeddings"),
    ],
    ids=["near_duplicate_groups", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement, table):
    with executed_plans(spark) as plans:
        actual = query(spark, data_dir).toArrow()
    assert_same_rows(
        actual,
        run_sql(statement, **{table: pq.read_table(f"{data_dir}/{table}.parquet")}),
    )
    assert not plans.nodes("Cartesian|NestedLoop")


def test_embedding_duplicates(spark, data_dir, tmp_path):
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    vectors = np.vstack([vectors, vectors[:20], vectors[:50] + 0.2 * vectors[50:100]])
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    unit_vectors = np.array(table["embedding"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    expected = zip(
        table["vec_id"].to_pylist(),
        (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1,
    )
    actual = sorted(queries.embedding_duplicates(spark, str(tmp_path)).collect())
    assert [row[:2] for row in actual] == list(expected) and sum(
        not row.kept for row in actual
    ) >= 70


def test_pipeline_stages_handle_edge_cases_and_preserve_columns(
    spark, data_dir, docs, toxic
):
    clean_text = max(
        (doc for doc in docs if toxic.get(doc["doc_id"]) == 0),
        key=lambda doc: doc["n_chars"],
    )["text"]
    # These rows, including the insults, are synthetic test data.
    edge_cases = {
        -1: None,
        -2: "",
        -3: "12 34",
        -4: f"{clean_text} you stupid worthless idiot",
        10**6: f"{clean_text} the end",
    }
    rows = [tuple(doc.values()) for doc in (*docs, docs[0])]
    rows += [(doc_id, text, None, None, None) for doc_id, text in edge_cases.items()]
    input_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        "document",
        "toxicity",
        "lang_pred",
        "epoch",
        "domain",
    )
    outputs, current_df = {}, input_df
    for name, transform in corpus_pipeline.STAGES:
        current_df = stage(transform(spark, current_df, data_dir)).rows
        outputs[name] = current_df.toArrow()
    ids = {
        name: Counter(table["doc_id"].to_pylist()) for name, table in outputs.items()
    }

    for table in list(outputs.values())[:-1]:
        assert table.column_names == input_df.columns
        assert all(
            set(table[name].to_pylist()) == {"extra"} for name in input_df.columns[5:]
        )
    assert ids["language_id"].keys() & edge_cases.keys() == {-4, 10**6} and len(
        ids["language_id"]
    ) > 0.99 * len(docs)
    dropped_labels = [
        toxic[doc_id]
        for doc_id in ids["language_id"] - ids["toxicity"]
        if doc_id in toxic
    ]
    assert (
        -4 not in ids["toxicity"]
        and sum(dropped_labels) > 0.8 * sum(toxic.values())
        and np.mean(dropped_labels) > 0.9
    )
    distinct_rows = run_sql("SELECT DISTINCT * FROM kept", kept=outputs["toxicity"])
    groups = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, documents=distinct_rows)
    assert ids["near_duplicates"] == Counter(set(groups["component_id"].to_pylist()))
    input_word_count, mixed_word_count = (
        len(" ".join(outputs[name]["text"].to_pylist()).split())
        for name in ("near_duplicates", "mixing")
    )
    assert (
        ids["mixing"] < ids["near_duplicates"]
        and 0.8 <= mixed_word_count / input_word_count < 0.92
    )
    assert ids["byte_bpe"] == ids["mixing"] and all(
        outputs["byte_bpe"]["round_trip"].to_pylist()
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert len(storage.scratch_files(spark).names("stage-*")) == 1
