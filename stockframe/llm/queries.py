"""Queries that run each operator on the full corpus in a data directory and return one verifiable row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import or_default
from stockframe.llm import corpus
from stockframe.llm.embedding_dedup import cluster_embeddings
from stockframe.llm.jaccard_join import JaccardJoin
from stockframe.llm.language_id import identify_language
from stockframe.llm.mixing import MixtureConfig, sample_mixture, word_count
from stockframe.llm.packed_ids import tokenize
from stockframe.llm.periodic_runs import find_runs, most_repeated_run
from stockframe.llm.personal_data import find_personal_data, fit_span_model
from stockframe.llm.sharding import Sharding, SlotMapStore
from stockframe.llm.text import tokenizer_file
from stockframe.llm.token_counts import count_tokens
from stockframe.llm.token_files import read_token_files, write_token_files
from stockframe.llm.top_k import top_k
from stockframe.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from stockframe.llm.vector_codes import Codebooks
from stockframe.operators.relational import measured, lookup_staged, number_rows
from stockframe.storage import new_scratch_path, stage

CONTEXT_TOKENS = 4096
END_ID = 0
SHARDS = 8
TRAINING_MIXTURE_CONFIG = MixtureConfig(corpus.MIX_LEVELS, share=1.0, max_epochs=1.5)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    bpe = corpus.load_multilingual_bpe(tokenizer_dir)
    return bpe.encode(corpus.read(spark, data_dir, "documents"), packed=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", spark), 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep the first in each cluster."""
    return cluster_embeddings(corpus.read(spark, data_dir, "embeddings"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    token_ids, id_bytes = tokenize(
        "text", tokenizer_file("byte_bpe_50k.json", tokenizer_dir), END_ID
    )
    write_token_files(
        corpus.read(spark, data_dir, "documents").withColumn("token_ids", token_ids),
        path,
        id_bytes=id_bytes,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin, and whether it was rejected for a low margin."""
    predictions_df = identify_language(
        corpus.read(spark, data_dir, "documents"),
        corpus.fit_language_dictionaries(spark, data_dir),
    )
    return predictions_df.select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_margin").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    ``slot`` is the position within the shard. The slot map is saved to ``output_dir``. If a map already
    exists there, it is rebalanced and saved as a new version.
    """
    records_df = stage(
        corpus.read(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(or_default("text", "")).cast("long") + 1).alias("size"),
            F.crc32(or_default("text", "")).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        )
    ).rows
    sharding = Sharding(size="size", key="doc_id", group="text_hash")
    store = SlotMapStore(spark, output_dir or new_scratch_path(spark, "slot-maps"))
    previous_map = store.load()
    store.save(
        sharding.rebalance(records_df, previous_map, SHARDS, split_heavy=True)
        if previous_map
        else sharding.plan(records_df, SHARDS)
    )
    assigned_df = number_rows(
        sharding.assign(records_df, store.load()),
        "place",
        ["virtual_slot", "doc_id"],
        within="shard",
    )
    return assigned_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "place - 1 AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def training_mixture(
    spark: SparkSession, data_dir: str, config: MixtureConfig = TRAINING_MIXTURE_CONFIG
) -> DataFrame:
    """Sample a training mixture: one row per selected document per epoch, with its mixture branch and word count."""
    docs = corpus.with_domain(corpus.read(spark, data_dir, "documents"))
    word_counts_df = stage(
        docs.select(
            "doc_id", "domain", "lang", "source", word_count("text").alias("n_tokens")
        )
    ).rows
    return sample_mixture(word_counts_df, config, "n_tokens").rows


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin().groups(corpus.read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose ID is divisible by 100."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    return top_k(embeddings.where("vec_id % 100 = 0"), embeddings).withColumnRenamed(
        "row_id", "vec_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scored_df = score_toxicity(
        corpus.read(spark, data_dir, "documents"),
        corpus.train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(corpus.read(spark, data_dir, "documents"), model_path).select(
        "doc_id",
        F.octet_length(or_default("text", "")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of the runs and collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("top", most_repeated_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "top.*",
            F.expr("1000 * top.length DIV top.period AS exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. The counts and digest cover rule-based matches only; ``spans`` lists all."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    spans_df = find_personal_data(docs, fit_span_model(docs))

    def count_rule_matches(kind: str) -> Column:
        return (
            F.size(F.filter("ruled", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.withColumn(
        "ruled", F.filter("spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *map(count_rule_matches, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("ruled"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an 8-byte code, with its error, its label's total error and the codebook digest."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    codebooks = Codebooks.fit(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = stage(
        codebooks.encode(embeddings).select(
            "vec_id", "code", "error", F.struct("label").alias("group")
        )
    ).rows
    label_errors = measured(
        codes_df.groupBy("group").agg(F.try_sum("error").alias("label_error"))
    )
    return lookup_staged(codes_df, label_errors, "group", "inner").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


# DuckDB SQL reference implementations of two of the queries, used by the tests to verify results.

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1) + 1))
    ]) AS shingles
    FROM words
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
