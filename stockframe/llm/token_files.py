"""Read and write a Huffman-encoded corpus of token ids, sorted by ascending document id.

Directory layout::

    parts/part=000000/...   Parquet, one row per document: doc_id, start, n_tokens, payload, checkpoints
    manifest.json           code length per token id, block size, and partition boundaries

``start`` is the total token count of all preceding documents. See ``huffman`` for ``payload`` and
``checkpoints``. The manifest is written last, so a missing manifest indicates an incomplete write.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe.functions.columns import quoted_col
from stockframe.llm import ragged
from stockframe.llm.huffman import HuffmanCode, code_lengths
from stockframe.llm.packed_ids import ID_TYPES
from stockframe.storage import Files, stage

FORMAT_VERSION = 1

_ROW_SCHEMA = (
    "doc_id long, start long, n_tokens long, payload binary, checkpoints array<long>"
)
_ENCODE_BYTES = 1 << 17
_DECODE_TOKENS = 1 << 20
_MIN_ID = -(1 << 63)


def write_token_files(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    tokens_col: str = "token_ids",
    id_bytes: int = 4,
    *,
    max_bits: int = 18,
    block_tokens: int = 256,
    tokens_per_part: int = 1 << 24,
) -> None:
    """Write the packed token ids in ``tokens_col`` (``id_bytes`` bytes each) to a new directory at ``path``.

    The Huffman code is built from corpus-wide token frequencies. Documents are encoded before sorting,
    so their single shuffle moves only compressed bytes. Null or empty token ids produce a zero-length
    document, and documents are never split across partitions. Null document ids sort first. Rows with
    duplicate ids are all written, ordered by encoded payload. Other columns are dropped. Empty input
    produces a directory that reads back as an empty DataFrame.
    """
    staged = stage(
        docs.select(
            quoted_col(id_col).cast("long").alias("doc_id"),
            F.coalesce(quoted_col(tokens_col), F.lit(b"")).alias("ids"),
        ).withColumn("n_tokens", F.expr(f"length(ids) DIV {id_bytes}")),
        codec="zstd",
    )
    id_type = ID_TYPES[id_bytes]
    counts = _id_counts(staged.rows, id_type)
    code = HuffmanCode(code_lengths(counts, max_bits), block_tokens)
    first_ids, starts = _parts(
        staged.rows, max(1, math.ceil(counts.sum() / tokens_per_part))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in ragged.spans(
                ragged.from_binary(batch["ids"])[1], _ENCODE_BYTES
            ):
                chunk = batch[span]
                payload, checkpoints = code.encode(
                    *ragged.from_binary(chunk["ids"], id_type)
                )
                partition_ids = (
                    np.searchsorted(
                        first_ids,
                        chunk["doc_id"].fill_null(_MIN_ID).to_numpy(),
                        "right",
                    )
                    - 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": starts[partition_ids],
                        "n_tokens": chunk["n_tokens"],
                        "payload": ragged.to_binary(*payload),
                        "checkpoints": ragged.to_lists(*checkpoints),
                        "part": partition_ids.astype(np.int32),
                    }
                )

    partition_window = Window.partitionBy("part").orderBy(
        "doc_id", "payload", "n_tokens"
    )
    cumulative_tokens = F.sum("n_tokens").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    files = Files(docs.sparkSession, path)
    (
        staged.rows.mapInArrow(encode, f"{_ROW_SCHEMA}, part int")
        .repartitionById(max(1, len(first_ids)), "part")
        .withColumn("start", F.col("start") + cumulative_tokens - F.col("n_tokens"))
        .withColumn(
            "part",
            F.lpad(F.col("part").cast("string"), max(6, len(str(len(first_ids)))), "0"),
        )
        .sortWithinPartitions("part", "doc_id", "payload", "n_tokens")
        .write.parquet(files.path("parts"), partitionBy="part")
    )
    staged.release()
    manifest = {
        "version": FORMAT_VERSION,
        "n_tokens": int(counts.sum()),
        "block_tokens": block_tokens,
        "part_first_ids": first_ids.tolist(),
        "part_starts": starts.tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    files.write_text("manifest.json", json.dumps(manifest))


def read_token_files(
    spark: SparkSession, path: str, tokens: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (packed, four bytes per id).

    If ``tokens`` is given, only documents overlapping that range of corpus token offsets are decoded.
    """
    files = Files(spark, path)
    manifest = json.loads(files.read_text("manifest.json"))
    if manifest["version"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has format {manifest['version']}; this reader knows {FORMAT_VERSION}."
        )
    code = HuffmanCode(manifest["code_lengths"], manifest["block_tokens"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in ragged.spans(
                ragged.lengths_to_offsets(batch["n_tokens"].to_numpy()), _DECODE_TOKENS
            ):
                chunk = batch[span]
                token_counts = chunk["n_tokens"].to_numpy()
                checkpoints = ragged.from_lists(chunk["checkpoints"])[0]
                ids = code.decode(
                    *ragged.from_binary(chunk["payload"]), checkpoints, token_counts
                )
                packed = ragged.to_binary(
                    ids.astype(ID_TYPES[4], copy=False),
                    ragged.lengths_to_offsets(token_counts),
                )
                yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                    "token_ids", packed
                )

    encoded_df = spark.read.schema(f"{_ROW_SCHEMA}, part long").parquet(
        files.path("parts")
    )
    if tokens is not None:
        first, last = np.searchsorted(
            manifest["part_starts"], [tokens.start, tokens.stop], "right"
        ).tolist()
        overlaps = F.greatest("start", F.lit(tokens.start)) < F.least(
            F.expr("start + n_tokens"), F.lit(tokens.stop)
        )
        encoded_df = encoded_df.where(
            F.col("part").between(first - 1, last - 1) & overlaps
        )
    return encoded_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _id_counts(docs: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Return the frequency of each token id. Each task pre-aggregates to one row per distinct id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in ragged.iter_slices(batch["ids"], 4 << 20):
                updated_counts = np.bincount(
                    ragged.from_binary(chunk, id_type)[0], minlength=len(counts)
                )
                updated_counts[: len(counts)] += counts
                counts = updated_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        docs.select("ids")
        .mapInArrow(count_partition, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    ids, frequencies = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = frequencies
    return counts


def _parts(docs: DataFrame, num_partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition by document id with roughly equal row counts; return each partition's first id and token offset."""
    partition_stats = sorted(
        docs.select(F.coalesce("doc_id", F.lit(_MIN_ID)).alias("doc_id"), "n_tokens")
        .repartitionByRange(num_partitions, "doc_id")
        .groupBy(F.spark_partition_id().alias("range"))
        .agg(F.min("doc_id"), F.sum("n_tokens"))
        .drop("range")
        .collect()
    )
    first_ids, token_counts = np.array(partition_stats, np.int64).reshape(-1, 2).T
    return first_ids, ragged.lengths_to_offsets(token_counts)[:-1]
