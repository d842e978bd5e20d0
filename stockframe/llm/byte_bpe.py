"""Byte-level BPE implemented with Spark higher-order functions.

Texts are pre-tokenized into words, and Spark applies the ranked merges to each word's byte array, using
a literal map of ranks. Words that repeat in the corpus are encoded once and broadcast as a size-limited
lookup table; all other words are encoded inline. Only distinct words are shuffled, never texts or token
ids, so frequent words and duplicate documents cause no skew.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, unique_column_name, quoted_col
from stockframe.llm import ragged
from stockframe.llm.expressions import (
    concat_pieces,
    session_constant,
    let,
    collection_literal,
)
from stockframe.llm.merging import LONG_WORD_THRESHOLD, merge_word
from stockframe.llm.text import (
    BLOCK_BYTES,
    character_classes,
    dictionary_encode_words,
    map_texts,
    release_memory,
    span_hashes,
    split_for_bpe,
    sanitize_text,
)
from stockframe.storage import stage

WORD_TABLE_BYTES = 64 << 20
_LOOKUP_BYTES = 2 << 20

# A packed token holds its id in the low bits and the rank of its merge with the next token in the high bits.
# A word's smallest packed token therefore identifies its next merge. A rank is also the merged token's id.
# A pair (the rank map key) holds the left token's id in the low bits and the right token's id in the high bits.
_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 62
_WORD_BOUNDARY = _NO_MERGE | (1 << 30) - 1

# Spark map lookups are linear scans, so the rank map is split into a prime number of small hash buckets.
_BUCKETS = 16381


class ByteBpe:
    """Byte-level BPE tokenizer in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a vocabulary in tiktoken format: one base64 token and its rank per line."""
        with open(path, "rb") as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                }
            )

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        packed: bool = False,
        table_bytes: int = WORD_TABLE_BYTES,
    ) -> DataFrame:
        """Add a ``token_ids`` column to ``docs``, matching tiktoken's output without special tokens.

        ``packed`` also adds ``packed_ids``, with four bytes per id. ``table_bytes`` limits the lookup table of
        repeated words; it affects performance, not results. Null or empty texts produce no ids, and texts and
        words may be of any length. Ties between equal pairs merge leftmost first. All rows are preserved,
        including duplicates, and existing columns with the output names are overwritten.
        """
        pretokenize = partial(split_for_bpe, classes=character_classes())
        spark = docs.sparkSession
        encode_word = partial(self._fold, rank_map=self._rank_map(spark))
        broadcast_table = spark.sparkContext.broadcast(
            tuple(
                _WordTable.of(
                    self._fold_repeated_words(
                        docs, text_col, pretokenize, encode_word, table_bytes
                    ),
                    self.ranks,
                )
            )
        )
        release_memory()
        segments = map_texts(
            quoted_col(text_col),
            lambda texts: _WordTable(*broadcast_table.value).stretches(
                *dictionary_encode_words(texts, pretokenize), packed
            ),
            f"array<struct<word: array<tinyint>, ids: array<int>{', bytes: binary' * packed}>>",
            _LOOKUP_BYTES,
        )

        def with_token_ids(segment: Column, ids: Column) -> Column:
            fields = [segment["word"].alias("word"), ids.alias("ids")]
            if packed:
                id_bytes = [
                    rank.to_bytes(4, "little")
                    for rank in range(max(self.ranks.values()) + 1)
                ]
                fields.append(concat_pieces(spark, ids, id_bytes).alias("bytes"))
            return F.struct(*fields)

        def encode_segment(segment: Column) -> Column:
            encoded = let(
                encode_word(segment["word"]), lambda ids: with_token_ids(segment, ids)
            )
            return F.when(F.size(segment["word"]) > 0, encoded).otherwise(segment)

        temp_col = unique_column_name("_stretches", docs)
        output_cols = {"token_ids": F.flatten(F.col(temp_col)["ids"])}
        if packed:
            output_cols["packed_ids"] = F.array_join(
                F.col(temp_col)["bytes"].cast("array<string>"), ""
            ).cast("binary")
        return (
            docs.withColumn(temp_col, F.transform(segments, encode_segment))
            .withColumns(output_cols)
            .drop(temp_col)
        )

    def decode(
        self, token_ids: ColumnOrName, spark: SparkSession | None = None
    ) -> Column:
        """Decode an array of token ids to bytes. A null array returns null; unknown and null ids are skipped.

        The expression must be used in ``spark``, which defaults to the active session.
        """
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        pieces = [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]
        return concat_pieces(spark or SparkSession.active(), token_ids, pieces).alias(
            "decoded"
        )

    def _fold_repeated_words(
        self,
        docs: DataFrame,
        text_col: str,
        pretokenize: partial,
        encode_word: partial,
        table_bytes: int,
    ) -> pa.Table:
        """Return ``word`` and ``ids`` for the empty word and the most frequent words that fit in ``table_bytes``."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in ragged.iter_slices(batch[0], BLOCK_BYTES):
                    words, word_indices, _ = dictionary_encode_words(texts, pretokenize)
                    counts = np.zeros(len(words), np.int64)
                    np.add.at(counts, word_indices, 1)
                    yield pa.record_batch({"word": words, "uses": counts})
                release_memory()

        repeated_words = stage(
            docs.select(sanitize_text(quoted_col(text_col)).alias("text"))
            .mapInArrow(count_words, "word binary, uses long")
            .where(F.length("word") <= LONG_WORD_THRESHOLD)
            .groupBy("word")
            .agg(F.floor(8 * F.log2(F.sum("uses"))).alias("frequency"))
            .where("frequency > 0")
        )
        # Each entry stores its word, at most one id per byte, two offsets and a hash.
        entry_bytes = 5 * F.length("word") + 16
        frequency_cutoff = 0
        for frequency, size in sorted(
            repeated_words.rows.groupBy("frequency").agg(F.sum(entry_bytes)).collect()
        )[::-1]:
            table_bytes -= size
            if table_bytes < 0:
                frequency_cutoff = frequency
                break
        byte_array = F.expr(
            "transform(sequence(1, length(word)), i -> int(conv(hex(substring(word, i, 1)), 16, 10)))"
        )
        frequent_words_df = repeated_words.rows.where(
            F.col("frequency") > frequency_cutoff
        )
        release_memory()
        repartitioned_df = frequent_words_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        table = repartitioned_df.select(
            "word", encode_word(byte_array).alias("ids")
        ).toArrow()
        repeated_words.release()
        # A word that is itself a token is never split, even if no sequence of merges produces it.
        unreachable = [
            token for token, parts in self._last_merges.items() if len(parts) > 2
        ]
        fixed_entries = pa.table(
            [
                [b"", *unreachable],
                [[], *([self.ranks[token]] for token in unreachable)],
            ],
            table.schema,
        )
        return pa.concat_tables([fixed_entries, table])

    @cached_property
    def _last_merges(self) -> dict[bytes, list[bytes]]:
        """Map each token to its parts before the final merge. A token is always merged from the same pair."""
        return {
            token: merge_word(token, self.ranks, 2)
            for token in self.ranks
            if len(token) > 1
        }

    def _rank_map(self, spark: SparkSession) -> Column:
        """Build a bucketed map from each mergeable pair to its packed left token."""
        buckets: list[dict[int, int]] = [{} for _ in range(_BUCKETS)]
        for token, parts in self._last_merges.items():
            if len(parts) == 2:
                left, right = (self.ranks[part] for part in parts)
                pair = right << _ID_BITS | left
                buckets[pair % _BUCKETS][pair] = self.ranks[token] << _ID_BITS | left
        return session_constant(spark, buckets, pa.map_(pa.int64(), pa.int64()))

    def _fold(self, word: Column, rank_map: Column) -> Column:
        """Encode a word of at most ``LONG_WORD_THRESHOLD`` signed or unsigned bytes as token ids."""
        byte_ids = collection_literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<bigint>"
        )
        unmerged_ids = F.transform(word, lambda byte: byte_ids[byte.bitwiseAND(0xFF)])
        return let(
            rank_map,
            lambda ranks: let(unmerged_ids, lambda ids: _apply_merges(ids, ranks)),
        )


def _apply_merges(ids: Column, rank_map: Column) -> Column:
    """Merge the lowest-ranked pair up to ``size(ids) - 1`` times. Sentinels at both ends avoid bounds checks."""

    def lookup_pairs(pairs: Column) -> Column:
        return F.transform(
            pairs,
            lambda pair: F.coalesce(
                rank_map[(pair % _BUCKETS).cast("int")][pair], pair.bitwiseOR(_NO_MERGE)
            ),
        )

    def slice_from(values: Column, start: Column | int) -> Column:
        return F.slice(values, start, LONG_WORD_THRESHOLD + 2)

    def merge_best_pair(tokens: Column, _: Column) -> Column:
        def merge_at(best: Column, pos: Column) -> Column:
            left_pair = (
                tokens[pos - 2]
                .bitwiseAND(_ID_MASK)
                .bitwiseOR(best.bitwiseAND(~_ID_MASK))
            )
            right_pair = F.shiftright(best, _ID_BITS).bitwiseOR(
                F.shiftleft(tokens[pos + 1], _ID_BITS)
            )
            updated = lookup_pairs(F.array(left_pair, right_pair))
            return F.flatten(
                F.array(
                    F.slice(tokens, 1, pos - 2), updated, slice_from(tokens, pos + 2)
                )
            )

        def try_merge(best: Column) -> Column:
            merged = let(
                F.array_position(tokens, best).cast("int"),
                lambda pos: merge_at(best, pos),
            )
            return F.call_function("if", best < _NO_MERGE, merged, tokens)

        return let(F.array_min(tokens), try_merge)

    def unpack_ids(tokens: Column) -> Column:
        return F.transform(
            F.slice(tokens, 2, F.size(tokens) - 2),
            lambda token: token.bitwiseAND(_ID_MASK).cast("int"),
        )

    right_ids = slice_from(ids, 2)
    sentinel = F.lit(_WORD_BOUNDARY)
    pairs = F.transform(
        right_ids, lambda right, i: F.shiftleft(right, _ID_BITS).bitwiseOR(ids[i])
    )
    last_token = F.element_at(ids, -1).bitwiseOR(_NO_MERGE)
    initial_tokens = F.flatten(
        F.array(F.array(sentinel), lookup_pairs(pairs), F.array(last_token, sentinel))
    )
    return F.aggregate(right_ids, initial_tokens, merge_best_pair, unpack_ids)


def _hash_words(words: pa.Array) -> np.ndarray:
    chunks = map(ragged.from_binary, ragged.iter_slices(words, 1 << 18))
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *(span_hashes(data, offsets[:-1], offsets[1:]) for data, offsets in chunks),
        ]
    )


class _WordTable(NamedTuple):
    """Encoded words, looked up by hash and verified by equality. Entry 0 is empty and represents a miss."""

    words: pa.Array
    ids: pa.Array
    hashes: np.ndarray
    places: np.ndarray
    ranks: Mapping[bytes, int]

    @classmethod
    def of(cls, encoded_words: pa.Table, ranks: Mapping[bytes, int]) -> _WordTable:
        words = encoded_words["word"].combine_chunks().cast(pa.binary())
        ids = encoded_words["ids"].combine_chunks()
        # The original chunks use as much memory as the table, so free them before building the index.
        del encoded_words
        release_memory()
        hashes = _hash_words(words)
        sort_indices = np.argsort(hashes, kind="stable").astype(np.int32)
        hashes.sort()
        return cls(words, ids, hashes, sort_indices, ranks)

    def stretches(
        self,
        words: pa.Array,
        word_indices: np.ndarray,
        offsets: np.ndarray,
        packed: bool,
    ) -> pa.Array:
        """Split each text into segments: one unencoded ``word``, or the ``ids`` of consecutive encoded words."""
        word_ids = self._known_ids(words)
        needs_encoding = (word_ids.value_lengths().to_numpy() == 0)[word_indices]
        is_boundary = np.append(needs_encoding, True) | np.append(True, needs_encoding)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        unencoded = words.take(
            pa.array(word_indices[bounds[:-1]], mask=~needs_encoding[bounds[:-1]])
        ).fill_null(b"")
        ids = ragged.concatenate_rows(word_ids, word_indices, bounds)
        fields = {
            "word": ragged.to_lists(*ragged.from_binary(unencoded, np.int8)),
            "ids": ragged.to_lists(*ids),
        }
        if packed:
            fields["bytes"] = ragged.to_binary(*ids)
        return ragged.to_lists(
            pa.record_batch(fields).to_struct_array(), np.searchsorted(bounds, offsets)
        )

    def _known_ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for words in the table or too long to encode in Spark, and empty lists for the rest."""
        row_indices = self.places.take(
            np.searchsorted(self.hashes, _hash_words(words)), mode="clip"
        )
        row_indices[
            pc.not_equal(self.words.take(row_indices), words).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        long_word_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() > LONG_WORD_THRESHOLD
        )
        merged_ids = [
            [
                self.ranks[piece]
                for piece in (
                    [word] if word in self.ranks else merge_word(word, self.ranks)
                )
            ]
            for word in words.take(long_word_indices).to_pylist()
        ]
        take_indices = np.arange(len(words))
        take_indices[long_word_indices] = len(words) + np.arange(len(long_word_indices))
        return pa.concat_arrays(
            [self.ids.take(row_indices), pa.array(merged_ids, self.ids.type)]
        ).take(take_indices)
