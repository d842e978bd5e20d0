"""Compute a text's set of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from stockframe.functions.columns import ColumnOrName
from stockframe.llm import ragged
from stockframe.llm.text import SLICE_BYTES, map_texts, runs


def shingle_set(text: ColumnOrName, shingle_size: int, fraction: float = 1.0) -> Column:
    """Return the set's ``size``, 128-bit ``digest``, and ``shingles`` in the lowest ``fraction`` of the hash range.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    ``shingle_size`` words yields one shingle; text with no words yields none.
    """
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_hashes(texts, shingle_size)
        packed_sets = ragged.to_binary(hashes, offsets).to_numpy(zero_copy_only=False)
        sampled = ragged.filter_values(
            hashes.view(np.int64), offsets, hashes <= max_hash
        )
        fields = [
            np.diff(offsets),
            pa.array(map(xxhash.xxh3_128_digest, packed_sets), pa.binary()),
            ragged.to_lists(*sampled),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "shingles"])

    return map_texts(
        text,
        build_shingle_sets,
        "struct<size: long, digest: binary, shingles: array<long>>",
        4 * SLICE_BYTES,
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_binary(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = runs(in_word, offsets)
    words = ragged.to_binary(
        data[in_word], ragged.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(starts, offsets)


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with row offsets."""
    hashes, offsets = _word_hashes(texts)
    word_counts = np.diff(offsets)
    # Zero-pad so that short texts yield one shingle and no shingle crosses a text boundary.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes += padded[i : i + len(window_hashes)] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", i) | 1
        )
    shingle_offsets = ragged.lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    shift = (
        offsets[:-1] + shingle_size * np.arange(len(word_counts)) - shingle_offsets[:-1]
    )
    starts = np.arange(shingle_offsets[-1]) + np.repeat(shift, np.diff(shingle_offsets))
    return ragged.unique_per_row(window_hashes[starts], shingle_offsets)
