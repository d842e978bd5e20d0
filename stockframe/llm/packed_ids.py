"""Token ids packed into one binary value per document, as little-endian unsigned integers.

A binary column is much cheaper for Spark to transfer and store than an array with one element per id.
"""

from __future__ import annotations

import codecs
import json
from array import array
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockframe.functions.columns import ColumnOrName
from stockframe.llm import ragged
from stockframe.llm.text import (
    BLOCK_BYTES,
    SLICE_BYTES,
    character_classes,
    dictionary_encode_words,
    map_texts,
    split_for_bpe,
)

ID_TYPES = {2: np.dtype("<u2"), 4: np.dtype("<u4")}

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value)
    for value in range(256)
)


def pack_ids(token_ids: ColumnOrName) -> Column:
    """Pack an array of ids into a binary value with four bytes per id. A null array is treated as empty."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_lists(id_lists)
        return ragged.to_binary(ids.astype("<i4", copy=False), offsets)

    return pack(token_ids)


def tokenize(
    text: ColumnOrName, tokenizer_path: str, end_id: int
) -> tuple[Column, int]:
    """Encode each text with ``tokenizers`` and append ``end_id``. Return the packed ids and the bytes per id.

    No other special tokens, truncation or padding are applied. A null or empty text yields only ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = _Encoder(file.read(), end_id, character_classes())
    return (
        map_texts(text, encoder.encode, "binary", BLOCK_BYTES),
        encoder.id_type.itemsize,
    )


class _Encoder:
    """Run a byte-level BPE model once per distinct word in a block, which is ten times faster than once per text.

    Falls back to full-text encoding for other tokenizer types and for texts that contain an added token.
    """

    def __init__(self, tokenizer_json: str, end_id: int, classes: np.ndarray):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.id_type = ID_TYPES[
            2 if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16 else 4
        ]
        self.split = partial(split_for_bpe, classes=classes)
        config = json.loads(tokenizer_json)
        self.added = [token["content"] for token in config["added_tokens"]]
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.by_word = (
            not config["normalizer"]
            and byte_level_config.items() <= pre_tokenizer.items()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        needs_fallback = np.full(len(texts), not self.by_word)
        for added_token in self.added:
            needs_fallback |= pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
        if not needs_fallback.any():
            return pa.concat_arrays(self._by_word(texts))
        packed = pa.concat_arrays(
            [
                *self._by_word(texts.filter(~needs_fallback)),
                *self._by_text(texts.filter(needs_fallback)),
            ]
        )
        return packed.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _by_word(self, texts: pa.Array) -> list[pa.Array]:
        if not len(texts):
            return []
        words, word_indices, offsets = dictionary_encode_words(texts, self.split)
        data, byte_offsets = ragged.from_binary(words)
        byte_level_text = codecs.charmap_decode(data, None, _BYTE_ALPHABET)[0]
        tokenize_word = self.tokenizer.model.tokenize
        ids = array("I")
        id_offsets = array("q", [0])
        for start, end in pairwise(byte_offsets.tolist()):
            ids.fromlist(
                [token.id for token in tokenize_word(byte_level_text[start:end])]
            )
            id_offsets.append(len(ids))
        ids_by_word = ragged.to_lists(np.array(ids, self.id_type), np.array(id_offsets))
        return [
            self._ended(
                *ragged.concatenate_rows(
                    ids_by_word, *ragged.slice_rows(word_indices, offsets, span)
                )
            )
            for span in ragged.spans(offsets, SLICE_BYTES)
        ]

    def _by_text(self, texts: pa.Array) -> list[pa.Array]:
        packed_batches = []
        for batch in ragged.iter_slices(texts, SLICE_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings],
                pa.list_(pa.from_numpy_dtype(self.id_type)),
            )
            packed_batches.append(self._ended(*ragged.from_lists(ids)))
        return packed_batches

    def _ended(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return ragged.to_binary(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )
