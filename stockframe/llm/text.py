"""Vectorized helpers for processing text batches as character and word arrays inside a Spark task."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column
from stockframe.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    iter_slices,
    to_binary,
)

# Vectorized processing uses tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 19
# Larger blocks amortize work that runs once per distinct word.
BLOCK_BYTES = 48 << 20

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_HASH_BASE = 0x9E3779B97F4A7C15


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    # Referencing the column twice prevents inlining. Spark 4.1 cannot plan a Python UDF over nested lambdas.
    return F.when(F.isnull(text), "").otherwise(
        F.make_valid_utf8(column(text).cast("string"))
    )


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batch slices, never splitting a text. Only the text column leaves the JVM."""

    @F.arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))
            release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return map_slices.asNondeterministic()(sanitize_text(text))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. The process would otherwise retain it indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def code_points(utf8: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), np.uint32)


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 ``data``, followed by the end offset."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using tiktoken to match its Unicode version."""
    all_chars = str(np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "ignore")
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (WHITE_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[code_points(bytes(matcher.encode_ordinary(all_chars)))] = char_class
    return classes


def split_for_bpe(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    r"""Pre-tokenize ``texts``, returning a flat binary array of words and the word count of each text.

    Words are the matches of the byte-level BPE split pattern::

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    Match boundaries depend only on neighboring characters, so the search is vectorized.
    """
    data, byte_offsets = from_binary(texts)
    chars = code_points(data)
    char_offsets = character_offsets(data)
    offsets = np.searchsorted(char_offsets, byte_offsets)
    char_class = classes.take(chars)
    is_whitespace = char_class == WHITE_SPACE
    is_text_start = np.zeros(len(chars) + 1, bool)
    is_text_start[offsets] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= (char_class[1:] != char_class[:-1]) & (
        chars[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero((chars == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[chars[matches + step] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_word_start)
    return to_binary(data, char_offsets[boundaries]), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def dictionary_encode_words(
    texts: pa.Array, split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` with ``split`` and return the distinct words, dictionary indices and per-text offsets."""
    words, counts = zip(*map(split, iter_slices(texts, SLICE_BYTES)))
    encoded_chunks = pa.chunked_array(words).dictionary_encode().chunks
    words = encoded_chunks[0].dictionary if encoded_chunks else words[0]
    indices = pa.chunked_array(
        [chunk.indices for chunk in encoded_chunks], pa.int32()
    ).to_numpy()
    return words, indices, lengths_to_offsets(np.concatenate(counts))


def lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ``texts`` and return their code points with per-text offsets."""
    lowered = pc.utf8_lower(texts)
    return code_points(from_binary(lowered)[0]), lengths_to_offsets(
        pc.utf8_length(lowered).to_numpy()
    )


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of True in ``mask``. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]``. Fast, but vulnerable to crafted collisions."""
    powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(len(values) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    inverses[0] = 1
    prefix_sums = np.append(np.uint64(0), (powers * (values + np.uint64(1))).cumsum())
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses.cumprod()[starts]
