"""Count tokens for a SentencePiece BPE model using vectorized merges.

Each task splits its texts between characters that no piece can join, and stores the distinct
pre-tokens in one ragged array. Each iteration merges the lowest-rank pair of every pre-token at
once. The remaining symbols are counted without materializing token ids or shuffling data.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stockframe.functions.columns import quoted_col
from stockframe.llm import ragged
from stockframe.llm.merging import LONG_WORD_THRESHOLD, merge_word
from stockframe.llm.text import (
    BLOCK_BYTES,
    SLICE_BYTES,
    character_offsets,
    code_points,
    dictionary_encode_words,
    map_texts,
)

# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_POSITION_BITS = 32


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each text, excluding BOS and EOS tokens.

    The model must be BPE with byte fallback and no user-defined pieces. Null or empty text has 0
    tokens, and there is no limit on text or word length. On rank ties, the leftmost pair merges first.
    All rows are kept, including duplicates, and an existing ``n_tokens`` column is overwritten.
    """
    counter = PieceCounter(SentencePieceProcessor(model_file=model_path))
    return docs.withColumn(
        "n_tokens", map_texts(quoted_col(text_col), counter.count, "long", BLOCK_BYTES)
    )


class PieceCounter:
    """Token counter that stores a model's BPE merge rules as lookup arrays.

    Symbol ids 0 to 3 represent out-of-vocabulary characters of one to four bytes. They are followed
    by in-vocabulary characters, then multi-character pieces, and finally ``nothing``, the sentinel
    for a pair that cannot be merged.
    """

    def __init__(self, model: SentencePieceProcessor):
        ids = range(model.get_piece_size())
        if not any(map(model.is_byte, ids)) or any(map(model.is_unused, ids)):
            raise ValueError(
                "Only models with byte fallback and a whole vocabulary can be counted."
            )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in ids
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.model = model
        self.piece_ranks = {
            piece: rank_by_score[score] for piece, score in scores.items()
        }

        alphabet = sorted(set("".join(scores)))
        symbols = [*alphabet, *(piece for piece in scores if len(piece) > 1)]
        symbol_ids = {symbol: symbol_id for symbol_id, symbol in enumerate(symbols, 4)}
        self.nothing = len(symbols) + 4
        self.ranks = np.array(
            [
                0,
                0,
                0,
                0,
                *(self.piece_ranks.get(symbol, 0) for symbol in symbols),
                len(scores),
            ]
        )
        self.tokens = np.array([1, 2, 3, 4, *map(self._tokens_of, symbols)], np.int32)
        self.symbol_of = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, np.arange(sys.maxunicode + 1), "right"
        ).astype(np.int32)
        self.symbol_of[list(map(ord, alphabet))] = np.arange(4, len(alphabet) + 4)

        self.joinable = np.zeros((len(alphabet) + 4, len(alphabet) + 4), bool)
        merges = {self.nothing**2: self.nothing}
        for piece in scores:
            for split, (left, right) in enumerate(pairwise(piece), 1):
                self.joinable[symbol_ids[left], symbol_ids[right]] = True
                if piece[:split] in symbol_ids and piece[split:] in symbol_ids:
                    merges[
                        symbol_ids[piece[:split]] * self.nothing
                        + symbol_ids[piece[split:]]
                    ] = symbol_ids[piece]
        self.pairs, self.merged = np.array(sorted(merges.items())).T.copy()

    def count(self, texts: pa.Array) -> pa.Array:
        words, indices, offsets = dictionary_encode_words(texts, self._pre_tokens)
        words = words.cast(pa.string())
        is_long = pc.utf8_length(words).to_numpy() > LONG_WORD_THRESHOLD
        counts = np.zeros(len(words), np.int32)
        counts[is_long] = [
            sum(map(self._tokens_of, merge_word(word, self.piece_ranks)))
            for word in words.filter(is_long).to_pylist()
        ]
        batches = ragged.iter_slices(words.filter(~is_long), SLICE_BYTES)
        counts[~is_long] = np.concatenate(
            [counts[:0], *map(self._merge_together, batches)]
        )
        return pa.array(ragged.row_sums(counts[indices], offsets))

    def _tokens_of(self, symbol: str) -> int:
        return 1 if symbol in self.piece_ranks else len(symbol.encode())

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split ``texts``, returning all pre-tokens and the count per text."""
        data, byte_offsets = ragged.from_binary(
            pa.array(map(self.model.normalize, texts.to_pylist()), pa.string())
        )
        symbols = self.symbol_of.take(code_points(data))
        char_offsets = character_offsets(data)
        offsets = np.searchsorted(char_offsets, byte_offsets)
        is_word_start = np.ones(len(symbols) + 1, bool)
        is_word_start[1:-1] = ~self.joinable.take(
            symbols[:-1] * np.int64(len(self.joinable)) + symbols[1:]
        )
        is_word_start[offsets] = True
        boundaries = np.flatnonzero(is_word_start)
        return ragged.to_binary(data, char_offsets[boundaries]), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * np.int64(self.nothing) + right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], self.nothing
        )

    def _merge_together(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word. Words leave the working arrays once they have no mergeable pairs."""
        symbols = self.symbol_of.take(code_points(ragged.from_binary(words)[0]))
        lengths = pc.utf8_length(words).to_numpy()
        pair_merges = self._made_of(symbols, np.roll(symbols, -1))
        pair_merges[np.cumsum(lengths) - 1] = self.nothing
        counts = np.zeros(len(words), np.int32)
        active = np.arange(len(words))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            rank_position_keys = (
                self.ranks[pair_merges] << _POSITION_BITS
            ) | np.arange(len(symbols))
            best = np.minimum.reduceat(rank_position_keys, starts) & (
                (1 << _POSITION_BITS) - 1
            )
            can_merge = pair_merges[best] != self.nothing
            counts[active[~can_merge]] = np.add.reduceat(self.tokens[symbols], starts)[
                ~can_merge
            ]

            keep_mask = np.repeat(can_merge, lengths)
            active = active[can_merge]
            starts = starts[can_merge]
            lengths = lengths[can_merge] - 1
            best = best[can_merge]
            symbols[best], pair_merges[best], keep_mask[best + 1] = (
                pair_merges[best],
                self.nothing,
                False,
            )
            left_pairs = best[best > starts] - 1
            right_pairs = best[best + 1 < starts + lengths]
            pair_merges[left_pairs] = self._made_of(
                symbols[left_pairs], symbols[left_pairs + 1]
            )
            pair_merges[right_pairs] = self._made_of(
                symbols[right_pairs], symbols[right_pairs + 2]
            )
            symbols = symbols[keep_mask]
            pair_merges = pair_merges[keep_mask]
        return counts
