"""Detect and collapse tandem repeats: consecutively repeated words, phrases or passages.

The algorithm is online (based on Kosolobov, "Online Square Detection", 2014). Each completed block of 1, 2,
4, ... words becomes an anchor (a "catcher" in the paper) that is compared with the text's suffix for the next
few block lengths. The first half of a square (a sequence repeated twice) always contains a full block of about
a quarter to a half of its length, so two active anchors per size detect every square. A hit starts a match that
later words extend. Each matching word completes another square of the same period, and these form one run.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, unique_column_name, quoted_col
from stockframe.llm import ragged
from stockframe.llm.text import map_texts, runs

_SLICE_BYTES = 2 << 20
_WORDS_PER_BATCH = 1 << 17
# Spans are compared using two polynomial rolling hashes. A modulus of 2**64 would collide on Thue-Morse texts.
_PRIMES = np.array([[4_294_967_291], [4_294_967_279]], np.uint64)
_BASES = np.array([[2_654_435_761], [2_246_822_519]], np.uint64)
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def find_runs(
    docs: DataFrame,
    text_col: str = "text",
    min_repeats: int = 4,
    min_words: int = 6,
    keep_layout: bool = False,
) -> DataFrame:
    """Add the periodic ``runs`` of each full text, and a ``collapsed`` text with each run reduced to one period.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span with a ``start`` and a
    ``length`` of at least ``min_words`` and at least ``min_repeats`` times its smallest ``period``. Runs may
    overlap or nest, and are sorted by start, then period. A word is removed if it falls after the first period of
    any run containing it; the rest are joined by single spaces. With ``keep_layout``, only those words and their
    preceding whitespace are removed, preserving paragraphs and indentation and leaving texts without runs unchanged.

    A null or empty text has no runs and collapses to an empty string. Texts and periods may be of any length, and no
    shuffle occurs. All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice.")
    detect_runs = partial(
        _find_runs_in_batch,
        min_repeats=min_repeats,
        min_words=min_words,
        keep_layout=keep_layout,
    )
    result_col = unique_column_name("_found", docs)
    result_df = docs.withColumn(
        result_col,
        map_texts(quoted_col(text_col), detect_runs, _RESULT_SCHEMA, _SLICE_BYTES),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in ("runs", "collapsed")}
    ).drop(result_col)


def most_repeated_run(runs_col: ColumnOrName = "runs") -> Column:
    """Return the run with the most repeats, or null if there are none. Comparison is exact; ties go to the first."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), select_more_repeated)


class TandemRepeatDetector:
    """Incrementally detect tandem repeats in a sequence of word ids, for periods up to at least ``max_period``.

    A match is an array column of ``start``, ``end`` and ``period``: in that span, words ``period`` apart are equal.
    """

    def __init__(self, max_period: int):
        self.max_period = max_period
        self._words = np.empty(0, np.uint32)
        self._sums = np.zeros((2, 1), np.uint64)
        self._powers = np.ones((2, 1), np.uint64)
        self._open = np.empty((3, 0), np.int64)

    def append(self, word_ids: np.ndarray) -> np.ndarray:
        """Append words and return the ``start``, ``end`` and smallest ``period`` of each run they terminate.

        Here a run is any merged span of squares. Results do not depend on how the input is batched.
        """
        batch_start, block_size = len(self._words), 1
        self._remember(np.asarray(word_ids, np.uint32))
        matches = self._advanced(self._open)
        while 2 * block_size - 1 <= min(self.max_period, len(self._words) - block_size):
            matches = np.hstack(
                [
                    matches,
                    self._advanced(self._caught(block_size, batch_start, matches)),
                ]
            )
            block_size *= 2
        start, end, period = matches
        self._open = matches[:, end == len(self._words)]
        completed = matches[:, (end < len(self._words)) & (end - start >= 2 * period)]
        completed = completed[:, np.lexsort(completed[::-1])]
        return completed[:, np.diff(completed[:2], prepend=-1).any(axis=0)]

    def _caught(
        self, block_size: int, batch_start: int, matches: np.ndarray
    ) -> np.ndarray:
        """Find new matches for anchors of ``block_size`` words, scanning from ``batch_start``.

        These anchors cover periods from ``2 * block_size - 1`` to ``4 * block_size - 2``.
        """
        last_word_idx = (
            np.arange(
                batch_start + 2 - 2 * block_size, len(self._words) + 2 - 2 * block_size
            )
            & -block_size
        ) - 1
        hits = []
        for anchor_idx in (last_word_idx, last_word_idx - block_size):
            hit_idx = np.flatnonzero(
                self._words.take(anchor_idx, mode="clip") == self._words[batch_start:]
            )
            hit_idx = hit_idx[anchor_idx[hit_idx] >= 0]
            hits.append(
                np.stack(
                    [
                        anchor_idx[hit_idx] + 1 - block_size,
                        batch_start + hit_idx + 1,
                        batch_start + hit_idx - anchor_idx[hit_idx],
                    ]
                )
            )
        candidates = np.hstack(hits)
        # Within a span whose period is at most one block, a longer period cannot be the smallest.
        candidates = candidates[
            :, ~_is_contained(candidates, matches[:, matches[2] <= block_size])
        ]
        candidates = candidates[:, self._same(candidates[0], candidates[2], block_size)]
        # If the previous block also matches, its anchor has already started this match.
        prev_start = np.maximum(candidates[0] - block_size, 0)
        start, end, period = candidates[
            :, (candidates[0] == 0) | ~self._same(prev_start, candidates[2], block_size)
        ]
        return np.stack(
            [
                start
                - self._agreeing(
                    start, period, np.minimum(start, block_size), backwards=True
                ),
                end,
                period,
            ]
        )

    def _advanced(self, matches: np.ndarray) -> np.ndarray:
        start, end, period = matches
        return np.stack(
            [
                start,
                end + self._agreeing(end - period, period, len(self._words) - end),
                period,
            ]
        )

    def _agreeing(
        self,
        position: np.ndarray,
        period: np.ndarray,
        max_len: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count consecutive words from (or before) ``position`` equal to those ``period`` later, by galloping search."""
        min_len = np.zeros_like(max_len)
        max_len = max_len.copy()
        while (pending := np.flatnonzero(min_len < max_len)).size:
            probe_len = np.minimum(
                2 * min_len[pending] + 1, (min_len[pending] + max_len[pending] + 1) // 2
            )
            is_match = self._same(
                position[pending] - probe_len * backwards, period[pending], probe_len
            )
            min_len[pending[is_match]], max_len[pending[~is_match]] = (
                probe_len[is_match],
                probe_len[~is_match] - 1,
            )
        return min_len

    def _same(
        self, start: np.ndarray, period: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        left_hash, right_hash = (
            (self._sums[:, i + length] - self._sums[:, i]) % _PRIMES
            for i in (start, start + period)
        )
        return (left_hash * self._powers[:, period] % _PRIMES == right_hash).all(axis=0)

    def _remember(self, word_ids: np.ndarray) -> None:
        batch_start = len(self._words)
        self._words = np.append(self._words, word_ids)
        while self._powers.shape[1] < len(self._words):
            multiplier = self._powers[:, -1:] * _BASES % _PRIMES
            self._powers = np.hstack(
                [self._powers, self._powers * multiplier % _PRIMES]
            )
        terms = self._powers[:, batch_start : len(self._words)] * word_ids % _PRIMES
        self._sums = np.hstack([self._sums, self._sums[:, -1:] + terms.cumsum(axis=1)])


def _is_contained(spans: np.ndarray, outer_spans: np.ndarray) -> np.ndarray:
    """Return whether each span is fully contained in one of ``outer_spans``."""
    starts, ends, _ = outer_spans[:, np.argsort(outer_spans[0])]
    max_ends = np.maximum.accumulate(np.append(0, ends))
    return max_ends[np.searchsorted(starts, spans[0], "right")] >= spans[1]


def _find_runs_in_batch(
    texts: pa.Array, min_repeats: int, min_words: int, keep_layout: bool
) -> pa.Array:
    data, byte_offsets = ragged.from_binary(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = runs(in_word, byte_offsets)
    words = ragged.to_binary(
        data[in_word], ragged.lengths_to_offsets(word_ends - word_starts)
    )
    offsets = np.searchsorted(word_starts, byte_offsets)

    # Concatenate all texts into one sequence, with a unique sentinel after each to terminate its runs.
    sequence = np.insert(
        words.dictionary_encode().indices.to_numpy(),
        offsets[1:],
        len(words) + np.arange(len(texts)),
    )
    detector = TandemRepeatDetector(np.diff(offsets).max() // min_repeats)
    batches = np.split(
        sequence, range(_WORDS_PER_BATCH, len(sequence), _WORDS_PER_BATCH)
    )
    run_spans = np.hstack([detector.append(batch) for batch in batches])
    run_spans = run_spans[
        :,
        run_spans[1] - run_spans[0]
        >= np.maximum(min_words, min_repeats * run_spans[2]),
    ]
    start, end, period = run_spans[:, np.lexsort((run_spans[2], run_spans[0]))]
    text_idx = np.searchsorted(offsets + np.arange(len(offsets)), start, "right") - 1
    start, end = start - text_idx, end - text_idx

    coverage_deltas = np.bincount(
        start + period, minlength=len(words) + 1
    ) - np.bincount(end, minlength=len(words) + 1)
    keep_mask = coverage_deltas.cumsum()[:-1] == 0
    if keep_layout:
        collapsed = _remove_words(
            data, byte_offsets, word_ends, np.flatnonzero(~keep_mask)
        )
    else:
        collapsed = pc.binary_join(
            ragged.to_lists(
                words.filter(keep_mask), ragged.lengths_to_offsets(keep_mask)[offsets]
            ),
            b" ",
        )
    run_records = pa.record_batch(
        {"start": start - offsets[text_idx], "length": end - start, "period": period}
    )
    runs_by_text = ragged.to_lists(
        run_records.to_struct_array(),
        np.searchsorted(text_idx, np.arange(len(offsets))),
    )
    return pa.record_batch(
        {"runs": runs_by_text, "collapsed": collapsed.view(pa.string())}
    ).to_struct_array()


def _remove_words(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    word_ends: np.ndarray,
    drop_idx: np.ndarray,
) -> pa.Array:
    """Remove the words at ``drop_idx``. Each deletion starts at the end of the previous word in the same text."""
    coverage_deltas = np.zeros(len(data) + 1, np.int8)
    coverage_deltas[word_ends[drop_idx - 1]] += 1
    coverage_deltas[word_ends[drop_idx]] -= 1
    keep_mask = coverage_deltas.cumsum(dtype=np.int8)[:-1] == 0
    return ragged.to_binary(
        data[keep_mask], ragged.lengths_to_offsets(keep_mask)[byte_offsets]
    )
