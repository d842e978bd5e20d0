"""Heap-based byte-pair encoding (BPE) of a single word.

The batch methods scan a word once per merge, which is quadratic in its length. This implementation
produces the same tokens in ``O(n log n)`` time and is used for the rare very long word.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import AnyStr

LONG_WORD_THRESHOLD = 256


def merge_word(
    word: AnyStr, ranks: Mapping[AnyStr, int], min_tokens: int = 1
) -> list[AnyStr]:
    """Merge adjacent tokens by lowest rank, leftmost first, until no merge applies or ``min_tokens`` remain."""
    length = len(word)
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < length:
            rank = ranks.get(word[start : ends[middle]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(length):
        push_candidate(start)
    num_tokens = length
    while heap and num_tokens > min_tokens:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            num_tokens -= 1
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [word[start:end] for start, end in enumerate(ends) if end]
