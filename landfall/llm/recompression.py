"""Merge words into progressively longer symbols so identical passages share interior symbols.

Implements recompression (Jeż, 2015), with runs restricted to short symbols as in Kociumaka,
Radoszewski, Rytter and Waleń. Rounds alternate between compressing runs of one symbol and pairs
of a "left" and a "right" symbol. A symbol's id and side are hashes of its content, so they are
consistent across tasks and no round needs a shared dictionary or a shuffle.

The parse near a window's boundaries can depend on the surrounding text. The context-independent
part is the window's *core*, and each round trims at most one run or symbol from each end of it.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from landfall.llm.words import combine

# Per-round growth factor for the maximum length of a symbol eligible for run compression.
_RUN_GROWTH = 8 / 7


class ParseLevel(NamedTuple):
    """One level of the parse, where symbol ``i`` covers words ``bounds[i]:bounds[i + 1]``.

    The core of the ``j``-th pending window spans symbols ``first[j]`` to ``last[j]``, inclusive.
    """

    names: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's symbol id and start position for each window of ``width`` word hashes.

    The anchor is the first symbol of at least ``anchor_words`` words to form in the window's core.
    It depends only on the window's words, so identical windows have the same anchor at the same
    offset. If the core is exhausted first, the position is -1 for the window and all its duplicates.
    """
    symbol_ids = np.zeros(len(starts), np.uint64)
    positions = np.full(len(starts), -1)
    pending = np.arange(len(starts))
    level = ParseLevel(
        word_hashes, np.arange(len(word_hashes) + 1), starts, starts + width - 1
    )
    for step in count():
        if not len(pending):
            return symbol_ids, positions
        level = (_compress_pairs if step % 2 else _compress_runs)(level, step // 2)
        is_long = np.diff(level.bounds) >= anchor_words
        long_symbols = np.append(np.flatnonzero(is_long), len(is_long))
        next_long = np.repeat(long_symbols, np.diff(long_symbols, prepend=-1))[
            level.first
        ]
        has_anchor = next_long <= level.last
        anchored = pending[has_anchor]
        anchors = next_long[has_anchor]
        symbol_ids[anchored], positions[anchored] = (
            level.names[anchors],
            level.bounds[anchors],
        )
        is_pending = ~has_anchor & (level.first <= level.last)
        pending = pending[is_pending]
        level = level._replace(
            first=level.first[is_pending], last=level.last[is_pending]
        )


def _compress_runs(level: ParseLevel, round_number: int) -> ParseLevel:
    is_eligible = np.diff(level.bounds) <= _RUN_GROWTH**round_number
    merge_with_prev = np.append(
        False, (level.names[1:] == level.names[:-1]) & is_eligible[1:]
    )
    return _merge_symbols(level, merge_with_prev, is_eligible, is_eligible)


def _compress_pairs(level: ParseLevel, round_number: int) -> ParseLevel:
    is_left = combine(level.names, round_number) >> 63 == 0
    merge_with_prev = np.append(False, is_left[:-1] & ~is_left[1:])
    return _merge_symbols(level, merge_with_prev, ~is_left, is_left)


def _merge_symbols(
    level: ParseLevel,
    merge_with_prev: np.ndarray,
    can_merge_left: np.ndarray,
    can_merge_right: np.ndarray,
) -> ParseLevel:
    """Hash each merged group into a new symbol and trim context-dependent ends from each core."""
    boundaries = np.append(np.flatnonzero(~merge_with_prev), len(merge_with_prev))
    symbol_ids = level.names[boundaries[:-1]]
    sizes = np.diff(boundaries)
    merged = np.flatnonzero(sizes > 1)
    endpoint_hashes = combine(
        symbol_ids[merged], level.names[boundaries[merged + 1] - 1]
    )
    symbol_ids[merged] = combine(endpoint_hashes, sizes[merged].astype(np.uint64))
    parent = np.cumsum(~merge_with_prev) - 1
    first = (parent + can_merge_left)[level.first]
    last = (parent - can_merge_right)[level.last]
    return ParseLevel(symbol_ids, level.bounds[boundaries], first, last)
