"""Suffix array construction and vectorised multi-pattern binary search for one in-memory shard."""

from collections.abc import Iterator

import numpy as np

from grantlens.llm.arrays import find_run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in sorted order. ``symbols`` must be non-negative and end with a unique sentinel.

    Uses prefix doubling (Larsson and Sadakane, 2007). The first pass sorts by as many symbols as fit in one
    integer. Each later pass doubles that depth for the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    depth = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied[order]]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[starts] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffixes


def iter_match_ranges(
    symbols: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Search for the suffixes of ``patterns`` at ``starts``, extending the match by one symbol per step.

    Yields the match length, the starts that still match, and the matching range ``[low, high)`` of
    ``suffixes`` for each. A negative symbol never matches; ``patterns`` must end with one as a sentinel.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffixes))
    depth = 0
    while True:
        targets = np.append(patterns[starts + depth], patterns[starts + depth] + 1)
        low, high = _lower_bounds(
            symbols[depth:], suffixes, targets, np.tile(low, 2), np.tile(high, 2)
        ).reshape(2, -1)
        has_match = low < high
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        depth = depth + 1
        if not len(starts):
            return
        yield depth, starts, low, high


def _lower_bounds(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first index in each range of ``suffixes`` whose symbol is at least the target."""
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low
