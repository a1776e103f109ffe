"""Suffix arrays by induced sorting, and permuted common prefixes, over numpy arrays.

The steps are those of linear-time induced sorting: classify each suffix as smaller (S)
or larger (L) than its right neighbour, sort the substrings between leftmost S suffixes,
recurse on their names while some are equal, then induce the order of all suffixes.
A scan handles a block of entries at once: the block ends before the first place that
its own entries fill, so each entry is final when it is read.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 256


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before its right neighbour (the last one counts as such)."""
    n = len(text)
    step = np.flatnonzero(text[1:] != text[:-1])
    rises = text[step + 1] > text[step]
    # a run of equal symbols takes the direction of the change that ends it
    ends = np.append(step, n - 1)
    return np.repeat(np.append(rises, True), np.diff(ends, prepend=-1))


def _induce(order, text, wanted, edges, forward: bool) -> None:
    """Scan ``order`` one way and place each entry's left neighbour if ``wanted``.

    ``edges`` holds the next free place of each symbol: bucket starts for a scan to the
    right, bucket ends (exclusive) for a scan to the left.
    """
    n, size, at = len(order), _BLOCK, 0
    view = order if forward else order[::-1]
    while at < n:
        source = view[at : at + size]
        place = (source > 0).nonzero()[0]
        left = source[place] - 1
        keep = wanted[left].nonzero()[0]
        end = min(at + size, n)
        if len(keep):
            place, left = place[keep], left[keep]
            # stable order by symbol: symbol in the high bits, place in the block below
            keyed = text[left].astype(np.int64)
            keyed <<= 32
            keyed |= place
            keyed.sort()
            symbol, place = keyed >> 32, keyed & 0xFFFFFFFF
            free = edges[symbol] if forward else n - edges[symbol]
            first_filled = int(free.min())
            if first_filled < end:
                end = first_filled
                keep = (place < end - at).nonzero()[0]
                symbol, place, free = symbol[keep], place[keep], free[keep]
            if len(place):
                change = np.empty(len(symbol), bool)
                change[0] = True
                np.not_equal(symbol[1:], symbol[:-1], out=change[1:])
                starts = change.nonzero()[0]
                counts = np.empty_like(starts)
                counts[-1] = len(symbol) - starts[-1]
                np.subtract(starts[1:], starts[:-1], out=counts[:-1])
                free += np.arange(len(symbol))
                free -= starts.repeat(counts)
                view[free] = source[place] - 1
                edges[symbol[starts]] += counts if forward else -counts
        size = max(_BLOCK, 2 * (end - at))
        at = end


def _sorted_from(marks, text, small, bounds) -> np.ndarray:
    """Order of all suffixes induced from leftmost S positions ``marks``, in their order."""
    n = len(text)
    order = np.full(n, -1, np.int32)
    symbols = text[marks]
    by = np.argsort(symbols, kind="stable")
    held = symbols[by]
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    counts = np.diff(np.append(first, len(held)))
    ends = bounds[held[first] + 1]
    order[np.repeat(ends - counts - first, counts) + np.arange(len(held))] = marks[by]
    _induce(order, text, ~small, bounds[:-1].copy(), forward=True)
    order[small[order] & (order >= 0)] = -1
    order[0] = n - 1
    _induce(order, text, small, bounds[1:].copy(), forward=False)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order.

    ``text`` holds integers from 0; its last symbol must be the only 0.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    small = _smaller_than_next(text)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text))])
    leftmost = small.copy()
    leftmost[0] = False
    leftmost[1:] &= ~small[:-1]
    marks = np.flatnonzero(leftmost).astype(np.int32)
    order = _sorted_from(marks, text, small, bounds)
    if len(marks) > 1:
        names, distinct = _names(order[leftmost[order]], marks, text)
        if distinct < len(marks):
            ranked = marks[suffix_array(names)]
        else:
            ranked = np.empty_like(marks)
            ranked[names] = marks
        order = _sorted_from(ranked, text, small, bounds)
    return order


def _names(by_rank, marks, text) -> tuple[np.ndarray, int]:
    """Name each substring between neighbouring ``marks``: equal ones share a number."""
    length = np.zeros(len(text), np.int32)
    length[marks[:-1]] = np.diff(marks) + 1
    a, b = by_rank[:-1], by_rank[1:]
    differs = length[a] != length[b]
    left, k = np.flatnonzero(~differs), 0
    while len(left):
        same = text[a[left] + k] == text[b[left] + k]
        differs[left[~same]] = True
        left, k = left[same], k + 1
        left = left[length[a[left]] > k]
    name = np.zeros(len(text), np.int32)
    name[by_rank[1:]] = np.cumsum(differs)
    return name[marks], int(differs.sum()) + 1


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: length of the prefix shared with the suffix sorted just before it.

    Also returns that neighbour (-1 for the first). Where the symbols to the left of both
    are equal, the length is one less than at the position to the left; only the others
    are compared symbol by symbol.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    direct = (here == 0) | (before <= 0)
    rest = np.flatnonzero(~direct)
    direct[rest] = text[rest - 1] != text[before[rest] - 1]
    at = np.flatnonzero(direct & (before >= 0))
    shared = np.zeros(n, np.int64)
    # eight symbols at a time while bytes allow it
    left, k = at, 0
    padded = np.append(text, np.full(8, 0, text.dtype))
    if text.dtype == np.uint8:
        words = np.ndarray(n + 1, "<u8", padded.tobytes(), strides=(1,))
        while len(left):
            same = words[left + k] == words[before[left] + k]
            shared[left[~same]] = k
            left, k = left[same], k + 8
            over = np.maximum(left, before[left]) + k >= n
            shared[left[over]] = k
            left = left[~over]
        left = at
    while len(left):
        i, j = left + shared[left], before[left] + shared[left]
        ok = np.maximum(i, j) < n
        ok[ok] = text[i[ok]] == text[j[ok]]
        left = left[ok]
        shared[left] += 1
    source = np.maximum.accumulate(np.where(direct, here, 0))
    return shared[source] - (here - source), before
