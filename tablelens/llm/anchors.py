"""Content anchors: which stretches of a text may hold a byte string found elsewhere.

Every window of ``span`` bytes is keyed by one of the ``GRAM``-byte substrings inside it:
the one with the smallest hash, the leftmost of equals. The choice depends on the window's
content alone, so equal windows have equal keys at equal places, wherever they stand.
Neighbouring windows mostly share their key, so a text becomes a short list of runs.
"""

from __future__ import annotations

import numpy as np

#: Bytes that an anchor hashes (a power of two).
GRAM = 64
#: Longest stretch handled at once; places in it fit the low bits of a hash.
BLOCK = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on (uint8 in, uint64 out)."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _ODD
    h ^= h >> np.uint64(29)
    factor, width = 0xBF58476D1CE4E5B9, 1
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    h ^= h >> np.uint64(31)
    h *= _ODD
    h ^= h >> np.uint64(32)
    return h


def window_runs(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``span``-byte windows with one anchor: keys, first starts, lengths.

    Each start of a window lies in exactly one run, and a run has at most
    ``span - GRAM + 1`` starts.
    """
    found = []
    for at in range(0, max(len(data) - span + 1, 0), BLOCK):
        hashes = gram_hashes(data[at : at + BLOCK + span - 1])
        low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        window, width = span - GRAM + 1, 1
        while width * 2 <= window:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < window:
            low = np.minimum(low[: width - window], low[window - width :])
        first = np.append(0, (low[1:] != low[:-1]).nonzero()[0] + 1)
        keys = hashes[(low[first] & _PLACE).astype(np.int64)].view(np.int64)
        found.append((keys, first + at, np.diff(np.append(first, len(low)))))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))
