"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

import re

import numpy as np

BLANK = re.compile(rb"[\x20\x09-\x0D]")
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones((2, 0), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE and of its inverse modulo 2 to the 64."""
    global _powers
    if _powers.shape[1] < n:
        rows = np.full((2, max(n, 1 << 14)), 1, np.uint64)
        rows[0, 1:], rows[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(rows, axis=1, dtype=np.uint64)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits well spread, one to one."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of a text with A-Z in lower case; words end at blanks, tabs and line ends."""
    data, found, at = text.encode().lower(), [np.empty(0, np.uint64)], 0
    while at < len(data):
        cut = BLANK.search(data, at + CHUNK)
        stop = cut.start() if cut else len(data)
        row = np.frombuffer(data, "u1", stop - at, at)
        powers, inverses = _power_table(len(row) + 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_BLANK[row], [True]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((row.astype(np.uint64) + np.uint64(1)) * powers[: len(row)], dtype=np.uint64)])
        found.append(mixed((sums[ends] - sums[starts]) * inverses[starts]))
        at = stop
    return np.concatenate(found)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted; fewer words make one shingle, and no words none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    row = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        row = mixed(row * np.uint64(BASE) + words[i : len(words) - size + 1 + i])
    row.sort()
    return row[np.concatenate([[True], row[1:] != row[:-1]])]
