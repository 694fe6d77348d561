"""Passages that repeat themselves: stretches of words with a period, as left by loops and broken pages.

A run is a stretch of words in which words one period apart are equal, at least
four periods long, and which no neighbouring word prolongs. Runs are found with
an enhanced suffix array: where two suffixes, one period apart, part after just
that many words, a square ends that can't move further right. Moving it left
as far as it goes gives the run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duelframe.llm.suffixes import common_length, suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BATCH_WORDS = 1 << 18
SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string"
)


def halves(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every split of an interval of the suffix array in two, by the common length at the split.

    ``shared[k]`` is what the suffixes at k - 1 and k have in common. Returns
    the places k of positive length with the first place of the left half and
    the end of the right half. Every pair of suffixes lies in the two halves of
    exactly one split, whose length is what they have in common.
    """
    splits = np.flatnonzero(shared)
    depth = shared[splits]
    least, levels = shared, [shared]
    longest = int(np.diff(np.flatnonzero(shared == 0), append=len(shared)).max(initial=1))
    while 1 << len(levels) <= longest:
        half = 1 << (len(levels) - 1)
        least = np.minimum(least[:-half], least[half:])
        levels.append(least)
    left, right = splits.copy(), splits + 1
    for h in range(len(levels) - 1, -1, -1):
        step = 1 << h
        further = np.maximum(left - step, 0)
        left = np.where((left >= step) & (levels[h][further] >= depth), further, left)
        inside = right + step <= len(shared)
        right = np.where(inside & (levels[h][np.where(inside, right, 0)] > depth), right + step, right)
    return splits, left - 1, right


def last_squares(order: np.ndarray, rank: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose next word breaks the period.

    For every split, only the suffixes of the smaller half are tried: is the
    suffix one period before or after them in the other half?
    """
    splits, left, right = halves(shared)
    small_left = splits - left <= right - splits
    first, end = np.where(small_left, left, splits), np.where(small_left, splits, right)
    other, other_end = np.where(small_left, splits, left), np.where(small_left, right, splits)
    sizes, found = end - first, []
    groups = np.cumsum(sizes) // (4 * BATCH_WORDS)
    for part in np.split(np.arange(len(splits)), np.flatnonzero(np.diff(groups)) + 1):
        k = np.repeat(part, sizes[part])
        place = np.arange(len(k)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part]) + first[k]
        start, period = order[place], shared[splits[k]]
        for partner in (start + period, start - period):
            place = rank[np.maximum(partner, 0)]
            hit = (partner >= 0) & (place >= other[k]) & (place < other_end[k])
            found.append((np.minimum(start, partner)[hit], period[hit]))
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``symbols``, by start, then period.

    Texts may stand one after the other if they share no symbols and each ends
    with a symbol that occurs once.
    """
    order, levels = suffix_order(symbols)
    shared = np.zeros(len(order), np.int64)
    same = 1 + np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]])
    shared[same] = common_length(levels, order[same - 1], order[same])
    start, period = last_squares(order, levels[-1], shared)
    end = start + 2 * period

    def reaches(place: np.ndarray) -> np.ndarray:
        inside = np.maximum(place, 0)
        return (place >= 0) & (inside + period + common_length(levels, inside, inside + period) == end)

    long = reaches(end - np.maximum(6, 4 * period))
    start, period, end = start[long], period[long], end[long]
    for h in range(len(levels), -1, -1):
        start = np.where(reaches(start - (1 << h)), start - (1 << h), start)
    runs = np.unique(np.stack([start, end, period], axis=1), axis=0)
    # A run also shows with multiples of its period; the smallest comes first.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def describe(words: list[str], runs: list[tuple[int, int, int]]) -> tuple:
    """The result's columns for one text with ``runs`` of (start, length, period)."""
    kept = words
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period : start + length] = True
        kept = [word for word, dropped in zip(words, drop.tolist()) if not dropped]
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    milli = 1000 * best[1] // best[2] if runs else None
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (listed, " ".join(kept))]
    return len(runs), *best, milli, *digests


def repeats_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts are searched together, as many as hold BATCH_WORDS words; a longer text is searched alone."""
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def finish() -> pa.RecordBatch:
        runs = find_runs(np.concatenate(symbols))
        ends = np.cumsum([len(s) for s in symbols])
        firsts, cuts = ends - [len(s) for s in symbols], np.searchsorted(runs[:, 0], ends).tolist()
        rows = []
        for doc_id, words, first, a, b in zip(ids, texts, firsts, [0, *cuts], cuts):
            rows.append((doc_id, *describe(words, [(int(s - first), int(e - s), int(p)) for s, e, p in runs[a:b]])))
        types = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ids, texts, symbols, used, size = [], [], [], 0, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words, numbers = WORD.findall(text.as_py() or ""), {}
            found = [numbers.setdefault(word, len(numbers)) for word in words]
            ids.append(doc_id)
            texts.append(words)
            symbols.append(np.array([*found, len(numbers)], np.int64) + used)
            used, size = used + len(numbers) + 1, size + len(words) + 1
            if size >= BATCH_WORDS:
                yield finish()
                ids, texts, symbols, used, size = [], [], [], 0, 0
    if ids:
        yield finish()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, the one with most repeats, and digests of all runs and of the text without repeats.

    ``start`` (a word's number from 0), ``length`` and ``period`` (in words)
    describe the run with the greatest length per period, the first and then
    the one with the smallest period among equals; they are null where a text
    has no run. ``collapsed_sha256`` is that of the text's words, joined by one
    space, with only the first period of each run kept. A null text has no
    words. Rows stay apart, also with equal or missing ids; other columns are
    ignored, and an empty table gives an empty result.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(repeats_of, SCHEMA)
