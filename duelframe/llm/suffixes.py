"""Suffix arrays in numpy, sorted by refining groups of equal beginnings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


def refined_order(first: np.ndarray, further: Iterable[Callable]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Strings in order, and their ranks after each refinement.

    ``first`` holds a number for the beginning of each string, which puts the
    strings into groups. Each function of ``further`` takes the present ranks
    and the strings that still share a group, and returns numbers below 2**31
    for what comes next in them. Only those strings are sorted again. A rank is
    the number of strings before the group; equal ranks mean equal beginnings.
    Refinement ends early when every string is alone.
    """
    n = len(first)
    order = np.argsort(first).astype(np.int32)
    key, slots, rank = first[order], np.arange(n, dtype=np.int32), np.empty(n, np.int32)
    levels, further = [], iter(further)
    while True:
        change = np.ones(len(slots), bool)
        change[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(change)
        rank[order[slots]] = np.repeat(slots[heads], np.diff(heads, append=len(slots)))
        levels.append(rank.copy())
        alone = change.copy()
        alone[:-1] &= change[1:]
        slots = slots[~alone]
        following = next(further, None)
        if following is None or not len(slots):
            return order, levels
        strings = order[slots]
        key = rank[strings].astype(np.int64) << 32 | following(rank, strings)
        sort = np.argsort(key)
        order[slots], key = strings[sort], key[sort]


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """:func:`refined_order` of all suffixes: level h stands for their first 2**h symbols, and the last level for all.

    No suffix may be the beginning of another one; a last symbol that occurs
    once sees to that.
    """
    return refined_order(symbols, (lambda rank, start, shift=1 << h: rank[start + shift] for h in range(31)))


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes ``a`` and ``b`` share, pair by pair, from the levels of :func:`suffix_order`."""
    total = np.zeros(len(a), np.int64)
    for h in range(len(levels) - 1, -1, -1):
        total += (levels[h][a + total] == levels[h][b + total]).astype(np.int64) << h
    return total
