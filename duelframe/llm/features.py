"""Hashed counts of byte n-grams of whole texts, the input of the linear text models."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20


def gram_counts(data: bytes, buckets: int, sizes: tuple[int, ...] = (1, 2, 3, 4)) -> np.ndarray:
    """How often the n-grams of each size fall into each bucket (a power of two); long texts are read in chunks."""
    counts, shift = np.zeros(buckets, np.int64), np.uint32(32 - (buckets.bit_length() - 1))
    for at in range(0, len(data), CHUNK):
        row = np.frombuffer(data, "u1", min(len(data) - at, CHUNK + max(sizes) - 1), at).astype(np.uint32)
        code = np.zeros(len(row), np.uint32)
        for n in range(1, max(sizes) + 1):
            if len(row) < n:
                break
            code = code[: len(row) - n + 1] * np.uint32(16777619) + row[n - 1 :] + np.uint32(1)
            if n in sizes:
                counts += np.bincount(code[:CHUNK] * np.uint32(2654435761) >> shift, minlength=buckets)
    return counts


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts as shares of their sum, row by row."""
    return (counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)).astype(np.float32)
