"""Exact duplicates by counting quotient filters, with a check of the bytes."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import stored

QUOTIENT_BITS = 16


class CountingQuotientFilter:
    """Counts of 64-bit fingerprints: the upper bits name a slot run, the lower bits are kept in sorted order.

    ``runs`` has the length of every quotient's run, ``remainders`` the rest
    of each fingerprint and ``counts`` how often it came. Nothing is
    dropped, so filters merge without loss.
    """

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray | None = None):
        """From unsigned fingerprints in any order, repeated ones with their counts summed."""
        found, where, n = np.unique(fingerprints.astype(np.uint64), return_inverse=True, return_counts=True)
        self.counts = n.astype(np.int64) if counts is None else np.bincount(where, counts, len(found)).astype(np.int64)
        self.runs = np.bincount((found >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64), minlength=1 << QUOTIENT_BITS)
        self.remainders = found & np.uint64((1 << (64 - QUOTIENT_BITS)) - 1)

    def fingerprints(self) -> np.ndarray:
        """All distinct fingerprints, ascending."""
        quotients = np.repeat(np.arange(1 << QUOTIENT_BITS, dtype=np.uint64), self.runs)
        return quotients << np.uint64(64 - QUOTIENT_BITS) | self.remainders

    def merge(self, other: CountingQuotientFilter) -> CountingQuotientFilter:
        """The filter of both sets of fingerprints."""
        return CountingQuotientFilter(np.concatenate([self.fingerprints(), other.fingerprints()]), np.concatenate([self.counts, other.counts]))

    def pack(self) -> tuple[bytes, bytes, bytes]:
        """Run lengths of the quotients in use, remainders of 48 bits, and counts."""
        used = np.flatnonzero(self.runs)
        runs = np.stack([used, self.runs[used]]).astype("<u4").tobytes()
        return runs, self.remainders.astype("<u8").view("u1").reshape(-1, 8)[:, :6].tobytes(), self.counts.astype("<u4").tobytes()

    @classmethod
    def unpack(cls, runs: bytes, remainders: bytes, counts: bytes) -> CountingQuotientFilter:
        """The reverse of :meth:`pack`."""
        made = cls.__new__(cls)
        used, lengths = np.frombuffer(runs, "<u4").reshape(2, -1).astype(np.int64)
        made.runs = np.zeros(1 << QUOTIENT_BITS, np.int64)
        made.runs[used] = lengths
        wide = np.zeros((len(remainders) // 6, 8), "u1")
        wide[:, :6] = np.frombuffer(remainders, "u1").reshape(-1, 6)
        made.remainders, made.counts = wide.reshape(-1).view("<u8"), np.frombuffer(counts, "<u4").astype(np.int64)
        return made


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, fingerprint): SHA-256 of each whole text with A-Z in lower case, and its first 64 bits."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t or b"").lower()).digest() for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            first = np.frombuffer(b"".join(found), "<i8")[::4]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary()), pa.array(first)], ["doc_id", "digest", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, digest binary, fingerprint long")


def repeated_fingerprints(digests: DataFrame, segment_size: int = 1 << 20) -> DataFrame:
    """(fingerprint, n) of the fingerprints that come more than once.

    Every task counts its rows in filters, one per segment of the fingerprint
    space; the filters of a segment then merge. A fingerprint that a third of
    all rows share is one slot of each task's filter. Segments grow in number
    with the table, so none holds more than about ``segment_size`` fingerprints.
    """
    spark = digests.sparkSession
    segments = max(spark.sparkContext.defaultParallelism, digests.count() // segment_size + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def filters() -> pa.RecordBatch:
            prints = np.concatenate(held).view(np.uint64)
            segment = (prints % np.uint64(segments)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            found, starts = np.unique(segment[order], return_index=True)
            packed = [CountingQuotientFilter(part).pack() for part in np.split(prints[order], starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c, pa.binary()) for c in zip(*packed))], ["segment", "runs", "remainders", "counts"])

        for batch in batches:
            held.append(batch.column("fingerprint").to_numpy())
            size += len(batch)
            if size >= segment_size:
                yield filters()
                held, size = [], 0
        if size:
            yield filters()

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        whole = [CountingQuotientFilter.unpack(*row) for row in part[["runs", "remainders", "counts"]].itertuples(index=False)]
        while len(whole) > 1:
            whole = [a.merge(b) for a, b in zip(whole[::2], whole[1::2])] + whole[len(whole) & ~1 :]
        again = whole[0].counts > 1
        return pd.DataFrame({"fingerprint": whole[0].fingerprints()[again].view(np.int64), "n": whole[0].counts[again]})

    filters = digests.select("fingerprint").mapInArrow(build, "segment long, runs binary, remainders binary, counts binary")
    return filters.groupBy("segment").applyInPandas(merge, "fingerprint long, n long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the group of equal texts it is in, and whether it stays.

    Texts are equal when they are identical after lower-casing A-Z only; a
    null text is an empty one. Of a group the row with the largest doc_id
    stays. Returns doc_id, keep_id, group_size, kept and text_sha256 (hex, of
    the lower-cased text).

    Fingerprints that the filters count more than once lead to the texts
    themselves, which are grouped byte by byte. Rows that repeat a doc_id and
    its text stay together; a row without a doc_id stays only if its whole
    group has none. No rows give no rows; other columns are ignored.
    """
    digests = stored(text_digests(docs), "digests")
    repeated = repeated_fingerprints(digests)
    suspects = stored(digests.join(repeated.select("fingerprint"), "fingerprint", "left_semi").select("doc_id", "digest"), "suspects")
    # A row without an id cannot be looked up; its digest finds the group all the same.
    bytes_of = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase).alias("text"))
    wanted = suspects.select("doc_id").distinct()
    groups = (
        bytes_of.join(wanted, bytes_of.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
        .where("group_size > 1")
    )
    return digests.join(stored(groups, "groups"), "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("group_size") > 1, F.col("doc_id").eqNullSafe(F.col("keep_id"))).otherwise(F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
