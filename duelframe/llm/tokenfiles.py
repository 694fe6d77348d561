"""Token ids of a corpus in compressed, searchable files: one wavelet matrix per shard.

A wavelet matrix keeps a sequence of ids as one plane of bits per binary
digit. From it one can read any token, count a token before a position, and
find its n-th occurrence, without unpacking the sequence.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelframe.functions.storage import fresh_folder, stored
from duelframe.llm.files import create, read
from duelframe.llm.tokens import encoder, tokenizer_json

MAGIC = b"WAVM0001"
SHARDS = "part int, shard int, path string, first long, n_docs long, n_tokens long"


class WaveletMatrix:
    """Succinct sequence of non-negative integers with access, rank and select."""

    def __init__(self, planes: list[np.ndarray], length: int):
        #: Packed bits of each digit, highest first, in the order that the digits before have sorted.
        self.planes, self.length = planes, length
        self.zeros = [length - int(np.bitwise_count(p).sum()) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        row = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = []
        for digit in reversed(range(digits)):
            ones = (row & row.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            row = np.concatenate([row[np.flatnonzero(~ones)], row[np.flatnonzero(ones)]])
        return cls(planes, len(ids))

    def all(self) -> np.ndarray:
        """The whole sequence, by undoing the sorting from the last digit to the first."""
        digits = len(self.planes)
        row = np.zeros(self.length, np.uint16 if digits <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(row)
            before[np.flatnonzero(~ones)] = row[:zeros]
            before[np.flatnonzero(ones)] = row[zeros:] | row.dtype.type(1 << digit)
            row = before
        return row.astype("<u4")

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        if self._ranks is None:
            self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        byte, bit = divmod(position, 8)
        rest = int(self.planes[level][byte]) & ((1 << bit) - 1) if bit else 0
        return int(self._ranks[level][byte]) + rest.bit_count()

    def access(self, position: int) -> int:
        """The token at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][position >> 3]) >> (position & 7) & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, stop)
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, stop = (zeros + a, zeros + b) if bit else (start - a, stop - b)
        return start, stop

    def rank(self, token: int, position: int | None = None) -> int:
        """How often a token occurs before a position, or at all."""
        if token < 0 or token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.length if position is None else position)
        return stop - start

    def select(self, token: int, n: int) -> int:
        """The position of a token's n-th occurrence, from 0."""
        if not 0 <= n < self.rank(token):
            raise IndexError(n)
        position = self._range(token, self.length)[0] + n
        for level in reversed(range(len(self.planes))):
            bit, zeros = token >> (len(self.planes) - 1 - level) & 1, self.zeros[level]
            wanted, low, high = (position - zeros if bit else position), 0, self.length
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            position = low
        return position


def dump_shard(docs: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file: a header in JSON, then the documents' ids and ends and the bit planes, each compressed."""
    matrix = WaveletMatrix.build(ids)
    blocks = [np.array([d or 0 for d in docs], "<i8"), np.array([d is None for d in docs], "u1"), np.asarray(ends, "<i8"), *matrix.planes]
    packed = [pa.compress(b.tobytes(), codec="zstd", asbytes=True) for b in blocks]
    header = json.dumps({"tokens": len(ids), "docs": len(docs), "blocks": [[len(p), b.nbytes] for p, b in zip(packed, blocks)]}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *packed])


def load_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, the end of each document, and the tokens of a shard file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    at = 12 + int.from_bytes(data[8:12], "little")
    header, blocks = json.loads(data[12:at]), []
    for size, raw in header["blocks"]:
        blocks.append(np.frombuffer(pa.decompress(data[at : at + size], raw, codec="zstd", asbytes=True) if raw else b"", "u1"))
        at += size
    docs = [None if gone else d for d, gone in zip(blocks[0].view("<i8").tolist(), blocks[1].tolist())]
    return docs, blocks[2].view("<i8"), WaveletMatrix(blocks[3:], header["tokens"])


def write_token_files(docs: DataFrame, folder: str | None = None, end_id: int = 0, shard_tokens: int = 1 << 22, tokenizer: str | None = None) -> DataFrame:
    """Writes the ids of every text of ``docs`` (doc_id, text) in ascending doc_id order; returns the list of files.

    Each document is the ids of its whole text followed by ``end_id``. The
    corpus is dealt by ranges of doc_id, and each range is written in shards
    of about ``shard_tokens`` ids that hold whole documents. The list has a
    row per shard: its path, the number of ids in all shards before it, its
    documents and ids. It names only files of tasks that succeeded; a task
    that is run again writes new files.

    Null texts count as empty, null doc_ids come first, equal doc_ids keep
    any order among themselves, and no rows give no files. Other columns are
    ignored.
    """
    definition = tokenizer_json(tokenizer)
    folder = folder or fresh_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt, coder = TaskContext.get().partitionId(), uuid.uuid4().hex, encoder(definition)
        names: list = []
        runs: list[np.ndarray] = []
        sizes: list[int] = []
        rows: list[dict] = []
        first = 0

        def flush() -> None:
            nonlocal first, names, runs, sizes
            path = f"{folder}/{part:06d}-{len(rows):05d}-{attempt}.wavm"
            ids = np.concatenate(runs)
            with create(path) as out:
                out.write(dump_shard(names, np.cumsum(sizes), ids))
            rows.append({"part": part, "shard": len(rows), "path": path, "first": first, "n_docs": len(names), "n_tokens": len(ids)})
            first += len(ids)
            names, runs, sizes = [], [], []

        held = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text"))):
                names.append(doc)
                runs += [ids, np.array([end_id], "<u4")]
                sizes.append(len(ids) + 1)
                held += len(ids) + 1
                if held >= shard_tokens:
                    flush()
                    held = 0
        if names:
            flush()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), *((n, pa.int64()) for n in ("first", "n_docs", "n_tokens"))]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stored(ordered.mapInArrow(write, SHARDS), "token-shards")
    # One row per task, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return shards.join(parts, "part").select("path", (F.col("first") + F.col("before")).alias("first"), "n_docs", "n_tokens")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents before it), n_tokens and its ids.

    ``ids`` are little-endian unsigned 32-bit integers. Each file is read by
    one task.
    """
    shards = stored(shards.select("path", "first"), "token-list")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                with read(path) as source:
                    docs, ends, matrix = load_shard(source.read())
                starts = np.concatenate([[0], ends[:-1]])
                data = pa.py_buffer(matrix.all().tobytes())
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4").tobytes())
                ids = pa.Array.from_buffers(pa.binary(), len(docs), [None, offsets, data])
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts + first), pa.array(ends - starts), ids], ["doc_id", "start", "n_tokens", "ids"])

    files = shards.repartition(max(1, shards.count()))
    return files.mapInArrow(load, "doc_id long, start long, n_tokens long, ids binary")
