"""Packing documents into token sequences of equal length by the sum-of-squares rule.

Each task packs the documents of its own input split, so packing needs no
shuffle and a lost task is simply run again on the same rows. A task keeps
only its open windows: a level array counts them by how full they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from duelframe.llm.tokens import encoder, tokenizer_json

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces that a task hands on together.
PIECES_AT_ONCE = 500


class SquaresPacker:
    """Places pieces of token sequences into windows of ``size`` ids.

    Of all levels at which a piece fits, it takes the one after which the
    squared numbers of partially filled windows per level have the smallest
    sum; of equal ones, the fullest. Few levels then hold many windows, so
    later pieces find a window that they fill exactly.
    """

    def __init__(self, size: int, first_sequence: int = 0):
        self.size = size
        self.next = first_sequence
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size)]
        self.done: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), ids.tobytes(), total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        """Places a whole document: full windows first, then what is left of it."""
        size, total, cut = self.size, len(ids), len(ids) - len(ids) % self.size
        for start in range(0, cut, size):
            self._close([(doc, start, ids[start : start + size], total)])
        if left := total - cut:
            counts = self.counts
            leave = np.where(counts[: size - left + 1] > 0, 1 - 2 * counts[: size - left + 1], np.iinfo(np.int64).max // 2)
            leave[0] = 0
            arrive = 2 * counts[left:] + 1
            arrive[-1] = 0
            change = (leave + arrive)[::-1]
            level = size - left - int(change.argmin())
            window = self.open[level].pop() if level else []
            window.append((doc, cut, ids[cut:].copy(), total))
            counts[level] -= level > 0
            if level + left == size:
                self._close(window)
            else:
                self.open[level + left].append(window)
                counts[level + left] += 1

    def finish(self) -> None:
        """Fills the windows still open from each other; the rest goes to sequences of power-of-two length."""
        row = [piece for level in reversed(self.open) for window in level for piece in window]
        left = sum(len(piece[2]) for piece in row)
        self.open, self.counts = [[] for _ in range(self.size)], np.zeros(self.size + 1, np.int64)
        row.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc, start, ids, total = row.pop()
                if len(ids) > room:
                    row.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                window.append((doc, start, ids, total))
                room -= len(ids)
            self._close(window)

    def take(self) -> pa.RecordBatch:
        """The pieces of all windows closed since the last call."""
        rows, self.done = self.done, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        names = [part.split()[0] for part in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, window: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) as pieces of sequences of at most ``window`` ids.

    A document is the ids of its whole text followed by ``end_id``. One row
    per piece: where it starts in its document, its length and ids
    (little-endian unsigned 32-bit), the document's number of ids, the
    sequence and the piece's offset there. Documents that fit in a window
    stay whole, except the few that fill up the last windows of a task.

    Null and empty texts are one ``end_id``. Rows with a null or repeated
    doc_id are packed like any other. No rows give no pieces. Other columns
    are ignored. ``tokenizer`` is the path of a tokenizers file.
    """
    definition = tokenizer_json(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SquaresPacker(window, TaskContext.get().partitionId() << 36)
        coder = encoder(definition)
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text"))):
                packer.add(doc, np.append(ids, np.uint32(end_id)))
                if len(packer.done) >= PIECES_AT_ONCE:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
