"""Short codes for vectors: each vector is cut into parts, and each part replaced by the nearest entry of a small codebook.

The codebooks are learned by Lloyd's rounds whose data hardly moves. A part
lives with the other parts of its position that are nearest to the same entry.
In each round the owners of these groups find out which of their parts are now
nearer to another entry. Only those parts go through the next shuffle; the
others stay where they are stored and are only added up. An owner needs no list
of the parts that left in earlier rounds: the earlier codebooks tell.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import stored

SCALE = 4096
SIZES = (np.int16, np.int32, np.int64)
SALTS = 64
BLOCK_PARTS = 1 << 16
GROUPS = "position int, entry int, salt int, n long, sums array<long>, parts binary"
CODES = "vec_id long, label int, code string, error long"


def usable(vector: str = "embedding") -> F.Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Components times SCALE, rounded down, as an array of (vector, part, place in the part)."""
    scaled = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= 1 << 28:
        raise ValueError(f"vector components must stay below {(1 << 28) // SCALE} in size")
    return scaled.astype(np.int64).reshape(len(vectors), parts, -1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of ``book`` nearest to each part, the lower one of equals, and the squared distance."""
    distance = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in book], axis=1)
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(parts)), entry]


class Outbox:
    """What the tasks of a round send on: parts for their new owners, and totals of the parts that stay."""

    def __init__(self, salt: int):
        self.salt, self.waiting = salt, 0
        self.parts, self.totals = defaultdict(list), {}

    def send(self, position: int, entries: np.ndarray, parts: np.ndarray) -> None:
        for entry in np.unique(entries).tolist():
            self.parts[position, entry].append(parts[entries == entry])
        self.waiting += len(parts)

    def stay(self, position: int, entry: int, parts: np.ndarray) -> None:
        n, sums = self.totals.get((position, entry), (0, 0))
        self.totals[position, entry] = n + len(parts), sums + parts.sum(axis=0)

    def rows(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """The parts that wait, once they are many, and at the end the totals."""
        found = []
        if last or self.waiting >= BLOCK_PARTS:
            for key, blocks in self.parts.items():
                block = np.concatenate(blocks)
                size = next(t for t in SIZES if np.array_equal(block, block.astype(t)))
                found.append((*key, self.salt, len(block), block.sum(axis=0).tolist(), block.astype(size).tobytes()))
            self.parts, self.waiting = defaultdict(list), 0
        if last:
            found += [(*key, self.salt, n, sums.tolist(), None) for key, (n, sums) in self.totals.items() if n]
        if found:
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(column, t) for column, t in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays(columns, ["position", "entry", "salt", "n", "sums", "parts"])


def first_owners(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """All parts of ``vectors``, on their way to the owners of their nearest entries."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box = None
        for batch in batches:
            parts = whole_numbers(batch["embedding"], len(books))
            box = box or Outbox(batch["salt"][0].as_py())
            for position, book in enumerate(books):
                box.send(position, nearest(parts[:, position], book)[0], parts[:, position])
            yield from box.rows()
        if box:
            yield from box.rows(last=True)

    salted = vectors.select("embedding", (F.spark_partition_id() % SALTS).alias("salt"))
    return salted.mapInArrow(deal, GROUPS)


def next_owners(groups: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The parts of ``groups`` that are nearer to another entry now, and the totals of those that stay.

    ``groups`` also has ``born``, the round after which its parts arrived;
    ``history`` holds the codebooks of all rounds up to the present one.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box, width = None, history[0].shape[2]
        for batch in batches:
            for row in batch.to_pylist():
                box = box or Outbox(row["salt"])
                position, entry, n = row["position"], row["entry"], row["n"]
                size = SIZES[(len(row["parts"]) // (n * width)).bit_length() - 2]
                parts = np.frombuffer(row["parts"], size).reshape(n, width).astype(np.int64)
                for books in history[row["born"] : -1]:
                    parts = parts[nearest(parts, books[position])[0] == entry]
                now = nearest(parts, history[-1][position])[0]
                box.stay(position, entry, parts[now == entry])
                box.send(position, now[now != entry], parts[now != entry])
                yield from box.rows()
        if box:
            yield from box.rows(last=True)

    return groups.mapInArrow(judge, GROUPS)


def updated(books: np.ndarray, groups: DataFrame) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; an entry without parts stays."""
    width = books.shape[2]
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    books = books.copy()
    # One row for each entry of each codebook.
    for row in groups.groupBy("position", "entry").agg(F.sum("n").alias("n"), *sums).collect():
        books[row["position"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return books


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks as an array of (part, entry, place), in whole numbers of 1/4096; None without usable vectors.

    They start as the parts of the vectors with the smallest vec_ids; fewer
    vectors than ``entries`` give fewer entries. All vectors are used.
    """
    kept = vectors.where(usable())
    seeds = [row.embedding for row in kept.orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect()]
    if not seeds:
        return None
    books = whole_numbers(pa.array(seeds, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    history, arrived = [books], []
    for round_number in range(1, rounds + 1):
        if arrived:
            resident = [g.where("parts is not null").withColumn("born", F.lit(i)) for i, g in enumerate(arrived, start=1)]
            everyone = resident[0]
            for group in resident[1:]:
                everyone = everyone.unionAll(group)
            moving = next_owners(everyone, history)
        else:
            moving = first_owners(kept, books)
        arrived.append(stored(moving.repartition("position", "entry", "salt"), "parts"))
        history.append(updated(history[-1], arrived[-1]))
    return history[-1]


def encode_vectors(vectors: DataFrame, books: np.ndarray | None) -> DataFrame:
    """The code of every usable vector, two hex digits for each part, and the squared distance to what the code stands for.

    Vectors that are null or hold nulls, infinite components or NaN are left
    out; repeated rows and rows without a vec_id or label are encoded like any
    other. Vectors must all be as long as those the codebooks were made from.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = whole_numbers(batch["embedding"], len(books))
            found = [nearest(parts[:, position], book) for position, book in enumerate(books)]
            code = ["".join(f"{entry:02x}" for entry in row) for row in zip(*[entry.tolist() for entry, _ in found])]
            columns = [batch["vec_id"], batch["label"], pa.array(code, pa.string()), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    if books is None:
        return vectors.sparkSession.createDataFrame([], CODES)
    kept = vectors.where(usable())
    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding").mapInArrow(encode, CODES)


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with the total error of each row's label; rows without a label count together."""
    codes = stored(codes, "codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebooks_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas in the order part, entry, place."""
    numbers = [] if books is None else books.ravel().tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
