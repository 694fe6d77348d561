"""Passages that an earlier document already has, removed byte by byte.

A window is a string of WINDOW bytes of one text. Each byte that lies in a
window which also starts in a document with a smaller id goes. To find equal
windows without moving all of them, every window points to its anchor, the
GRAM bytes inside it whose hash is least: equal windows have equal anchors.

1. Texts are stored in shards of a few megabytes, which stay where they are.
2. The shards send the hashes of their anchors and learn which ones other
   documents have too.
3. They send the text around those anchors only. Its windows are sorted in
   suffix arrays, one for each range of hashes, and the shards learn which of
   their windows an earlier document has.
4. Each shard cuts its own texts.

Within a shard, equal stretches of text are sent once, for their first
document. Where very many different stretches have one anchor, as at the edges
of a licence text, its windows travel one by one, so that they spread over all
tasks. That takes some fifty times as much room, so an anchor that is merely in
many shards, each time in the same text, travels with its stretch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import fresh_folder, stored
from duelframe.llm.suffixes import refined_order

WINDOW, GRAM = 50, 16
#: Lower bits of an anchor's hash that say more about it on its way: one for several documents, five for the number of stretches.
NOTES = np.uint64(63)
NO_ID = np.iinfo(np.int64).max
SHARDS = "part int, shard int, size long, ids binary, ends binary, text binary, gaps binary, more binary, anchors binary"
KEYS = "bucket int, part int, shard int, keys binary"
STRETCHES = "bucket int, part int, shard int, sizes binary, anchors binary, owners binary, text binary"
ANSWERS = "bucket int, part int, shard int, answer binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def batch_of(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*[field.split() for field in schema.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def pack_shards(shard_bytes: int):
    """Puts texts together until they make a shard, in the order of their ids; a missing id comes last."""

    def finish(docs: list[tuple[int, bytes]], part: int, shard: int) -> pa.RecordBatch:
        docs.sort(key=lambda d: d[0])
        ids = np.array([d[0] for d in docs], np.int64)
        ends, text = np.cumsum([len(d[1]) for d in docs], dtype=np.int64), b"".join(d[1] for d in docs)
        columns = [column.tobytes() for column in anchored_runs(np.frombuffer(text, np.uint8), ends)]
        return batch_of(SHARDS, [(part, shard, len(text), ids.tobytes(), ends.tobytes(), text, *columns)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size, shard, part = [], 0, 0, 0
        for batch in batches:
            for doc_id, text, part in zip(batch["doc_id"].to_pylist(), batch["text"], batch["part"].to_pylist()):
                docs.append((NO_ID if doc_id is None else doc_id, text.as_py() or b""))
                size += len(docs[-1][1])
                if size >= shard_bytes:
                    yield finish(docs, part, shard)
                    docs, size, shard = [], 0, shard + 1
        if docs:
            yield finish(docs, part, shard)

    return pack


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, in the order of the bytes; zeros follow the last one."""
    padded, value = data.tobytes() + bytes(15), np.empty(len(data), np.uint64)
    for place in range(min(8, len(data))):
        value[place::8] = np.frombuffer(padded, ">u8", (len(data) - place + 7) // 8, place)
    return value


def counted(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ``n`` numbers from each of ``first`` on, one after the other."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def mixed(value: np.ndarray) -> np.ndarray:
    value = value * np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(32))


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: where each starts after the one before, how many
    windows follow the first, and how far from its start the anchor is.
    """
    value = eights(data)
    # A hash's upper half and the place behind it: the least of these is the first of the least hashes.
    least = mixed(mixed(value[:-8]) + value[8:]) >> np.uint64(32) << np.uint64(32) | np.arange(max(len(data) - 8, 0), dtype=np.uint64)
    wide, width = 1, WINDOW - GRAM + 1
    while wide < width:
        step = min(wide, width - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    starts = ends - np.diff(ends, prepend=0)
    long = ends - starts >= WINDOW
    windows = counted(starts[long], (ends - starts)[long] - WINDOW + 1)
    least = least[windows]
    heads = np.flatnonzero(np.diff(least, prepend=np.uint64(NO_ID)))
    first, n = windows[heads], np.diff(heads, append=len(windows))
    anchor = (least[heads] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.diff(first, prepend=0).astype(np.int32), (n - 1).astype(np.uint8), (anchor - first).astype(np.uint8)


class Shard:
    """A stored shard with the runs of :func:`anchored_runs`."""

    def __init__(self, row: dict):
        self.ids, self.ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)
        self.text = row["text"]
        self.first = np.cumsum(np.frombuffer(row["gaps"], np.int32), dtype=np.int64)
        self.n = np.frombuffer(row["more"], np.uint8).astype(np.int64) + 1
        self.anchor = self.first + np.frombuffer(row["anchors"], np.uint8)
        self.key = self.hashes(self.anchor, GRAM) & ~NOTES

    def hashes(self, places: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` bytes at each place."""
        padded = np.frombuffer(self.text + bytes(8), np.uint8)
        every = np.lib.stride_tricks.as_strided(padded, (len(self.text) + 1, 8), (1, 1), writeable=False)
        value = np.zeros(len(places), np.uint64)
        for offset in (*range(0, size - 8, 8), size - 8):
            value = mixed(value + every[places + offset].view(np.uint64).ravel())
        return value

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The ids of the documents that hold the bytes at ``places``."""
        return self.ids[np.searchsorted(self.ends, places, side="right")]

    def keys(self) -> np.ndarray:
        """Every anchor's hash once, in order, plus one if several documents of the shard have it,
        plus twice the binary logarithm, rounded up, of the number of different stretches it is in.
        """
        stretch = mixed(self.hashes(self.first, WINDOW)) + self.hashes(self.first + self.n - 1, WINDOW)
        order = np.lexsort((stretch, self.key))
        keys, first = np.unique(self.key[order], return_index=True)
        if not len(keys):
            return keys
        stretch, owner = stretch[order], self.owners(self.first[order])
        other = np.concatenate([[True], stretch[1:] != stretch[:-1]])
        other[first] = True
        several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        return keys + several + 2 * np.ceil(np.log2(np.add.reduceat(other, first, dtype=np.int64))).astype(np.uint64)

    def stretches(self, answer: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where stretches of windows with a shared anchor start and end, where the anchor is, and hashes to send them by.

        ``answer`` says for each of :meth:`keys` whether other documents have
        it (1), and whether so many that its windows go one by one (2).
        """
        told = answer[np.unique(self.key, return_inverse=True)[1]]
        first, n, anchor, key = (column[told == 1] for column in (self.first, self.n, self.anchor, self.key))
        many = self.n[told == 2]
        single = counted(self.first[told == 2], many)
        first, end = np.concatenate([first, single]), np.concatenate([first + n, single + 1]) + WINDOW - 1
        anchor = np.concatenate([anchor, np.repeat(self.anchor[told == 2], many)])
        key = np.concatenate([key, self.hashes(single, WINDOW)])
        # Equal hashes stand in the order of their places, so that the first document comes first.
        order = np.lexsort((first, key))
        return first[order], end[order], anchor[order], key[order]


def bucket_cuts(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Bucket, start and end of the stretches of sorted ``keys`` that belong to one range of hashes."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    found, starts = np.unique(bucket, return_index=True)
    return list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def joined_answers(rows: list[dict] | None) -> np.ndarray:
    """A shard's answers from all buckets, in the order of its hashes."""
    parts = sorted(rows or [], key=lambda row: row["bucket"])
    return np.frombuffer(b"".join(row["answer"] for row in parts), np.uint8)


def shared_keys(table: pa.Table, hot_shards: int) -> pa.Table:
    """For the anchors of each shard in one range of hashes: 0 if no other document has them, else 1, or 2 with very many stretches."""
    blocks = [np.frombuffer(keys.as_py(), np.uint64) for keys in table["keys"]]
    everything = np.concatenate(blocks)
    known, place, n = np.unique(everything & ~NOTES, return_inverse=True, return_counts=True)
    several = np.bincount(place, everything & np.uint64(1)) > 0
    stretches = np.bincount(place, np.exp2((everything & NOTES) >> np.uint64(1)))
    told = ((n > 1) | several) * np.where(stretches > hot_shards, 2, 1)
    answers = [told[np.searchsorted(known, block & ~NOTES)].astype(np.uint8).tobytes() for block in blocks]
    return table.drop_columns("keys").append_column("answer", pa.array(answers, pa.binary()))


def earlier_windows(table: pa.Table) -> pa.Table:
    """For each window of the stretches in one range of hashes, whether a document before its owner has it."""
    sizes = [np.frombuffer(s.as_py(), np.uint8) for s in table["sizes"]]
    owner = np.concatenate([np.frombuffer(o.as_py(), np.int64) for o in table["owners"]])
    seen, number, grams = {}, [], {}
    for size, anchors, text in zip(sizes, table["anchors"], table["text"]):
        text, ends = text.as_py(), np.cumsum(size, dtype=np.int64).tolist()
        for a, b, anchor in zip([0, *ends], ends, anchors.as_py()):
            place = seen.setdefault(text[a:b], len(seen))
            number.append(place)
            grams.setdefault(text[a + anchor : a + anchor + GRAM], set()).add(place)
    number, n = np.array(number), np.array([len(text) - WINDOW + 1 for text in seen], np.int64)
    first_owner = np.full(len(seen), NO_ID)
    np.minimum.at(first_owner, number, owner)
    # Windows of a stretch that is the only one with its anchor can be in no other stretch.
    earliest, offset = np.repeat(first_owner, n), np.cumsum(n) - n
    several = np.array(sorted({place for places in grams.values() if len(places) > 1 for place in places}), np.int64)
    if len(several):
        stretches = list(seen)
        data = np.frombuffer(b"".join([stretches[place] for place in several.tolist()]), np.uint8)
        size = n[several] + WINDOW - 1
        starts = counted(np.cumsum(size) - size, n[several])
        # Every eight bytes get a number of their own; the last two numbers of a window overlap.
        eight = np.unique(eights(data), return_inverse=True)[1].astype(np.int32)
        steps = (*range(8, WINDOW - 8, 8), WINDOW - 8)
        rank = refined_order(eight[starts], (lambda _, window, step=step: eight[starts[window] + step] for step in steps))[1][-1]
        least, windows = np.full(rank.max() + 1, NO_ID), counted(offset[several], n[several])
        np.minimum.at(least, rank, earliest[windows])
        earliest[windows] = least[rank]
    earlier = (earliest[counted(offset[number], n[number])] < np.repeat(owner, n[number])).astype(np.uint8)
    cuts = np.cumsum([(size.astype(np.int64) - WINDOW + 1).sum() for size in sizes])[:-1]
    answers = [part.tobytes() for part in np.split(earlier, cuts)]
    return table.drop_columns(["sizes", "anchors", "owners", "text"]).append_column("answer", pa.array(answers, pa.binary()))


def send_keys(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys = Shard(row).keys()
            if len(keys):
                yield batch_of(KEYS, [(b, row["part"], row["shard"], keys[i:j].tobytes()) for b, i, j in bucket_cuts(keys, buckets)])

    return send


def distinct(shard: Shard, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each stretch's text among the different ones, and where each of those is first."""
    seen, text = {}, shard.text
    number = np.array([seen.setdefault(text[a:b], len(seen)) for a, b in zip(first.tolist(), end.tolist())], np.int64)
    return number, np.unique(number, return_index=True)[1]


def send_stretches(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            shard = Shard(row)
            first, end, anchor, key = shard.stretches(joined_answers(row["shared"]))
            one = distinct(shard, first, end)[1]
            first, end, found = first[one], end[one], []
            sizes, anchors, owners = (end - first).astype(np.uint8), (anchor[one] - first).astype(np.uint8), shard.owners(first)
            for bucket, i, j in bucket_cuts(key[one], buckets) if len(one) else ():
                text = b"".join([shard.text[a:b] for a, b in zip(first[i:j].tolist(), end[i:j].tolist())])
                found.append((bucket, row["part"], row["shard"], *(c[i:j].tobytes() for c in (sizes, anchors, owners)), text))
            if found:
                yield batch_of(STRETCHES, found)

    return send


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The result for every document of the shards, from the answers to their anchors and windows."""
    for row in rows_of(batches):
        shard = Shard(row)
        first, end, *_ = shard.stretches(joined_answers(row["shared"]))
        number, one = distinct(shard, first, end)
        n = end - first - WINDOW + 1
        # Answers stand in the order of the different stretches; a later document loses all that its first owner has.
        offset = np.cumsum(n[one]) - n[one]
        later = shard.owners(first) > shard.owners(first[one])[number] if len(one) else np.zeros(0, bool)
        gone = np.repeat(later, n) | (joined_answers(row["earlier"])[counted(offset[number], n)] == 1)
        window = counted(first, n)[gone]
        cover = np.bincount(window, minlength=len(shard.text) + 1) - np.bincount(window + WINDOW, minlength=len(shard.text) + 1)
        removed, data = np.cumsum(cover)[:-1] > 0, np.frombuffer(shard.text, np.uint8)
        found, start = [], 0
        for doc_id, stop in zip(shard.ids.tolist(), shard.ends.tolist()):
            part = removed[start:stop]
            spans = int(np.count_nonzero(part[1:] > part[:-1]) + part[:1].sum())
            kept = data[start:stop][~part] if spans else data[start:stop]
            digest = hashlib.sha256(kept.tobytes()).hexdigest()
            found.append((None if doc_id == NO_ID else doc_id, stop - start, stop - start - len(kept), spans, digest))
            start = stop
        yield batch_of(RESULT, found)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of ``batches`` one at a time, as a shard fills much memory."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def stored_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """The texts in shards, stored without moving between machines, and known to Spark as split by ``part`` and ``shard``."""
    spark, name = docs.sparkSession, f"shards_{uuid.uuid4().hex}"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.spark_partition_id().alias("part"))
    writer = texts.mapInArrow(pack_shards(shard_bytes), SHARDS).write.option("compression", "zstd").option("path", fresh_folder(spark, "shards"))
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part", "shard").saveAsTable(name)
    return spark.table(name)


def with_answers(shards: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``shards`` with the answers to each in the column ``name``; only the answers move."""
    own = answers.groupBy(F.col("part").alias("_part"), F.col("shard").alias("_shard"))
    own = own.agg(F.collect_list(F.struct("bucket", "answer")).alias(name))
    same = (F.col("part") == F.col("_part")) & (F.col("shard") == F.col("_shard"))
    return shards.join(own, same, "left").drop("_part", "_shard")


def remove_repeated_passages(
    docs: DataFrame, shard_bytes: int = 2 << 20, range_bytes: int = 4 << 20, hot_shards: int = 1 << 15
) -> DataFrame:
    """Sizes and digest of every text without the bytes that an earlier document has in a passage of 50 bytes or more.

    ``text`` is taken as UTF-8 bytes, ``n_removed`` and ``n_spans`` count the
    removed bytes and the gaps they leave, and ``kept_sha256`` is the digest of
    the rest. Passages are judged on the texts as given, not on what is left of
    them. A null text is empty. Earlier means a smaller doc_id: rows with equal
    ids take nothing from each other, and rows without one count as the last.
    Other columns are ignored, and an empty table gives an empty result.

    The result doesn't depend on the other parameters: the size of a shard, the
    text for each range of hashes, and the shards, with one stretch each, from
    which on an anchor's windows travel one by one; a shard with several
    different stretches counts as often.
    """
    shards = stored_shards(docs, shard_bytes)
    size = shards.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + size // range_bytes
    keys = shards.mapInArrow(send_keys(buckets), KEYS)
    shared = stored(keys.groupBy("bucket").applyInArrow(lambda table: shared_keys(table, hot_shards), ANSWERS), "shared-anchors")
    asked = with_answers(shards, shared, "shared")
    stretches = asked.mapInArrow(send_stretches(buckets), STRETCHES)
    earlier = stored(stretches.groupBy("bucket").applyInArrow(earlier_windows, ANSWERS), "earlier-windows")
    return with_answers(asked, earlier, "earlier").mapInArrow(cut_texts, RESULT)
