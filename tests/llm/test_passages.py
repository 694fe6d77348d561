"""Removal of repeated passages against a search of every window by hand, on texts made up for the test."""

import hashlib
import inspect

import numpy as np
import pyarrow as pa
import pytest

from duelframe.llm.passages import remove_repeated_passages, shared_keys


def plain_cuts(rows):
    first = {}
    texts = [(float("inf") if doc_id is None else doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in texts:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc_id, first.get(text[i : i + 50], float("inf")))
    for (doc_id, _), (order, text) in zip(rows, texts):
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < order for j in range(i, i + 50)}
        kept = bytes(byte for i, byte in enumerate(text) if i not in gone)
        yield doc_id, len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()


def texts():
    dice = np.random.default_rng(8)
    word = lambda: "".join(dice.choice(list("abcdeé "), dice.integers(2, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 12, 30, 200)]
    for _ in range(120):
        parts = [passages[i] if i < 4 else " ".join(word() for _ in range(i)) for i in dice.integers(0, 20, dice.integers(1, 5))]
        cut = dice.integers(0, 40)
        yield "|".join(parts)[cut:]
    yield from (None, "", "short", "a" * 49, "a" * 50, "a" * 51, "a" * 300, "ab" * 70, "x" * 49 + "é")


@pytest.mark.parametrize("shard, hot", [(1 << 20, 64), (900, 64), (900, 2)])
def test_cuts_equal_a_plain_search(spark, shard, hot):
    made = list(texts())
    rows = [(i * 7 % 64 if i % 11 else None, text) for i, text in enumerate(made + made[3:20])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, part int").repartition(3)
    got = remove_repeated_passages(docs, shard_bytes=shard, range_bytes=9_000, hot_shards=hot).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_cuts(rows), key=str)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def told(blocks):
    """What shards with these anchors hear when an anchor's windows go one by one as by default."""
    table = pa.table({"keys": [np.array(block, np.uint64).tobytes() for block in blocks]})
    limit = inspect.signature(remove_repeated_passages).parameters["hot_shards"].default
    return {answer.as_py() for answer in shared_keys(table, limit)["answer"]}


def test_a_passage_in_many_shards_travels_whole():
    anchor, thousand_stretches = 1 << 40, 2 * 10
    assert told([[anchor]] * 3000) == {b"\x01"}
    assert told([[anchor + thousand_stretches]] * 3000) == {b"\x02"}
    assert told([[anchor + thousand_stretches]]) == {b"\x00"}
