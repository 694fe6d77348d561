"""Periodic runs against a search by hand of every period, on word sequences made up for the test."""

import hashlib

import numpy as np

from duelframe.llm import repeats
from duelframe.llm.repeats import repeated_passages


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts():
    dice = np.random.default_rng(5)
    for n in range(300):
        words = [f"w{w}" for w in dice.integers(0, dice.integers(1, 5), dice.integers(0, 50))]
        at, period = dice.integers(0, len(words) + 1), dice.integers(1, 6)
        yield " \n".join(words[:at] + words[at : at + period] * dice.integers(1, 9) + words[at:])
    yield from (None, "", "\t ", "a a a a " * 3, "A a " * 3, " ".join(["so", "on"] * 40_000))


def test_runs_equal_a_plain_search(spark, monkeypatch):
    rows = [(i // 2 if i % 7 else None, text, i) for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = sorted(map(tuple, repeated_passages(docs).collect()), key=str)
    want = []
    for doc_id, text, _ in rows:
        words = text.replace("\n", " ").replace("\t", " ").strip(" ").split(" ") if (text or "").strip() else []
        words = [w for w in words if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 80_000, 2)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        milli = runs and 1000 * best[1] // best[2] or None
        listed = "".join("%d,%d,%d\n" % run for run in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in repeated)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (listed, kept)]
        want.append((doc_id, len(runs), *best, milli, *digests))
    assert got == sorted(want, key=str)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_batches_of_any_size_give_the_same_runs(monkeypatch):
    words = [3, 1, 2, 1, 2, 1, 2, 1, 2, 9, 5, 5, 5, 5, 5, 5, 5]
    symbols = np.array([*words, 10, *(w + 20 for w in words), 31])
    monkeypatch.setattr(repeats, "BATCH_WORDS", 1)
    assert repeats.find_runs(symbols).tolist() == [[1, 9, 2], [10, 17, 1], [19, 27, 2], [28, 35, 1]]
