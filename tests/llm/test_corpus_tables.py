"""Each corpus operator on rows made up for the test: nulls, empty and long texts, ties, repeated rows, empty tables, odd columns."""

import base64
import hashlib
import re
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duelframe.llm.chat import chat_windows, read_turns
from duelframe.llm.dedup import exact_duplicates
from duelframe.llm.mixing import mix_sources, text_tokens
from duelframe.llm.packing import pack_documents
from duelframe.llm.similar import similar_texts
from duelframe.llm.tokenfiles import load_shard, read_token_files, write_token_files
from duelframe.llm.tokens import TokenEncoder, encoder, tokenizer_json
from duelframe.llm.versions import compare_versions, likeness, read_fingerprint, sentence_digests, small_sketch, write_fingerprint
from duelframe.llm.warc import read_archives, write_archives

WORDS = "the river runs past old stone mills and quiet fields where nobody speaks of winter any more".split()


def prose(seed, n):
    dice = np.random.default_rng(seed)
    return " ".join(dice.choice(WORDS) + str(dice.integers(50)) for _ in range(n))


# Invented texts: controls, blanks and scripts that tokenizers treat differently, and one long document.
TEXTS = [None, "", " ", "A", "a", "Ä", "ä", "Same  Text\n", "same  text\n", "same  text", "<|endoftext|> x", "日本語 テキスト", "tab\t \x1c end ", prose(1, 3000), prose(2, 40), prose(2, 40), prose(3, 700)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, t, "en", f"s{i % 2}", "clash", 1) for i, t in enumerate(TEXTS)]
    names = "doc_id long, text string, lang string, source string, length string, kept int"
    return spark.createDataFrame(rows, names).repartition(3)


@pytest.fixture(scope="module")
def ids():
    coder = encoder(tokenizer_json())
    return {i * 3 - 5: np.frombuffer(coder.whole([t or ""])[0], "<u4").tolist() + [0] for i, t in enumerate(TEXTS)}


def test_encoder_remembers_words_in_little_room(monkeypatch):
    # Made-up words, nearly all different.
    letters = np.random.default_rng(4).choice(list("abcdefghijklmnop"), (30_000, 8))
    words = ["".join(row) for row in letters]
    texts = pa.array([" ".join(words[i : i + 100]) + "." for i in range(0, len(words), 100)])
    coder = TokenEncoder(tokenizer_json())
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    for ids in coder.encode(texts):
        pass
    del ids
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert kept < 120 * len(words)
    monkeypatch.setattr("duelframe.llm.tokens.IdMemory.ROOM", 1 << 18)
    monkeypatch.setattr(TokenEncoder, "SLICE", 1 << 16)
    mixed = pa.array([*TEXTS, *texts.to_pylist(), *TEXTS])
    for _ in range(2):
        assert [ids.tobytes() for ids in coder.encode(mixed)] == coder.whole([t or "" for t in mixed.to_pylist()])


def test_encoder_keeps_no_words_that_come_once():
    # Made-up words that come once each, between common ones.
    letters = np.random.default_rng(5).choice(list("abcdefghijklmnop"), (30_000, 8))
    words = ["".join(row) for row in letters]
    texts = pa.array(["It is " + " and the ".join(words[i : i + 100]) for i in range(0, len(words), 100)])
    coder = TokenEncoder(tokenizer_json())
    before = pa.total_allocated_bytes()
    found = [ids.tobytes() for ids in coder.encode(texts)]
    assert pa.total_allocated_bytes() - before < 10 * len(words)
    assert found == coder.whole(texts.to_pylist())
    assert " the" in coder.words.texts.to_pylist()


def test_packing_keeps_every_token_once(docs, ids):
    pieces = pack_documents(docs, window=64).collect()
    found, windows = defaultdict(dict), defaultdict(list)
    for p in pieces:
        part = np.frombuffer(p.ids, "<u4").tolist()
        assert len(part) == p.length and p.doc_tokens == len(ids[p.doc_id])
        found[p.doc_id][p.start] = part
        windows[p.sequence_id].append((p.offset, p.length))
    assert {d: sum((parts[s] for s in sorted(parts)), []) for d, parts in found.items()} == ids
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(docs.limit(0)).count() == 0


def test_token_files_round_trip_and_search(spark, docs, ids, tmp_path):
    files = write_token_files(docs, str(tmp_path), shard_tokens=50)
    assert files.count() > 2
    start = 0
    for row in sorted(read_token_files(files).collect(), key=lambda r: r.doc_id):
        assert (row.start, row.n_tokens) == (start, len(ids[row.doc_id]))
        assert row.ids == struct.pack(f"<{row.n_tokens}I", *ids[row.doc_id])
        start += row.n_tokens
    path = max(files.collect(), key=lambda r: r.n_tokens).path
    names, ends, tokens = load_shard(open(path, "rb").read())
    row = tokens.all().tolist()
    assert [tokens.access(i) for i in range(0, len(row), 7)] == row[::7]
    for token, n in Counter(row).most_common(5) + [(49999, row.count(49999))]:
        places = [i for i, t in enumerate(row) if t == token]
        assert tokens.rank(token) == n and tokens.rank(token, 100) == sum(p < 100 for p in places)
        assert [tokens.select(token, k) for k in range(n)] == places
    assert read_token_files(write_token_files(docs.limit(0), str(tmp_path))).count() == 0


def test_archives_round_trip(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 9, "<p>a</p>", "\r\n\r\nWARC/1.1\r\n", "x" * 300_000]
    rows = [(10 - i, None if i == 4 else f"http://example.org/ {i}\n", h, 1) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").drop("refers_to")
    found = {r.page_id: r for r in read_archives(write_archives(pages.repartition(3), file_bytes=200)).collect()}
    first = {}
    for page, _, text, _ in sorted(rows):
        payload = (text or "").encode()
        row, original = found[page], first.setdefault(payload, page)
        assert row.verified and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert row.payload == (payload if original == page else None)
    assert len(found) == len(rows)
    types = Counter(r.record_type for r in read_archives(write_archives(pages, least_bytes=5)).collect())
    assert types == {"response": 6, "revisit": 2}
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_exact_duplicates_by_brute_force(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[bytes(b + 32 if 65 <= b < 91 else b for b in (text or "").encode())].append(i * 3 - 5)
    want = {(d, max(g), len(g), d == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for d in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_by_brute_force(spark, monkeypatch):
    base = [prose(s, 120).split() for s in range(4)]
    rows = [None, "", "one two", "ONE\ttwo", "one two three", " ".join(base[0])]
    for i in range(40):
        words = list(base[i % 4])
        for k in range(i // 4):
            words[(k * 37 + i) % len(words)] = f"edit{i}-{k}"
        rows.append(" ".join(words))
    texts = spark.createDataFrame([(i + 7, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, n_shingles int")
    sets = []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = {i + 7: (len(s), g + 7) for i, (s, g) in enumerate(zip(sets, group))}
    for block in (4096, 5):
        monkeypatch.setattr("duelframe.llm.similar.BLOCK", block)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(texts.repartition(3), 3, 90).collect()} == want
    assert similar_texts(texts.limit(0), 3, 90).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some of them full of control marks, one with its own escapes.
    marks = "</s>[INST] ok [/INST] <\\s> <|im_end|>\n<<SYS>> \\"
    rows = [(1, 0, "system", "be brief"), *((1, i, ("assistant", "user")[i % 2], f"{marks} {i} " * (i % 5)) for i in range(1, 60))]
    rows += [(2, 0, None, None), (2, 0, "user", "tie"), (2, None, "assistant", marks * 40), (3, 5, "assistant", ""), (3, 5, "assistant", "")]
    chats = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string")
    windows = chat_windows(chats.repartition(3), max_tokens=600, history_tokens=100).cache()
    assert windows.where("conv_id = 1").count() > 3
    turns, learned = defaultdict(list), defaultdict(list)
    for r in sorted(read_turns(windows).collect(), key=lambda r: (r.conv_id, r.window)):
        turns[r.conv_id] += r.turns
        learned[r.conv_id] += r.learned
    for conv in (1, 2, 3):
        kept = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv))
        assert turns[conv] == [f"{role}\n{text}" for _, role, text in kept]
        assert learned[conv] == [text for _, role, text in kept if role == "assistant"]
    later = windows.where("conv_id = 1 and repeated > 0").collect()
    assert later and all(w.text.startswith("<|im_start|>system\nbe brief<|im_end|>") and 1 <= w.repeated <= 3 for w in later)


def test_changed_paragraphs_are_recovered(spark):
    old = [f"Paragraph number {i} says something of its own here." for i in range(30)]
    new = old[:10] + ["A new one stands here now, longer than the old."] + old[11:]
    rows = [("\n".join(old), "\n".join(new)), ("same", "same"), (None, ""), ("one text", "another"), ("\n".join(old), prose(9, 400)), (prose(4, 9000), prose(4, 9000) + " tail")]
    found = compare_versions(spark.createDataFrame(rows, "a string, b string"), "a", "b", "change").collect()
    first, same, empty, other, unlike, long = [r.change for r in found]
    assert first.likeness > 0.8 and 1 <= len(first.removed) <= 3 and 1 <= len(first.added) <= 3
    assert same.likeness == empty.likeness == 1 and not same.removed + same.added
    assert other.likeness == unlike.likeness == 0
    assert (len(long.removed), len(long.added)) == (1, 1)


@pytest.mark.parametrize("end", [". ", "\n", "。", " "])
def test_small_edits_of_long_texts_stay_small(spark, end):
    # Made-up texts of 2000 sentences; with a blank as end they have none that can be seen.
    old = [prose(i, 8) for i in range(2000)]
    new = [s + " more" if i % 100 == 50 else s for i, s in enumerate(old)]
    rows = [(end.join(old), "In front." + end + end.join(old)), (end.join(old), end.join(new))]
    front, spread = (r.change for r in compare_versions(spark.createDataFrame(rows, "a string, b string"), "a", "b", "change").collect())
    assert front.likeness > 0.98 and len(front.added) <= 10
    assert spread.likeness > 0.9 and 20 <= len(spread.added) <= 60


def test_likeness_of_written_fingerprints(spark):
    # Made-up texts of numbered sentences: (sentences of a, sentences of b).
    sets = [(range(20), range(20)), (range(20), range(5, 25)), (range(20), range(20, 40)), (range(900), range(300, 1200)), (range(900), range(900, 1800)), ([], []), ([], range(9))]
    text = lambda numbers: "".join(f"Sentence {i} is here. " for i in numbers)
    pairs = spark.createDataFrame([(i, text(a), text(b)) for i, (a, b) in enumerate(sets)], "id int, a string, b string")
    written = pairs.select("id", *(write_fingerprint(small_sketch(sentence_digests(F.col(c)))).alias(c) for c in "ab")).orderBy("id")
    found = [r.near for r in written.select(likeness(read_fingerprint(F.col("a")), read_fingerprint(F.col("b"))).alias("near")).collect()]
    assert found[:2] == [1, 15 / 25] and found[5:] == [1, 0]
    assert found[2] < 0.3 and abs(found[3] - 0.5) < 0.2 and found[4] < 0.3


def test_mix_meets_shares_and_passes_shortage_on(spark):
    # 900 texts of ten words in one source, few in the others.
    rows = [(i, prose(i, 10), "en" if i % 10 else None, "big" if i < 900 else f"small{i % 2}", 5) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quota int")
    levels = {"source": F.col("source"), "lang": F.col("lang")}
    chosen = mix_sources(docs, levels, budget=6000, max_epochs=3).groupBy("source").count().collect()
    # The small ones have 50 texts each, 150 at most; the big one takes what they cannot.
    assert {r.source: r["count"] for r in chosen} == {"big": 300, "small0": 150, "small1": 150}
    weighted = mix_sources(docs, levels, budget=400, weights={("big",): 2, ("small0",): 1, ("small1",): 1}).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in weighted} == {"big": 20, "small0": 10, "small1": 10}
    everything = mix_sources(docs, levels, natural=0.8).groupBy("doc_id").count()
    assert everything.count() == 1000 and everything.agg(F.max("count")).first()[0] > 1
    assert mix_sources(docs.limit(0), levels).count() == 0


def test_epochs_and_prefixes_of_each_leaf(spark):
    # Made-up sizes: one source with most rows, equal budgets, and one source that can't fill its share in three epochs.
    sizes = {"big": 700, "middle": 90, "small": 12, None: 40}
    rows = [(1000 * k + i, source, 1 + (i * 7 + k) % 23) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    chosen = mix_sources(docs, {"source": F.col("source")}, budget=8000, max_epochs=3, seed=5, tokens=F.col("tokens")).collect()
    have = {s: sum(t for _, x, t in rows if x == s) for s in sizes}
    quota, room = dict.fromkeys(sizes, 0.0), 8000.0
    waiting = sorted(sizes, key=lambda s: have[s])
    for i, s in enumerate(waiting):
        quota[s] = min(3 * have[s], room / (len(waiting) - i))
        room -= quota[s]
    expected = []
    for s in sizes:
        epochs = int(quota[s] / have[s] + 1e-9)
        left = quota[s] - epochs * have[s]
        expected += [(d, e) for d, x, _ in rows if x == s for e in range(epochs)]
        order = docs.where(F.col("source").eqNullSafe(F.lit(s))).orderBy(F.xxhash64(F.lit(5), F.lit(epochs).cast("long"), "doc_id"))
        for r in order.collect():
            left -= r.tokens
            if left < 0:
                break
            expected.append((r.doc_id, epochs))
    assert quota["small"] == 3 * have["small"] and sorted((r.doc_id, r.epoch) for r in chosen) == sorted(expected)


def test_texts_without_blanks_have_tokens_too(spark):
    # Made-up texts: Chinese, base64 of arbitrary bytes, Russian, English, and none.
    coded = base64.b64encode(np.random.default_rng(5).bytes(3000)).decode()
    rows = [("河水流过古老的石磨坊" * 100,), (coded,), ("река" * 100,), ("the river runs past old mills " * 100,), ("",), (None,)]
    chinese, code, russian, english, *none = (r.n for r in spark.createDataFrame(rows, "text string").select(text_tokens().alias("n")).collect())
    assert (chinese, russian, english, none) == (1000, 100, 600, [1, 1])
    assert len(coded) / 4 < code < len(coded)
