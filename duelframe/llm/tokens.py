"""Token ids of whole texts, computed batch by batch inside Spark tasks.

A byte-level BPE never merges across the border between a word and the blank
after it, so a text's ids are the ids of its words in a row. Each distinct
word of a batch goes through the tokenizer's model once and Arrow looks the
rest up, which takes a fraction of the time of encoding every text anew.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
IDS = pa.large_list(pa.uint32())

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Words of these characters are split by PIECES; all others by the library itself.
PLAIN = re.compile(f"[\n!-~ {LETTERS}]*")
#: The byte-level split pattern, for plain words.
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\\s0-9{LETTERS}]+|\\s+(?!\\S)|\\s+")
#: Texts with a blank after white space, or with separators that regex engines class differently, are encoded as they are.
UNSAFE = "[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{b}] |[\\x{1c}-\\x{1f}]"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read where the job starts, to be sent along with its tasks."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which a byte-level vocabulary writes each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class IdMemory:
    """Ids of strings that come often, packed in Arrow arrays: as Python objects they take about five times the room."""

    #: Bytes kept between calls; beyond it the memory starts anew.
    ROOM = 8 << 20

    def __init__(self, code: Callable[[list[str]], pa.Array]):
        self.code = code
        self.forget()

    def forget(self) -> None:
        self.texts, self.ids = pa.array([], pa.large_string()), pa.array([], IDS)

    def look_up(self, texts: pa.Array, times: np.ndarray) -> pa.Array:
        """The ids of each of some distinct strings, and ``times`` says how often each one comes.

        New strings are coded. Those that come once are not remembered: most
        of them never come again, and they would take most of the room.
        """
        at = pc.index_in(texts, value_set=self.texts)
        fresh, known = pc.is_null(at), len(self.texts)
        new, again = texts.filter(fresh), pa.array(times[fresh.to_numpy(zero_copy_only=False)] > 1)
        at = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        at[at < 0] = known + np.arange(len(new))
        coded = self.code(new.to_pylist())
        found = pa.concat_arrays([self.ids, coded]).take(pa.array(at))
        new, coded = new.filter(again), coded.filter(again)
        if self.texts.nbytes + self.ids.nbytes + new.nbytes + coded.nbytes > self.ROOM:
            self.forget()
        if new.nbytes + coded.nbytes <= self.ROOM:
            self.texts, self.ids = pa.concat_arrays([self.texts, new]), pa.concat_arrays([self.ids, coded])
        return found


class TokenEncoder:
    """Encodes batches of texts with one tokenizer; control strings inside a text are ordinary text."""

    #: Bytes of text that are looked up together.
    SLICE = 4 << 20

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and parts["model"].get("type", "BPE") == "BPE"
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        self.letters = _byte_letters()
        self.words, self.pieces = IdMemory(self._code_words), IdMemory(self._code_pieces)

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, worked out for a slice of the texts at a time; null counts as empty."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        marks = np.arange(self.SLICE, int(ends[-1]) + self.SLICE, self.SLICE) if len(ends) else []
        start = 0
        for stop in [*np.unique(np.searchsorted(ends, marks, side="right")), len(texts)]:
            if stop > start:
                ids, counts = self._slice(pc.fill_null(texts.slice(start, stop - start).cast(pa.large_string()), ""))
                # The worker lives on after its task, and so would the memory that Arrow has freed.
                pa.default_memory_pool().release_unused()
                at = 0
                for end in np.cumsum(counts).tolist():
                    yield ids[at:end]
                    at = end
                start = stop

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        unsafe = pc.match_substring_regex(texts, UNSAFE) if self.by_word else pa.repeat(True, len(texts))
        lists = pc.split_pattern(pc.if_else(unsafe, "", texts), " ")
        n_words = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        first = np.cumsum(n_words) - n_words
        words = lists.flatten()
        coded, heads = pc.dictionary_encode(words), pc.dictionary_encode(words.take(pa.array(first)))
        # Every word but a text's first has its blank before it.
        inner = pc.binary_replace_slice(coded.dictionary, 0, 0, " ")
        times = np.concatenate([np.bincount(c.indices.to_numpy(), minlength=len(c.dictionary)) for c in (coded, heads)])
        known = self.words.look_up(pa.concat_arrays([inner, heads.dictionary]), times)
        whole = np.flatnonzero(unsafe.to_numpy(zero_copy_only=False))
        index = coded.indices.to_numpy().astype(np.int64)
        index[first] = len(inner) + heads.indices.to_numpy()
        index[first[whole]] = len(known) + np.arange(len(whole))
        others = pa.array([np.frombuffer(ids, "<u4") for ids in self.whole(texts.take(pa.array(whole)).to_pylist())], IDS)
        found = pa.concat_arrays([known, others]).take(pa.array(index))
        return found.flatten().to_numpy(), np.add.reduceat(pc.list_value_length(found).to_numpy(), first)

    def _code_words(self, words: list[str]) -> pa.Array:
        parts = [PIECES.findall(w) if PLAIN.fullmatch(w) else [w] for w in words]
        coded = pc.dictionary_encode(pa.array(chain.from_iterable(parts), pa.large_string()))
        times = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
        ids = self.pieces.look_up(coded.dictionary, times).take(coded.indices)
        ends = np.cumsum([0, *map(len, parts)])
        return pa.LargeListArray.from_arrays(pa.array(ids.offsets.to_numpy()[ends]), ids.values)

    def _code_pieces(self, pieces: list[str]) -> pa.Array:
        """Ids of parts of words that the tokenizer's model sees on their own, and of words that only the library splits."""
        tokenize, ids, ends = self.tokenizer.model.tokenize, array("I"), [0]
        for piece in pieces:
            if PLAIN.fullmatch(piece):
                ids.extend([t.id for t in tokenize(piece.encode().decode("latin-1").translate(self.letters))])
            else:
                ids.frombytes(self.whole([piece])[0])
            ends.append(len(ids))
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.array(ids, "<u4")))


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """One encoder per Python worker, so that later tasks find its words."""
    return TokenEncoder(definition)
