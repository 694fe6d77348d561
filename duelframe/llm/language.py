"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import stored
from duelframe.llm.features import gram_counts, shares

BUCKETS = 4096
UNKNOWN = "und"
#: Digits and signs of ASCII count as blanks, so n-grams show how words begin and end.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subword_counts(text: str) -> np.ndarray:
    """Bucket counts of a whole text's subwords."""
    return gram_counts(f" {text.lower()} ".encode().translate(LETTERS_ONLY), BUCKETS)


@dataclass
class LanguageModel:
    """``weights`` has each subword's embedding times the softmax layer; ``threshold`` is the least score to accept."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float = 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each language, for one row of counts or many."""
        logits = shares(counts) @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)


def fit(counts: np.ndarray, languages: list[str], width: int = 16, passes: int = 20, batch: int = 32, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Trains embeddings and softmax together by stochastic gradient descent.

    A fifth of the rows stays out of the descent: on it the logits are scaled
    so that scores match how often they are right, and the threshold is set
    to the least score from which at least 99 in 100 predictions are right.
    """
    names = sorted(set(languages))
    rows, want = shares(counts), np.searchsorted(names, languages)
    dice = np.random.default_rng(seed)
    order = dice.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    # Frequent subwords would drown the others: each is scaled by its spread.
    scale = 1 / (rows[used].std(axis=0) + 1e-4) / np.sqrt(BUCKETS)
    embed = dice.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    mean = rows[used].mean(axis=0)
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for part in np.array_split(dice.permutation(used), max(1, len(used) // batch)):
            x = (rows[part] - mean) * scale
            hidden = x @ embed
            logits = hidden @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), want[part]] -= 1
            error /= len(part)
            back = error @ layer.T
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embed -= step * x.T @ back
    weights = scale[:, None] * (embed @ layer)
    model = LanguageModel(names, weights, bias - mean @ weights)
    if len(held):
        loss = lambda m: -np.log(m.scores(counts[held])[np.arange(len(held)), want[held]] + 1e-9).mean()
        model = min((LanguageModel(names, model.weights * t, model.bias * t) for t in (0.25, 0.5, 0.75, 1, 1.5, 2, 3)), key=loss)
        found = model.scores(counts[held])
        best = found.max(axis=1)
        falling = np.argsort(-best)
        right = np.cumsum(found.argmax(axis=1)[falling] == want[held][falling]) / np.arange(1, len(held) + 1)
        good = np.flatnonzero(right >= 0.99)
        model.threshold = float(best[falling][good[-1]]) if len(good) else 1.0
    return model


def sample_ids(docs: DataFrame, label: str, size: int) -> DataFrame:
    """The ids of about ``size`` rows of ``docs`` (doc_id, ...) with a label, dealt evenly to its values.

    They are never more than twice ``size``, so that texts can be joined with
    them where they lie.

    The choice looks at ids and labels only, by a hash of the id, so the same rows come at any partitioning.
    """
    named = docs.where(F.col(label).isNotNull()).select("doc_id", label)
    counts = named.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    per_value = size / max(1, counts.count())
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = named.join(counts, label).where(luck * F.col("n") < per_value).select("doc_id").distinct().limit(2 * size)
    return F.broadcast(stored(chosen, "sample"))


def train_language_model(labelled: DataFrame, sample_size: int = 2000) -> LanguageModel | None:
    """Learns from ``labelled`` (doc_id, text, lang), of which about ``sample_size`` rows in all are used; None without any.

    The counts of the sampled texts are made by Spark; only they reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subword_counts(t or "").astype("<u4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "counts"])

    named = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sample = named.join(sample_ids(labelled, "lang", sample_size), "doc_id", "left_semi")
    rows = sorted((r.lang, bytes(r.counts)) for r in sample.select("text", "lang").mapInArrow(count, "lang string, counts binary").toLocalIterator())
    return fit(np.stack([np.frombuffer(c, "<u4") for _, c in rows]), [lang for lang, _ in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text): lang_pred, score (0 to 1) and accepted.

    ``accepted`` is false where the score is below the model's calibrated
    threshold. A text that is null or has no letter is ``und`` with score 0
    and not accepted, as is every text when nothing was learned. Each row
    gives a row, repeated ones too; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
            names, scores = [], []
            for text, some in zip(texts.to_pylist(), lettered):
                found = model.scores(subword_counts(text)) if some and model else None
                names.append(UNKNOWN if found is None else model.languages[int(found.argmax())])
                scores.append(0.0 if found is None else float(found.max()))
            accepted = [n != UNKNOWN and s >= model.threshold for n, s in zip(names, scores)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
