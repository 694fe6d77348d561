"""Similarity join of texts on their word shingles, by signature trees.

Similar texts are first brought together: each text has some keys made of
minimum hashes, and texts linked by chains of equal keys form a cluster. The
numbers of keys and hashes follow from the wanted similarity, so that two texts
exactly at it share no key once in 10^9 times. Inside a cluster a signature
tree finds all links, by exact comparison of the sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelframe.functions.graph import connected_components
from duelframe.functions.storage import stored
from duelframe.llm.shingles import mixed, shingle_set

#: Bits of a text's token bitmap, and children of a tree node.
BITS, FANOUT = 2048, 8
#: Texts that one task compares with each other; larger clusters are dealt to several tasks.
BLOCK = 4096
MISSED = 1e-9


def key_shape(percent: int) -> tuple[int, int]:
    """Number of keys, and of minimum hashes in each, for a similarity in percent."""
    t = min(percent, 99) / 100
    rows = max(1, min(10, math.ceil(math.log(0.21) / math.log(t))))
    return math.ceil(math.log(MISSED) / math.log(1 - t**rows)), rows


def cluster_keys(tokens: np.ndarray, keys: int, rows: int) -> np.ndarray:
    """Keys of a set: each is a hash of ``rows`` minimum hashes."""
    dice = np.random.default_rng(11)
    factor, mask = (dice.integers(0, 1 << 32, keys * rows, np.uint32) for _ in range(2))
    factor |= np.uint32(1)
    least, room = np.full(keys * rows, 0xFFFFFFFF, np.uint32), np.empty((128, keys * rows), np.uint32)
    high = (tokens >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(tokens), len(room)):
        part = high[at : at + len(room)]
        hashes = np.multiply(part, factor, out=room[: len(part)])
        hashes ^= mask
        np.minimum(least, hashes.min(axis=0), out=least)
    key = np.arange(keys, dtype=np.uint64)
    for column in least.reshape(keys, rows).T.astype(np.uint64):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


class SignatureTree:
    """Token sets under a hierarchy of nodes that bound how much two sets below them can share.

    A node holds the OR of its sets' bitmaps, the range of their sizes, and
    the most tokens of one set that fell on bits already taken. Two sets share
    no more tokens than their nodes share bits, plus the smaller of those rests.
    """

    def __init__(self, sets: list[np.ndarray], sides: np.ndarray):
        self.sets, self.sides = sets, sides
        n = len(sets)
        sizes = np.array([len(s) for s in sets])
        bits = np.zeros((n, BITS), bool)
        bits[np.repeat(np.arange(n), sizes), (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        rest = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, rest)]
        while len(self.levels[-1][0]) > FANOUT:
            maps, low, high, rest = self.levels[-1]
            starts = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(rest, starts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold two sets of the wanted similarity."""
        maps, low, high, rest = self.levels[level]
        sized = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        a, b = a[sized], b[sized]
        most = np.bitwise_count(maps[a] & maps[b]).sum(axis=1) + np.minimum(rest[a], rest[b])
        sized[sized] = most * (100 + percent) >= percent * (low[a] + low[b])
        return sized

    def uniform(self, level: int, groups: np.ndarray) -> np.ndarray:
        """The group that all sets below each node are in, or -1."""
        for _ in range(level):
            starts = np.arange(0, len(groups), FANOUT)
            low, high = np.minimum.reduceat(groups, starts), np.maximum.reduceat(groups, starts)
            groups = np.where(low == high, low, -1)
        return groups


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` in 100."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def find_links(sets: list[np.ndarray], percent: int, groups: np.ndarray, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sets that join all groups which similar sets connect.

    ``groups`` says which sets are joined already. Neighbours in the tree are
    compared first; the tree is then traversed against itself, where a pair of
    nodes is left alone if it cannot hold a link, or if all sets below are in
    one group. With ``sides``, only sets of different sides are compared.
    """
    one_side = sides is None
    sides = np.zeros(len(sets), np.int64) if one_side else sides
    order = np.lexsort(([len(s) for s in sets], [int(s[0]) for s in sets], sides))
    tree = SignatureTree([sets[i] for i in order], sides[order])
    groups, links = np.unique(groups, return_inverse=True)[1][order], []

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            if groups[i] != groups[j] and similar(tree.sets[i], tree.sets[j], percent):
                groups[groups == groups[j]] = groups[i]
                links.append((int(order[i]), int(order[j])))

    if one_side:
        before = np.arange(len(sets) - 1)
        near = tree.possible(0, before, before + 1, percent)
        compare(before[near], before[near] + 1)
    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][0]))
    waiting = [(top, a, b)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > 1 << 15:
            waiting += [(level, a[: len(a) // 2], b[: len(a) // 2]), (level, a[len(a) // 2 :], b[len(a) // 2 :])]
            continue
        joined, side = tree.uniform(level, groups), tree.uniform(level, tree.sides)
        open_pair = (joined[a] != joined[b]) | (joined[a] == -1)
        if not one_side:
            open_pair &= (side[a] != side[b]) | (side[a] == -1)
        a, b = a[open_pair], b[open_pair]
        fit = tree.possible(level, a, b, percent)
        a, b = a[fit], b[fit]
        if level == 0:
            compare(a, b)
            continue
        step = np.arange(FANOUT)
        a = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a))
        b = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(step, FANOUT * len(b))
        n = len(tree.levels[level - 1][0])
        real = (a < n) & (b < n) & ((a < b) if level == 1 else (a <= b))
        if real.any():
            waiting.append((level - 1, a[real], b[real]))
    return links


def shingle_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, keys) of every text; equal sets have equal digests, and keys are for clustering."""
    keys, rows = key_shape(percent)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            found = np.concatenate([np.empty(0, np.int64), *(cluster_keys(s, keys, rows) for s in sets if len(s))])
            ends = np.cumsum([0, *(keys * (len(s) > 0) for s in sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), lists], ["doc_id", "n_shingles", "digest", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, "doc_id long, n_shingles long, digest binary, keys array<long>")


def key_neighbours(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``sets`` (doc_id, keys) that connect all texts with a common key.

    Texts of one batch with the same key are paired with the first of them
    before the shuffle, so only one goes on for each key: a key that a third
    of all texts share brings a few rows from each task.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            ids = np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
            keys, first, where = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
            hubs = ids[first][where]
            local = np.unique(np.stack([ids, hubs])[:, ids != hubs], axis=1)
            columns = [np.concatenate([keys, mixed(local[0].view(np.uint64) ^ mixed(local[1].view(np.uint64))).view(np.int64)]), np.concatenate([ids[first], local[0]])]
            hub = pa.array(np.concatenate([np.zeros(len(keys), np.int64), local[1]]), mask=np.arange(len(keys) + local.shape[1]) < len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), hub], ["key", "a", "b"])

    rows = sets.select("doc_id", "keys").mapInArrow(pair, "key long, a long, b long")
    before = F.lag(F.when(F.col("b").isNull(), F.col("a"))).over(Window.partitionBy("key").orderBy("a"))
    return rows.select("a", F.coalesce("b", before).alias("b")).where("a != b").distinct()


LINK = "a long, b long"


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar texts of every row of ``docs`` (doc_id, text).

    Texts are compared by their sets of distinct shingles of ``words`` words,
    with A-Z in lower case; two are linked when what both have is at least
    ``percent`` in 100 of what either has. Returns doc_id, n_shingles (size of
    the set) and component_id, the smallest doc_id that links lead to.

    A text with fewer words is one shingle; one without words, or null, has
    none and is a group of its own. Equal sets, a third of all rows or more,
    are compared once. A row without a doc_id gets the group of the equal
    texts that have one, or null. Other columns are ignored, and no rows give no rows.
    """
    sets = stored(shingle_keys(docs, words, percent), "shingles")
    first = sets.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    named = stored(sets.select("doc_id", "n_shingles", "digest").join(first, "digest", "left").select("doc_id", "n_shingles", "first"), "equal-sets")
    different = named.where("doc_id = first").select("doc_id")
    clusters = connected_components(key_neighbours(sets.join(different, "doc_id", "left_semi")))
    links = cluster_links(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), stored(clusters, "clusters"), words, percent)
    groups = stored(connected_components(links), "groups").withColumnRenamed("node", "first")
    return named.join(groups, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))


def cluster_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts of each cluster; ``clusters`` has node and component.

    A cluster is compared in blocks of about BLOCK texts. Some texts of a large
    one are in all its blocks, so groups that go across blocks are mostly
    joined at once. What is left to compare are texts outside a cluster's
    largest group with those of other blocks.
    """
    node, luck = F.col("node"), F.xxhash64("node")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = clusters.join(sizes, "component").select("node", "component", "n", blocks.alias("blocks"), F.pmod(luck, blocks).alias("block"))
    placed = stored(placed, "blocks")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in part["text"]]
        sides = part["side"].to_numpy() if "side" in part else None
        groups = part["joined"].to_numpy() if "joined" in part else np.arange(len(part))
        ids = part["node"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in find_links(sets, percent, groups, sides)], columns=["a", "b"], dtype="int64")

    texts = docs.withColumnRenamed("doc_id", "node")
    common = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("n") / 32)) == 0)
    tasks = placed.select("node", "component", F.explode(F.when(common, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))).alias("block"))
    links = stored(texts.join(tasks, "node").groupBy("component", "block").applyInPandas(compare, LINK), "links")

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links).withColumnRenamed("component", "joined")
    large = stored(large.join(groups, "node", "left").withColumn("joined", F.coalesce("joined", "node")), "large-clusters")
    by_size = large.groupBy("component", "joined").count().groupBy("component").agg(F.max_by("joined", F.struct("count", "joined")).alias("main"))
    large = large.join(by_size, "component").withColumn("outside", F.col("joined") != F.col("main"))
    loose = large.groupBy("component", "block").agg(F.max("outside").alias("loose"))
    x, y = loose.select("component", F.col("block").alias("x"), F.col("loose").alias("x_loose")), loose.select("component", F.col("block").alias("y"), F.col("loose").alias("y_loose"))
    pairs = x.join(y, "component").where("x < y and (x_loose or y_loose)")
    sides = pairs.select("component", "x", "y", F.inline(F.array(F.struct(F.col("x").alias("block"), F.lit(0).alias("side"), F.col("y_loose").alias("all")), F.struct(F.col("y").alias("block"), F.lit(1).alias("side"), F.col("x_loose").alias("all")))))
    again = large.join(sides, ["component", "block"]).where(F.col("outside") | F.col("all")).select(node, "joined", "component", "x", "y", "side")
    return links.union(texts.join(again, "node").groupBy("component", "x", "y").applyInPandas(compare, LINK))
