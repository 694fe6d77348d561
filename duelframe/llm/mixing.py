"""Mixing sources to target weights: a token budget shared out down a tree, then spent on seeded epochs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelframe.functions.storage import stored

#: Rows whose order is resolved in one task when a leaf's last epoch is cut.
BUCKET_ROWS = 1 << 16


#: What counts as a token: a word of up to eight letters with a short number behind it, capitals and digits by threes,
#: letters of other alphabets by fours, and any other sign, such as a Chinese one, alone.
TOKEN = r"[A-ZÀ-Þ]?+[a-zß-ÿ]{1,8}+[0-9]{0,2}+|[A-ZÀ-Þ]{1,3}+|[0-9]{1,3}+|[\u0100-\u0dff\u1e00-\u1fff]{1,4}+|\S"


def text_tokens(text: str | Column = "text") -> Column:
    """About as many tokens as a text has, at least 1; the number grows with the text also where it has no blanks."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0))).cast("long")


def node_weight(levels: list[str], weights: dict[tuple, float], natural: float) -> Column:
    """The given weight of a node's path, or else its tokens to the power ``natural`` (0: all alike, 1: as they come)."""
    given = [F.when(reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, path))), F.lit(float(w))) for path, w in weights.items() if len(path) == len(levels)]
    return F.coalesce(*given, F.pow(F.col("have"), F.lit(float(natural))))


def share_budget(leaves: DataFrame, levels: list[str], budget: float, weights: dict[tuple, float] | None = None, natural: float = 0.0, max_epochs: float = 4.0) -> DataFrame:
    """``leaves`` (the levels, have: tokens) with ``quota``: the tokens that each leaf contributes.

    From the root down, a node's budget goes to its children by weight. A
    child takes no more than ``max_epochs`` times the tokens below it; what it
    cannot take goes to its siblings by weight, and only what no sibling can
    take falls back on the siblings of their parent, because a node is never
    given more than all its leaves can hold.

    Children are filled in order of capacity per weight, so one running sum
    per parent tells which of them are full.
    """
    nodes = leaves.withColumn("quota", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        parent, path = levels[: depth - 1], levels[:depth]
        level = nodes.groupBy(*path).agg(F.sum("have").cast("double").alias("have"), F.first("quota").alias("given"))
        level = level.withColumn("room", F.col("have") * max_epochs).withColumn("weight", node_weight(path, weights or {}, natural))
        level = level.withColumn("full_at", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))))
        family = Window.partitionBy(*(parent or [F.lit(0)]))
        row = family.orderBy("full_at", *path)
        before = F.coalesce(F.sum("room").over(row.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(row.rowsBetween(0, Window.unboundedFollowing))
        level = level.withColumn("full", (F.col("weight") > 0) & (before + F.col("full_at") * rest <= F.col("given") * (1 + 1e-12)))
        left = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
        quota = F.when(F.col("full"), F.col("room")).when(F.col("weight") > 0, left * F.col("weight") / open_weight).otherwise(0.0)
        level = level.select(*path, quota.alias("_quota"))
        match = reduce(lambda a, b: a & b, (F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in path))
        nodes = nodes.drop("quota").alias("l").join(level.alias("r"), match).select("l.*", F.col("r._quota").alias("quota"))
    return nodes


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    budget: float | None = None,
    weights: dict[tuple, float] | None = None,
    natural: float = 0.0,
    max_epochs: float = 4.0,
    seed: int = 7,
    tokens: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that bring each leaf of the tree ``levels`` to its share of ``budget`` tokens.

    ``levels`` names the tree's levels from the top, for instance domain,
    language and source, each with its column. ``weights`` gives nodes their
    weight by path; the others weigh their tokens to the power ``natural``.
    Without a ``budget`` it is the least one that uses every leaf at least
    once in full, so no document is left out.

    A leaf's documents form an endless row of epochs, each in an order of its
    own by a seeded hash; the leaf contributes the start of that row, in whole
    documents, up to its quota. A row that is chosen in several epochs comes
    once for each. All columns of ``docs`` stay, and ``epoch`` (from 0) is
    added, in place of a column of that name.

    Null levels are nodes of their own, null texts count as one token, rows
    that repeat a doc_id come and go together, and no rows give no rows.
    """
    names = list(levels)
    sized = stored(docs.select("doc_id", *(c.alias(f"_{n}") for n, c in levels.items()), (tokens if tokens is not None else text_tokens()).alias("size")), "sizes")
    paths = [f"_{n}" for n in names]
    leaves = stored(sized.groupBy(*paths).agg(F.sum("size").alias("have"), F.count(F.lit(1)).alias("rows")), "leaves")
    given = {tuple(p): w for p, w in (weights or {}).items()}
    if budget is None:
        # At budget 1 without limits, a leaf's quota is its share of any budget.
        alike = share_budget(leaves, paths, 1.0, given, natural, float("inf"))
        budget = alike.where("quota > 0").agg(F.max(F.col("have") / F.col("quota"))).first()[0] or 0.0
        budget *= 1 + 1e-9
    plan = share_budget(leaves, paths, budget, given, natural, max_epochs)
    plan = stored(
        plan.withColumn("epochs", F.floor(F.col("quota") / F.col("have") + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("epochs") * F.col("have"))),
        "quotas",
    )

    same_leaf = lambda left, right: reduce(lambda a, b: a & b, (F.col(f"{left}.{p}").eqNullSafe(F.col(f"{right}.{p}")) for p in paths))
    place = lambda doc: F.xxhash64(F.lit(seed), F.col("q.epochs"), doc)
    # The last epoch is cut in two steps: sums of buckets of the hash, then the order inside one bucket.
    width = F.ceil(F.col("q.rows") / BUCKET_ROWS)
    bucket = F.least(width - 1, F.floor((place(F.col("s.doc_id")) / 2.0**64 + 0.5) * width))
    placed = sized.alias("s").join(plan.alias("q"), same_leaf("s", "q")).where("q.rest > 0")
    placed = placed.select(*(f"q.{p}" for p in paths), "q.rest", "s.size", place(F.col("s.doc_id")).alias("place"), bucket.alias("bucket"))
    sums = placed.groupBy(*paths, "rest", "bucket").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy(*paths).orderBy("bucket"))
    cut = stored(sums.withColumn("before", upto - F.col("size")).withColumn("upto", upto).where("before <= rest and upto > rest").select(*paths, "bucket", "before"), "cuts")
    last = placed.alias("s").join(cut.alias("q"), same_leaf("s", "q") & (F.col("s.bucket") == F.col("q.bucket"))).select("s.*", "q.before")
    inside = last.withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy(*paths).orderBy("place")))
    ends = inside.groupBy(*paths).agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("end"), F.min("place").alias("start"))
    final = plan.alias("s").join(ends.alias("q"), same_leaf("s", "q"), "left")
    final = stored(final.select("s.*", F.when(F.col("q.end").isNotNull(), F.col("q.end")).otherwise(F.col("q.start") - 1).alias("end")), "epochs")

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "epoch")).alias("row"), *(c.alias(f"_{n}") for n, c in levels.items()))
    times = F.col("q.epochs") + F.when(place(F.col("s.row.doc_id")) <= F.col("q.end"), 1).otherwise(0)
    chosen = rows.alias("s").join(final.alias("q"), same_leaf("s", "q")).select("s.row", times.cast("int").alias("times")).where("times > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")).select("row.*", "epoch")
