"""Similarity, openings and report files on small inputs built here."""

import math

from pyspark.sql import functions as F

from duelframe.functions.graph import connected_components
from duelframe.plans import reports as R
from duelframe.sources.tables import read_manifest_table, read_packets
from duelframe.sources.manifest import ingest_manifest


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    edges = chain[::2] + [(b, a) for a, b in chain[1::2]] + [(7, i) for i in range(8, 20)] + [(5, 5), (None, 3), (7, 8)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    want = {i: 100 for i in range(100, 401)} | {i: 7 for i in range(7, 20)}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_global_row_number_matches_single_task_window(spark):
    from pyspark.sql import Window

    from duelframe.functions.ranking import global_row_number

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 13).alias("g")).repartition(9)
    order = [F.col("g").desc(), F.col("k").asc()]
    got = {(r["g"], r["k"]): r["rank"] for r in global_row_number(df, order).collect()}
    want = {(r["g"], r["k"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
