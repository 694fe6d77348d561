"""From a table of documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with all their columns; the last one returns the packed sequences. ``run``
writes every stage's result to the session's shared folder and reads it again
for the next one, so a stage that is lost starts from what the one before it
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelframe.functions.storage import stored
from duelframe.llm.dedup import exact_duplicates
from duelframe.llm.mixing import mix_sources
from duelframe.llm.packing import pack_documents
from duelframe.llm.quality import judge_quality, train_quality_model
from duelframe.llm.queries import mix_levels
from duelframe.llm.similar import similar_texts

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lets Spark hand rows to Python a megabyte at a time, unless the session names a size.

    Executors and their Python workers hold whole batches, several times over
    while they work, and 10,000 long texts are too many for that.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "1m")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number of its own for each row in ``_row``, as a doc_id can be missing or come twice."""
    use_small_batches(docs.sparkSession)
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


def by_row(keyed: DataFrame) -> DataFrame:
    """The texts with their rows' numbers in place of doc_ids."""
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def one_per_group(keyed: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """``keyed`` without the rows of ``groups`` (_row, group), except for one in each group.

    That is the row with the largest or else the smallest doc_id. Rows without
    an id come last, and among equal ids the row's number decides.
    """
    number = F.col("doc_id").cast("long")
    rank = F.struct((number.isNotNull() if largest else number.isNull()).alias("named"), number.alias("number"), "_row")
    members = stored(groups.join(keyed.select("_row", rank.alias("rank")), "_row"), "members")
    best = (F.max if largest else F.min)("rank")["_row"]
    kept = members.groupBy("group").agg(best.alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = members.join(stored(kept, "kept"), "group").where("_row != kept").select("_row")
    return keyed.join(stored(dropped, "dropped"), "_row", "left_anti").drop("_row")


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer, learned from these documents alone, does not reject."""
    use_small_batches(spark)
    return judge_quality(docs, train_quality_model(docs)).where("kept").select(docs.columns)


def different_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest doc_id."""
    keyed = with_row_key(docs)
    copies = exact_duplicates(by_row(keyed)).where("group_size > 1")
    return one_per_group(keyed, copies.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group")), largest=True).select(docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that share four in five of their five-word shingles: the one with the smallest doc_id."""
    keyed = with_row_key(docs)
    groups = similar_texts(by_row(keyed), words=5, percent=80)
    return one_per_group(keyed, groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")), largest=False).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that large sources weigh less than their size."""
    return mix_sources(docs, mix_levels(docs), natural=0.85, max_epochs=2.0).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens."""
    use_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_texts),
    ("exact duplicates", different_texts),
    ("similar texts", dissimilar_texts),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, on the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
