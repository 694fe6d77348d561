"""Readers for the raw input tables, with their fixed schemas.

Every reader takes the folder holding the tables and returns a lazy DataFrame;
filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAG = T.StructType([T.StructField("tag", T.StringType()), T.StructField("value", T.StringType())])

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("entity_id", T.IntegerType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("tags", T.ArrayType(TAG), False),
        T.StructField("block_type", T.StringType()),
        T.StructField("choice_id", T.IntegerType()),
        T.StructField("choice_type", T.StringType()),
        T.StructField("source_entity_id", T.IntegerType()),
        T.StructField("options", T.ArrayType(T.IntegerType())),
        T.StructField("logged_at", T.TimestampType(), False),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("listed_at", T.TimestampType(), False),
    ]
)

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("body", T.BinaryType(), False),
        T.StructField("stored_at", T.TimestampType(), False),
    ]
)

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("card_class", T.StringType(), False),
        T.StructField("cost", T.IntegerType()),
        T.StructField("card_type", T.StringType(), False),
        T.StructField("collectible", T.BooleanType(), False),
    ]
)

FIRST_TURN_SCHEMA = T.StructType(
    [
        T.StructField("player_class", T.StringType(), False),
        T.StructField("went_first", T.BooleanType(), False),
        T.StructField("card_played", T.StringType()),
        T.StructField("games_won", T.LongType(), False),
        T.StructField("games_played", T.LongType(), False),
        T.StructField("collected_on", T.TimestampType(), False),
    ]
)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_packets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per packet of a shredded game log (copies of a packet possible)."""
    return _read(spark, folder, "replay_packets")


def read_manifest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines as listed, one row per line."""
    return _read(spark, folder, "replay_manifest")


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw log files, one row per object."""
    return _read(spark, folder, "replay_objects")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The card catalogue: id, name, class, cost, type, collectible."""
    return _read(spark, folder, "card_catalogue")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored XML replays, one row per document."""
    return _read(spark, folder, "replay_documents")


def read_players(spark: SparkSession, folder: str) -> DataFrame:
    """Which account sat on which seat of a game (copies of a row possible)."""
    return _read(spark, folder, "game_players")


def read_first_turn_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-aggregated wins per class, turn order and first-turn card."""
    return _read(spark, folder, "first_turn_stats")
