"""Loads of arriving game logs: restartable, each accepted game exactly once."""

import os
import shutil
from datetime import datetime

import pytest

from conftest import packets_df
from games import game_one
from duelframe.plans.jobs import incremental_load
from duelframe.sources.manifest import ingest_manifest


def test_packet_table_of_one_file_or_many(spark, tmp_path):
    many, one = str(tmp_path / "many"), str(tmp_path / "one")
    arriving(spark, many, "replay_packets.parquet", game_one())
    os.makedirs(one)
    shutil.copy(next((tmp_path / "many" / "replay_packets.parquet").glob("*.parquet")), f"{one}/replay_packets.parquet")
    for folder in (many, one):
        assert [r.game_id for r in incremental_load(spark, folder).collect()] == ["g1"]


def arriving(spark, inbox, name, rows):
    packets_df(spark, rows).coalesce(1).write.parquet(f"{inbox}/{name}")


def dated(game, day, hero, outcome):
    """A made-up game whose seat 1 plays ``hero`` and ends in ``outcome``; seat 2 has a hero without a class."""
    rows = [r for r in game_one() if r[1] < 33]
    rows[3] = (*rows[3][:4], hero, *rows[3][5:])
    rows.append((*rows[-1][:1], 33, "TAG_CHANGE", 2, None, [{"tag": "PLAYSTATE", "value": outcome}], *[None] * 5, None))
    return [(game, *r[1:-1], datetime(2026, 3, day, 23, 59)) for r in rows]


CARDS = "card_id string, card_class string"
