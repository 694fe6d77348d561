"""Packets are split into more parts the more there are, and only what a job needs is carried along."""

from conftest import packets_df
from games import game_one, game_two
from duelframe.functions import storage
from duelframe.operators.gamelog import block_starts, block_tree, packet_state, unique_packets
from duelframe.plans.reports import games_naming
from duelframe.sources.xmlreplays import shred_xml


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_parts_grow_with_the_packets(spark, monkeypatch):
    packets = packets_df(spark, game_one() + game_two())
    assert unique_packets(packets).count() == packets.dropDuplicates(["game_id", "seq"]).count()
    monkeypatch.setattr(storage, "PART_ROWS", 2)
    assert unique_packets(packets).rdd.getNumPartitions() == -(-packets.count() // 2)


def test_blocks_are_nested_from_their_starts_and_ends(spark):
    state = packet_state(packets_df(spark, game_one() + game_two()))
    every, starts = block_tree(state).where("kind = 'BLOCK_START'"), block_starts(state)
    assert starts.count() > 0 and every.exceptAll(starts).count() == 0 == starts.exceptAll(every).count()


def test_games_naming_a_card(spark):
    packets = packets_df(spark, game_one() + game_two())
    card = next(row[4] for row in game_one() if row[4])
    want = {row[0] for row in game_one() + game_two() if row[4] == card}
    found = games_naming(packets, card)
    assert {r.game_id for r in found.collect()} == want
    assert found.count() == packets.where(packets.game_id.isin(*want)).count()
    assert games_naming(packets, "none").count() == 0


def test_replay_texts_stay_out_of_the_batches(spark):
    documents = spark.createDataFrame([], "location string, object_key string, body binary")
    assert "EvalPython" not in plan(shred_xml(documents))
