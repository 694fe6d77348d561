"""Turn ends, card performance and effect outcomes on games made up for the test."""

import pytest
from conftest import packet, packets_df
from games import all_games

from duelframe.operators.course import turn_snapshots
from duelframe.operators.events import card_plays, player_summary
from duelframe.operators.quality import quarantine_games
from duelframe.plans.reports import effect_report
from duelframe.sources.tables import read_catalogue, read_packets

CARDS = [("HERO_A", "MAGE"), ("HERO_B", "ROGUE"), ("OPT_2", "ROGUE")]


def test_snapshots_at_the_end_of_each_turn(spark):
    got = {tuple(r) for r in turn_snapshots(packets_df(spark, all_games())).collect()}
    assert got == {
        ("g1", 1, 1, True, 2, 1, 3, "HERO_A", 30, 0, 0),
        ("g1", 1, 2, False, 1, 0, 1, "HERO_B", 30, 0, 0),
        ("g1", 2, 1, False, 2, 1, 3, "HERO_A", 30, 0, 0),
        ("g1", 2, 2, True, 1, 2, 2, "HERO_C", 0, 0, 0),
    }


def test_a_turn_that_comes_again_is_read_at_its_last_end(spark):
    turns = [packet("g", 1, "CREATE_GAME", 1)]
    for seq, turn, zone in ((2, 1, "DECK"), (4, 2, "HAND"), (6, 1, "PLAY")):
        turns += [packet("g", seq, "TAG_CHANGE", 1, tags=[("TURN", turn)]), packet("g", seq + 1, "TAG_CHANGE", 9, tags=[("ZONE", zone), ("CONTROLLER", 1)])]
    got = {(r.turn, r.seat): (r.on_turn, r.deck, r.hand, r.in_play, r.hero) for r in turn_snapshots(packets_df(spark, turns)).collect()}
    assert got == {(1, 1): (False, 0, 0, 1, None), (2, 1): (False, 0, 1, 0, None), (1, 2): (False, 0, 0, 0, None), (2, 2): (False, 0, 0, 0, None)}
