"""Analyses worked out by hand on a few rows made up for the tests."""

import math

import pytest
from conftest import packet as p
from conftest import packets_df
from games import all_games, game_one
from duelframe.operators import outcomes as O
from duelframe.operators.models import outcome_model
from duelframe.plans import reports as R
from duelframe.sources.manifest import ingest_manifest
from duelframe.sources.tables import CATALOGUE_SCHEMA, MANIFEST_SCHEMA


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def manifest(spark):
    from datetime import datetime

    return ingest_manifest(spark.createDataFrame([(1, 'local:a:{"game_id": "g1", "friendly_player": 2}', datetime(2026, 3, 2))], MANIFEST_SCHEMA))


@pytest.fixture(scope="module")
def cards(spark):
    made = [
        ("KTB_A10_02", "King", "NEUTRAL", 1, "MINION", False),
        ("m1", "Bolt", "MAGE", 1, "SPELL", True),
        ("m2", "Bolt", "MAGE", 3, "SPELL", True),
        ("m3", "Frost", "MAGE", 3, "SPELL", True),
        ("m4", "Ghost", "MAGE", 3, "SPELL", False),
        ("r1", "Stab", "ROGUE", 2, "SPELL", True),
        ("H1", "Ann", "MAGE", None, "HERO", False),
        ("H2", "Bob", "ROGUE", None, "HERO", False),
    ]
    return spark.createDataFrame(made, CATALOGUE_SCHEMA)


OPENINGS = [
    ("g1", [["a"], ["b"]], "WON"),
    ("g2", [["a"]], "LOST"),
    ("g3", [["King"], ["b"]], "WON"),
    ("g4", [["a"], ["c"]], "PLAYING"),
    ("g5", [], None),
    ("g6", [["a"], ["d"]], "LOST"),
    ("g7", [["King", "King"]], "TIED"),
]


def test_outcome_model_by_hand(spark):
    # Heroes win three games in four and one in four; the other hero says the same as the own one, so it adds no term.
    made = [(hero, other, "same", i < wins) for hero, other, wins in (("A", "X", 3), ("B", "Y", 1)) for i in range(4)]
    games = spark.createDataFrame(made + [("A", None, "same", True)], "own_hero string, other_hero string, other_pick string, won boolean")
    terms = {r.term: r for r in outcome_model(games).collect()}
    assert set(terms) == {"Intercept", "own_hero:B"}
    hero, error = terms["own_hero:B"], math.sqrt(8 / 3)
    assert hero.coefficient == pytest.approx(-2 * math.log(3), abs=1e-6) and hero.std_error == pytest.approx(error, abs=1e-5)
    assert hero.z == pytest.approx(-2 * math.log(3) / error, abs=1e-5) and hero.p_value == pytest.approx(0.178466, abs=1e-5)
    assert terms["Intercept"].coefficient == pytest.approx(0, abs=1e-6) and terms["Intercept"].std_error == pytest.approx(error / 2, abs=1e-5)


def test_discover_report_by_hand(spark, manifest):
    (row,) = R.discover_report(packets_df(spark, all_games()), manifest, source_card="DISC_SRC").collect()
    assert tuple(row) == ("g1", 28, 2, 2, "HERO_A", "HERO_B", "WON", "LOST", 2, 30, 7, 0, "OPT_2", ["OPT_1", "OPT_2"])


def test_event_impact_by_hand(spark):
    # Seat 1 is on turn when the block ends in the last turn, and wins; in the copy it loses two turns later.
    lost = [("lost", *r[1:]) for r in game_one() if r[1] < 33]
    lost += [p("lost", 33, "TAG_CHANGE", 2, tags=[("PLAYSTATE", "LOST")]), p("lost", 34, "TAG_CHANGE", 1, tags=[("TURN", 4)])]
    assert rows(R.event_impact(packets_df(spark, all_games() + lost), card_id="CARD_A")) == [(0, 1, 0), (1, 0, 0), (2, 0, 1)]


def test_draft_report_and_perspective_by_hand(spark, manifest):
    log = game_one()
    seq = len(log)
    for i, seat in enumerate((2, 1)):
        first = 50 + 10 * i
        log.append(p("g1", seq + 1, "FULL_ENTITY", first, "TBX_017", [("CONTROLLER", seat)]))
        log += [p("g1", seq + 1 + j, "FULL_ENTITY", first + j, f"TBX_02{i + j}") for j in (1, 2, 3)]
        log.append(p("g1", seq + 5, "CHOICES", seat + 1, choice_id=5 + i, choice_type="GENERAL", source=first, options=[first + 1, first + 2, first + 3]))
        log.append(p("g1", seq + 6, "SEND_CHOICES", seat + 1, choice_id=5 + i, options=[first + 2]))
        seq += 6
    packets = packets_df(spark, log)
    (row,) = R.draft_report(packets, manifest).collect()
    assert (row.pick1, row.pick1_options) == ("TBX_022", ["TBX_021", "TBX_022", "TBX_023"])
    assert (row.pick2, row.pick2_options) == ("TBX_023", ["TBX_022", "TBX_023", "TBX_024"])
    assert R.draft_report(packets_df(spark, log[:-1]), manifest).count() == 0
    # Seat 2 recorded the game, answered first and lost.
    (own,) = O.player_perspective(R.draft_games(packets, manifest)).collect()
    assert tuple(own)[:10] == ("g1", 2, True, False, 2, "HERO_B", "HERO_A", "TBX_022", "TBX_023", ["TBX_021", "TBX_022", "TBX_023"])
    assert own.own_pick_slot == 2
