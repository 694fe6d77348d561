"""Event extraction and game state on hand-worked games (see games.py)."""

import pytest

from conftest import packets_df
from games import all_games
from duelframe.operators import events as E
from duelframe.operators import quality as Q
from duelframe.plans import reports as R
from duelframe.sources.manifest import ingest_manifest
from duelframe.sources.tables import MANIFEST_SCHEMA


@pytest.fixture(scope="module")
def packets(spark):
    return packets_df(spark, all_games())


@pytest.fixture(scope="module")
def manifest(spark):
    # Made-up manifest lines naming g1 twice; the later listing wins.
    from datetime import datetime

    rows = [
        (1, 'local:a.log:{"game_id": "g1", "friendly_player": 1}', datetime(2026, 3, 1)),
        (2, 'local:b.log:{"game_id": "g1", "friendly_player": 2}', datetime(2026, 3, 2)),
        (3, "junk line without colon", datetime(2026, 3, 2)),
    ]
    return ingest_manifest(spark.createDataFrame(rows, MANIFEST_SCHEMA))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_game_summary(packets, manifest):
    got = rows(E.game_summary(packets, manifest), "game_id")
    assert got == [("g1", 2, 2, 2), ("g2", 1, None, 0), ("g3", 1, None, 0)]


def test_player_summary_keeps_starting_hero(packets):
    got = rows(E.player_summary(packets), "game_id", "seat")
    assert got == [
        ("g1", 1, 2, "HERO_A", "WON", 2, 0),
        ("g1", 2, 3, "HERO_B", "LOST", 0, 0),
        ("g2", 1, 2, None, "PLAYING", 0, 0),
        ("g2", 2, 3, None, "PLAYING", 0, 0),
        ("g3", 1, 2, None, "PLAYING", 0, 0),
    ]


def test_draws_count_redraws_and_late_reveals(packets):
    got = rows(E.card_draws(packets), "game_id", "seq")
    assert got == [("g1", 11, 1, 1, 10, None, "CARD_A"), ("g1", 13, 1, 1, 10, "CARD_A", "CARD_A")]


def test_plays_read_state_before_the_block(packets):
    got = rows(E.card_plays(packets), "game_id", "seq")
    assert got == [("g1", 14, 1, 1, 1, 10, "CARD_A", "CARD_A"), ("g2", 5, 0, 1, None, 9, "CARD_Z", "CARD_Z")]


def test_triggered_effect_skips_nested_trigger(packets):
    got = rows(E.triggered_effects(packets), "game_id", "seq")
    assert got == [("g1", 14, 10, 15, 19, "TOKEN_S")]


def test_quarantine_reasons(packets):
    got = rows(Q.quarantine_games(packets), "game_id", "reason")
    assert got == [("g2", "orphan_response"), ("g2", "unbalanced_blocks"), ("g3", "no_start")]


def test_match_choices(packets):
    got = rows(E.match_choices(packets), "game_id", "seq")
    assert got == [
        ("g1", 29, 1, 28, "GENERAL", 40, [41, 42], [42], "ok"),
        ("g2", 6, 7, None, None, None, None, [9], "orphan"),
    ]


def test_choice_events_resolve_cards_at_offer_else_final(packets):
    got = rows(E.choice_events(packets, source_card="DISC_SRC", require_revealed=True), "game_id", "seq")
    assert got == [("g1", 28, 1, 2, 2, "DISC_SRC", ["OPT_1", "OPT_2"], "OPT_2", 2)]


def test_initial_decks_leave_out_hidden_cards(packets):
    got = rows(E.initial_decks(packets), "game_id", "seat")
    assert got == [
        ("g1", 1, ["CARD_A", "CARD_C"], 2),
        ("g1", 2, [], 0),
        ("g2", 1, [], 0),
        ("g2", 2, [], 0),
        ("g3", 1, [], 0),
    ]


def test_reports_drop_rejected_games(packets, manifest):
    timeline = rows(R.timeline_report(packets, manifest), "game_id", "seat")
    assert [(r[0], r[1]) for r in timeline] == [("g1", 1), ("g1", 2)]
    seat1 = timeline[0]
    assert seat1[2:9] == (2, 2, 2, "HERO_A", "WON", 2, 0)
    assert [tuple(x) for x in seat1[9]] == [("CARD_A", 1), ("CARD_A", 1)]
    assert [tuple(x) for x in seat1[10]] == [("CARD_A", 1)]
    deck = rows(R.deck_report(packets, manifest), "game_id")
    assert deck == [("g1", 2, 2, "HERO_A", "HERO_B", "WON", "LOST", 2, 2, 0, ["CARD_A", "CARD_C"], [])]


def test_with_outcome_never_repeats_plays(packets):
    plays = E.card_plays(packets)
    got = rows(E.with_outcome(plays, E.player_summary(packets)), "game_id", "seq")
    assert got == [("g1", 14, 1, "WON", "LOST"), ("g2", 5, 1, "PLAYING", "PLAYING")]
