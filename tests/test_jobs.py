"""Whole jobs on made-up games written as the input tables, with the side tables they leave."""

import glob
import os
from datetime import datetime, timedelta

import pytest
from conftest import packet, packets_df
from games import all_games

from duelframe.functions.storage import stored_by
from duelframe.operators import events as E
from duelframe.operators import outcomes as O
from duelframe.operators.players import games_per_player, player_profiles
from duelframe.operators.quality import split_games
from duelframe.plans import jobs
from duelframe.sources.tables import CATALOGUE_SCHEMA, MANIFEST_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    packets_df(spark, all_games()).write.parquet(f"{path}/replay_packets.parquet")
    lines = [(1, 'local:a:{"game_id": "g1", "friendly_player": 2}', datetime(2026, 3, 2)), (2, "junk", datetime(2026, 3, 2))]
    spark.createDataFrame(lines, MANIFEST_SCHEMA).write.parquet(f"{path}/replay_manifest.parquet")
    cards = [("HERO_A", "Ann", "MAGE", None, "HERO", False), ("HERO_B", "Bob", "ROGUE", None, "HERO", False), ("CARD_A", "Ace", "MAGE", 2, "SPELL", True)]
    spark.createDataFrame(cards, CATALOGUE_SCHEMA).write.parquet(f"{path}/card_catalogue.parquet")
    return path


@pytest.fixture
def written(spark):
    """Reads the newest table of a name that a job left in the shared folder."""

    def read(name):
        return spark.read.parquet(max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/{name}"), key=os.path.getmtime))

    return read


def test_rejected_games_are_written_apart(spark, folder, written):
    rejected = {tuple(r) for r in jobs.quarantine_games(spark, folder).collect()}
    assert rejected == {("g2", "unbalanced_blocks"), ("g2", "orphan_response"), ("g3", "no_start")}
    assert {tuple(r) for r in written("quarantine-*/rejected").collect()} == rejected
    assert {r.game_id for r in written("quarantine-*/packets").select("game_id").distinct().collect()} == {"g1"}


def test_strict_split_fails_the_write(spark, folder, tmp_path):
    packets = spark.read.parquet(f"{folder}/replay_packets.parquet")
    with pytest.raises(Exception, match="game g[23] breaks rule"):
        split_games(packets, strict=True)[0].write.parquet(str(tmp_path / "all"))
    split_games(packets.where("game_id = 'g1'"), strict=True)[0].write.parquet(str(tmp_path / "good"))
    assert spark.read.parquet(str(tmp_path / "good")).count() == packets.where("game_id = 'g1'").count()


def test_manifest_is_written_with_rejected_lines(spark, folder, written):
    assert {(r.line_no, r.status) for r in jobs.ingest_manifest(spark, folder).collect()} == {(1, "ok"), (2, "rejected")}
    assert written("manifest-*").count() == 2


def test_unknown_cards_go_to_quarantine(spark, folder, written):
    rows = {(r.game_id, r.seat): r for r in jobs.with_card_attributes(spark, folder).collect()}
    first = rows[("g1", 1)]
    assert (first.deck, first.deck_names, first.deck_cost, first.unknown_ids) == (["CARD_A", "CARD_C"], ["Ace"], 2, ["CARD_C"])
    assert ("g1", 1) in {(r.game_id, r.seat) for r in written("unknown-cards-*").collect()}


def test_effect_report_with_its_game_row(spark, folder):
    packets = spark.read.parquet(f"{folder}/replay_packets.parquet")
    plays = jobs.R.effect_report(packets, card_id="CARD_A")
    assert [tuple(r) for r in plays.collect()] == [("g1", 14, 2, 1, 1, "TOKEN_S")]
    game = jobs.R.effect_report_games(plays, packets, jobs._manifest(spark, folder)).collect()
    assert [(r.game_id, r.first_player, r.friendly_player, r.hero1, r.hero2, r.turns) for r in game] == [("g1", 2, 2, "HERO_A", "HERO_B", 2)]


def test_game_summary_combines_before_the_shuffle(spark, folder):
    summary = jobs.game_summary(spark, folder)
    assert {tuple(r) for r in summary.collect()} == {("g1", 2, 2, 2), ("g2", 1, None, 0), ("g3", 1, None, 0)}
    plan = summary._jdf.queryExecution().sparkPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan


def test_offer_keeps_its_first_answer_with_one_pick(spark):
    game = [r for r in all_games(copies=False) if r[0] == "g1"]
    twice = packet("g1", 28.5, "SEND_CHOICES", 3, choice_id=1, options=[41, 42])
    rows = [(r[0], i, *r[2:]) for i, r in enumerate(sorted([*game, twice], key=lambda r: r[1]), start=1)]
    found = E.choice_events(packets_df(spark, rows), source_card="DISC_SRC").collect()
    assert [(r.picked, r.picked_slot) for r in found] == [("OPT_2", 2)]


PERSPECTIVE = "game_id string, won boolean, own_hero string, other_hero string, own_pick string, other_pick string, own_options array<string>"


def test_draft_figures_by_hand(spark):
    rows = [("a", True, "H1", "H2", "TBX_020", "TBX_021", ["TBX_020", "TBX_020", "TBX_022", None]), ("b", None, "H1", "H2", "TBX_020", None, None)]
    games = spark.createDataFrame(rows, PERSPECTIVE)
    counts = {r.game_id: (r.n_tbx_020, r.n_tbx_021, r.n_tbx_022) for r in O.offer_indicators(games).collect()}
    assert counts == {"a": (2, 0, 1), "b": (0, 0, 0)}
    rates = {(r.grouping, r.hero, r.pick): (r.games, r.wins, r.popularity) for r in O.win_rates(games).collect()}
    assert rates[("hero_pick", "H1", "TBX_020")] == (2, 1, 0.5) and rates[("pick", None, "TBX_021")] == (1, 0, 0.25)
    assert rates[("hero", "H2", None)] == (2, 1, 0.5) and ("hero_pick", "H2", None) not in rates
    assert {(r.hero, r.pick, r.win_rate) for r in O.win_rate_matrix(games).collect()} == {("H1", "TBX_020", 0.5), ("H2", "TBX_021", 0.0)}


def test_player_profiles_by_hand(spark):
    rows, start = [], datetime(2026, 1, 1)
    for i, outcome in enumerate(["WON", "WON", "LOST", "WON", "PLAYING"]):
        hero = "HERO_A" if i < 2 else "HERO_B"
        log = [
            packet(f"p{i}", 1, "CREATE_GAME", 1),
            packet(f"p{i}", 2, "PLAYER", 2, tags=[("HERO_ENTITY", 4)]),
            packet(f"p{i}", 3, "PLAYER", 3, tags=[("HERO_ENTITY", 5)]),
            packet(f"p{i}", 4, "FULL_ENTITY", 4, hero),
            packet(f"p{i}", 5, "TAG_CHANGE", 2, tags=[("PLAYSTATE", outcome)]),
        ]
        rows += [(*r[:-1], start + timedelta(days=i)) for r in log]
    seats = [(f"p{i}", 1, 77) for i in range(5)] + [("p0", 1, 77), ("p0", 2, None), ("p1", 2, 5), ("gone", 1, 5)]
    players = spark.createDataFrame(seats, "game_id string, seat int, player_id long")
    cards = spark.createDataFrame([("HERO_A", "MAGE"), ("HERO_B", "ROGUE")], "card_id string, card_class string")
    rejected = spark.createDataFrame([("p4", "x")], "game_id string, reason string")
    got = {r.player_id: tuple(r)[1:] for r in player_profiles(players, packets_df(spark, rows), rejected, cards).collect()}
    assert got[77] == (4, 3, 0.75, "MAGE", 2, 2, start, start + timedelta(days=3))
    assert got[5] == (1, 0, 0.0, None, 0, 0, start + timedelta(days=1), start + timedelta(days=1))
    assert {tuple(r) for r in games_per_player(players).collect()} == {(77, 5), (5, 2)}


def test_load_audit_by_hand(spark, folder):
    assert {r.metric: r.value for r in jobs.load_audit(spark, folder).collect()} == {
        "games_total": 3,
        "games_ok": 1,
        "games_rejected": 2,
        "games_unlisted": 2,
        "reason:unbalanced_blocks": 1,
        "reason:orphan_response": 1,
        "reason:no_start": 1,
        "lines_total": 2,
        "lines_rejected": 1,
    }


def test_stored_packets_are_not_shuffled_again(spark, folder):
    packets = stored_by(spark.read.parquet(f"{folder}/replay_packets.parquet"), "game_id", "seq")
    plan = jobs.R.effect_report(packets, card_id="CARD_A")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange hashpartitioning(game_id" not in plan
