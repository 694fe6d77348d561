"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
and returns the job's result as a lazy DataFrame.

Jobs that write files put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelframe.functions.storage import fresh_folder, parts_for, stored, stored_by
from duelframe.operators import choices as C
from duelframe.operators import course as CO
from duelframe.operators import events as E
from duelframe.operators import models as M
from duelframe.operators import openings as OP
from duelframe.operators import outcomes as O
from duelframe.operators import players as PL
from duelframe.operators import quality as Q
from duelframe.operators import similarity as SIM
from duelframe.operators import state as ST
from duelframe.operators import stats as S
from duelframe.plans import cards as CA
from duelframe.plans import rawlogs as RL
from duelframe.plans import reports as R
from duelframe.plans import studies as SD
from duelframe.sources import manifest as MF
from duelframe.sources import objects as OB
from duelframe.sources import reports as RP
from duelframe.sources import tables as T
from duelframe.sources import textlogs as TL
from duelframe.sources import xmlreplays as XR
from duelframe.streaming import growth as GR
from duelframe.streaming import trend as TR


def _packets(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_packets(spark, folder)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return MF.ingest_manifest(T.read_manifest_table(spark, folder))


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_catalogue(spark, folder)


# Sources
def ingest_manifest(spark, folder):
    """Writes the parsed manifest, rejected lines included, and returns it."""
    target = fresh_folder(spark, "manifest")
    parsed = _manifest(spark, folder)
    MF.write_manifest(parsed, target)
    return spark.read.schema(parsed.schema).parquet(target).select(parsed.columns)


def fetch_replay_objects(spark, folder):
    return OB.fetch_replay_objects(_manifest(spark, folder), T.read_objects(spark, folder))


def shred_text_logs(spark, folder):
    """Writes the packet table of all fetched logs and returns it."""
    target = fresh_folder(spark, "packets")
    packets = TL.shred_text_logs(fetch_replay_objects(spark, folder))
    TL.write_packets(packets, target)
    return spark.read.schema(packets.schema).parquet(target)


def shred_xml_replays(spark, folder):
    return XR.shred_xml(T.read_documents(spark, folder))


def deck_report_from_logs(spark, folder):
    """Writes the packets, the rejected games and the report of every listed log file, and returns one row per file."""
    return RL.deck_report_from_logs(_manifest(spark, folder), T.read_objects(spark, folder), fresh_folder(spark, "log-report"))


# State
def tag_history(spark, folder):
    return ST.tag_history(_packets(spark, folder))


def state_as_of(spark, folder):
    return ST.state_as_of(_packets(spark, folder))


def entity_snapshots(spark, folder):
    return ST.entity_snapshots(_packets(spark, folder))


def nest_blocks(spark, folder):
    return ST.nest_blocks(_packets(spark, folder))


def hero_state_at(spark, folder):
    return ST.hero_state_at(_packets(spark, folder))


def turn_snapshots(spark, folder):
    return CO.turn_snapshots(_packets(spark, folder))


# Events
def game_summary(spark, folder):
    return E.game_summary(_packets(spark, folder), _manifest(spark, folder))


def player_summary(spark, folder):
    return E.player_summary(_packets(spark, folder))


def card_plays(spark, folder):
    return E.card_plays(_packets(spark, folder))


def card_draws(spark, folder):
    return E.card_draws(_packets(spark, folder))


def choice_events(spark, folder):
    return E.choice_events(_packets(spark, folder))


def initial_decks(spark, folder):
    return E.initial_decks(_packets(spark, folder), _cards(spark, folder))


def resolve_revealed(spark, folder):
    return E.resolve_revealed(_packets(spark, folder))


def match_choices(spark, folder):
    return E.match_choices(_packets(spark, folder)).drop("offer_entity_id")


def triggered_effects(spark, folder):
    return E.triggered_effects(_packets(spark, folder))


def with_outcome(spark, folder):
    p = _packets(spark, folder)
    return E.with_outcome(E.card_plays(p), E.player_summary(p))


# Quality
def quarantine_games(spark, folder):
    """Splits the packets, writes those of good games and the rejected games with reasons, and returns the latter."""
    target = fresh_folder(spark, "quarantine")
    packets = _packets(spark, folder)
    parts = parts_for(packets)
    packets = stored_by(packets, "game_id", "seq", parts=parts)
    rejected = Q.quarantine_games(packets)
    Q.write_quarantine(rejected, f"{target}/rejected")
    rejected = spark.read.schema(rejected.schema).parquet(f"{target}/rejected")
    TL.write_packets(Q.accepted_packets(packets, rejected), f"{target}/packets", parts)
    return rejected


def load_audit(spark, folder):
    return Q.load_audit(_packets(spark, folder), _manifest(spark, folder))


# Reports
def timeline_report(spark, folder):
    """Writes the report as tagged CSV rows and returns it."""
    report = stored(R.timeline_report(_packets(spark, folder), _manifest(spark, folder)), "timeline")
    RP.write_tagged_report(report, fresh_folder(spark, "tagged-report"))
    return report


def draft_report(spark, folder):
    return R.draft_report(_packets(spark, folder), _manifest(spark, folder))


def deck_report(spark, folder):
    return R.deck_report(_packets(spark, folder), _manifest(spark, folder))


def effect_report(spark, folder):
    """Writes the row of every game with such a play, and returns the plays.

    The packets of games that name the card are stored split by game first, so
    that plays, effects and games are all read from them without another shuffle.
    """
    packets = R.games_naming(_packets(spark, folder))
    packets = stored_by(packets, "game_id", "seq", parts=parts_for(packets))
    plays = stored(R.effect_report(packets), "effects")
    games = R.effect_report_games(plays, packets, _manifest(spark, folder))
    games.write.parquet(fresh_folder(spark, "effect-games"))
    return plays


def effect_outcome_study(spark, folder):
    """Writes a META row per game and an ACTION row per early play of the summoning card, and returns the outcomes per summoned card."""
    packets, target = R.games_naming(_packets(spark, folder)), fresh_folder(spark, "effect-study")
    packets = stored_by(packets, "game_id", "seq", parts=parts_for(packets))
    plays = R.effect_report(packets, max_turn=6).join(Q.quarantine_games(packets).select("game_id").distinct(), "game_id", "left_anti")
    plays = stored(plays, "early-effects")
    games = R.effect_report_games(plays, packets, _manifest(spark, folder))
    for kind, rows in (("META", games), ("ACTION", plays)):
        rows.select(F.lit(kind).alias("record"), "*").write.csv(f"{target}/{kind}", header=True, escape='"')
    return CA.effect_outcomes(plays, E.player_summary(packets))


def card_performance(spark, folder):
    return CA.card_performance(_packets(spark, folder), _manifest(spark, folder), _cards(spark, folder))


def patch_impact(spark, folder):
    return CA.patch_impact(_packets(spark, folder), _cards(spark, folder))


def discover_report(spark, folder):
    return R.discover_report(_packets(spark, folder), _manifest(spark, folder))


def event_impact(spark, folder):
    return R.event_impact(_packets(spark, folder))


# Outcomes
def both_sides(spark, folder):
    return stored(SD.deck_study_sides(_packets(spark, folder), _manifest(spark, folder), _cards(spark, folder)))


def outcome_crosstab(spark, folder):
    return O.outcome_crosstab(both_sides(spark, folder))


def deck_groups(spark, folder):
    return O.deck_groups(both_sides(spark, folder))


def deck_win_rates(spark, folder):
    return O.deck_win_rates(both_sides(spark, folder))


def matchups(spark, folder):
    return O.matchups(both_sides(spark, folder))


def counter_picks(spark, folder):
    return O.counter_picks(both_sides(spark, folder))


def deck_counter_study(spark, folder):
    return SD.deck_counter_study(both_sides(spark, folder), fresh_folder(spark, "deck-study"))


def player_perspective(spark, folder):
    return stored(SD.draft_perspective(_packets(spark, folder), _manifest(spark, folder)))


def offer_indicators(spark, folder):
    return O.offer_indicators(player_perspective(spark, folder))


def win_rates(spark, folder):
    return O.win_rates(player_perspective(spark, folder))


def win_rate_matrix(spark, folder):
    return O.win_rate_matrix(player_perspective(spark, folder))


def draft_outcome_study(spark, folder):
    return SD.draft_outcome_study(player_perspective(spark, folder), fresh_folder(spark, "draft-study"))


def outcome_model(spark, folder):
    return M.outcome_model(player_perspective(spark, folder))


# Players
def player_profiles(spark, folder):
    packets = _packets(spark, folder)
    return PL.player_profiles(T.read_players(spark, folder), packets, Q.quarantine_games(packets), _cards(spark, folder))


def read_counts(spark, folder):
    """Exports the number of games of every player as JSON lines and reads them back."""
    target = RP.new_version(fresh_folder(spark, "player-counts"))
    PL.games_per_player(T.read_players(spark, folder)).write.json(target)
    return RP.read_counts(spark, target.rsplit("/", 1)[0], "player_id long, games long")


# Discover choices
def _discover(spark, folder):
    return stored(E.choice_events(_packets(spark, folder), source_card="ORN_233"))


def stack_options(spark, folder):
    return C.stack_options(_discover(spark, folder))


def pick_rates(spark, folder):
    return C.pick_rates(_discover(spark, folder), _cards(spark, folder))


def position_bias(spark, folder):
    return C.position_bias(_discover(spark, folder), _cards(spark, folder))


def picked_cost_curve(spark, folder):
    return C.picked_cost_curve(_discover(spark, folder), _cards(spark, folder))


def restrict_to_catalogue(spark, folder):
    return C.restrict_to_catalogue(_discover(spark, folder), _cards(spark, folder))


def top_bottom(spark, folder):
    return C.top_bottom(pick_rates(spark, folder))


def top_bottom_per_group(spark, folder):
    return C.top_bottom_per_group(pick_rates(spark, folder), _cards(spark, folder))


def discover_pick_study(spark, folder):
    return SD.discover_pick_study(_discover(spark, folder), _cards(spark, folder), fresh_folder(spark, "discover-study"))


def with_card_attributes(spark, folder):
    """Writes the rows that name unknown cards to quarantine, and returns all rows."""
    rows = stored(C.with_card_attributes(E.initial_decks(_packets(spark, folder)), _cards(spark, folder)), "decks")
    Q.write_quarantine(C.unknown_card_rows(rows), fresh_folder(spark, "unknown-cards"))
    return rows


# Game lengths
def _games(spark, folder):
    return E.game_summary(_packets(spark, folder), _manifest(spark, folder))


def length_distribution(spark, folder):
    return S.length_distribution(_games(spark, folder))


def game_length_histogram(spark, folder):
    return S.game_length_histogram(_games(spark, folder))


def describe_game_lengths(spark, folder):
    return S.describe(_games(spark, folder), "turns")


# First-turn study
def weighted_base_rate(spark, folder):
    return S.weighted_base_rate(T.read_first_turn_stats(spark, folder))


def segment_lift(spark, folder):
    return S.segment_lift(T.read_first_turn_stats(spark, folder))


def item_lift(spark, folder):
    return S.item_lift(T.read_first_turn_stats(spark, folder))


def first_turn_lift_study(spark, folder):
    return SD.first_turn_lift_study(T.read_first_turn_stats(spark, folder), fresh_folder(spark, "first-turn-study"))


# Card usage
def _seat_plays(spark, folder):
    from duelframe.operators.gamelog import game_facts, packet_state

    return E.seat_plays(game_facts(packet_state(_packets(spark, folder))))


def usage_pivot(spark, folder):
    return S.usage_pivot(_seat_plays(spark, folder), None, _cards(spark, folder))


def period_play_counts(spark, folder):
    return S.period_play_counts(_seat_plays(spark, folder), None, _cards(spark, folder))


def choice_lift_ci(spark, folder):
    return S.choice_lift_ci(SD.choice_units(_packets(spark, folder), _manifest(spark, folder), _cards(spark, folder)))


# Similarity
def deck_vectors(spark, folder):
    return stored(SIM.deck_vectors(deck_groups(spark, folder)))


def similar_decks(spark, folder):
    return SIM.similar_decks(deck_vectors(spark, folder))


def complete_partial_decks(spark, folder):
    return SIM.complete_partial_decks(deck_vectors(spark, folder))


def deck_clusters(spark, folder):
    return SIM.deck_clusters(deck_vectors(spark, folder))


# Openings
def _openings(spark, folder):
    from duelframe.operators.gamelog import game_facts, packet_state

    return stored(OP.game_openings(game_facts(packet_state(_packets(spark, folder))), _cards(spark, folder)))


def opening_sequences(spark, folder):
    return _openings(spark, folder).select("game_id", "opening", "n")


def opening_win_rates(spark, folder):
    return OP.opening_win_rates(_openings(spark, folder))


def opening_tree(spark, folder):
    return OP.opening_tree(_openings(spark, folder), None, _cards(spark, folder))


def prune_tree(spark, folder):
    return OP.prune_tree(stored(opening_tree(spark, folder)))


def best_moves(spark, folder):
    return OP.best_moves(stored(prune_tree(spark, folder)))


# Warehouse
def build_warehouse(spark, folder):
    from duelframe.plans.warehouse import build_warehouse as build, warehouse_counts

    paths = build(_packets(spark, folder), _manifest(spark, folder), fresh_folder(spark, "warehouse"))
    return warehouse_counts(spark, paths)


# Streaming
def incremental_load(spark, folder):
    from duelframe.streaming.incremental import load_incremental, read_game_table

    target = fresh_folder(spark, "game-table")
    load_incremental(spark, f"{folder}/replay_packets*.parquet", f"{target}/table", f"{target}/checkpoint")
    return read_game_table(spark, f"{target}/table")


def daily_class_trend(spark, folder):
    target = fresh_folder(spark, "class-trend")
    TR.update_trend(spark, f"{folder}/replay_packets*.parquet", _cards(spark, folder), target)
    return TR.read_trend(spark, target)


def grow_warehouse(spark, folder):
    target = fresh_folder(spark, "growing-warehouse")
    GR.grow_warehouse(spark, f"{folder}/replay_packets*.parquet", _manifest(spark, folder), target)
    return GR.games_held(spark, target)


# Report files
def write_tagged_report(spark, folder):
    report = R.timeline_report(_packets(spark, folder), _manifest(spark, folder))
    out = RP.write_tagged_report(report, fresh_folder(spark, "tagged-report"))
    return spark.read.text(out).withColumnRenamed("value", "line")


def read_tagged_report(spark, folder):
    """Writes the game and player rows of the report as typed tables, and returns its list items."""
    target = fresh_folder(spark, "tagged-report")
    RP.write_tagged_report(R.timeline_report(_packets(spark, folder), _manifest(spark, folder)), target)
    RP.read_tagged_meta(spark, target).write.parquet(fresh_folder(spark, "report-games"))
    RP.read_tagged_players(spark, target).write.parquet(fresh_folder(spark, "report-players"))
    return RP.read_tagged_report(spark, target)


def read_report(spark, folder):
    target = fresh_folder(spark, "deck-report")
    RP.write_report(deck_report(spark, folder), target)
    return RP.read_report(spark, target)


def export_keyed_json(spark, folder):
    target = fresh_folder(spark, "usage-json")
    RP.export_keyed_json(usage_pivot(spark, folder), target)
    return spark.read.schema(
        "key string, druid int, hunter int, mage int, paladin int, priest int, rogue int, shaman int, warlock int, warrior int"
    ).json(RP.latest_version(spark, target))
