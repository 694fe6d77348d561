"""The game reports: timeline, draft, deck, effect and discover reports, and card impact.

Each is one lazy plan from the raw packet table (plus the manifest where the
recording player is needed), built on the per-game facts of
:mod:`duelframe.operators.gamelog`: the full packet table is shuffled once,
by game, and every report row is a projection of one game's facts, joined on
``game_id`` to small per-game tables (manifest listing, rule checks, offers).
Strict reports drop games that break the log's structural rules whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import stored
from duelframe.operators import events as E
from duelframe.operators.gamelog import (
    CARD_TURN,
    block_roles,
    card_at,
    card_then_or_final,
    controller_before,
    current_player_before,
    game_facts,
    hero_before,
    packet_state,
    paired_choices,
    resolve_offers,
    answered_offers,
    vital_before,
)
from duelframe.operators.quality import with_reasons

GAME_COLUMNS = ["game_id", "first_player", "friendly_player", "hero1", "hero2", "outcome1", "outcome2", "turns"]


def _accepted_games(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    facts = with_reasons(game_facts(packet_state(packets)), packets).where(F.size("reasons") == 0)
    return E.games_with_friendly(facts, parsed_manifest).withColumn(
        "friendly_player", F.col("friendly_player").cast("int")
    )


def game_context(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """Per game: first and recording player, turns, and both seats' hero, outcome, fatigue."""
    facts = game_facts(packet_state(packets))
    return E.games_with_friendly(facts, parsed_manifest).withColumn("friendly_player", F.col("friendly_player").cast("int"))


def timeline_report(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """Per game and seat: the game summary, and the drawn and played cards with turns, in log order."""
    games = _accepted_games(packets, parsed_manifest)
    fields = {
        "hero": "hero{s}",
        "outcome": "outcome{s}",
        "fatigue": "fatigue{s}",
        "hero_power_uses": "hero_power_uses{s}",
        "drawn": "drawn{s}",
        "played": "played{s}",
    }
    rows = E._seat_rows(games, fields, keep=["first_player", "friendly_player", "turns"])
    return rows.select(
        "game_id",
        F.col("seat").cast("int"),
        "first_player",
        "friendly_player",
        "turns",
        "hero",
        "outcome",
        "fatigue",
        "hero_power_uses",
        F.col("drawn").cast(CARD_TURN),
        F.col("played").cast(CARD_TURN),
    )


def draft_offers(packets: DataFrame, n_options: int = 3) -> DataFrame:
    """Per game, the answers to GENERAL offers with ``n_options`` options and one pick, in answer order.

    Read from the choice packets only; one row per game with an array of
    (response_seq, offer_seq, source_entity_id, offer_entity_id, offered, picked).
    """
    paired = paired_choices(packets).where(
        (F.col("offer.choice_type") == "GENERAL")
        & (F.size("offer.offered") == n_options)
        & (F.size("picked") == 1)
    )
    item = F.struct(
        F.col("seq").alias("response_seq"),
        F.col("offer.offer_seq").alias("offer_seq"),
        F.col("offer.source_entity_id").alias("source_entity_id"),
        F.col("offer.offer_entity_id").alias("offer_entity_id"),
        F.col("offer.offered").alias("offered"),
        "picked",
    )
    return paired.groupBy("game_id").agg(F.array_sort(F.collect_list(item)).alias("offers"))


def resolved_picks(source_card: str) -> Column:
    """The answers of ``offers`` whose source's last card is ``source_card``, with cards resolved.

    Each pick and option is the card known at or before its offer, else the
    entity's last card, else null; looked up in the game's own ``reveals``.
    """
    resolved = F.transform(
        "offers",
        lambda o: F.struct(
            o["response_seq"].alias("response_seq"),
            card_then_or_final(F.try_element_at(o["picked"], F.lit(1)), o["offer_seq"]).alias("pick"),
            F.transform(o["offered"], lambda e: card_then_or_final(e, o["offer_seq"])).alias("options"),
            (o["offer_entity_id"] - 1).cast("int").alias("seat"),
            card_at(o["source_entity_id"], None).alias("source"),
        ),
    )
    kept = F.filter(resolved, lambda p: p["source"] == source_card)
    return F.transform(
        kept,
        lambda p: F.struct(
            p["response_seq"].alias("response_seq"), p["pick"].alias("pick"), p["options"].alias("options"), p["seat"].alias("seat")
        ),
    )


def draft_games(packets: DataFrame, parsed_manifest: DataFrame, source_card: str = "TBX_017") -> DataFrame:
    """Draft report rows plus ``picks``: both picks in answer order with their offering seat.

    The game's facts are read once: the answers, gathered per game from the
    choice packets, are joined to them on ``game_id`` and resolved against the
    game's card history in the same row.
    """
    games = _accepted_games(packets, parsed_manifest)
    g = games.join(draft_offers(packets), "game_id").withColumn("picks", resolved_picks(source_card))
    return g.where(F.size("picks") == 2).select(*GAME_COLUMNS, "picks")


def draft_report(packets: DataFrame, parsed_manifest: DataFrame, source_card: str = "TBX_017") -> DataFrame:
    """One row per game with exactly two class picks, their options and the game result."""
    g = draft_games(packets, parsed_manifest, source_card)
    return g.select(
        *GAME_COLUMNS,
        F.col("picks")[0]["pick"].alias("pick1"),
        F.col("picks")[0]["options"].alias("pick1_options"),
        F.col("picks")[1]["pick"].alias("pick2"),
        F.col("picks")[1]["options"].alias("pick2_options"),
    )


def deck_report(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """One row per game with both heroes, results, fatigue and revealed starting decks."""
    games = _accepted_games(packets, parsed_manifest)
    return games.select(*GAME_COLUMNS, "fatigue1", "fatigue2", "deck1", "deck2")


#: The card whose effect summons another.
SUMMONING_CARD = "MRW_046"


def _plays_at_end(packets: DataFrame, card_id: str, balanced_only: bool) -> DataFrame:
    """PLAY blocks of entities whose last card is ``card_id``, with the state at the block's end.

    The closing BLOCK_END sets no tags, so the values read before it are the
    state at the end. A block never closed is read at the end of the game.
    Adds end_turn, end_current_player and end_controller (the played
    entity's CONTROLLER at the end), plus the game's facts.
    """
    state = packet_state(packets)
    facts = game_facts(state)
    if balanced_only:
        facts = facts.where(F.col("balanced"))
    tree = block_roles(state).where(
        (F.col("role") == 0) & (F.col("kind") == "BLOCK_START") & (F.col("block_type") == "PLAY") & (F.col("final_card_id") == card_id)
    )
    j = tree.join(facts, "game_id")
    closed = F.col("end").isNotNull()
    end_seq = F.when(closed, F.col("end.seq")).otherwise(F.lit(None).cast("long"))
    return j.select(
        "*",
        F.when(closed, F.col("end.turn")).otherwise(F.col("turns")).alias("end_turn"),
        F.when(closed, F.col("end.current_player"))
        .otherwise(current_player_before(F.lit(2**62).cast("long")))
        .alias("end_current_player"),
        F.when(closed, controller_before(F.col("entity_id"), end_seq))
        .otherwise(controller_before(F.col("entity_id"), F.lit(2**62).cast("long"), inclusive=True))
        .alias("end_controller"),
    )


def games_naming(packets: DataFrame, card_id: str = SUMMONING_CARD) -> DataFrame:
    """The packets of games that name ``card_id`` anywhere; no other game can have a play of it."""
    # Stored, their size is known, so that Spark sends few games to the packets and not the packets to the games.
    named = stored(packets.where(F.col("card_id") == card_id).select("game_id").distinct(), "games-naming")
    return packets.join(named, "game_id", "left_semi")


def effect_report(packets: DataFrame, card_id: str = SUMMONING_CARD, max_turn: int | None = None) -> DataFrame:
    """For each play of the summoning card: turn, players and what its own effect summoned."""
    plays = _plays_at_end(packets, card_id, balanced_only=True)
    turn = F.coalesce(F.col("end_turn"), F.lit(0))
    if max_turn is not None:
        plays = plays.where(turn <= max_turn)
    state = packet_state(packets)
    effects = E.effects_of(block_roles(state), card_id).select("game_id", "seq", F.col("created_card_id").alias("summoned"))
    return plays.join(effects, ["game_id", "seq"], "left").select(
        "game_id",
        F.col("seq").cast("long"),
        turn.cast("int").alias("turn"),
        F.col("end_current_player").cast("int").alias("current_player"),
        F.col("end_controller").cast("int").alias("controller"),
        "summoned",
    )


def effect_report_games(plays: DataFrame, packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """The game row of the effect report, for games with at least one of the reported ``plays``."""
    rows = plays.select("game_id").distinct()
    return game_context(packets, parsed_manifest).join(rows, "game_id", "left_semi").select(*GAME_COLUMNS)


def discover_report(packets: DataFrame, parsed_manifest: DataFrame, source_card: str = "ORN_233") -> DataFrame:
    """One row per answered discover offer whose first option was revealed, with game context and hero state.

    Offers come from the choice packets; everything else (cards, turn, the
    offering player's current hero and its vitals, both seats) is looked up
    in the offer's own game facts after one join on ``game_id``.
    """
    offers = answered_offers(packets, one_pick=True).where(F.col("choice_type") == "GENERAL")
    ctx = game_context(packets, parsed_manifest)
    r = resolve_offers(offers, ctx).where(
        (F.col("source_card_id") == source_card) & F.col("first_option_then").isNotNull()
    )
    seq = F.col("seq")
    hero = hero_before(F.col("offer_entity_id"), seq)
    r = r.withColumn("_hero", hero)
    known = F.col("_hero").isNotNull()
    return r.select(
        "game_id",
        F.col("seq").cast("long"),
        "first_player",
        "friendly_player",
        "hero1",
        "hero2",
        F.col("outcome1").alias("state1"),
        F.col("outcome2").alias("state2"),
        "turn",
        F.when(known, vital_before(F.col("_hero"), seq, "health")).otherwise(0).cast("int").alias("health"),
        F.when(known, vital_before(F.col("_hero"), seq, "damage")).otherwise(0).cast("int").alias("damage"),
        F.when(known, vital_before(F.col("_hero"), seq, "armor")).otherwise(0).cast("int").alias("armor"),
        F.col("picked_card").alias("picked"),
        "options",
    )


def event_impact(packets: DataFrame, card_id: str = "SLD_134") -> DataFrame:
    """Per number of turns left after the card was played: plays that ended in a win or a loss
    for the player on turn. Seat 1 wins only on WON; otherwise seat 2 wins."""
    plays = _plays_at_end(packets, card_id, balanced_only=False).where(F.col("end_current_player").isNotNull())
    rows = plays.select(
        (F.col("turns") - F.coalesce("end_turn", F.lit(0))).cast("int").alias("turns_left"),
        (F.col("end_current_player") == F.when(F.col("outcome1") == "WON", 1).otherwise(2)).alias("win"),
    )
    counts = rows.groupBy("turns_left").agg(F.count_if("win").alias("wins"), F.count_if(~F.col("win")).alias("losses"))
    # The axis has one row per turn count of one game: bounded by the longest game.
    top = counts.agg(F.max("turns_left").alias("hi"))
    axis = top.select(F.explode(F.sequence(F.lit(0), F.col("hi"))).alias("turns_left")).where(F.col("turns_left") >= 0)
    return axis.join(counts, "turns_left", "left").select(
        F.col("turns_left").cast("int"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("losses", F.lit(0)).cast("long").alias("losses"),
    )


__all__ = [
    "card_at",
    "deck_report",
    "discover_report",
    "draft_games",
    "draft_report",
    "effect_report",
    "effect_report_games",
    "event_impact",
    "game_context",
    "games_naming",
    "timeline_report",
]
