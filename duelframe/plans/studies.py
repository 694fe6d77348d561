"""Whole studies in one plan from the raw tables, writing their side tables.

Each study returns its headline table and writes the side tables that analysts
read (rates, matchups, matrices, per-class lists) to a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelframe.operators import choices as C
from duelframe.operators import outcomes as O
from duelframe.operators import stats as S
from duelframe.plans import reports as R


def deck_study_sides(packets: DataFrame, parsed_manifest: DataFrame, cards: DataFrame) -> DataFrame:
    """Both seats of every accepted game with classes and revealed starting decks."""
    return O.both_sides(R.deck_report(packets, parsed_manifest), cards)


def deck_counter_study(sides: DataFrame, folder: str) -> DataFrame:
    """Popular complete decks and the complete decks that beat them.

    Also writes deck rates, matchups and counters as Parquet tables under
    ``folder``; ``sides`` is read several times and should be stored.
    """
    O.deck_win_rates(sides).write.parquet(f"{folder}/deck_win_rates")
    O.matchups(sides).write.parquet(f"{folder}/matchups")
    O.counter_picks(sides).write.parquet(f"{folder}/counter_picks")
    return sides.sparkSession.read.parquet(f"{folder}/counter_picks")


def draft_perspective(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """Draft games restated from the recording player's side."""
    return O.player_perspective(R.draft_games(packets, parsed_manifest))


def draft_outcome_study(perspective: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """Best and worst (hero, pick) pairs of the draft by win rate.

    Also writes the win-rate matrix and the three win-rate tables under ``folder``.
    """
    O.win_rate_matrix(perspective).write.parquet(f"{folder}/win_rate_matrix")
    O.win_rates(perspective).write.partitionBy("grouping").parquet(f"{folder}/win_rates")
    return O.top_bottom_pairs(perspective.sparkSession.read.parquet(f"{folder}/win_rates"), k)


def discover_pick_study(events: DataFrame, cards: DataFrame, folder: str) -> DataFrame:
    """Per option card name: offers, picks, pick rate and overall rank.

    Also writes position bias, cost curve and the top and bottom tables, overall and per class, under ``folder``.
    """
    rates = C.pick_rates(events, cards)
    C.position_bias(events, cards).write.parquet(f"{folder}/position_bias")
    C.picked_cost_curve(events, cards).write.parquet(f"{folder}/picked_cost_curve")
    C.top_bottom(rates).write.parquet(f"{folder}/top_bottom")
    C.top_bottom_per_group(rates, cards).write.parquet(f"{folder}/top_bottom_per_class")
    return discover_pick_rates(events, cards)


def discover_pick_rates(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Pick rates of the discover events with their overall rank (1 for the highest rate)."""
    rates = C.pick_rates(events, cards)
    # One row per card name: bounded by the catalogue.
    w = Window.orderBy(F.col("pick_rate").desc(), F.col("name").asc())
    return rates.withColumn("overall_rank", F.row_number().over(w).cast("int"))


def first_turn_lift_study(stats: DataFrame, folder: str, min_games: int = 300) -> DataFrame:
    """Base rate, games and segment lifts per class; also writes the base, by-segment and by-card tables under ``folder``."""
    S.weighted_base_rate(stats).write.parquet(f"{folder}/base")
    S.segment_lift(stats).write.parquet(f"{folder}/by_segment")
    S.item_lift(stats, min_games).write.parquet(f"{folder}/by_card")
    return S.first_turn_lift_study(stats)


def choice_units(packets: DataFrame, parsed_manifest: DataFrame, cards: DataFrame, source_card: str = "ORN_233", max_turn: int = 10) -> DataFrame:
    """(game, seat, turn) units for the choice-lift study.

    Turns 1 to ``max_turn`` up to the game's last turn, in games whose latest
    manifest listing has a batch. A unit's slot is the picked slot of the
    seat's first answered offer from ``source_card`` on that turn, else null
    (no play). Classes are the starting heroes' catalogue classes.

    The answered offers of a game are gathered into one array (read from the
    choice packets only) and joined to the game's facts on ``game_id``;
    source card and turn of each offer are then looked up in the game's own
    histories, so the packet table is shuffled once.
    """
    from duelframe.operators.gamelog import (
        SEATS,
        answered_offers,
        card_at,
        game_facts,
        packet_state,
        turn_before,
    )
    from duelframe.sources.manifest import latest_listing

    batches = latest_listing(parsed_manifest).where(F.col("batch").isNotNull()).select("game_id", "batch")
    offers = answered_offers(packets, one_pick=True).where(F.coalesce(F.col("choice_type"), F.lit("")) != "MULLIGAN")
    per_game = offers.groupBy("game_id").agg(
        F.array_sort(
            F.collect_list(F.struct("seq", "source_entity_id", "offer_entity_id", "offered", "picked"))
        ).alias("offers")
    )
    facts = game_facts(packet_state(packets)).select(
        "game_id", "turns", "reveals", "turn_marks",
        *[c for s in SEATS for c in (f"has_player{s}", f"hero{s}", f"outcome{s}")],
    )
    classes = cards.select(F.col("card_id").alias("_hero"), F.col("card_class").alias("_cls"))
    g = facts.join(batches, "game_id").join(per_game, "game_id", "left")
    for s in SEATS:
        c = classes.withColumnRenamed("_hero", f"hero{s}").withColumnRenamed("_cls", f"class{s}")
        g = g.join(c, f"hero{s}", "left")
    picks = F.filter(
        F.transform(
            F.coalesce("offers", F.array().cast("array<struct<seq:bigint,source_entity_id:int,offer_entity_id:int,offered:array<int>,picked:array<int>>>")),
            lambda o: F.struct(
                (o["offer_entity_id"] - 1).alias("seat"),
                turn_before(o["seq"]).alias("turn"),
                F.array_position(o["offered"], F.try_element_at(o["picked"], F.lit(1))).cast("int").alias("slot"),
                card_at(o["source_entity_id"], None).alias("source"),
            ),
        ),
        lambda p: (p["source"] == source_card) & (p["slot"] > 0),
    )
    g = g.withColumn("picks", picks)
    seats = F.array(
        *[
            F.struct(
                F.lit(s).alias("seat"),
                F.col(f"has_player{s}").alias("has"),
                (F.col(f"outcome{s}") == "WON").alias("won"),
                F.col(f"class{s}").alias("friendly_class"),
                F.when(F.col(f"has_player{3 - s}"), F.col(f"class{3 - s}")).alias("opponent_class"),
            )
            for s in SEATS
        ]
    )
    per_seat = g.select("game_id", "batch", "turns", "picks", F.inline(seats)).where(F.col("has"))
    units = per_seat.where(F.col("turns") >= 1).select(
        "batch", "won", "friendly_class", "opponent_class", "seat", "picks",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(max_turn), F.col("turns")))).alias("turn"),
    )
    first_slot = F.try_element_at(
        F.filter("picks", lambda p: (p["seat"] == F.col("seat")) & (p["turn"] == F.col("turn"))), F.lit(1)
    )["slot"]
    return units.select(
        "friendly_class", "opponent_class", F.col("turn").cast("int"), "batch", "won", first_slot.alias("slot")
    )
