"""The course of a game: what both players have at the end of each turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelframe.operators.gamelog import SEATS, card_at, current_player_before, game_facts, hero_before, packet_state, vital_before

ZONES = {"deck": "DECK", "hand": "HAND", "in_play": "PLAY"}


def turn_ends() -> Column:
    """Per game, each turn number with ``until``: the seq at which the game last leaves that turn."""
    once = lambda value, then: F.transform(F.array(value), then)[0]
    after = lambda marks, i: F.coalesce(F.try_element_at(marks, i + 2)["seq"], F.lit(2**62)).cast("long")
    spans = lambda marks: F.transform(marks, lambda m, i: F.struct(m["turn"].cast("int").alias("turn"), after(marks, i).alias("until")))
    last = lambda ends: F.filter(ends, lambda s: ~F.exists(ends, lambda o: (o["turn"] == s["turn"]) & (o["until"] > s["until"])))
    return once(F.filter("turn_marks", lambda m: m["turn"].isNotNull()), lambda marks: once(spans(marks), last))


def turn_snapshots(packets: DataFrame) -> DataFrame:
    """One row per game, turn and seat: cards per zone, and the hero with its vitals, when the turn ends.

    An entity's zone and controller hold from the packet that sets them to the
    next one that does, so each such span is counted in the turns that end in
    it. Everything is keyed by game, which bounds the rows of every step.
    """
    state = packet_state(packets)
    facts = game_facts(state).select("game_id", "turn_marks", "hero_links", "reveals", "vitals", turn_ends().alias("ends"))

    moved = state.where(F.col("entity_id").isNotNull() & (F.col("set_zone").isNotNull() | F.col("set_controller").isNotNull()))
    following = F.lead("seq").over(Window.partitionBy("game_id", "entity_id").orderBy("seq"))
    spans = moved.select(
        "game_id",
        "seq",
        F.coalesce(following, F.lit(2**62)).alias("next_seq"),
        F.coalesce("set_controller", "controller").cast("int").alias("seat"),
        F.coalesce("set_zone", "zone").alias("in_zone"),
    ).where(F.col("seat").isin(*SEATS) & F.col("in_zone").isin(*ZONES.values()))
    held = spans.join(facts.select("game_id", "ends"), "game_id").select(
        "game_id", "seat", "in_zone", F.explode(F.filter("ends", lambda e: (e["until"] > F.col("seq")) & (e["until"] <= F.col("next_seq")))).alias("end")
    )
    counts = held.groupBy("game_id", F.col("end.turn").alias("turn"), "seat").agg(*(F.count_if(F.col("in_zone") == z).alias(n) for n, z in ZONES.items()))

    seats = facts.withColumn("end", F.explode("ends")).withColumn("seat", F.explode(F.array(*map(F.lit, SEATS))))
    until, hero = F.col("end.until"), F.col("hero_entity")
    rows = seats.withColumn("hero_entity", hero_before(F.col("seat") + 1, until)).select(
        "game_id",
        F.col("end.turn").alias("turn"),
        "seat",
        F.coalesce(current_player_before(until) == F.col("seat"), F.lit(False)).alias("on_turn"),
        card_at(hero, until - 1).alias("hero"),
        *(vital_before(hero, until, v).cast("int").alias(v) for v in ("health", "damage", "armor")),
    )
    return rows.join(counts, ["game_id", "turn", "seat"], "left").select(
        "game_id", "turn", "seat", "on_turn", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ZONES), "hero", "health", "damage", "armor"
    )
