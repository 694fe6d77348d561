"""What accounts did over all their games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelframe.operators.events import player_summary


def known_seats(players: DataFrame) -> DataFrame:
    """Seats with a known account, repeated rows once."""
    return players.where("player_id is not null").dropDuplicates(["game_id", "seat"])


def games_per_player(players: DataFrame) -> DataFrame:
    """Number of seats each account took."""
    return known_seats(players).groupBy("player_id").agg(F.count(F.lit(1)).alias("games"))


def player_profiles(players: DataFrame, packets: DataFrame, rejected: DataFrame, cards: DataFrame) -> DataFrame:
    """Per account: games, wins, the class played most, the longest run of wins and the time of play.

    ``players`` has an account per game and seat; games of ``rejected`` are
    left out, and so are games without packets. A seat wins when its final
    state is WON; any other outcome ends a run. Seats follow each other by
    the game's first log time, then game and seat. Heroes without a catalogue
    class do not count towards the main class, and equal counts go to the
    first class by name.
    """
    times = packets.groupBy("game_id").agg(F.min("logged_at").alias("played_at"))
    results = player_summary(packets).select("game_id", "seat", "hero", F.coalesce(F.col("outcome") == "WON", F.lit(False)).alias("won"))
    seats = known_seats(players).join(rejected.select("game_id").distinct(), "game_id", "left_anti").join(times, "game_id")
    seats = seats.join(results, ["game_id", "seat"], "left").withColumn("won", F.coalesce("won", F.lit(False)))
    seats = seats.join(cards.select(F.col("card_id").alias("hero"), "card_class"), "hero", "left")
    order = Window.partitionBy("player_id").orderBy("played_at", "game_id", "seat")
    runs = seats.withColumn("run", F.sum(F.when(F.col("won"), 0).otherwise(1)).over(order))
    # A run's rows per class: partial sums serve every figure of the profile.
    parts = runs.groupBy("player_id", "run", "card_class").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"), F.min("played_at").alias("first"), F.max("played_at").alias("last")
    )
    streaks = parts.groupBy("player_id", "run").agg(F.sum("wins").alias("streak")).groupBy("player_id").agg(F.max("streak").alias("longest_streak"))
    classes = parts.groupBy("player_id", "card_class").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.min("first").alias("first"), F.max("last").alias("last"))
    known = F.col("card_class").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("games")).alias("less"), "card_class")))
    totals = classes.groupBy("player_id").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"), best.alias("best"), F.min("first").alias("first_played"), F.max("last").alias("last_played"))
    return totals.join(streaks, "player_id").select(
        "player_id",
        "games",
        "wins",
        (F.col("wins") / F.col("games")).alias("win_rate"),
        F.col("best.card_class").alias("main_class"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("main_class_games"),
        "longest_streak",
        "first_played",
        "last_played",
    )
