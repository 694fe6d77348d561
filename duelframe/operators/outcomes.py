"""Outcome analytics: both seats of a game, win rates, matchups, counters, drafts.

Ranked reports take their top k with ``orderBy(...).limit(k)``, which Spark runs
as a per-partition top-k followed by one small merge, never a global sort of
all rows into one task. Totals used as denominators are one-row aggregates
joined on a constant key with a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelframe.functions.columns import deck_text, half_tie_rate

CLASSES = ("DRUID", "HUNTER", "MAGE", "PALADIN", "PRIEST", "ROGUE", "SHAMAN", "WARLOCK", "WARRIOR")
# Class-pick cards offered by the draft card, one per class in class order.
CLASS_PICKS = ("TBX_020", "TBX_021", "TBX_022", "TBX_023", "TBX_024", "TBX_025", "TBX_026", "TBX_027", "TBX_028")


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate ``total`` to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def ranked_top(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank (a top-k, not a global sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def both_sides(deck_report: DataFrame, cards: DataFrame) -> DataFrame:
    """Each game seen from both seats, own and opponent columns swapped."""
    classes = cards.select(F.col("card_id").alias("hero"), F.col("card_class").alias("cls"))
    g = deck_report
    for s in (1, 2):
        c = classes.withColumnRenamed("hero", f"hero{s}").withColumnRenamed("cls", f"class{s}")
        g = g.join(c, f"hero{s}", "left")

    def side(s: int, o: int):
        return F.struct(
            F.lit(s).alias("seat"),
            (F.col("first_player") == s).alias("went_first"),
            F.col(f"hero{s}").alias("own_hero"),
            F.col(f"class{s}").alias("own_class"),
            F.col(f"outcome{s}").alias("own_outcome"),
            F.col(f"deck{s}").alias("own_deck"),
            F.col(f"hero{o}").alias("opp_hero"),
            F.col(f"class{o}").alias("opp_class"),
            F.col(f"outcome{o}").alias("opp_outcome"),
            F.col(f"deck{o}").alias("opp_deck"),
        )

    return g.select("game_id", F.inline(F.array(side(1, 2), side(2, 1))))


def outcome_crosstab(sides: DataFrame) -> DataFrame:
    """Zero-filled counts of each final outcome per own class."""
    o = F.col("own_outcome")
    return sides.where(F.col("own_class").isNotNull()).groupBy("own_class").agg(
        F.count(F.lit(1)).alias("sides"),
        F.count_if(o == "WON").alias("won"),
        F.count_if(o == "LOST").alias("lost"),
        F.count_if(o == "TIED").alias("tied"),
        F.count_if(o == "PLAYING").alias("playing"),
    )


def deck_groups(sides: DataFrame) -> DataFrame:
    """Players per (class, deck), with the deck's size and kind (full, partial, empty, other)."""
    size = F.size("own_deck")
    return sides.groupBy("own_class", F.col("own_deck").alias("deck")).agg(F.count(F.lit(1)).alias("sides")).select(
        "own_class",
        "deck",
        F.size("deck").cast("int").alias("size"),
        F.when(F.size("deck") == 3, "full")
        .when(F.size("deck").isin(1, 2), "partial")
        .when(F.size("deck") == 0, "empty")
        .otherwise("other")
        .alias("kind"),
        "sides",
    )


def deck_rates(sides: DataFrame, size: int = 3) -> DataFrame:
    """Win rate (ties as half) and popularity of every complete deck per class, before any filter."""
    rows = sides.where(F.size("own_deck") == size)
    groups = rows.groupBy("own_class", "own_deck").agg(
        F.count(F.lit(1)).alias("games"), half_tie_rate("own_outcome").alias("win_rate")
    )
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    return with_total(groups, total).select(
        "own_class", "own_deck", "games", "win_rate", (F.col("games") / F.col("_all")).alias("popularity")
    )


def deck_win_rates(sides: DataFrame, size: int = 3, min_games: int = 101, k: int = 100) -> DataFrame:
    """Best complete decks by win rate (ties as half a win), with popularity taken before the games filter."""
    kept = deck_rates(sides, size).where(F.col("games") >= min_games)
    order = [F.col("win_rate").desc(), F.col("games").desc(), F.col("own_class").asc(), deck_text("own_deck").asc()]
    return ranked_top(kept, order, k)


def matchup_rates(sides: DataFrame) -> DataFrame:
    """Directed (class, deck) against (class, deck) games and win rate; empty decks excluded."""
    rows = sides.where((F.size("own_deck") > 0) & (F.size("opp_deck") > 0))
    return rows.groupBy("own_class", "own_deck", "opp_class", "opp_deck").agg(
        F.count(F.lit(1)).alias("games"), half_tie_rate("own_outcome").alias("win_rate")
    )


def matchups(sides: DataFrame, min_games: int = 10, k: int = 20) -> DataFrame:
    """The best directed matchups with at least ``min_games`` games."""
    kept = matchup_rates(sides).where(F.col("games") >= min_games)
    order = [
        F.col("win_rate").desc(),
        F.col("games").desc(),
        F.col("own_class").asc(),
        deck_text("own_deck").asc(),
        F.col("opp_class").asc(),
        deck_text("opp_deck").asc(),
    ]
    return ranked_top(kept, order, k)


def counter_picks(sides: DataFrame, n_popular: int = 20, k: int = 5, deck_min_games: int = 101, matchup_min_games: int = 10, size: int = 3) -> DataFrame:
    """For each of the most popular complete decks, the complete decks that beat it more often than not.

    Targets are rows of :func:`deck_win_rates` (its best decks by win rate),
    the ``n_popular`` most popular of them.
    """
    rated = deck_win_rates(sides, size, deck_min_games)
    targets = rated.orderBy(F.col("popularity").desc(), F.col("own_class").asc(), deck_text("own_deck").asc()).limit(n_popular)
    targets = targets.select(F.col("own_class").alias("target_class"), F.col("own_deck").alias("target_deck"))
    cands = matchup_rates(sides).where(
        (F.col("games") >= matchup_min_games)
        & (F.size("own_deck") == size)
        & (F.size("opp_deck") == size)
        & (F.col("win_rate") > 0.5)
    )
    # At most n_popular target rows: a bounded broadcast.
    joined = cands.join(F.broadcast(targets.select(F.col("target_deck").alias("opp_deck"), "target_class", "target_deck")), "opp_deck")
    w = Window.partitionBy("target_class", "target_deck").orderBy(
        F.col("win_rate").desc(), F.col("games").desc(), F.col("own_class").asc(), deck_text("own_deck").asc()
    )
    return joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "target_class", "target_deck", "rank", F.col("own_deck").alias("counter_deck"), "win_rate", "games"
    )


def player_perspective(draft_games: DataFrame) -> DataFrame:
    """Each draft game as the recording player versus the other.

    ``draft_games`` are draft report rows with ``picks``, both answers in
    order with their real offering seat; a seat's first pick counts as its pick.
    """
    g = draft_games.where(F.col("friendly_player").isNotNull())

    def first_of_seat(s):
        mine = F.filter("picks", lambda p: p["seat"] == s)
        return F.try_element_at(mine, F.lit(1))

    g = g.select("*", first_of_seat(1).alias("p1"), first_of_seat(2).alias("p2"))
    own = F.col("friendly_player")
    mine = F.when(own == 1, F.col("p1")).otherwise(F.col("p2"))
    theirs = F.when(own == 1, F.col("p2")).otherwise(F.col("p1"))
    slot = F.array_position(mine["options"], mine["pick"])
    return g.select(
        "game_id",
        own.cast("int").alias("own_seat"),
        (own == F.col("first_player")).alias("is_first"),
        (F.when(own == 1, F.col("outcome1")).otherwise(F.col("outcome2")) == "WON").alias("won"),
        "turns",
        F.when(own == 1, F.col("hero1")).otherwise(F.col("hero2")).alias("own_hero"),
        F.when(own == 1, F.col("hero2")).otherwise(F.col("hero1")).alias("other_hero"),
        mine["pick"].alias("own_pick"),
        theirs["pick"].alias("other_pick"),
        mine["options"].alias("own_options"),
        F.when(slot > 0, slot).cast("int").alias("own_pick_slot"),
    )


def offer_indicators(perspective: DataFrame, levels=CLASS_PICKS) -> DataFrame:
    """Per game, how many of the recording player's options equal each class-pick card."""
    opts = F.coalesce(F.col("own_options"), F.array().cast("array<string>"))

    def times(card: str) -> F.Column:
        return F.size(F.filter(opts, lambda x: x == F.lit(card))).cast("int")

    return perspective.select("game_id", *[times(card).alias(f"n_{card.lower()}") for card in levels])


def draft_sides(perspective: DataFrame) -> DataFrame:
    """Two side rows per draft game; the other side wins on any non-win (ties, unfinished)."""
    won = F.coalesce(F.col("won"), F.lit(False))
    return perspective.select(
        F.inline(
            F.array(
                F.struct(F.col("own_hero").alias("hero"), F.col("own_pick").alias("pick"), won.alias("won")),
                F.struct(F.col("other_hero").alias("hero"), F.col("other_pick").alias("pick"), (~won).alias("won")),
            )
        )
    )


def win_rates(perspective: DataFrame) -> DataFrame:
    """Win rate, games and popularity per (hero, pick), per pick and per hero.

    Popularity divides by all side rows, null keys included; groups with a null
    key are dropped only after that.
    """
    sides = draft_sides(perspective)
    total = sides.agg(F.count(F.lit(1)).alias("_all"))
    keyed = sides.select(
        F.inline(
            F.array(
                F.struct(F.lit("hero_pick").alias("grouping"), F.col("hero"), F.col("pick"), F.col("won"), (F.col("hero").isNull() | F.col("pick").isNull()).alias("_null")),
                F.struct(F.lit("pick").alias("grouping"), F.lit(None).cast("string").alias("hero"), F.col("pick"), F.col("won"), F.col("pick").isNull().alias("_null")),
                F.struct(F.lit("hero").alias("grouping"), F.col("hero"), F.lit(None).cast("string").alias("pick"), F.col("won"), F.col("hero").isNull().alias("_null")),
            )
        )
    ).where(~F.col("_null"))
    groups = keyed.groupBy("grouping", "hero", "pick").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")
    )
    return with_total(groups, total).select(
        "grouping", "hero", "pick", "games", "wins",
        (F.col("wins") / F.col("games")).alias("win_rate"),
        (F.col("games") / F.col("_all")).alias("popularity"),
    )


def win_rate_matrix(perspective: DataFrame, levels=CLASS_PICKS) -> DataFrame:
    """Hero-by-pick cells of draft win rates, rounded half to even to two decimals.

    Picks are the matrix's ``levels`` (the class-pick cards); cells without
    games are absent rather than zero.
    """
    sides = draft_sides(perspective).where(F.col("hero").isNotNull() & F.col("pick").isin(*levels))
    return sides.groupBy("hero", "pick").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")).select(
        "hero", "pick", "games", F.bround(F.col("wins") / F.col("games"), 2).alias("win_rate")
    )


def top_bottom_pairs(rates: DataFrame, k: int = 5) -> DataFrame:
    """Best and worst (hero, pick) pairs by win rate; ties by games, then hero and pick."""
    pairs = rates.where(F.col("grouping") == "hero_pick")
    top = ranked_top(pairs, [F.col("win_rate").desc(), F.col("games").desc(), F.col("hero"), F.col("pick")], k)
    bottom = ranked_top(pairs, [F.col("win_rate").asc(), F.col("games").desc(), F.col("hero"), F.col("pick")], k)
    cols = ["rank", "hero", "pick", "games", "win_rate"]
    return top.select(F.lit("top").alias("direction"), *cols).unionByName(bottom.select(F.lit("bottom").alias("direction"), *cols))


# Reference SQL (DuckDB dialect) over the raw ``replay_packets`` and
# ``card_catalogue`` tables for both seats of every accepted game and the
# outcome counts per class; the tests compare the DataFrame jobs with it.
def _both_sides_sql() -> str:
    from duelframe.operators.events import INITIAL_DECKS_SQL, PLAYER_SUMMARY_SQL
    from duelframe.operators.quality import QUARANTINE_GAMES_SQL

    return f"""
WITH q AS ({QUARANTINE_GAMES_SQL}),
pl AS ({PLAYER_SUMMARY_SQL}),
dk AS ({INITIAL_DECKS_SQL}),
fp AS (
    SELECT game_id,
        arg_min(v, seq) FILTER (WHERE kind = 'CREATE_GAME' AND v IS NOT NULL) AS first_player
    FROM (
        SELECT DISTINCT ON (game_id, seq) game_id, seq, kind,
            TRY_CAST(list_filter(tags, lambda t: t.tag = 'FIRST_PLAYER')[-1].value AS INTEGER) AS v
        FROM replay_packets
    )
    GROUP BY game_id
),
s AS (
    SELECT pl.game_id, pl.seat, pl.hero, pl.outcome, dk.deck, c.card_class AS cls
    FROM pl
    JOIN dk ON dk.game_id = pl.game_id AND dk.seat = pl.seat
    LEFT JOIN card_catalogue c ON c.card_id = pl.hero
    WHERE pl.game_id NOT IN (SELECT game_id FROM q)
)
SELECT a.game_id, a.seat, (a.seat = fp.first_player) AS went_first,
    a.hero AS own_hero, a.cls AS own_class, a.outcome AS own_outcome, a.deck AS own_deck,
    b.hero AS opp_hero, b.cls AS opp_class, b.outcome AS opp_outcome, b.deck AS opp_deck
FROM s a
JOIN s b ON b.game_id = a.game_id AND b.seat = 3 - a.seat
LEFT JOIN fp ON fp.game_id = a.game_id
"""


BOTH_SIDES_SQL = _both_sides_sql()

OUTCOME_CROSSTAB_SQL = f"""
WITH sides AS ({BOTH_SIDES_SQL})
SELECT own_class, count(*) AS sides,
    count(*) FILTER (WHERE own_outcome = 'WON') AS won,
    count(*) FILTER (WHERE own_outcome = 'LOST') AS lost,
    count(*) FILTER (WHERE own_outcome = 'TIED') AS tied,
    count(*) FILTER (WHERE own_outcome = 'PLAYING') AS playing
FROM sides
WHERE own_class IS NOT NULL
GROUP BY own_class
"""
