"""Structural checks on game logs: which games break which rule, and load counts.

A rejected game is dropped whole by every strict report; it is never half
processed and never silently lost: it is listed with the rule it breaks.
The block and start rules come from the per-game facts, the choice rules
from the choice packets alone; both are one row per game, joined on
``game_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.operators.gamelog import choice_rejections, game_facts, packet_state

REASONS = ("unbalanced_blocks", "orphan_response", "multiple_picks", "no_start")


def with_reasons(facts: DataFrame, packets: DataFrame) -> DataFrame:
    """Game facts with ``reasons``: the array of rules the game breaks, empty when none."""
    flags = choice_rejections(packets)
    j = facts.join(flags, "game_id", "left")
    no_start = (F.col("creates") == 0) | ~F.col("has_player1") | ~F.col("has_player2")
    checks = [
        ("unbalanced_blocks", ~F.col("balanced")),
        ("orphan_response", F.coalesce(F.col("orphan_response"), F.lit(False))),
        ("multiple_picks", F.coalesce(F.col("multiple_picks"), F.lit(False))),
        ("no_start", no_start),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda r: r.isNotNull())
    return j.withColumn("reasons", reasons).drop("orphan_response", "multiple_picks")


def game_counts() -> list[F.Column]:
    """Aggregates over :func:`with_reasons` rows: all, rejected and accepted games, and games per broken rule."""
    return [
        F.count(F.lit(1)).alias("games_total"),
        F.count_if(F.size("reasons") > 0).alias("games_rejected"),
        F.count_if(F.size("reasons") == 0).alias("games_ok"),
        *[F.count_if(F.array_contains("reasons", r)).alias(f"reason:{r}") for r in REASONS],
    ]


def quarantine_games(packets: DataFrame) -> DataFrame:
    """One row per (game, reason) for every structural rule the game breaks."""
    facts = game_facts(packet_state(packets)).select("game_id", "balanced", "creates", "has_player1", "has_player2")
    return with_reasons(facts, packets).select("game_id", F.explode("reasons").alias("reason"))


def drop_rejected(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``df`` whose game is not listed in ``rejected`` (a left anti join on game_id)."""
    return df.join(rejected.select("game_id"), "game_id", "left_anti")


def accepted_packets(packets: DataFrame, rejected: DataFrame, strict: bool = False) -> DataFrame:
    """The packets of games that ``rejected`` doesn't list.

    In strict mode the job that reads them fails at the first packet of a
    listed game instead, and its message names the game and a rule.
    """
    if not strict:
        return drop_rejected(packets, rejected)
    broken = rejected.groupBy("game_id").agg(F.min("reason").alias("_reason"))
    told = F.concat(F.lit("game "), "game_id", F.lit(" breaks rule "), "_reason")
    checked = F.when(F.col("_reason").isNull(), True).otherwise(F.raise_error(told).cast("boolean"))
    return packets.join(broken, "game_id", "left").where(checked).select(packets.columns)


def split_games(packets: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split packets into those of accepted games (see :func:`accepted_packets`) and the rejected games with reasons."""
    rejected = quarantine_games(packets)
    return accepted_packets(packets, rejected, strict), rejected


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write the rejected games with their reasons."""
    rejected.write.parquet(path)


def load_audit(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """Counts of processed, accepted and rejected games, rejections per reason, and manifest lines.

    Everything is counted in a few global aggregates over one row per game
    and one row per manifest line; each produces a single small row.
    """
    facts = game_facts(packet_state(packets)).select("game_id", "balanced", "creates", "has_player1", "has_player2")
    games = with_reasons(facts, packets)
    listed = parsed_manifest.where(F.col("status") == "ok").select("game_id").distinct().withColumn("_listed", F.lit(True))
    g = games.join(listed, "game_id", "left")
    per_game = g.agg(*game_counts(), F.count_if(F.col("_listed").isNull()).alias("games_unlisted"))
    lines = parsed_manifest.agg(
        F.count(F.lit(1)).alias("lines_total"), F.count_if(F.col("status") == "rejected").alias("lines_rejected")
    )
    metrics = ["games_total", "games_rejected", "games_ok", "games_unlisted"]
    long_games = per_game.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("long").alias("value")) for m in metrics],
                *[
                    F.struct(F.lit(f"reason:{r}").alias("metric"), F.col(f"`reason:{r}`").cast("long").alias("value"))
                    for r in REASONS
                ],
            )
        )
    ).where(~F.col("metric").startswith("reason:") | (F.col("value") > 0))
    long_lines = lines.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in ("lines_total", "lines_rejected")]
            )
        )
    )
    return long_games.unionByName(long_lines)


# Reference SQL (DuckDB dialect) over the raw ``replay_packets`` table for
# :func:`quarantine_games`; the tests compare the DataFrame job with it.
QUARANTINE_GAMES_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets),
m AS (
    SELECT game_id, seq, kind,
        sum(CASE kind WHEN 'BLOCK_START' THEN 1 WHEN 'BLOCK_END' THEN -1 ELSE 0 END)
            OVER (PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_after
    FROM p
),
unbalanced AS (
    SELECT game_id FROM m WHERE kind IN ('BLOCK_START', 'BLOCK_END')
    GROUP BY game_id HAVING min(open_after) < 0 OR arg_max(open_after, seq) <> 0
),
r AS (SELECT * FROM p WHERE kind = 'SEND_CHOICES'),
o AS (SELECT * FROM p WHERE kind = 'CHOICES' AND choice_id IS NOT NULL),
paired AS (
    SELECT r.game_id, m2.seq AS offer_seq, m2.choice_type, coalesce(len(r.options), 0) AS n
    FROM r LEFT JOIN LATERAL (
        SELECT * FROM o WHERE o.game_id = r.game_id AND o.choice_id = r.choice_id AND o.seq < r.seq
        ORDER BY o.seq DESC LIMIT 1
    ) m2 ON true
),
no_start AS (
    SELECT game_id FROM p GROUP BY game_id
    HAVING count(*) FILTER (WHERE kind = 'CREATE_GAME') = 0
        OR count(*) FILTER (WHERE kind = 'PLAYER' AND entity_id = 2) = 0
        OR count(*) FILTER (WHERE kind = 'PLAYER' AND entity_id = 3) = 0
)
SELECT game_id, 'unbalanced_blocks' AS reason FROM unbalanced
UNION
SELECT game_id, 'orphan_response' FROM paired WHERE offer_seq IS NULL
UNION
SELECT game_id, 'multiple_picks' FROM paired WHERE offer_seq IS NOT NULL AND choice_type = 'GENERAL' AND n <> 1
UNION
SELECT game_id, 'no_start' FROM no_start
"""
