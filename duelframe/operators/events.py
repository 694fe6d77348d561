"""Event extraction: games, players, plays, draws, choices, decks and reveals.

Every operator takes the raw packet table (copies allowed) and reads it
through :mod:`duelframe.operators.gamelog`: one exchange on ``game_id``,
then windows and aggregates inside the game partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelframe.functions.columns import int_tag
from duelframe.operators.gamelog import (
    GAME_ENTITY,
    SEATS,
    answered_offers,
    block_roles,
    choice_status,
    first_by_seq,
    game_facts,
    is_draw,
    is_play,
    last_by_seq,
    packet_state,
    paired_choices,
    resolve_offers,
    unique_packets,
)


def _seat_rows(facts: DataFrame, fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """One row per game and seat with a PLAYER packet, from per-seat columns of :func:`game_facts`.

    ``fields`` maps an output name to a column name with ``{s}`` for the seat.
    The two seats come from one ``inline`` of a two-element array, so no union
    or join is needed.
    """
    keep = keep or []
    seats = F.array(
        *[
            F.struct(
                F.lit(s).alias("seat"),
                F.col(f"has_player{s}").alias("_has"),
                *[F.col(c.format(s=s)).alias(n) for n, c in fields.items()],
            )
            for s in SEATS
        ]
    )
    return facts.select("game_id", *keep, F.inline(seats)).where(F.col("_has")).drop("_has")


def friendly_players(parsed_manifest: DataFrame) -> DataFrame:
    """Per game, friendly_player of its latest listed ok manifest line (listed_at, then line_no)."""
    ok = parsed_manifest.where(F.col("status") == "ok")
    return ok.groupBy("game_id").agg(
        F.max_by("friendly_player", F.struct("listed_at", "line_no")).alias("friendly_player")
    )


def games_with_friendly(facts: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """Game facts with the recording player from the manifest (null when unlisted).

    Only the small per-game manifest table moves; the facts keep their game
    partitioning.
    """
    return facts.join(friendly_players(parsed_manifest), "game_id", "left")


def resolve_revealed(packets: DataFrame) -> DataFrame:
    """Every entity of every game with its first and final identity, for back-filling hidden cards."""
    # Least and greatest values are the same with repeated packets, so each task combines its own before the shuffle.
    u = packets.where(F.col("entity_id").isNotNull())
    has_card = F.col("card_id").isNotNull()
    return u.groupBy("game_id", "entity_id").agg(
        F.min_by(F.when(has_card, F.col("card_id")), F.when(has_card, F.col("seq"))).alias("first_card_id"),
        F.max_by(F.when(has_card, F.col("card_id")), F.when(has_card, F.col("seq"))).alias("final_card_id"),
        F.min("seq").alias("first_seen_seq"),
        F.min(F.when(has_card, F.col("seq"))).alias("revealed_seq"),
    ).select(
        "game_id",
        F.col("entity_id").cast("int"),
        "first_card_id",
        "final_card_id",
        F.col("first_seen_seq").cast("long"),
        F.col("revealed_seq").cast("long"),
    )


def game_summary(packets: DataFrame, parsed_manifest: DataFrame) -> DataFrame:
    """One row per game: first player, recording player and final turn.

    First and last values do not change when packets repeat, so every task
    combines its packets before the shuffle and sends one row per game.
    """
    kind, on_game = F.col("kind"), F.col("entity_id") == GAME_ENTITY
    facts = packets.groupBy("game_id").agg(
        first_by_seq(int_tag("FIRST_PLAYER"), kind == "CREATE_GAME").cast("int").alias("first_player"),
        F.coalesce(last_by_seq(int_tag("TURN"), on_game), F.lit(0)).cast("int").alias("turns"),
    )
    return games_with_friendly(facts, parsed_manifest).select(
        "game_id",
        "first_player",
        F.col("friendly_player").cast("int"),
        "turns",
    )


PLAYER_FIELDS = {
    "entity_id": "{s}",
    "hero": "hero{s}",
    "outcome": "outcome{s}",
    "fatigue": "fatigue{s}",
    "hero_power_uses": "hero_power_uses{s}",
}


def players_of(facts: DataFrame) -> DataFrame:
    """Per game and seat with a PLAYER packet: player entity, starting hero, outcome, fatigue, hero-power uses."""
    fields = {k: v for k, v in PLAYER_FIELDS.items() if k != "entity_id"}
    rows = _seat_rows(facts, fields)
    return rows.select(
        "game_id",
        F.col("seat").cast("int"),
        (F.col("seat") + 1).cast("int").alias("entity_id"),
        "hero",
        "outcome",
        "fatigue",
        "hero_power_uses",
    )


def player_summary(packets: DataFrame) -> DataFrame:
    """One row per game and seat: starting hero, final play state, fatigue and hero-power uses."""
    return players_of(game_facts(packet_state(packets)))


def card_plays(packets: DataFrame, card_ids: list[str] | None = None) -> DataFrame:
    """One row per PLAY block (any depth), with state read before the block packet.

    Plays whose entity has no controller yet are skipped. ``card_id`` is what was
    known then; ``final_card_id`` what the game finally reveals.
    """
    s = packet_state(packets)
    plays = s.where(is_play())
    if card_ids is not None:
        plays = plays.where(F.col("final_card_id").isin(list(card_ids)))
    return plays.select(
        "game_id",
        "seq",
        F.col("turn").cast("int"),
        F.col("controller").cast("int").alias("seat"),
        F.col("current_player").cast("int"),
        F.col("entity_id").cast("int"),
        F.col("card_known").alias("card_id"),
        "final_card_id",
    )


def card_draws(packets: DataFrame, from_zone: str = "DECK", to_zone: str = "HAND") -> DataFrame:
    """One row per move of an entity from deck to hand, with turn and controller before it."""
    s = packet_state(packets)
    return s.where(is_draw(from_zone, to_zone)).select(
        "game_id",
        "seq",
        F.col("turn").cast("int"),
        F.col("controller").cast("int").alias("seat"),
        F.col("entity_id").cast("int"),
        F.col("card_known").alias("card_id"),
        "final_card_id",
    )


def match_choices(packets: DataFrame) -> DataFrame:
    """Pair every choice response with the latest earlier offer of the same choice id."""
    paired = paired_choices(packets)
    return paired.select(
        "game_id",
        F.col("seq").cast("long"),
        F.col("choice_id").cast("int"),
        F.col("offer.offer_seq").cast("long").alias("offer_seq"),
        F.col("offer.choice_type").alias("choice_type"),
        F.col("offer.source_entity_id").cast("int").alias("source_entity_id"),
        F.col("offer.offered").alias("offered"),
        "picked",
        choice_status().alias("status"),
    )


def offers_from(packets: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Answered offers with cards resolved at the offer (see :func:`resolve_offers`)."""
    facts = facts if facts is not None else game_facts(packet_state(packets))
    return resolve_offers(answered_offers(packets), facts)


def choice_events(
    packets: DataFrame,
    source_card: str = "ORN_233",
    n_options: int | None = None,
    require_revealed: bool = False,
    choice_type: str | None = None,
) -> DataFrame:
    """Answered non-mulligan offers from one source card, with options, pick and turn.

    Exactly one pick is required; ``n_options`` drops offers of another size and
    ``require_revealed`` those whose first option was still hidden at the offer.
    """
    answered = answered_offers(packets, one_pick=True).where(F.coalesce(F.col("choice_type"), F.lit("")) != "MULLIGAN")
    if n_options is not None:
        answered = answered.where(F.size("offered") == n_options)
    if choice_type is not None:
        answered = answered.where(F.col("choice_type") == choice_type)
    facts = game_facts(packet_state(packets)).select("game_id", "reveals", "turn_marks")
    resolved = resolve_offers(answered, facts).where(F.col("source_card_id") == source_card)
    if require_revealed:
        resolved = resolved.where(F.col("first_option_then").isNotNull())
    slot = F.array_position("offered", F.try_element_at("picked", F.lit(1)))
    return resolved.select(
        "game_id",
        F.col("seq").cast("long"),
        F.col("choice_id").cast("int"),
        F.col("turn").cast("int"),
        (F.col("offer_entity_id") - 1).cast("int").alias("seat"),
        "source_card_id",
        "options",
        F.col("picked_card").alias("picked"),
        F.when(slot > 0, slot).cast("int").alias("picked_slot"),
    )


def decks_of(facts: DataFrame) -> DataFrame:
    """Per game and seat with a PLAYER packet: the sorted distinct revealed starting-deck cards."""
    return _seat_rows(facts, {"deck": "deck{s}"}).select(
        "game_id", F.col("seat").cast("int"), "deck", F.size("deck").cast("int").alias("size")
    )


def initial_decks(packets: DataFrame, cards: DataFrame | None = None, collectible_only: bool = False) -> DataFrame:
    """Per game and seat, the sorted distinct revealed cards of the starting deck.

    With ``collectible_only`` the cards are kept only when the catalogue marks
    them collectible; the filter is an array function against a broadcast
    set of collectible ids, bounded by the catalogue size.
    """
    decks = decks_of(game_facts(packet_state(packets)))
    if not collectible_only:
        return decks
    if cards is None:
        raise ValueError("collectible_only needs the card catalogue")

    keep = cards.where(F.col("collectible")).select(F.col("card_id").alias("_card"))
    items = decks.select("game_id", "seat", F.explode_outer("deck").alias("_card"))
    kept = items.join(keep.withColumn("_keep", F.lit(True)), "_card", "left").groupBy("game_id", "seat").agg(
        F.array_sort(F.collect_list(F.when(F.col("_keep"), F.col("_card")))).alias("deck")
    )
    return kept.select("game_id", F.col("seat").cast("int"), "deck", F.size("deck").cast("int").alias("size"))


def triggered_effects(packets: DataFrame, card_id: str | None = None) -> DataFrame:
    """For every play, the entity created by the play's first direct POWER block of the same entity.

    Games whose blocks do not balance are skipped. A FULL_ENTITY counts only
    when that POWER block is its innermost enclosing block.
    """
    state = packet_state(packets)
    balanced = game_facts(state).where(F.col("balanced")).select("game_id")
    roles = block_roles(state).join(balanced, "game_id", "left_semi")
    return effects_of(roles, card_id).drop("end")


def effects_of(roles: DataFrame, card_id: str | None = None) -> DataFrame:
    """Per PLAY start of a :func:`block_roles` frame: its first direct POWER child of the same
    entity and that block's first direct FULL_ENTITY child.

    Starts are read from their marker rows (which carry ``end``), children
    from their probe rows (which carry ``parent``); the three kinds of rows
    are grouped by the block they belong to, keyed by (game_id, play seq),
    which the game partitioning already satisfies.
    """
    kind, btype = F.col("kind"), F.col("block_type")
    marker, probe = F.col("role") == 0, F.col("role") == 1
    play_row = marker & (kind == "BLOCK_START") & (btype == "PLAY")
    power_row = (
        probe
        & (kind == "BLOCK_START")
        & (btype == "POWER")
        & (F.col("parent.block_type") == "PLAY")
        & (F.col("parent.entity_id") == F.col("entity_id"))
    )
    created_row = probe & (kind == "FULL_ENTITY") & (F.col("parent.block_type") == "POWER")
    plays = roles.where(play_row)
    if card_id is not None:
        plays = plays.where(F.col("final_card_id") == card_id)
    powers = roles.where(power_row).groupBy("game_id", F.col("parent.seq").alias("seq")).agg(F.min("seq").alias("power_seq"))
    created = roles.where(created_row).groupBy("game_id", F.col("parent.seq").alias("power_seq")).agg(
        F.min_by(F.struct(F.col("seq").alias("created_seq"), F.col("card_id").alias("created_card_id")), "seq").alias("c")
    )
    return (
        plays.select("game_id", "seq", "entity_id", "end")
        .join(powers, ["game_id", "seq"], "left")
        .join(created, ["game_id", "power_seq"], "left")
        .select(
            "game_id",
            F.col("seq").cast("long"),
            F.col("entity_id").cast("int"),
            F.col("power_seq").cast("long"),
            F.col("c.created_seq").cast("long").alias("created_seq"),
            F.col("c.created_card_id").alias("created_card_id"),
            "end",
        )
    )


def with_outcome(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Attach the final result of the play's seat and of the other seat to every play.

    ``players`` is at most two rows per game; it is folded to one row per game
    so the join is keyed by ``game_id`` alone and can never repeat a play.
    """
    per_game = players.groupBy("game_id").agg(
        *[F.max(F.when(F.col("seat") == s, F.col("outcome"))).alias(f"o{s}") for s in SEATS],
        *[F.max(F.col("seat") == s).alias(f"has{s}") for s in SEATS],
    )
    own = _by_seat(F.col("seat"), "o")
    other = _by_seat(3 - F.col("seat"), "o")
    has_own = _by_seat(F.col("seat"), "has")
    return plays.join(per_game, "game_id", "left").select(
        "game_id",
        F.col("seq").cast("long"),
        F.col("seat").cast("int"),
        own.alias("outcome"),
        F.when(F.coalesce(has_own, F.lit(False)), other).alias("opponent_outcome"),
    )


def _by_seat(seat: Column, prefix: str) -> Column:
    return F.when(seat == 1, F.col(f"{prefix}1")).when(seat == 2, F.col(f"{prefix}2"))


def seat_plays(facts: DataFrame) -> DataFrame:
    """Every play from per-game facts: game_id, seat, the seat's starting ``hero``,
    final_card_id, turn and ``game_time`` (the game's first log time).

    The same rows as :func:`card_plays` for seats 1 and 2, read from the
    facts' play lists so that hero and game time come along without a join.
    """

    def with_seat(s: int):
        def item(x):
            return F.struct(
                F.lit(s).alias("seat"),
                F.col(f"hero{s}").alias("hero"),
                x["card_id"].alias("final_card_id"),
                x["turn"].alias("turn"),
            )

        return item

    items = F.concat(*[F.transform(f"played{s}", with_seat(s)) for s in SEATS])
    return facts.select("game_id", F.col("first_logged_at").alias("game_time"), F.inline(items))


# Reference SQL (DuckDB dialect) over the raw ``replay_packets`` table for the
# extraction jobs above; the tests compare the DataFrame jobs with it.
_PACKET_STATE_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets),
s AS (
    SELECT *,
        CASE WHEN entity_id = 1 THEN TRY_CAST(list_filter(tags, lambda t: t.tag = 'TURN')[-1].value AS INTEGER) END AS set_turn,
        CASE WHEN entity_id = 1 THEN TRY_CAST(list_filter(tags, lambda t: t.tag = 'CURRENT_PLAYER')[-1].value AS INTEGER) END AS set_cp,
        TRY_CAST(list_filter(tags, lambda t: t.tag = 'CONTROLLER')[-1].value AS INTEGER) AS set_controller,
        list_filter(tags, lambda t: t.tag = 'ZONE')[-1].value AS set_zone
    FROM p
),
w AS (
    SELECT *,
        coalesce(last_value(set_turn IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS turn,
        last_value(set_cp IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS current_player,
        CASE WHEN entity_id IS NOT NULL THEN last_value(set_controller IGNORE NULLS) OVER (PARTITION BY game_id, entity_id
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS controller,
        CASE WHEN entity_id IS NOT NULL THEN last_value(set_zone IGNORE NULLS) OVER (PARTITION BY game_id, entity_id
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS zone,
        CASE WHEN entity_id IS NOT NULL THEN last_value(card_id IGNORE NULLS) OVER (PARTITION BY game_id, entity_id
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS card_before,
        CASE WHEN entity_id IS NOT NULL THEN last_value(card_id IGNORE NULLS) OVER (PARTITION BY game_id, entity_id
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS card_known,
        CASE WHEN entity_id IS NOT NULL THEN last_value(card_id IGNORE NULLS) OVER (PARTITION BY game_id, entity_id
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END AS final_card_id
    FROM s
)
"""

CARD_PLAYS_SQL = _PACKET_STATE_SQL + """
SELECT game_id, seq, turn, controller AS seat, current_player, entity_id, card_known AS card_id, final_card_id
FROM w
WHERE kind = 'BLOCK_START' AND block_type = 'PLAY' AND controller IS NOT NULL
"""

CARD_DRAWS_SQL = _PACKET_STATE_SQL + """
SELECT game_id, seq, turn, controller AS seat, entity_id, card_known AS card_id, final_card_id
FROM w
WHERE kind IN ('SHOW_ENTITY', 'TAG_CHANGE') AND set_zone = 'HAND' AND zone = 'DECK' AND controller IS NOT NULL
"""

RESOLVE_REVEALED_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets WHERE entity_id IS NOT NULL)
SELECT game_id, entity_id,
    arg_min(card_id, seq) FILTER (WHERE card_id IS NOT NULL) AS first_card_id,
    arg_max(card_id, seq) FILTER (WHERE card_id IS NOT NULL) AS final_card_id,
    min(seq) AS first_seen_seq,
    min(seq) FILTER (WHERE card_id IS NOT NULL) AS revealed_seq
FROM p
GROUP BY game_id, entity_id
"""

MATCH_CHOICES_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets),
r AS (SELECT * FROM p WHERE kind = 'SEND_CHOICES'),
o AS (SELECT * FROM p WHERE kind = 'CHOICES' AND choice_id IS NOT NULL)
SELECT r.game_id, r.seq, r.choice_id, m.seq AS offer_seq, m.choice_type, m.source_entity_id,
    m.options AS offered, r.options AS picked,
    CASE
        WHEN m.seq IS NULL THEN 'orphan'
        WHEN coalesce(m.choice_type, '') <> 'GENERAL' THEN 'ok'
        WHEN coalesce(len(r.options), 0) = 1 THEN 'ok'
        WHEN coalesce(len(r.options), 0) > 1 THEN 'multiple_picks'
        ELSE 'no_pick'
    END AS status
FROM r
LEFT JOIN LATERAL (
    SELECT * FROM o WHERE o.game_id = r.game_id AND o.choice_id = r.choice_id AND o.seq < r.seq
    ORDER BY o.seq DESC LIMIT 1
) m ON true
"""

_FINAL_CARDS_SQL = """
finals AS (
    SELECT game_id, entity_id, arg_max(card_id, seq) FILTER (WHERE card_id IS NOT NULL) AS final_card_id
    FROM p WHERE entity_id IS NOT NULL GROUP BY game_id, entity_id
)"""

PLAYER_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets),
t AS (
    SELECT *,
        TRY_CAST(list_filter(tags, lambda t: t.tag = 'HERO_ENTITY')[-1].value AS INTEGER) AS hero_v,
        list_filter(tags, lambda t: t.tag = 'PLAYSTATE')[-1].value AS playstate,
        list_filter(tags, lambda t: t.tag = 'FATIGUE')[-1].value AS fatigue,
        list_filter(tags, lambda t: t.tag = 'HERO_POWER_USES')[-1].value AS hpu
    FROM p WHERE entity_id IN (2, 3)
),
players AS (
    SELECT game_id, entity_id,
        coalesce(
            arg_min(hero_v, seq) FILTER (WHERE kind = 'PLAYER' AND hero_v IS NOT NULL),
            arg_min(hero_v, seq) FILTER (WHERE hero_v IS NOT NULL)
        ) AS hero_entity,
        arg_max(playstate, seq) FILTER (WHERE playstate IS NOT NULL) AS outcome,
        arg_max(fatigue, seq) FILTER (WHERE fatigue IS NOT NULL) AS fatigue,
        arg_max(hpu, seq) FILTER (WHERE hpu IS NOT NULL) AS hpu
    FROM t GROUP BY game_id, entity_id
    HAVING count(*) FILTER (WHERE kind = 'PLAYER') > 0
),""" + _FINAL_CARDS_SQL + """
SELECT players.game_id, (players.entity_id - 1)::INTEGER AS seat, players.entity_id::INTEGER AS entity_id,
    finals.final_card_id AS hero,
    coalesce(outcome, 'PLAYING') AS outcome,
    coalesce(TRY_CAST(fatigue AS INTEGER), 0) AS fatigue,
    coalesce(TRY_CAST(hpu AS INTEGER), 0) AS hero_power_uses
FROM players
LEFT JOIN finals ON finals.game_id = players.game_id AND finals.entity_id = players.hero_entity
"""

INITIAL_DECKS_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets),
seats AS (SELECT DISTINCT game_id, (entity_id - 1)::INTEGER AS seat FROM p WHERE kind = 'PLAYER' AND entity_id IN (2, 3)),
starters AS (
    SELECT game_id, entity_id, TRY_CAST(list_filter(tags, lambda t: t.tag = 'CONTROLLER')[-1].value AS INTEGER) AS seat
    FROM p
    WHERE kind = 'FULL_ENTITY'
      AND list_filter(tags, lambda t: t.tag = 'ZONE')[-1].value = 'DECK'
      AND list_filter(tags, lambda t: t.tag = 'CREATOR')[-1].value IS NULL
),""" + _FINAL_CARDS_SQL + """,
decks AS (
    SELECT s.game_id, s.seat, list_sort(list_distinct(list(f.final_card_id))) AS deck
    FROM starters s JOIN finals f ON f.game_id = s.game_id AND f.entity_id = s.entity_id
    WHERE f.final_card_id IS NOT NULL
    GROUP BY s.game_id, s.seat
)
SELECT seats.game_id, seats.seat, coalesce(decks.deck, []::VARCHAR[]) AS deck,
    len(coalesce(decks.deck, []::VARCHAR[]))::INTEGER AS size
FROM seats LEFT JOIN decks ON decks.game_id = seats.game_id AND decks.seat = seats.seat
"""

STATE_AS_OF_SQL = _PACKET_STATE_SQL + """
SELECT game_id, seq, turn, current_player, controller, zone, card_before AS card_id
FROM w
"""

TAG_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, seq) * FROM replay_packets WHERE entity_id IS NOT NULL),
a AS (
    SELECT game_id, entity_id, seq, generate_subscripts(tags, 1) AS pos, unnest(tags) AS t FROM p
),
rows AS (
    SELECT game_id, entity_id, seq, pos, t.tag AS tag, t.value AS value FROM a
    UNION ALL
    SELECT game_id, entity_id, seq, 0 AS pos, 'CARD_ID' AS tag, card_id AS value FROM p WHERE card_id IS NOT NULL
),
latest AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY game_id, entity_id, tag, seq ORDER BY pos DESC) = 1
)
SELECT game_id, entity_id, tag, seq, value,
    lag(value) OVER w AS prev_value,
    lead(seq) OVER w AS valid_to_seq
FROM latest
WINDOW w AS (PARTITION BY game_id, entity_id, tag ORDER BY seq)
"""

CHOICE_EVENTS_SQL = _PACKET_STATE_SQL + """,
r AS (SELECT game_id, seq, choice_id, options FROM w WHERE kind = 'SEND_CHOICES'),
o AS (SELECT * FROM w WHERE kind = 'CHOICES' AND choice_id IS NOT NULL),
paired AS (
    SELECT r.game_id, r.seq AS response_seq, r.options AS picked, m.seq AS offer_seq
    FROM r JOIN LATERAL (
        SELECT seq FROM o WHERE o.game_id = r.game_id AND o.choice_id = r.choice_id AND o.seq < r.seq
        ORDER BY o.seq DESC LIMIT 1
    ) m ON true
),
first_answer AS (
    SELECT game_id, offer_seq, arg_min(picked, response_seq) AS picked FROM paired GROUP BY game_id, offer_seq
),
offers AS (
    SELECT o.game_id, o.seq, o.choice_id, o.turn, o.entity_id, o.source_entity_id, o.options AS offered, a.picked
    FROM o JOIN first_answer a ON a.game_id = o.game_id AND a.offer_seq = o.seq
    WHERE coalesce(o.choice_type, '') <> 'MULLIGAN' AND len(a.picked) = 1
),
cards AS (SELECT game_id, entity_id, seq, card_id FROM w WHERE entity_id IS NOT NULL AND card_id IS NOT NULL),
finals AS (SELECT game_id, entity_id, arg_max(card_id, seq) AS final_card_id FROM cards GROUP BY game_id, entity_id),
opts AS (
    SELECT f.game_id, f.seq, u.pos, u.e,
        coalesce(
            (SELECT arg_max(c.card_id, c.seq) FROM cards c WHERE c.game_id = f.game_id AND c.entity_id = u.e AND c.seq <= f.seq),
            (SELECT final_card_id FROM finals x WHERE x.game_id = f.game_id AND x.entity_id = u.e)
        ) AS card
    FROM offers f, (SELECT generate_subscripts(f.offered, 1) AS pos, unnest(f.offered) AS e) u
),
resolved AS (
    SELECT f.*,
        (SELECT final_card_id FROM finals x WHERE x.game_id = f.game_id AND x.entity_id = f.source_entity_id) AS source_card_id,
        coalesce(
            (SELECT arg_max(c.card_id, c.seq) FROM cards c WHERE c.game_id = f.game_id AND c.entity_id = f.picked[1] AND c.seq <= f.seq),
            (SELECT final_card_id FROM finals x WHERE x.game_id = f.game_id AND x.entity_id = f.picked[1])
        ) AS picked_card,
        coalesce((SELECT list(card ORDER BY pos) FROM opts WHERE opts.game_id = f.game_id AND opts.seq = f.seq), []::VARCHAR[]) AS option_cards
    FROM offers f
)
SELECT game_id, seq, choice_id, turn, (entity_id - 1)::INTEGER AS seat, source_card_id,
    option_cards AS options, picked_card AS picked,
    CASE WHEN list_position(offered, picked[1]) > 0 THEN list_position(offered, picked[1]) END::INTEGER AS picked_slot
FROM resolved
WHERE source_card_id = 'ORN_233'
"""

WITH_OUTCOME_SQL = f"""
WITH plays AS ({CARD_PLAYS_SQL}),
players AS ({PLAYER_SUMMARY_SQL})
SELECT plays.game_id, plays.seq, plays.seat, own.outcome,
    CASE WHEN own.seat IS NOT NULL THEN opp.outcome END AS opponent_outcome
FROM plays
LEFT JOIN players own ON own.game_id = plays.game_id AND own.seat = plays.seat
LEFT JOIN players opp ON opp.game_id = plays.game_id AND opp.seat = 3 - plays.seat
"""
