"""The game log as one table partitioned by game, and the state read from it.

Every per-game question is answered from a single pass over the packets:

1. :func:`unique_packets` hash-partitions the packets by ``game_id`` and drops
   repeated copies. It is the only exchange of the full packet table a job
   needs.
2. :func:`packet_state` adds, with running windows keyed by game and by
   (game, entity), the state each packet was read against: turn, player on
   turn, the entity's controller, zone and card, block depth. Windows whose
   keys start with ``game_id`` reuse step 1's partitioning: they sort, never
   shuffle.
3. :func:`game_facts` folds each game into one row (again without an
   exchange): players, heroes, outcomes, decks, draws and plays per seat, the
   block balance, and short per-game histories (card reveals, controller,
   turn and hero tag changes) that are bounded by the length of one game.

Questions about an entity named by another packet (the card behind an
offered option, the health of the offering player's hero) are answered from
those histories with array functions after a join on ``game_id`` alone, so
both sides keep the same partitioning. Offers are read by
:func:`paired_choices` from the choice packets only, a filter the Parquet
scan applies before any shuffle.

Unions of game-partitioned frames are avoided on purpose: the union reports
its children's partitioning, and a window or aggregate placed on it can then
see only part of a game. Rows that must meet in one window are produced by
``explode`` from a single frame instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelframe.functions.columns import int_tag, tag_value
from duelframe.functions.storage import parts_for

GAME_ENTITY = 1
SEATS = (1, 2)
FINAL_STATES = ("WON", "LOST", "TIED")
_UP = Window.unboundedPreceding
_DOWN = Window.unboundedFollowing

CARD_TURN = "array<struct<card_id:string,turn:int>>"


def by_game(packets: DataFrame, parts: int | None = None) -> DataFrame:
    """Packets hash-partitioned by game, into more parts the more there are, so that no task has to sort ever more of them."""
    parts = parts or parts_for(packets)
    usual = parts == int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packets.repartition("game_id") if usual else packets.repartition(parts, "game_id")


def unique_packets(packets: DataFrame, parts: int | None = None) -> DataFrame:
    """Packets hash-partitioned by game, one row per (game_id, seq).

    Copies of a packet are equal in every column, so any one of them may be
    kept: in each game sorted by seq, a row whose predecessor has the same
    seq is dropped. The sort is the one the game windows of
    :func:`packet_state` need anyway, so deduplication adds no exchange and
    no extra sort. ``parts`` is the number of partitions, by default that of
    :func:`parts_for`.
    """
    w = Window.partitionBy("game_id").orderBy("seq")
    previous = F.lag("seq").over(w)
    return (
        by_game(packets, parts)
        .withColumn("_previous_seq", previous)
        .where(F.col("_previous_seq").isNull() | (F.col("_previous_seq") != F.col("seq")))
        .drop("_previous_seq")
    )


def _game_window(start=_UP, end=-1):
    return Window.partitionBy("game_id").orderBy("seq").rowsBetween(start, end)


def _entity_window(start=_UP, end=-1):
    return Window.partitionBy("game_id", "entity_id").orderBy("seq").rowsBetween(start, end)


def staged(u: DataFrame) -> DataFrame:
    """The tag values each packet sets, as columns (null when the packet does not set them)."""
    on_game = F.col("entity_id") == GAME_ENTITY
    step = F.when(F.col("kind") == "BLOCK_START", 1).when(F.col("kind") == "BLOCK_END", -1).otherwise(0)
    return u.select(
        "*",
        F.when(on_game, int_tag("TURN")).alias("set_turn"),
        F.when(on_game, int_tag("CURRENT_PLAYER")).alias("set_current_player"),
        int_tag("CONTROLLER").alias("set_controller"),
        tag_value("ZONE").alias("set_zone"),
        int_tag("HERO_ENTITY").alias("set_hero"),
        tag_value("PLAYSTATE").alias("set_playstate"),
        step.alias("step"),
    )


def packet_state(packets: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every packet with the state it was read against (values before the packet itself).

    Adds ``turn`` (TURN of the game entity, 0 if unset), ``current_player``,
    ``depth`` (blocks open before the packet), and for the packet's entity
    ``controller``, ``zone``, ``card_before``, ``card_known`` (at or before
    the packet) and ``final_card_id`` (the last card the game gives it), plus
    the ``set_*`` columns of :func:`staged`.
    """
    u = packets if deduplicated else unique_packets(packets)
    s = staged(u)
    has_entity = F.col("entity_id").isNotNull()
    g = _game_window()
    e = _entity_window()
    return s.select(
        "*",
        F.coalesce(F.last("set_turn", True).over(g), F.lit(0)).alias("turn"),
        F.last("set_current_player", True).over(g).alias("current_player"),
        F.coalesce(F.sum("step").over(g), F.lit(0)).cast("int").alias("depth"),
        F.when(has_entity, F.last("set_controller", True).over(e)).alias("controller"),
        F.when(has_entity, F.last("set_zone", True).over(e)).alias("zone"),
        F.when(has_entity, F.last("card_id", True).over(e)).alias("card_before"),
        F.when(has_entity, F.last("card_id", True).over(_entity_window(_UP, _DOWN))).alias("final_card_id"),
    ).withColumn("card_known", F.coalesce("card_id", "card_before"))


def last_by_seq(value: Column, where: Column) -> Column:
    """Aggregate: ``value`` on the row of greatest seq where ``where`` holds and value is set."""
    ok = where & value.isNotNull()
    return F.max_by(F.when(ok, value), F.when(ok, F.col("seq")))


def first_by_seq(value: Column, where: Column) -> Column:
    ok = where & value.isNotNull()
    return F.min_by(F.when(ok, value), F.when(ok, F.col("seq")))


def _history(fields: dict[str, Column], where: Column) -> Column:
    """Aggregate: the rows where ``where`` holds as an array of structs sorted by seq."""
    item = F.struct(F.col("seq").alias("seq"), *[c.alias(n) for n, c in fields.items()])
    return F.array_sort(F.collect_list(F.when(where, item)))


def _seat_list(where: Column) -> Column:
    """Aggregate: (card_id, turn) of the rows where ``where`` holds, in seq order."""
    items = F.array_sort(
        F.collect_list(
            F.when(where, F.struct("seq", F.col("final_card_id").alias("card_id"), F.col("turn").cast("int").alias("turn")))
        )
    )
    return F.transform(items, lambda x: F.struct(x["card_id"].alias("card_id"), x["turn"].alias("turn")))


def is_draw(from_zone: str = "DECK", to_zone: str = "HAND") -> Column:
    """A reveal or tag change moving an entity with a controller from ``from_zone`` to ``to_zone``."""
    return (
        F.col("kind").isin("SHOW_ENTITY", "TAG_CHANGE")
        & (F.col("set_zone") == to_zone)
        & (F.col("zone") == from_zone)
        & F.col("controller").isNotNull()
    )


def is_play() -> Column:
    """A PLAY block of an entity that has a controller before the block."""
    return (F.col("kind") == "BLOCK_START") & (F.col("block_type") == "PLAY") & F.col("controller").isNotNull()


def is_starting_deck_card() -> Column:
    """A FULL_ENTITY created in a deck, not made by another entity."""
    return (F.col("kind") == "FULL_ENTITY") & (F.col("set_zone") == "DECK") & tag_value("CREATOR").isNull()


def game_facts(state: DataFrame) -> DataFrame:
    """One row per game from a :func:`packet_state` frame, aggregated inside the game partitions.

    Columns: first_player, turns (last TURN), max_turn (greatest TURN),
    creates, packets, first_logged_at, last_logged_at, ended, balanced; per
    seat s: has_player{s}, hero_entity{s}, hero{s}, outcome{s}, fatigue{s},
    hero_power_uses{s}, deck{s}, drawn{s}, played{s}; and the histories
    ``reveals`` (seq, entity_id, card_id at each change of an entity's card),
    ``controls`` (seq, entity_id, controller), ``hero_links`` (seq,
    entity_id, hero), ``turn_marks`` (seq, turn, current_player) and
    ``vitals`` (seq, entity_id, health, damage, armor). Unused columns are
    pruned by the optimizer.
    """
    seq = F.col("seq")
    ent = F.col("entity_id")
    kind = F.col("kind")
    open_after = F.col("depth") + F.col("step")
    marker = F.col("step") != 0
    aggs = [
        first_by_seq(int_tag("FIRST_PLAYER"), kind == "CREATE_GAME").alias("first_player"),
        last_by_seq(F.col("set_turn"), F.lit(True)).alias("_turns"),
        F.max("set_turn").alias("_max_turn"),
        F.count_if(kind == "CREATE_GAME").alias("creates"),
        F.count(F.lit(1)).alias("packets"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.coalesce(F.max(F.col("set_playstate").isin(*FINAL_STATES)), F.lit(False)).alias("ended"),
        F.min(F.when(marker, open_after)).alias("_lowest_open"),
        last_by_seq(F.when(marker, open_after), marker).alias("_left_open"),
        _history(
            {"entity_id": ent, "card_id": F.col("card_id")},
            ent.isNotNull()
            & F.col("card_id").isNotNull()
            & (F.col("card_before").isNull() | (F.col("card_id") != F.col("card_before"))),
        ).alias("reveals"),
        _history({"entity_id": ent, "controller": F.col("set_controller")}, ent.isNotNull() & F.col("set_controller").isNotNull()).alias("controls"),
        _history({"entity_id": ent, "hero": F.col("set_hero")}, ent.isNotNull() & F.col("set_hero").isNotNull()).alias("hero_links"),
        _history(
            {"turn": F.col("set_turn"), "current_player": F.col("set_current_player")},
            F.col("set_turn").isNotNull() | F.col("set_current_player").isNotNull(),
        ).alias("turn_marks"),
        _history(
            {"entity_id": ent, "health": int_tag("HEALTH"), "damage": int_tag("DAMAGE"), "armor": int_tag("ARMOR")},
            ent.isNotNull() & (tag_value("HEALTH").isNotNull() | tag_value("DAMAGE").isNotNull() | tag_value("ARMOR").isNotNull()),
        ).alias("vitals"),
    ]
    for s in SEATS:
        player = ent == s + 1
        aggs += [
            F.coalesce(F.max((kind == "PLAYER") & player), F.lit(False)).alias(f"has_player{s}"),
            F.coalesce(
                first_by_seq(F.col("set_hero"), (kind == "PLAYER") & player),
                first_by_seq(F.col("set_hero"), player),
            ).alias(f"hero_entity{s}"),
            last_by_seq(F.col("set_playstate"), player).alias(f"_outcome{s}"),
            last_by_seq(tag_value("FATIGUE"), player).alias(f"_fatigue{s}"),
            last_by_seq(tag_value("HERO_POWER_USES"), player).alias(f"_hpu{s}"),
            F.array_sort(
                F.collect_set(
                    F.when(is_starting_deck_card() & (F.col("set_controller") == s), F.col("final_card_id"))
                )
            ).alias(f"deck{s}"),
            _seat_list(is_draw() & (F.col("controller") == s)).alias(f"drawn{s}"),
            _seat_list(is_play() & (F.col("controller") == s)).alias(f"played{s}"),
        ]
    facts = state.groupBy("game_id").agg(*aggs)
    seat_cols = []
    for s in SEATS:
        seat_cols += [
            F.col(f"has_player{s}"),
            F.col(f"hero_entity{s}").cast("int").alias(f"hero_entity{s}"),
            card_at(F.col(f"hero_entity{s}"), None).alias(f"hero{s}"),
            F.coalesce(F.col(f"_outcome{s}"), F.lit("PLAYING")).alias(f"outcome{s}"),
            F.coalesce(F.col(f"_fatigue{s}").try_cast("int"), F.lit(0)).alias(f"fatigue{s}"),
            F.coalesce(F.col(f"_hpu{s}").try_cast("int"), F.lit(0)).alias(f"hero_power_uses{s}"),
            F.col(f"deck{s}"),
            F.col(f"drawn{s}"),
            F.col(f"played{s}"),
        ]
    balanced = F.coalesce(F.col("_lowest_open") >= 0, F.lit(True)) & F.coalesce(F.col("_left_open") == 0, F.lit(True))
    return facts.select(
        "game_id",
        F.col("first_player").cast("int").alias("first_player"),
        F.coalesce(F.col("_turns"), F.lit(0)).cast("int").alias("turns"),
        F.coalesce(F.col("_max_turn"), F.lit(0)).cast("int").alias("max_turn"),
        "creates",
        "packets",
        "first_logged_at",
        "last_logged_at",
        "ended",
        balanced.alias("balanced"),
        *seat_cols,
        "reveals",
        "controls",
        "hero_links",
        "turn_marks",
        "vitals",
    )


def _last_match(history: str | Column, pred) -> Column:
    h = F.col(history) if isinstance(history, str) else history
    return F.try_element_at(F.filter(h, pred), F.lit(-1))


def card_at(entity: Column, seq: Column | None, reveals: str = "reveals") -> Column:
    """The entity's card as known at or before ``seq`` (its last card when ``seq`` is None)."""
    if seq is None:
        return _last_match(reveals, lambda r: r["entity_id"] == entity)["card_id"]
    return _last_match(reveals, lambda r: (r["entity_id"] == entity) & (r["seq"] <= seq))["card_id"]


def card_then_or_final(entity: Column, seq: Column, reveals: str = "reveals") -> Column:
    """The card known at or before ``seq``, else the entity's last card in the game, else null."""
    return F.coalesce(card_at(entity, seq, reveals), card_at(entity, None, reveals))


def controller_before(entity: Column, seq: Column, inclusive: bool = False) -> Column:
    """The entity's CONTROLLER as last set before ``seq`` (at or before when inclusive)."""
    if inclusive:
        return _last_match("controls", lambda r: (r["entity_id"] == entity) & (r["seq"] <= seq))["controller"]
    return _last_match("controls", lambda r: (r["entity_id"] == entity) & (r["seq"] < seq))["controller"]


def hero_before(player: Column, seq: Column) -> Column:
    """The player's HERO_ENTITY as last set before ``seq``."""
    return _last_match("hero_links", lambda r: (r["entity_id"] == player) & (r["seq"] < seq))["hero"]


def turn_before(seq: Column) -> Column:
    """TURN of the game entity as last set before ``seq``, 0 if never."""
    t = _last_match("turn_marks", lambda r: (r["seq"] < seq) & r["turn"].isNotNull())["turn"]
    return F.coalesce(t, F.lit(0))


def current_player_before(seq: Column) -> Column:
    """CURRENT_PLAYER of the game entity as last set before ``seq``."""
    return _last_match("turn_marks", lambda r: (r["seq"] < seq) & r["current_player"].isNotNull())["current_player"]


def vital_before(entity: Column, seq: Column, field: str) -> Column:
    """HEALTH, DAMAGE or ARMOR of ``entity`` as last set before ``seq``, 0 if never."""
    v = _last_match("vitals", lambda r: (r["entity_id"] == entity) & (r["seq"] < seq) & r[field].isNotNull())[field]
    return F.coalesce(v, F.lit(0))


def paired_choices(packets: DataFrame) -> DataFrame:
    """Every choice response paired with its offer, read from the choice packets only.

    The filter on ``kind`` reaches the Parquet scan, so only offers and
    responses are shuffled. One row per SEND_CHOICES: ``offer`` is the latest
    CHOICES of the same game and choice id at a smaller seq (null if none),
    as a struct of offer_seq, choice_type, source_entity_id, offer_entity_id
    and offered; ``picked`` is the response's option list.
    """
    c = unique_packets(packets.where(F.col("kind").isin("CHOICES", "SEND_CHOICES")))
    offer = F.when(
        (F.col("kind") == "CHOICES") & F.col("choice_id").isNotNull(),
        F.struct(
            F.col("seq").alias("offer_seq"),
            "choice_type",
            "source_entity_id",
            F.col("entity_id").alias("offer_entity_id"),
            F.col("options").alias("offered"),
        ),
    )
    w = Window.partitionBy("game_id", "choice_id").orderBy("seq").rowsBetween(_UP, -1)
    return c.select(
        "game_id", "seq", "kind", "choice_id", F.col("options").alias("picked"), F.last(offer, True).over(w).alias("offer")
    ).where(F.col("kind") == "SEND_CHOICES").drop("kind")


def choice_status(picked: str = "picked", offer: str = "offer") -> Column:
    """'orphan' without an offer; for GENERAL offers 'ok' with exactly one pick, else
    'multiple_picks' or 'no_pick'; answers to other offers are 'ok'."""
    n = F.coalesce(F.size(picked), F.lit(0))
    return (
        F.when(F.col(offer).isNull(), "orphan")
        .when(F.coalesce(F.col(f"{offer}.choice_type"), F.lit("")) != "GENERAL", "ok")
        .when(n == 1, "ok")
        .when(n > 1, "multiple_picks")
        .otherwise("no_pick")
    )


def answered_offers(packets: DataFrame, one_pick: bool = False) -> DataFrame:
    """One row per offer that some response answers, with its first answer.

    With ``one_pick`` only answers that choose exactly one option count.

    Columns: game_id, seq (the offer), response_seq, choice_id, choice_type,
    source_entity_id, offer_entity_id, offered, picked. Grouped by (game_id,
    offer seq) inside the game partitions.
    """
    paired = paired_choices(packets).where(F.col("offer").isNotNull())
    if one_pick:
        paired = paired.where(F.size("picked") == 1)
    return paired.groupBy("game_id", F.col("offer.offer_seq").alias("seq")).agg(
        F.min_by(F.struct(F.col("seq").alias("response_seq"), "choice_id", "offer", "picked"), "seq").alias("a")
    ).select(
        "game_id",
        "seq",
        "a.response_seq",
        "a.choice_id",
        "a.offer.choice_type",
        "a.offer.source_entity_id",
        "a.offer.offer_entity_id",
        "a.offer.offered",
        "a.picked",
    )


def choice_rejections(packets: DataFrame) -> DataFrame:
    """Per game, whether a response has no offer and whether a GENERAL offer got other than one pick."""
    paired = paired_choices(packets).withColumn("status", choice_status())
    return paired.groupBy("game_id").agg(
        F.max(F.col("status") == "orphan").alias("orphan_response"),
        F.max(F.col("status").isin("multiple_picks", "no_pick")).alias("multiple_picks"),
    )


def resolve_offers(offers: DataFrame, facts: DataFrame) -> DataFrame:
    """Offers joined to their game's facts, with cards resolved at the offer.

    ``offers`` has game_id, seq, offered and picked (entity ids) and
    source_entity_id. Adds ``options`` and ``picked_card`` (card known at or
    before the offer, else the last card, else null), ``first_option_then``
    (the first option's card at or before the offer), ``source_card_id``
    (the source's last card), ``turn`` (before the offer) and the facts'
    columns needed by callers (kept under their names).
    """
    j = offers.join(facts, "game_id")
    seq = F.col("seq")
    return j.select(
        *offers.columns,
        *[c for c in facts.columns if c not in offers.columns],
        F.transform(F.coalesce("offered", F.array().cast("array<int>")), lambda e: card_then_or_final(e, seq)).alias("options"),
        card_then_or_final(F.try_element_at("picked", F.lit(1)), seq).alias("picked_card"),
        card_at(F.try_element_at("offered", F.lit(1)), seq).alias("first_option_then"),
        card_at(F.col("source_entity_id"), None).alias("source_card_id"),
        turn_before(seq).cast("int").alias("turn"),
    )


def block_roles(state: DataFrame) -> DataFrame:
    """Nesting of every packet of a :func:`packet_state` frame in its game's blocks.

    Each row is exploded into up to two roles within its game: a *marker* at
    its own level (BLOCK_START at its depth, BLOCK_END one level up) and a
    *probe* one level above its depth. Windows keyed by (game, level) then
    give every probe its innermost enclosing start and every start the next
    end at its level. Returns one row per role (top-level packets that are
    not markers have none): probe rows (``role`` 1) carry ``parent`` (struct
    of seq, block_type, entity_id of the innermost open block) and marker
    rows of starts (``role`` 0) carry ``end`` (struct of seq, turn and
    current_player read at the closing BLOCK_END; null if never closed).
    """
    cols = [
        "game_id", "seq", "kind", "entity_id", "card_id", "block_type", "depth", "step",
        "turn", "current_player", "final_card_id",
    ]
    roles = F.array(
        F.when(F.col("step") == 1, F.struct(F.col("depth").alias("level"), F.lit(0).alias("role")))
        .when(F.col("step") == -1, F.struct((F.col("depth") - 1).alias("level"), F.lit(0).alias("role"))),
        F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("level"), F.lit(1).alias("role"))),
    )
    x = state.select(*cols, F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("r")).select(
        *cols, "r.level", "r.role"
    )
    up = Window.partitionBy("game_id", "level").orderBy("seq").rowsBetween(_UP, -1)
    down = Window.partitionBy("game_id", "level").orderBy(F.col("seq").desc()).rowsBetween(_UP, -1)
    is_marker = F.col("role") == 0
    start_mark = F.when(
        is_marker & (F.col("step") == 1),
        F.struct(F.col("seq").alias("seq"), "block_type", "entity_id"),
    )
    end_mark = F.when(
        is_marker & (F.col("step") == -1),
        F.struct(F.col("seq").alias("seq"), F.col("turn").alias("turn"), F.col("current_player").alias("current_player")),
    )
    # The latest marker one level up before a probe is the open start around it.
    last_mark = F.last(F.when(is_marker, F.struct(F.col("step").alias("step"), start_mark.alias("start"))), True).over(up)
    next_end = F.last(F.when(is_marker, F.struct(F.col("step").alias("step"), end_mark.alias("end"))), True).over(down)
    y = x.select(
        *cols,
        "role",
        F.when((F.col("role") == 1) & (last_mark["step"] == 1), last_mark["start"]).alias("parent"),
        F.when(is_marker & (F.col("step") == 1) & (next_end["step"] == -1), next_end["end"]).alias("end"),
    )
    return y


def block_tree(state: DataFrame) -> DataFrame:
    """:func:`block_roles` folded back to one row per packet (both ``parent`` and ``end``).

    Grouped by (game_id, seq) inside the game partitions: no join, no exchange.
    """
    y = block_roles(state)
    keep = [c for c in y.columns if c not in ("game_id", "seq", "parent", "end", "role")]
    return y.groupBy("game_id", "seq").agg(
        *[F.first(c).alias(c) for c in keep], F.max("parent").alias("parent"), F.max("end").alias("end")
    )


def block_starts(state: DataFrame) -> DataFrame:
    """The rows of :func:`block_tree` that start a block; only starts and ends are needed to nest them."""
    return block_tree(state.where(F.col("step") != 0)).where(F.col("kind") == "BLOCK_START")
