"""Chat formatting: conversations as training windows of a limited number of tokens, with the text to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates use as control marks, after their first character.
MARKS = r"(\|\w*\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with a backslash after the first character of every control mark, so none is left in it."""
    return F.regexp_replace(text, rf"([<\[])(\\*){MARKS}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){MARKS}", "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """Words, numbers and signs of a text, and its marks."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]")) + F.lit(4)


def chat_windows(conversations: DataFrame, max_tokens: int = 2048, history_turns: int = 2, history_tokens: int = 256) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text), each a text with the spans to learn from.

    The running sum of a conversation's tokens deals its turns to windows:
    those that begin in the same stretch of half the room form one, so a
    window keeps to ``max_tokens`` and never cuts a turn. A turn longer than
    half the room has a window of its own. Every window after the first
    begins with the system turn, if the conversation opens with one, and with
    up to ``history_turns`` turns before it, as far as they fit in
    ``history_tokens``; these are context only.

    Returns conv_id, window (number, ascending), text, repeated (turns at the
    start that an earlier window has too) and targets: position (from 1) and
    length of each assistant text that is new here. Nothing of a turn is
    lost: :func:`read_turns` gives all of them back.

    Null roles and texts are empty ones; turns with equal numbers follow each
    other by role and text; repeated rows are turns of their own; other
    columns are ignored; no rows give no windows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    inside = escape(F.concat("role", F.lit("\n"), "text"))
    turns = turns.withColumn("inside", inside).withColumn("tokens", turn_tokens(F.col("inside")).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens"))
    system = F.first(F.when((F.col("place") == 1) & (F.col("role") == "system"), F.struct("inside", "tokens"))).over(so_far)
    turns = turns.withColumn("system", system)

    room = F.lit(max_tokens - history_tokens) - F.coalesce("system.tokens", F.lit(0))
    stretch = F.greatest(F.lit(1), F.floor(room / 2))
    long = (F.col("tokens") > stretch).cast("long")
    turns = turns.withColumn("window", F.struct((2 * F.sum(long).over(so_far) - long).alias("longs"), F.floor(F.col("before") / stretch).alias("stretch")))
    turns = turns.withColumn("opens", F.col("window") != F.lag("window").over(order))

    # Every turn goes to its own window, and as context to the next one if that opens soon after it.
    is_system = F.col("system").isNotNull() & (F.col("place") == 1)
    item = lambda window, place, inside, new: F.struct(window.alias("window"), place.cast("int").alias("place"), inside.alias("inside"), new.alias("new"))
    copies = [item(F.col("window"), F.col("place"), F.col("inside"), F.lit(True))]
    copies.append(F.when(F.col("opens") & F.col("system").isNotNull(), item(F.col("window"), F.lit(0), F.col("system.inside"), F.lit(False))))
    for ahead in range(1, history_turns + 1):
        near = F.lead("opens", ahead).over(order) & (F.lead("before", ahead).over(order) - F.col("before") <= history_tokens) & ~is_system
        copies.append(F.when(near, item(F.lead("window", ahead).over(order), F.col("place"), F.col("inside"), F.lit(False))))
    items = turns.select("conv_id", "role", F.array_compact(F.array(*copies)).alias("items")).select("conv_id", "role", F.inline("items"))

    piece = F.concat(F.lit(OPEN), "inside", F.lit(CLOSE))
    ends = F.sum(F.char_length(piece)).over(Window.partitionBy("conv_id", "window").orderBy("place"))
    head = F.char_length(F.substring_index("inside", "\n", 1)) + 1
    start = ends - F.char_length(piece) + len(OPEN) + head + 1
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(start.cast("int").alias("start"), (F.char_length("inside") - head).cast("int").alias("length")))
    items = items.select("conv_id", "window", "place", "new", piece.alias("piece"), target.alias("target"))
    windows = items.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "target"))).alias("items"),
        F.count_if(~F.col("new")).cast("int").alias("repeated"),
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join("items.piece", "").alias("text"),
        "repeated",
        F.array_compact("items.target").alias("targets"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """What :func:`chat_windows` wrote, read back from its texts alone, window by window.

    Returns conv_id, window, turns (role, a line break and text of each turn
    that is new in the window) and learned (each text under its targets).
    """
    pieces = F.split("text", CLOSE.replace("|", r"\|"), -1)
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    return windows.select(
        "conv_id",
        "window",
        F.transform(new, lambda p: unescape(F.substring(p, len(OPEN) + 1, 2**31 - 1))).alias("turns"),
        F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"], t["length"]))).alias("learned"),
    )
