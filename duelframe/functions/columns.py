"""Small column expressions: tag lookup, deck keys, win-rate policies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_value(tag: str, tags: str | Column = "tags") -> Column:
    """Value of ``tag`` in a packet's ordered tag list; the later of two wins, null if absent.

    The lookup is the first match in the reversed list of names, built from
    code-generated array functions only (no lambda), so it stays inside
    whole-stage code generation; the reversed lists are common
    subexpressions that Spark computes once per row.
    """
    tags_col = F.col(tags) if isinstance(tags, str) else tags
    names = F.reverse(tags_col.getField("tag"))
    values = F.reverse(tags_col.getField("value"))
    pos = F.array_position(names, F.lit(tag))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def int_tag(tag: str, tags: str | Column = "tags") -> Column:
    """Integer value of ``tag``; null when absent or not a number."""
    return tag_value(tag, tags).try_cast("int")


def deck_text(deck: str | Column) -> Column:
    """A deck's ids joined by ',' for ordering and display; missing cards as ''."""
    deck_col = F.col(deck) if isinstance(deck, str) else deck
    return F.array_join(F.transform(deck_col, lambda c: F.coalesce(c, F.lit(""))), ",")


def half_tie_rate(outcome: str | Column) -> Column:
    """Aggregate: (WON + TIED / 2) / rows, the tie-as-half-a-win policy."""
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    won = F.count_if(o == "WON")
    tied = F.count_if(o == "TIED")
    return (won + tied / 2.0) / F.count(F.lit(1))
