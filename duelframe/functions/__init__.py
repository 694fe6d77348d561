"""Column expressions shared by the operators."""

from duelframe.functions.columns import (
    deck_text,
    half_tie_rate,
    int_tag,
    tag_value,
)
from duelframe.functions.storage import fresh_folder, shared_folder, stored

__all__ = [
    "deck_text",
    "fresh_folder",
    "half_tie_rate",
    "int_tag",
    "shared_folder",
    "stored",
    "tag_value",
]
