"""XML replay documents shredded into the packet table.

A replay document nests a game's events: blocks are elements whose children
are the packets inside the block, offers list their options as children,
and tag changes carry their tags as children. The caller supplies the
mapping from element name to packet kind; elements outside the mapping (and
their subtrees) are skipped, and a ``Block`` element becomes a BLOCK_START,
its children, then a BLOCK_END.

Documents are parsed on the executors, one Arrow batch at a time, with the
standard-library XML parser (``mapInPandas``); Spark's own XML reader groups
children by element name and loses the document order the packet sequence
depends on. A document that does not parse, or whose gzip body is cut off,
yields no rows.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelframe.sources.objects import decoded
from duelframe.sources.tables import TAG

# Element names of the replay format and the packet kind each becomes.
DEFAULT_MAPPING = {
    "GameEntity": "CREATE_GAME",
    "Player": "PLAYER",
    "FullEntity": "FULL_ENTITY",
    "ShowEntity": "SHOW_ENTITY",
    "TagChange": "TAG_CHANGE",
    "Block": "BLOCK",
    "Choices": "CHOICES",
    "SendChoices": "SEND_CHOICES",
}

SHREDDED_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("entity_id", T.IntegerType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("block_type", T.StringType()),
        T.StructField("choice_id", T.IntegerType()),
        T.StructField("choice_type", T.StringType()),
        T.StructField("source_entity_id", T.IntegerType()),
        T.StructField("options", T.ArrayType(T.IntegerType())),
    ]
)


def _int(v: str | None) -> int | None:
    try:
        return int(v) if v is not None else None
    except ValueError:
        return None


def _packet(game_id: str, kind: str, el: ET.Element) -> dict:
    a = el.attrib
    tags = [{"tag": t.attrib.get("name"), "value": t.attrib.get("value")} for t in el if t.tag == "Tag"]
    options = None
    if kind in ("CHOICES", "SEND_CHOICES"):
        options = [_int(o.attrib.get("entity")) for o in el if o.tag == "Choice"]
    return {
        "game_id": game_id,
        "kind": kind,
        "entity_id": _int(a.get("entity")),
        "card_id": a.get("card"),
        "tags": tags,
        "block_type": a.get("type") if kind == "BLOCK_START" else None,
        "choice_id": _int(a.get("choice")) if kind in ("CHOICES", "SEND_CHOICES") else None,
        "choice_type": a.get("choice_type") if kind == "CHOICES" else None,
        "source_entity_id": _int(a.get("source")) if kind == "CHOICES" else None,
        "options": options,
    }


def _walk(game_id: str, el: ET.Element, mapping: dict, out: list) -> None:
    kind = mapping.get(el.tag)
    if kind is None:
        return
    if kind == "BLOCK":
        out.append(_packet(game_id, "BLOCK_START", el))
        for child in el:
            _walk(game_id, child, mapping, out)
        out.append(_packet(game_id, "BLOCK_END", ET.Element("BlockEnd")))
        return
    out.append(_packet(game_id, kind, el))


def shred_document(name: str, text: str, mapping: dict) -> list[dict]:
    """The packets of every game of a document in document order, numbered from 1 per game; [] if it does not parse.

    A game without an id is named after the document and its place there.
    """
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return []
    out: list[dict] = []
    for place, game in enumerate([root] if root.tag == "Game" else root.findall("Game"), start=1):
        game_id, packets = game.attrib.get("id") or f"{name}#{place}", []
        for el in game:
            _walk(game_id, el, mapping, packets)
        out += [row | {"seq": seq} for seq, row in enumerate(packets, start=1)]
    return out


def shred_xml(documents: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Packet rows of all games of ``documents`` (location, object_key, body), gunzipped where needed."""
    mapping = dict(mapping or DEFAULT_MAPPING)
    names = SHREDDED_SCHEMA.fieldNames()

    def shred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts are many times as large as their bodies, so only one of them is held at a time.
            for name, body in zip(batch["name"], batch["body"]):
                status, text = decoded(body)
                if status == "ok":
                    yield pd.DataFrame(shred_document(name, text, mapping), columns=names)

    return documents.select(F.concat_ws(":", "location", "object_key").alias("name"), "body").mapInPandas(shred, SHREDDED_SCHEMA)
