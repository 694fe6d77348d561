"""Sources: XML replay shredding and manifest parsing on small inputs written here."""

import gzip
from datetime import datetime

from duelframe.sources.manifest import ingest_manifest
from duelframe.sources.objects import fetch_replay_objects
from duelframe.sources.tables import MANIFEST_SCHEMA
from duelframe.sources.xmlreplays import DEFAULT_MAPPING, shred_document, shred_xml

# A made-up replay: a play whose effect block creates a token, then an offer and its answer.
REPLAY = """<Replay><Game id="g" ts="2026-01-01T00:00:00Z"><MetaData><Tag name="X" value="1"/></MetaData>
<GameEntity entity="1"><Tag name="TURN" value="1"/></GameEntity>
<Block entity="10" card="CARD_A" type="PLAY">
  <Block entity="10" card="CARD_A" type="POWER">
    <FullEntity entity="30" card="TOKEN &amp; CO"><Tag name="ZONE" value="PLAY"/></FullEntity>
  </Block>
  <Unknown entity="99"/>
</Block>
<Choices entity="3" choice="1" choice_type="GENERAL" source="40"><Choice entity="41"/><Choice entity="42"/></Choices>
<SendChoices choice="1" entity="3"><Choice entity="42"/></SendChoices>
</Game><Game><GameEntity entity="1"/></Game></Replay>"""


def test_shred_document_keeps_order_and_nesting():
    rows = [r for r in shred_document("doc", REPLAY, DEFAULT_MAPPING) if r["game_id"] == "g"]
    assert [(r["seq"], r["kind"], r["entity_id"]) for r in rows] == [
        (1, "CREATE_GAME", 1),
        (2, "BLOCK_START", 10),
        (3, "BLOCK_START", 10),
        (4, "FULL_ENTITY", 30),
        (5, "BLOCK_END", None),
        (6, "BLOCK_END", None),
        (7, "CHOICES", 3),
        (8, "SEND_CHOICES", 3),
    ]
    assert rows[3]["card_id"] == "TOKEN & CO" and rows[3]["tags"] == [{"tag": "ZONE", "value": "PLAY"}]
    assert rows[1]["block_type"] == "PLAY" and rows[2]["block_type"] == "POWER"
    assert (rows[6]["choice_id"], rows[6]["choice_type"], rows[6]["source_entity_id"], rows[6]["options"]) == (1, "GENERAL", 40, [41, 42])
    assert rows[7]["options"] == [42]


def test_shred_xml_on_spark_skips_broken_documents(spark):
    packed = gzip.compress(REPLAY.encode())
    bodies = [REPLAY.encode(), packed, packed[:-20], b"<Replay><Game>"]
    docs = spark.createDataFrame([("x", f"{i}.xml", b) for i, b in enumerate(bodies)], "location string, object_key string, body binary")
    got = {(r.game_id, r["count"]) for r in shred_xml(docs).groupBy("game_id").count().collect()}
    # The second game of each document has no id of its own.
    assert got == {("g", 16), ("x:0.xml#2", 1), ("x:1.xml#2", 1)}


def test_cut_off_gzip_is_corrupt(spark):
    body = gzip.compress(b"a log of some length " * 50)
    objects = spark.createDataFrame([("b", "whole", body), ("b", "cut", body[:-9]), ("b", "plain", b"text")], "location string, object_key string, body binary")
    listed = spark.createDataFrame([("ok", "b", p, p, datetime(2026, 1, 1), 1) for p in ("whole", "cut", "plain", "gone")], "status string, location string, path string, game_id string, listed_at timestamp, line_no long")
    got = {r.path: r.status for r in fetch_replay_objects(listed, objects).collect()}
    assert got == {"whole": "ok", "cut": "corrupt", "plain": "ok", "gone": "missing"}


def test_manifest_lines(spark):
    # Made-up manifest lines: JSON metadata, no metadata, broken JSON, blanks and junk.
    lines = [
        (1, '  local:logs/a.log:{"game_id": "g1", "friendly_player": 2, "batch": 3, "played_at": "2026-05-01T10:00:00"}  ', datetime(2026, 5, 2)),
        (2, "bucket-x:path/b.log.gz", datetime(2026, 5, 2)),
        (3, 'local:c.log:{"game_id": 7, "friendly_player": 3', datetime(2026, 5, 2)),
        (4, "   ", datetime(2026, 5, 2)),
        (5, "junk", datetime(2026, 5, 2)),
        (6, 'local:d.log:{"note": "a:b"}', datetime(2026, 5, 2)),
    ]
    got = {r["line_no"]: r for r in ingest_manifest(spark.createDataFrame(lines, MANIFEST_SCHEMA)).collect()}
    assert sorted(got) == [1, 2, 3, 5, 6]
    a = got[1]
    assert (a["location"], a["path"], a["status"], a["game_id"], a["friendly_player"], a["batch"]) == ("local", "logs/a.log", "ok", "g1", 2, 3)
    assert a["played_at"] == datetime(2026, 5, 1, 10, 0, 0)
    b = got[2]
    assert (b["location"], b["path"], b["metadata_json"], b["status"]) == ("bucket-x", "path/b.log.gz", "{}", "ok")
    import hashlib

    assert b["game_id"] == hashlib.sha256(b"bucket-x:path/b.log.gz").hexdigest()
    assert got[3]["status"] == "rejected" and got[3]["game_id"] is None and got[3]["path"] == "c.log"
    assert got[5]["status"] == "rejected" and got[5]["path"] is None
    assert got[6]["status"] == "ok" and got[6]["metadata_json"] == '{"note": "a:b"}'
