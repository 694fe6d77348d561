"""From raw log files to the deck report: one file of each kind, all made up for the tests."""

import gzip
import os
from datetime import datetime

import pytest
from conftest import packet
from games import game_one, game_three, game_two

from duelframe.plans.rawlogs import deck_report_from_logs
from duelframe.sources.manifest import ingest_manifest
from duelframe.sources.objects import fetch_replay_objects, stored_files
from duelframe.sources.tables import MANIFEST_SCHEMA, OBJECT_SCHEMA


def log_text(rows):
    """Packets as the text of a log file."""
    lines = []
    for _, _, kind, entity, card, tags, block_type, choice, choice_type, source, options, _ in rows:
        fields = {"entity": entity, "card": card, "type": block_type, "choice": choice, "choice_type": choice_type, "source": source}
        fields["options"] = None if options is None else ",".join(map(str, options))
        known = [f"{k}={v}" for k, v in fields.items() if v is not None]
        lines.append(" ".join(["12:00:00.000001", kind, *known, *[f"{t['tag']}={t['value']}" for t in tags]]))
    return "\n".join(lines)


OTHER = [r if r[2] != "FULL_ENTITY" else (*r[:4], r[4] and r[4] + "_2", *r[5:]) for r in game_one()]
BODIES = {
    "good": log_text(game_one()).encode(),
    "same-game": gzip.compress(log_text(OTHER).encode()),
    "open-block": log_text(game_two()).encode(),
    "no-opponent": log_text([*game_three(), packet("g3", 3, "BLOCK_END")]).encode(),
    "cut": gzip.compress(log_text(game_one()).encode())[:-20],
    "not-text": b"\xff\xfe\x00",
    "unreadable": log_text(game_one()).encode() + b"\nwhat is this",
    "empty": b"",
}


@pytest.fixture(scope="module")
def manifest(spark):
    lines = [f'box:{name}:{{"game_id": "g1", "friendly_player": 1}}' for name in [*BODIES, "gone"]]
    lines += ['box:good:{"game_id": "g1", "friendly_player": 2}', "junk", 'box:good:{"game_id": "g1"']
    rows = [(i, line, datetime(2026, 3, 1)) for i, line in enumerate(lines)]
    return ingest_manifest(spark.createDataFrame(rows, MANIFEST_SCHEMA))


@pytest.fixture(scope="module")
def objects(spark):
    rows = [(name, "box", body, datetime(2026, 3, 1)) for name, body in BODIES.items()]
    return spark.createDataFrame(rows, OBJECT_SCHEMA).repartition(3)


def test_every_listed_file_is_accounted_for(spark, manifest, objects, tmp_path):
    files = {r.path: r for r in deck_report_from_logs(manifest, objects, str(tmp_path)).collect()}
    assert {path: (r.status, r.packets, r.reasons) for path, r in files.items()} == {
        "good": ("ok", 34, []),
        "same-game": ("ok", 34, []),
        "open-block": ("rejected", 6, ["orphan_response", "unbalanced_blocks"]),
        "no-opponent": ("rejected", 3, ["no_start", "unbalanced_blocks"]),
        "cut": ("corrupt", 0, []),
        "not-text": ("corrupt", 0, []),
        "unreadable": ("unparsed", 0, []),
        "empty": ("unparsed", 0, []),
        "gone": ("missing", 0, []),
    }
    report = ["friendly_player", "first_player", "hero1", "hero2", "outcome1", "outcome2", "turns", "fatigue1", "fatigue2", "deck1", "deck2"]
    assert [files["good"][c] for c in report] == [2, 2, "HERO_A", "HERO_B", "WON", "LOST", 2, 2, 0, ["CARD_A", "CARD_C"], []]
    # The other file of the same game keeps its own cards.
    assert [files["same-game"][c] for c in report[:4]] == [1, 2, "HERO_A_2", "HERO_B_2"]
    assert files["same-game"].deck1 == ["CARD_A", "CARD_C_2"]
    assert all(r[c] is None for r in files.values() if r.status != "ok" for c in report[1:])
    assert {r.path for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} == {"open-block", "no-opponent"}
    assert spark.read.parquet(f"{tmp_path}/packets").groupBy("path").count().count() == 4
    assert len(spark.read.text(f"{tmp_path}/report", recursiveFileLookup=True).collect()) == 2


def test_strict_mode_fails_on_a_bad_file(manifest, objects, tmp_path):
    with pytest.raises(Exception, match="log file box:gone is missing"):
        deck_report_from_logs(manifest.where("path in ('good', 'gone')"), objects, str(tmp_path / "a"), strict=True)
    listed = manifest.where("path = 'good'")
    assert deck_report_from_logs(listed, objects, str(tmp_path / "b"), strict=True).count() == 1


def test_files_in_folders_give_the_same_rows_as_stored_bodies(spark, manifest, objects, tmp_path):
    os.makedirs(tmp_path / "box")
    for name, body in BODIES.items():
        (tmp_path / "box" / name).write_bytes(body)
    found = fetch_replay_objects(manifest, stored_files(spark, {"box": f"file://{tmp_path}/box/"}))
    wanted = fetch_replay_objects(manifest, objects.where("length(body) > 0"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
