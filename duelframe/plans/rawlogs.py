"""From a manifest of raw log files to the deck report in one job, with every listed file accounted for.

Each file is judged by its own packets. Two files may claim the same game, so
all per-game work is keyed by the file (``location:path``) instead of the game
id; a bad file costs no other file its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import stored, stored_by
from duelframe.operators.gamelog import game_facts, packet_state
from duelframe.operators.quality import with_reasons
from duelframe.sources.objects import fetch_files, listed_files
from duelframe.sources.reports import write_report
from duelframe.sources.textlogs import file_packets

FILE = ["location", "path"]
REPORT = ["first_player", "hero1", "hero2", "outcome1", "outcome2", "turns", "fatigue1", "fatigue2", "deck1", "deck2"]


def file_key() -> F.Column:
    """One text per file; a location never holds a colon, so no two files share it."""
    return F.concat("location", F.lit(":"), "path")


def judged_files(files: DataFrame, packets: DataFrame) -> DataFrame:
    """Every row of ``files`` with its final status, the rules its packets break, their number and the deck report's columns.

    ``files`` has location, path and the fetch status; ``packets`` are those of
    :func:`file_packets` with ``game_id`` replaced by :func:`file_key`. Status
    'unparsed' marks a fetched file without packets, 'rejected' one whose
    packets break a rule; the report's columns are null unless it is 'ok'.
    """
    facts = with_reasons(game_facts(packet_state(packets, deduplicated=True)), packets)
    found = facts.select(F.col("game_id").alias("_file"), "reasons", "packets", *REPORT)
    joined = files.withColumn("_file", file_key()).join(found, "_file", "left")
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("packets").isNull(), "unparsed")
        .when(F.size("reasons") > 0, "rejected")
        .otherwise("ok")
    )
    judged = joined.withColumn("status", status)
    return judged.select(
        *files.columns,
        F.array_sort(F.coalesce("reasons", F.array().cast("array<string>"))).alias("reasons"),
        F.coalesce("packets", F.lit(0)).cast("long").alias("packets"),
        *[F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in REPORT],
    )


def refuse_bad_files(judged: DataFrame) -> DataFrame:
    """``judged``, failing the job that reads it at the first file whose status isn't 'ok'."""
    told = F.concat_ws(" ", F.lit("log file"), file_key(), F.lit("is"), "status", F.array_join("reasons", ", "))
    return judged.where(F.when(F.col("status") == "ok", True).otherwise(F.raise_error(told).cast("boolean")))


def deck_report_from_logs(parsed_manifest: DataFrame, objects: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """The deck report of every listed file, written below ``folder`` and returned.

    Writes ``packets`` (the packet table, with each packet's file), ``rejected``
    (files whose packets break a rule, with the rules), ``report`` (the good
    games as CSV) and ``files`` (the returned rows: one per listed file, bad
    ones included). With ``strict`` the first bad file fails the job instead.
    """
    spark = parsed_manifest.sparkSession
    fetched = stored(fetch_files(listed_files(parsed_manifest), objects), "fetched")
    packets = file_packets(fetched).withColumn("logged_at", F.lit(None).cast("timestamp")).withColumn("file", file_key())
    packets = stored_by(packets, "file", "seq", f"{folder}/packets")
    judged = judged_files(fetched.drop("text"), packets.drop("game_id", *FILE).withColumnRenamed("file", "game_id"))
    judged = refuse_bad_files(judged) if strict else judged
    judged.write.parquet(f"{folder}/files")
    files = spark.read.schema(judged.schema).parquet(f"{folder}/files")
    files.where("status = 'rejected'").select("game_id", *FILE, "reasons").write.parquet(f"{folder}/rejected")
    report = ["game_id", "first_player", "friendly_player", *REPORT[1:]]
    write_report(files.where("status = 'ok'").select(*report), f"{folder}/report")
    return files
