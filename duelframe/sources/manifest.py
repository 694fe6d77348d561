"""Manifest lines: ``location:path`` or ``location:path:{json}``.

Each line names one stored log; the optional JSON carries the game id, the
recording ("friendly") player, when it was played and its batch. Lines are
validated, never dropped silently: bad ones come back with status 'rejected'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WS_EDGES = r"^\s+|\s+$"
_HAS_ZONE = r"(Z|z|[+-]\d\d:?\d\d)$"


def _json_type(variant: F.Column, path: str) -> F.Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def ingest_manifest(manifest: DataFrame) -> DataFrame:
    """Parse every non-blank manifest line and assign each listed game its id.

    A game id comes from the metadata when it is a JSON string, else it is the
    SHA-256 of ``location:path``, so that reruns and retries agree.
    """
    text = F.regexp_replace(F.col("line"), _WS_EDGES, "")
    lines = manifest.select("line_no", "listed_at", text.alias("text")).where(F.col("text") != "")
    first = F.locate(":", F.col("text"))
    rest = F.when(first > 0, F.substring(F.col("text"), first + 1, 1 << 30))
    second = F.locate(":", rest)
    parts = lines.select(
        "line_no",
        "listed_at",
        F.when(first > 0, F.substring(F.col("text"), 1, first - 1)).otherwise(F.col("text")).alias("location"),
        F.when(second > 0, F.substring(rest, 1, second - 1)).otherwise(rest).alias("path"),
        F.when(first == 0, F.lit(None))
        .when(second > 0, F.substring(rest, second + 1, 1 << 30))
        .otherwise(F.lit("{}"))
        .alias("meta_text"),
        (first > 0).alias("has_colon"),
    )
    meta = F.try_parse_json(F.col("meta_text"))
    parsed = parts.withColumn("meta", meta)
    is_object = F.coalesce(F.schema_of_variant(F.col("meta")).startswith("OBJECT"), F.lit(False))
    ok = F.col("has_colon") & is_object
    gid_is_text = _json_type(F.col("meta"), "$.game_id") == "STRING"
    fp_type = _json_type(F.col("meta"), "$.friendly_player")
    fp = F.try_variant_get(F.col("meta"), "$.friendly_player", "int")
    played_text = F.when(
        _json_type(F.col("meta"), "$.played_at") == "STRING",
        F.try_variant_get(F.col("meta"), "$.played_at", "string"),
    )
    played = F.when(
        played_text.rlike(_HAS_ZONE), F.col("played_text").try_cast("timestamp")
    ).otherwise(F.concat(F.col("played_text"), F.lit("Z")).try_cast("timestamp"))
    batch_type = _json_type(F.col("meta"), "$.batch")
    out = parsed.withColumn("ok", ok).withColumn("played_text", played_text)
    return out.select(
        "line_no",
        "location",
        "path",
        F.when(F.col("ok"), F.col("meta_text")).alias("metadata_json"),
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(
            F.col("ok"),
            F.when(gid_is_text, F.try_variant_get(F.col("meta"), "$.game_id", "string")).otherwise(
                F.sha2(F.concat_ws(":", F.col("location"), F.col("path")), 256)
            ),
        ).alias("game_id"),
        F.when(F.col("ok") & fp_type.startswith("BIGINT") & fp.isin(1, 2), fp).cast("int").alias("friendly_player"),
        F.when(F.col("ok"), played).alias("played_at"),
        F.when(F.col("ok") & batch_type.startswith("BIGINT"), F.try_variant_get(F.col("meta"), "$.batch", "int"))
        .cast("int")
        .alias("batch"),
        "listed_at",
    )


def latest_listing(parsed_manifest: DataFrame) -> DataFrame:
    """Per game id, the ok manifest line listed last (greatest listed_at, then line_no)."""
    ok = parsed_manifest.where(F.col("status") == "ok")
    order = F.struct("listed_at", "line_no")
    return ok.groupBy("game_id").agg(
        F.max_by(F.struct("friendly_player", "batch", "played_at", "location", "path"), order).alias("m")
    ).select("game_id", "m.friendly_player", "m.batch", "m.played_at", "m.location", "m.path")


def write_manifest(parsed_manifest: DataFrame, path: str) -> None:
    """Write the parsed manifest table, rejected lines included with their status."""
    parsed_manifest.write.partitionBy("status").parquet(path)
