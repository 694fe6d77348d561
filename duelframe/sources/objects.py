"""Fetch the stored log file of every listed game and decode it to text.

Objects come as one table or as files in folders, and are joined to the manifest on (location, key);
decompression runs on executors in an Arrow-batched UDF. A body is gunzipped
when it starts with the gzip magic bytes, whatever its location or suffix.
"""

from __future__ import annotations

import functools
import gzip
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_DECODED = T.StructType([T.StructField("status", T.StringType()), T.StructField("text", T.StringType())])


def decoded(body: bytes | None) -> tuple[str, str | None]:
    """A stored body's status (ok, corrupt or missing) and its text."""
    if body is None:
        return "missing", None
    raw = bytes(body)
    if raw[:2] == b"\x1f\x8b":
        try:
            d = zlib.decompressobj(16 + zlib.MAX_WBITS)
            out = d.decompress(raw) + d.flush()
            if not d.eof:
                return "corrupt", None
            # A second gzip member (concatenated streams) continues the same file.
            while d.unused_data:
                rest = d.unused_data
                d = zlib.decompressobj(16 + zlib.MAX_WBITS)
                out += d.decompress(rest) + d.flush()
                if not d.eof:
                    return "corrupt", None
            raw = out
        except (zlib.error, EOFError, gzip.BadGzipFile):
            return "corrupt", None
    try:
        return "ok", raw.decode("utf-8")
    except UnicodeDecodeError:
        return "corrupt", None


@pandas_udf(_DECODED)
def decode_body(body: pd.Series) -> pd.DataFrame:
    """Gunzip by magic bytes and decode UTF-8; status ok or corrupt (missing when no body)."""
    pairs = [decoded(b) for b in body]
    return pd.DataFrame({"status": [p[0] for p in pairs], "text": [p[1] for p in pairs]})


def listed_files(parsed_manifest: DataFrame) -> DataFrame:
    """One row per distinct listed (location, path), with the game id and recording player, if the manifest has it, of its latest ok line."""
    kept = [c for c in ("game_id", "friendly_player") if c in parsed_manifest.columns]
    ok = parsed_manifest.where(F.col("status") == "ok")
    latest = F.max_by(F.struct(*kept), F.struct("listed_at", "line_no"))
    return ok.groupBy("location", "path").agg(latest.alias("m")).select(*(f"m.{c}" for c in kept), "location", "path")


def fetch_files(listed: DataFrame, objects: DataFrame) -> DataFrame:
    """The rows of ``listed`` with the fetch ``status`` (ok, missing, corrupt) and the decoded ``text`` when ok."""
    stored = objects.select("location", F.col("object_key").alias("path"), "body")
    joined = listed.join(stored, ["location", "path"], "left")
    texts = joined.withColumn("d", decode_body(F.col("body")))
    return texts.select(
        *[F.col(c) for c in listed.columns],
        F.when(F.col("body").isNull(), F.lit("missing")).otherwise(F.col("d.status")).alias("status"),
        F.when(F.col("body").isNotNull() & (F.col("d.status") == "ok"), F.col("d.text")).alias("text"),
    )


def fetch_replay_objects(parsed_manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per distinct listed (location, path) with the game id of its latest listing,
    the fetch status (ok, missing, corrupt) and the decoded text when ok.

    ``objects`` is a table of stored bodies or the result of :func:`stored_files`.
    """
    return fetch_files(listed_files(parsed_manifest).drop("friendly_player"), objects)


def stored_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The files below the folder of each location, as rows of (location, object_key, body).

    ``folders`` maps a manifest location to the folder or bucket that holds its
    files, as an absolute path in any file system that Spark reads. A file's key
    is its path below that folder. Only Spark's tasks open the files. Spark passes
    over files of no bytes, so these count as missing.
    """
    parts = []
    for location, folder in folders.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        root = re.sub(_SCHEME, "", folder.rstrip("/") + "/")
        key = F.substring(F.regexp_replace("path", _SCHEME, ""), len(root) + 1, 1 << 30)
        parts.append(files.select(F.lit(location).alias("location"), key.alias("object_key"), F.col("content").alias("body")))
    return functools.reduce(DataFrame.unionAll, parts)
