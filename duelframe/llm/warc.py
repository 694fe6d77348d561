"""Web archives: pages written as WARC records, and a sequential reader that checks them."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import fresh_folder, stored
from duelframe.llm.files import create, read

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:record:"
CHUNK = 1 << 16


@dataclass
class Record:
    """One archived record: its named fields and its block."""

    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record: Record) -> bytes:
    """A record as a gzip member of its own."""
    fields = "".join(f"{k}: {v}\r\n" for k, v in record.fields.items())
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(record.block)}\r\n\r\n".encode()
    return packer.compress(head) + packer.compress(record.block) + packer.compress(b"\r\n\r\n") + packer.flush()


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, holding one record at a time.

    Each gzip member is inflated piece by piece and framed by its
    Content-Length. A member that is cut off, holds less or more than its
    record, or lacks the version line is an error.
    """
    data, number = source.read(CHUNK), 0
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else source.read(CHUNK)
            if not data and not member.eof:
                raise ValueError(f"record {number} is cut off")
        data = data or source.read(CHUNK)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.pop("Content-Length", "-1"))
        if not version.startswith("WARC/") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {number} is not framed by its length")
        yield Record(fields, rest[:length])
        number += 1


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> Record:
    """The record of a fetched page: a response, or a revisit of the page that had the same payload first.

    A revisit keeps the HTTP head only, whose Content-Length still tells the payload's size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    block = http + payload if refers_to is None else http
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
    }
    return Record(fields, block)


def first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of every page whose payload an earlier page_id has too; shorter payloads are left out.

    Only digests travel: the first page of each digest is a partial
    aggregate, so a payload that a third of all pages share is one row per task.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.unhex(F.sha1(payload)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return digests.join(first, "digest").where(F.col("page_id") > F.col("refers_to")).select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z", file_bytes: int = 1 << 28) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) and returns the paths of the archives.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is archived in full and the others revisit it.
    Each task writes archives of its own, of about ``file_bytes`` at most.

    A null html is an empty payload, a null url leaves the field out, pages
    without an id are archived in full, and rows that repeat a page_id become
    records of the same kind. No rows give no archives. Other columns are ignored.
    """
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    repeats = stored(first_copies(pages, least_bytes), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, paths, out, size = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}", [], None, 0
        for batch in batches:
            html = batch.column("html").cast(pa.large_binary())
            for page, url, payload, refers_to in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), html.to_pylist(), batch.column("refers_to").to_pylist()):
                if out is None:
                    paths.append(f"{folder}/{name}-{len(paths):04d}.warc.gz")
                    out, size = create(paths[-1]), 0
                data = record_bytes(page_record(page, url, payload or b"", refers_to, date))
                out.write(data)
                size += len(data)
                if size >= file_bytes:
                    out = out.close()
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    marked = pages.select("page_id", "url", "html").join(repeats, "page_id", "left")
    return stored(marked.mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives (path), each archive read from start to end by one task.

    payload_bytes and payload_digest speak of the page's full payload, also
    for revisits, whose ``payload`` is null. ``verified`` tells whether the
    record's block, and a response's payload, have the digests it states.
    ``payloads=False`` leaves the payloads out.
    """

    def rows(path: str) -> Iterator[dict]:
        with read(path) as source:
            for record in read_records(source):
                fields = record.fields
                http, _, payload = record.block.partition(b"\r\n\r\n")
                full = fields["WARC-Type"] == "response"
                stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                number = lambda field: int(found) if (found := fields.get(field, "").strip("<>").removeprefix(ID)) else None
                yield {
                    "page_id": number("WARC-Record-ID"),
                    "url": fields.get("WARC-Target-URI"),
                    "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                    "payload_digest": stated,
                    "record_type": fields["WARC-Type"],
                    "refers_to": number("WARC-Refers-To"),
                    "verified": fields["WARC-Block-Digest"] == f"sha1:{payload_digest(record.block)}" and (not full or stated == payload_digest(payload)),
                    "payload": payload if full and payloads else None,
                }

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("verified", pa.bool_()), ("payload", pa.binary())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = archives.repartition(max(1, archives.count()))
    return files.mapInArrow(load, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, verified boolean, payload binary")
