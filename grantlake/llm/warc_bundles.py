"""Web pages in WARC files that can be read from the middle.

Records are grouped into frames of about a megabyte, each compressed with
Zstandard by itself, and every file ends with a table of its frames, in the
published seekable format. A file is still plain ``.warc.zst`` to any other
reader. An index table beside the files tells for each record its file, where its
frame starts there, and its place inside the frame, so single pages are read by
decompressing one frame each.

A payload that several pages share is kept once: the page with the largest id holds
it, the others are ``revisit`` records that name that page.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import accumulate
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.common import materialize

#: Bytes of records in a frame, before compression; a longer record has a frame of its own.
FRAME = 1 << 20

#: Marks of the seekable format: a frame that readers skip, and the end of its table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id string, refers_to string, file string, frame_at bigint, frame_size bigint, offset bigint, length bigint"
RECORDS = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint"


# ---- records ----------------------------------------------------------------------------------


def record_uri(record_id: str) -> str:
    return f"<urn:page:{quote(record_id, safe='')}>"


def _id_of(uri: str | None) -> str | None:
    return unquote(uri[len("<urn:page:") : -1]) or None if uri else None


def format_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_uri(record_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Payload-Length", len(payload)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if refers_to is not None:
        fields[1:1] = [("WARC-Refers-To", record_uri(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of the records in ``frame``, in order."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        lines = frame[at : body - 4].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        at = body + int(fields["Content-Length"]) + 4
        yield fields, frame[frame.index(b"\r\n\r\n", body) + 4 : at - 4]


class DamagedRecord(ValueError):
    """A payload that does not have the digest written beside it."""


def _checked_row(fields: dict[str, str], payload: bytes) -> tuple:
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise DamagedRecord(fields["WARC-Record-ID"])
    return (
        _id_of(fields["WARC-Record-ID"]), fields["WARC-Type"], _id_of(fields.get("WARC-Refers-To")),
        fields["WARC-Target-URI"], digest, int(fields["X-Payload-Length"]),
    )


# ---- files ------------------------------------------------------------------------------------


class BundleWriter:
    """Writes records into one file; ``places`` are the index rows of the frames already written."""

    def __init__(self, file: str, frame_bytes: int):
        from zstandard import ZstdCompressor

        system, path = fs.FileSystem.from_uri(file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(path, compression=None)  # frames come compressed
        self._compress = ZstdCompressor().compress
        self.file, self.frame_bytes = file, frame_bytes
        self._frame, self._waiting, self._at, self._sizes = bytearray(), [], 0, []
        self.places: list[tuple] = []

    def add(self, record_id: str, refers_to: str | None, record: bytes) -> None:
        if self._frame and len(self._frame) + len(record) > self.frame_bytes:
            self._end_frame()
        self._waiting.append((record_id, refers_to, len(self._frame), len(record)))
        self._frame += record

    def _end_frame(self) -> None:
        packed = self._compress(bytes(self._frame))
        self._out.write(packed)
        self.places += [(i, to, self.file, self._at, len(packed), at, size) for i, to, at, size in self._waiting]
        self._sizes.append((len(packed), len(self._frame)))
        self._at += len(packed)
        self._frame, self._waiting = bytearray(), []

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        table += struct.pack("<IBI", len(self._sizes), 0, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self._out.close()


def seek_table(source, size: int) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the table at the end of an open file."""
    source.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", source.read(9))
    if mark != SEEKABLE:
        raise ValueError("the file does not end with a table of frames")
    source.seek(size - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", source.read(8 * count))[::2]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_frame(source, at: int, size: int) -> bytes:
    from zstandard import ZstdDecompressor

    source.seek(at)
    return ZstdDecompressor().decompress(source.read(size))


# ---- tables -----------------------------------------------------------------------------------


def with_holders(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """(page_id, url, html, digest, refers_to): what each page's record holds or refers to.

    Only payloads that occur more than once are looked up, in a written table, so
    Spark sends it to all tasks if it is small and splits a payload shared by
    very many pages if it is not.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    long = digested.filter(F.octet_length(payload) >= revisit_from)
    shared = long.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    shared = materialize(shared.filter("pages > 1 AND holder IS NOT NULL").drop("pages"), "shared-payloads")
    return digested.join(shared, "digest", "left").withColumn(
        "refers_to", F.expr("CASE WHEN page_id < holder OR page_id IS NULL THEN holder END")
    ).drop("holder")


def write_archive(pages: DataFrame, folder: str, frame_bytes: int = FRAME, revisit_from: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with the
    largest id is a response, the others are revisits; a row that repeats that
    largest id is a response too. A null html is an empty payload, a null url is
    written as ``about:blank``, a null id reads back as null. An empty table gives
    an empty index and no files. Other columns are ignored.

    Each task writes a file of its own. If a task is run again, only the file of
    the run that ended is in the index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for b in batches:
            for page, url, html, digest, holder in b.itertuples(index=False):
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                payload = (html or "").encode("utf-8", "surrogatepass")
                digest = b32encode(bytes.fromhex(digest)).decode()
                bundle.add(page or "", holder, format_record(page or "", url, payload, digest, holder, date))
            if bundle and bundle.places:
                yield pd.DataFrame(bundle.places)
                bundle.places = []
        if bundle:
            bundle.close()
            yield pd.DataFrame(bundle.places)

    rows = with_holders(pages, revisit_from).selectExpr(
        "CAST(page_id AS STRING)", "url", "html", "digest", "CAST(refers_to AS STRING)"
    )
    rows.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archive, checked against their digests, without the payloads.

    Every file is read by one task, frame by frame.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file in b["file"]:
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    for at, size in seek_table(source, source.size()):
                        yield pd.DataFrame([_checked_row(*r) for r in parse_records(read_frame(source, at, size))])

    files = materialize(archive_index(spark, folder).select("file").distinct(), "archive-files")
    return files.repartition(max(1, files.count())).mapInPandas(records, RECORDS)


def read_payloads(wanted: DataFrame, folder: str) -> DataFrame:
    """(record_id, payload) for the ids in ``wanted`` that the archive holds, revisits included.

    Only the frames that hold these payloads are read. Of records that share an
    id, one is returned.
    """

    def payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = at_hand = frame = source = None
        for b in batches:
            found = []
            for record, file, at, size, offset, length in b.itertuples(index=False):
                if file != opened:
                    system, path = fs.FileSystem.from_uri(file)
                    opened, source = file, system.open_input_file(path)
                if (file, at) != at_hand:
                    at_hand, frame = (file, at), read_frame(source, at, size)
                found.append((record, next(parse_records(frame[offset : offset + length]))[1]))
            yield pd.DataFrame(found, columns=["record_id", "payload"])

    index = archive_index(wanted.sparkSession, folder)
    ids = wanted.select(F.col("record_id").cast("string")).distinct()
    asked = index.join(ids, "record_id").select("record_id", F.coalesce("refers_to", "record_id").alias("holder"))
    asked = asked.dropDuplicates(["record_id"])
    places = index.filter("refers_to IS NULL").drop("refers_to").withColumnRenamed("record_id", "holder")
    rows = asked.join(places.dropDuplicates(["holder"]), "holder").drop("holder")
    in_order = rows.repartition("file", "frame_at").sortWithinPartitions("file", "frame_at", "offset")
    return in_order.mapInPandas(payloads, "record_id string, payload binary")


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to an archive under ``folder`` and return its records as read back from the files."""
    write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archive(pages.sparkSession, folder).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url",
    )
