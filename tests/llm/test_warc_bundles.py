"""Archives of web pages: what is written comes back, whole or page by page."""

from __future__ import annotations

import hashlib
import io
from base64 import b32encode

import pytest
from zstandard import ZstdDecompressor

from grantlake.llm import warc_bundles as warc

SCHEMA = "page_id long, url string, html string, _turn int, record_type string"

# Made up for the tests: shared, empty and missing pages, repeated rows, odd addresses and a page longer than a frame.
SHARED = "<p>shared ☃</p>\r\n\r\nWARC/1.1\r\n"
PAGES = [
    (1, "http://a.example/1", SHARED),
    (2, "http://a.example/two words\r\nX: y", SHARED),
    (3, None, SHARED),
    (4, "http://a.example/4", None),
    (5, "http://a.example/é", ""),
    (6, "http://a.example/6", "only here"),
    (7, "http://a.example/7", "long page " * 3000),
    (8, "http://a.example/8", "twice"),
    (8, "http://a.example/8", "twice"),
    (None, "http://a.example/x", "twice"),
    (None, "http://a.example/y", "without id"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, 1, "r") for p in PAGES], SCHEMA).repartition(2)


def digest(html):
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_records_come_back(spark, pages, tmp_path):
    rows = warc.archived_pages(pages, str(tmp_path / "a")).drop("url").collect()
    holder = {SHARED: 3, "": 5, "twice": 8}
    expected = []
    for page, _, html in PAGES:
        to = holder.get(html or "")
        to = None if to == page else to
        expected.append((page, len((html or "").encode()), digest(html), "revisit" if to else "response", to))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert warc.archived_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_short_payloads_can_be_left_alone(pages, tmp_path):
    warc.write_archive(pages, str(tmp_path / "a"), revisit_from=6)
    again = warc.read_archive(pages.sparkSession, str(tmp_path / "a")).filter("record_type = 'revisit'")
    assert sorted(r["record_id"] for r in again.collect()) == ["1", "2"]


def test_single_pages_are_read_through_the_index(spark, pages, tmp_path):
    folder = str(tmp_path / "a")
    warc.write_archive(pages, folder, frame_bytes=2000)
    index = warc.archive_index(spark, folder).collect()
    assert len({(r["file"], r["frame_at"]) for r in index}) > 2
    wanted = spark.createDataFrame([(1,), (4,), (7,), (99,), (7,)], "record_id long")
    found = {r["record_id"]: bytes(r["payload"]).decode() for r in warc.read_payloads(wanted, folder).collect()}
    assert found == {"1": SHARED, "4": "", "7": "long page " * 3000}


def test_files_are_plain_compressed_archives(pages, tmp_path):
    warc.write_archive(pages.coalesce(1), str(tmp_path / "a"), frame_bytes=500)
    (file,) = (tmp_path / "a").glob("*.warc.zst")
    whole = ZstdDecompressor().stream_reader(io.BytesIO(file.read_bytes()), read_across_frames=True).read()
    assert whole.count(b"WARC-Type: ") == len(PAGES) and whole.startswith(b"WARC/1.1\r\n")
    with file.open("rb") as source:
        frames = warc.seek_table(source, file.stat().st_size)
        assert b"".join(warc.read_frame(source, at, size) for at, size in frames) == whole


def test_damage_is_noticed():
    record = warc.format_record("1", None, b"text", digest("text"), None, "2024-01-01T00:00:00Z")
    assert warc._checked_row(*next(warc.parse_records(record)))[0] == "1"
    with pytest.raises(warc.DamagedRecord):
        warc._checked_row(*next(warc.parse_records(record.replace(b"text\r\n\r\n", b"tex.\r\n\r\n"))))
