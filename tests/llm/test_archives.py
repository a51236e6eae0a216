import gzip
import io

import pytest
from pyspark.sql import functions as F

from martlake.llm import archives

PAGES = "page_id long, url string, html string, payload string"
HTML = [None, "", "<p>é</p>", "x" * 5000, "same", "same", "same", "\r\n" * 700, "0\r\n\r\n", "<p>é</p>"]


@pytest.fixture
def pages(spark):
    rows = [(k, None if k == 2 else f"http://a.b/{k}\r\nx: é", h, "clash") for k, h in enumerate(HTML)]
    return spark.createDataFrame([*rows, (4, "u", "same", "clash"), (None, "u", "same", "clash"), (3, "u", "x" * 5000, "")], PAGES)


def captures(found):
    rows = found.select("*", archives.page_id_of("record_id").alias("page_id"), archives.page_id_of("refers_to").alias("first")).collect()
    return sorted(((r.page_id, r.record_type, r.first, r.payload_bytes, r.payload and bytes(r.payload).decode()) for r in rows), key=str)


def test_archives_give_back_every_page(pages, tmp_path):
    files = archives.write_archives(pages.repartition(3), str(tmp_path), segment_bytes=300)
    found = archives.read_archives(files)
    assert found.where("damage is not null").count() == 0
    first = {"": 0, "<p>é</p>": 2, "same": 4}
    want = []
    for r in pages.collect():
        html = r.html or ""
        start = first.get(html, r.page_id)
        whole = start == r.page_id
        want.append((r.page_id, "response" if whole else "revisit", None if whole else start, len(html.encode()), html if whole and html else (b"" if whole else None)))
    assert captures(found) == sorted(want, key=str)


def test_small_payloads_can_be_kept_whole(pages, tmp_path):
    found = archives.read_archives(archives.write_archives(pages, str(tmp_path), least_shared_bytes=5))
    assert {r.first for r in found.select(archives.page_id_of("refers_to").alias("first")).collect()} == {None, 2}


def test_records_are_standard_ones(pages, tmp_path):
    files = archives.write_archives(pages.where("page_id = 3").limit(1), str(tmp_path), segment_bytes=2000).collect()
    data = open(files[0].path, "rb").read()
    assert len(data) > files[0].n_bytes and data.count(b"\x1f\x8b\x08") >= files[0].n_records + 1
    records = list(archives.records_of(io.BytesIO(gzip.decompress(data))))
    assert [f["warc-type"] for f, _ in records] == ["warcinfo", "response", "continuation", "continuation"]
    assert [f.get("warc-segment-number") for f, _ in records] == [None, "1", "2", "3"]
    assert int(records[3][0]["warc-segment-total-length"]) == sum(len(b) for _, b in records[1:])
    assert {f["warc-segment-origin-id"] for f, _ in records[2:]} == {records[1][0]["warc-record-id"]}


def test_damaged_captures_are_told(spark):
    whole = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + archives.chunked(b"z" * 20)
    parts = [whole[:30], whole[30:50], whole[50:]]
    rows = []
    for name, kept, total in (("good", (1, 2, 3), len(whole)), ("gap", (1, 3), len(whole)), ("short", (1, 2, 3), 9), ("headless", (2, 3), len(whole)), ("open", (1, 2), 50)):
        for k in kept:
            rows.append((name if k == 1 else f"{name}-{k}", "response" if k == 1 else "continuation", None, None, None, None if k == 1 else name, k,
                         total if k == kept[-1] else -1, parts[k - 1]))
    found = archives.reassembled(spark.createDataFrame(rows, archives.RECORDS).repartition(4))
    damage = {r.record_id: r.damage for r in found.collect()}
    assert damage == {"good": None, "gap": "a segment is missing", "short": "the segments don't have the stated length",
                      "headless": "a segment is missing", "open": None}
    decoded = {r["record_id"]: archives._decoded(r.asDict()) for r in found.collect()}
    assert decoded["good"]["payload"] == b"z" * 20 and decoded["open"]["payload"] is None and "chunked framing" in decoded["open"]["damage"]


def test_chunked_framing_round_trip_and_extensions():
    for payload in (b"", b"a", b"0\r\n\r\n" * 5000):
        assert archives.dechunked(archives.chunked(payload)) == payload
    assert archives.dechunked(b"3;name=x\r\nabc\r\n0\r\nField: y\r\n\r\n") == b"abc"


def test_no_pages_give_no_archives(pages, tmp_path):
    files = archives.write_archives(pages.where(F.lit(False)), str(tmp_path))
    assert files.count() == 0 and archives.read_archives(files).count() == 0
