"""Web archives (WARC): pages as response, revisit and continuation records, and back."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, functions as F

from martlake.llm.storage import save

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
FILE_BYTES = 1 << 30
BATCH_BYTES = 16 << 20
MANIFEST = "path string, n_records long, n_bytes long"
FIELDS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
RECORDS = ", ".join(f"{c} string" for c in FIELDS) + ", origin_id string, segment long, total_bytes long, block binary"
CAPTURES = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, damage string"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def record(kind: str, record_id: str, fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own; fields without a value are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing: chunks with their sizes, and an empty one at the end."""
    parts = (payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES))
    return b"".join(chain(*((b"%x\r\n" % len(part), part, b"\r\n") for part in parts), [b"0\r\n\r\n"]))


def dechunked(body: bytes) -> bytes:
    """The payload of chunked transfer framing; chunk extensions and trailing fields are dropped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size, at = int(body[at:line].partition(b";")[0], 16), line + 2
        if not size:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError(f"no end of the chunk at byte {at}")
        parts.append(body[at:at + size])
        at += size + 2


def capture_records(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or the segments of a longer response."""
    fields = {"WARC-Date": date, "WARC-Target-URI": url and quote(url, safe="%:/?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha1:{digest}"}
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    if refers_to is not None:
        block = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode()
        yield record("revisit", record_id, fields | {"WARC-Refers-To": refers_to, "WARC-Profile": SAME_PAYLOAD, "Content-Type": "application/http; msgtype=response"}, block)
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    for number, cut in enumerate(cuts, 1):
        segment = {"WARC-Segment-Number": number} if len(cuts) > 1 else {}
        if number == len(cuts) > 1:
            segment["WARC-Segment-Total-Length"] = len(block)
        if number == 1:
            yield record("response", record_id, fields | segment | {"Content-Type": "application/http; msgtype=response"}, block[:segment_bytes])
        else:
            segment["WARC-Segment-Origin-ID"] = record_id
            yield record("continuation", f"{record_id[:-1]}:{number}>", {"WARC-Date": date} | segment, block[cut:cut + segment_bytes])


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) to compressed archives in ``folder``.

    Of pages with equal html of at least ``least_shared_bytes`` bytes, that with the smallest
    page_id is written whole and the others refer to it; a null page_id comes after all
    others, and rows that repeat the smallest one are whole as well. Null html is an empty
    page. Responses longer than ``segment_bytes`` go on in continuation records. ``folder`` is
    in storage that all machines share. Returns one row per file: ``path``, ``n_records`` and
    ``n_bytes``; files that a lost or repeated task has left there are in no row.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").cast("string"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_shared_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    # Written first, so that Spark knows its size when it picks the join.
    shared = save(shared.where("n > 1").select("sha1", "first_id"), "shared-payloads")
    long_enough = F.octet_length("payload") >= least_shared_bytes
    named = rows.join(shared, "sha1", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", "sha1",
        F.when(long_enough & ~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id").cast("string")).alias("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = (row for batch in batches for k in range(0, batch.num_rows, 256) for row in batch.slice(k, 256).to_pylist())
        while (first := next(left, None)) is not None:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            system, name = FileSystem.from_uri(path)
            n_records = n_bytes = 0
            with system.open_output_stream(name, compression=None) as sink:
                sink.write(record("warcinfo", f"<urn:uuid:{uuid.uuid4()}>", {"WARC-Date": date, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                for row in chain([first], left):
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    ids = [None if x is None else f"<urn:page:{digest}:{quote(x, safe='')}>" for x in (row["page_id"] or "", row["first_id"])]
                    for data in capture_records(ids[0], row["url"], row["payload"], digest, ids[1], date, segment_bytes):
                        sink.write(data)
                        n_records, n_bytes = n_records + 1, n_bytes + len(data)
                    if n_bytes >= FILE_BYTES:
                        break
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n_records, "n_bytes": n_bytes}], _arrow(MANIFEST))

    system, name = FileSystem.from_uri(folder)
    system.create_dir(name)
    return save(named.mapInArrow(write, MANIFEST), "archive-manifest")


def records_of(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an open, unpacked archive, each as its fields by lower-case name and its block."""
    while line := file.readline():
        fields = {}
        while line := line.strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode()] = value.strip().decode()
            line = file.readline()
        if fields:
            yield fields, file.read(int(fields["content-length"]))


def _records(files: DataFrame, segmented: bool) -> DataFrame:
    """The captures in the files: those in segments, or those that one record holds."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = FileSystem.from_uri(path)
            with system.open_input_stream(name, compression=None) as source, gzip.GzipFile(fileobj=source) as file:
                for fields, block in records_of(file):
                    get = fields.get
                    if get("warc-type") in ("response", "revisit", "resource", "continuation") and ("warc-segment-number" in fields) == segmented:
                        rows.append({"record_id": get("warc-record-id"), "record_type": get("warc-type"), "target_uri": get("warc-target-uri"),
                                     "refers_to": get("warc-refers-to"), "payload_digest": (get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                                     "origin_id": get("warc-segment-origin-id"), "segment": int(get("warc-segment-number", 1)),
                                     "total_bytes": int(get("warc-segment-total-length", -1)), "block": block})
                        held += len(block)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _arrow(RECORDS))
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _arrow(RECORDS))

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def reassembled(segments: DataFrame) -> DataFrame:
    """Captures put together from their segments, wherever those stand.

    Segments are grouped by their origin's record and ordered by number. ``damage`` tells of
    captures that lack a segment or don't have the length that their last segment states. A
    capture whose records are there several times is returned as often as its first one is.
    """
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in FIELDS if c != "record_id"]
    joined = segments.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *first, F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.max("total_bytes").alias("total_bytes"),
        F.greatest(F.lit(1), F.count_if(F.col("segment") == 1)).alias("copies"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    damage = (F.when(F.col("parts.segment") != F.sequence(F.lit(1).cast("long"), F.size("parts").cast("long")), "a segment is missing")
              .when(length != F.col("total_bytes"), "the segments don't have the stated length"))
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*FIELDS, F.col("parts.block").alias("blocks"), damage.alias("damage"))


def _decoded(row: dict) -> dict:
    blocks, damage, payload, size = row.pop("blocks"), row["damage"], None, None
    if damage is None:
        try:
            head, _, body = b"".join(blocks).partition(b"\r\n\r\n")
            if row["record_type"] == "revisit":
                size = int(m[1]) if (m := re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)) else None
            else:
                payload = dechunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if row["payload_digest"] not in (None, digest):
                    damage = "the payload doesn't have the stated digest"
                row["payload_digest"] = digest
        except ValueError as err:
            damage = f"chunked framing: {err}"
    return row | {"payload": payload, "payload_bytes": size, "damage": damage}


def read_archives(files: DataFrame) -> DataFrame:
    """Every page that the files (``path``) hold, one row each.

    Returns ``record_id``, ``record_type`` (response or revisit), ``target_uri``, ``refers_to``
    (the record that a revisit repeats), ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1), both of the full payload, and ``damage``, which is null
    for sound records. Long responses are put together from their segments first.
    """
    whole = _records(files, False).select(*FIELDS, F.array("block").alias("blocks"), F.lit(None).cast("string").alias("damage"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist([_decoded(r) for r in batch.slice(k, 256).to_pylist()], _arrow(CAPTURES))

    return whole.unionByName(reassembled(_records(files, True))).mapInArrow(decode, CAPTURES)


def page_id_of(record_id: str | Column, kind: str = "long") -> Column:
    """The page_id in the identifier of a record that ``write_archives`` wrote; null for pages without one."""
    value = F.url_decode(F.regexp_extract(record_id, r"^<urn:page:[^:]*:([^:>]+)", 1))
    return F.nullif(value, F.lit("")).cast(kind)
