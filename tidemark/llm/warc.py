"""Web archives: writing pages as WARC records and reading them back.

Pages are stored as HTTP responses in chunked transfer framing.  A response
longer than a segment is spread over continuation records, which may lie in
other archives; reading groups them by the record they continue, orders them by
segment number, checks the total length and undoes the framing.  Pages whose
payload another page holds already are stored as revisits.

Spark's text writer stores the records: the blank lines that end a WARC record
are its line separator, so the archives are plain WARC/1.1 under gzip.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32decode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 32_768         # bytes of an HTTP response in one record
CHUNK = 8_192            # bytes of a transfer chunk
RECORDS = 2_000          # in one archive: at most 64 MiB, read as one row
REVISIT_FROM = 1_000     # shorter payloads are always stored

PAGES = ("response", "revisit", "continuation")
_END = b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``pages (page_id, url, html)`` as gzipped archives at ``path``.

    Of pages with equal payloads of at least ``REVISIT_FROM`` bytes, the one with
    the largest ``page_id`` is a response and the others revisit it; rows that repeat that
    id are responses too.  A null ``html`` is an empty payload, a null ``url``
    an empty target, and a page without an id is a response or a revisit
    like any other.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url",
                        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    kept = rows.where(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest") \
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies")) \
        .where("copies > 1 and kept_id is not null").drop("copies")
    rows.join(kept, "digest", "left").select("row", "page_id", "url", "payload", "digest", "kept_id") \
        .mapInArrow(_records(date), "record binary") \
        .select(F.col("record").cast("string")) \
        .write.option("lineSep", _END.decode()).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS).text(path)


def _records(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row, page, url, payload, digest, kept in zip(*(c.to_pylist() for c in batch.columns)):
                for record in _page_records(row, page, url, payload, digest, kept, date):
                    out.append(record)
                    size += len(record)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
    return run


def _page_records(row: int, page: int | None, url: str | None, payload: bytes, digest: str,
                  kept: int | None, date: str) -> Iterator[bytes]:
    name = f"urn:page:{'' if page is None else page}:{row}"
    target = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url or "")
    about = {"WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
             "Content-Type": "application/http;msgtype=response"}
    if kept is not None and page != kept:
        yield _record("revisit", name, about | {
            "WARC-Refers-To": f"<urn:page:{kept}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
            b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + _END)
        return
    chunks = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
        b"Transfer-Encoding: chunked" + _END \
        + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + _END
    if len(block) <= SEGMENT:
        yield _record("response", name, about, block)
        return
    last = (len(block) - 1) // SEGMENT
    for i in range(last + 1):
        part = {"WARC-Segment-Number": str(i + 1)}
        if i:
            part["WARC-Segment-Origin-ID"] = f"<{name}>"
        if i == last:
            part["WARC-Segment-Total-Length"] = str(len(block))
        yield _record("continuation" if i else "response", name + (f":{i + 1}" if i else ""),
                      (about if i == 0 else {"WARC-Date": date}) | part,
                      block[i * SEGMENT:(i + 1) * SEGMENT])


def _record(kind: str, name: str, fields: dict[str, str], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>"} | fields \
        | {"Content-Length": str(len(block))}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() \
        + b"\r\n" + block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives at ``path``: ``record_id``, ``url``,
    ``record_type`` (``response`` or ``revisit``), ``refers_to`` (record id),
    ``payload`` (null for a revisit), ``payload_bytes`` (null for a revisit that doesn't
    state it) and ``payload_digest``.  Archives may be compressed as a whole, record by record
    or not at all.  Records that hold no page, such as requests and metadata, are passed over.

    A response whose segments are missing or don't add up to the stated length,
    or whose framing or digest is wrong, fails the job.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _parse, "record_id string, url string, record_type string, refers_to string, digest string, "
        "segment int, origin string, total long, block binary")
    single = records.where("segment is null").select(
        "record_id", "url", "record_type", "refers_to", "digest", F.lit(None).cast("long").alias("total"),
        F.array("block").alias("blocks"))
    parts = records.where("segment is not null").groupBy("origin").agg(
        *[F.max(c).alias(c) for c in ("url", "refers_to", "digest", "total")],
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    joined = parts.select(
        F.col("origin").alias("record_id"), "url", F.lit("response").alias("record_type"),
        "refers_to", "digest", F.coalesce("total", F.lit(-1)).alias("total"),
        F.col("parts.block").alias("blocks"))
    return single.union(joined).mapInArrow(
        _decode, "record_id string, url string, record_type string, refers_to string, "
        "payload binary, payload_bytes long, payload_digest string")


def _members(content: memoryview) -> Iterator[bytes]:
    """The parts of an archive that are compressed by themselves, often one for each
    record; an archive that isn't compressed is one part."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield bytes(content)
        return
    at = 0
    while at < len(content):
        member, out = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a record")
            piece = content[at:at + (1 << 16)]
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(out)


def _hex_digest(field: str) -> str | None:
    """The SHA-1 in hexadecimal; archives state it so or in base 32."""
    kind, _, digest = field.rpartition(":")
    if kind not in ("", "sha1"):
        return None
    return (b32decode(digest).hex() if len(digest) == 32 else digest.lower()) or None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "url", "record_type", "refers_to", "digest", "segment", "origin", "total",
             "block"]
    types = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
    rows, size = [], 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content in batch.column(0):
            for data in _members(memoryview(content.as_buffer())):
                at = 0
                while at < len(data):
                    body = data.index(_END, at) + 4
                    version, *lines = data[at:body - 4].decode(errors="replace").split("\r\n")
                    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                    end = body + int(head["content-length"])
                    if not version.startswith("WARC/") or data[end:end + 4] != _END:
                        raise ValueError(f"no WARC record at byte {at}")
                    at = end + 4
                    if head["warc-type"] not in PAGES:
                        continue
                    strip = lambda name: head[name].strip("<>") if name in head else None
                    number = lambda name: int(head[name]) if name in head else None
                    rows.append((strip("warc-record-id"), strip("warc-target-uri"), head["warc-type"],
                                 strip("warc-refers-to"), _hex_digest(head.get("warc-payload-digest", "")),
                                 number("warc-segment-number"),
                                 strip("warc-segment-origin-id") or strip("warc-record-id"),
                                 number("warc-segment-total-length"), data[body:end]))
                    size += end - body
                    if size > 1 << 23:
                        yield flush()
                        rows, size = [], 0
    if rows:
        yield flush()


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name, url, kind, refers, digest, total, blocks in zip(
                *(c.to_pylist() for c in batch.columns)):
            block = b"".join(blocks)
            if total is not None and total != len(block):
                raise ValueError(f"{name}: segments of {len(block)} bytes, {total} stated")
            head, _, body = block.partition(_END)
            if kind == "revisit":
                size = re.search(rb"(?im)^content-length: *(\d+)", head)
                size = int(size[1]) if size else None
                rows.append((name, url, kind, refers, None, size, digest))
                continue
            payload = dechunk(body) if re.search(rb"(?im)^transfer-encoding: *chunked", head) else body
            found = hashlib.sha1(payload).hexdigest()
            # Some archives state the digest of the body as it was sent.
            if digest and digest not in (found, hashlib.sha1(body).hexdigest()):
                raise ValueError(f"{name}: payload digest {found}, {digest} stated")
            rows.append((name, url, kind, refers, payload, len(payload), found))
        types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
        columns = list(zip(*rows)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            ["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes",
             "payload_digest"])


def dechunk(body: bytes) -> bytes:
    """The content of a body in chunked transfer framing.  Chunk extensions and
    trailers are passed over; a cut or malformed body raises ``ValueError``."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(out)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than stated")
        out.append(body[at:at + size])
        at += size + 2
