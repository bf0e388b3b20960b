"""Web archives: writing pages as compressed WARC records and reading them back in splits.

Each record is a gzip member of its own. The reader cuts archives into byte ranges; a task looks for
gzip's magic bytes from its range's start, accepts a place only if a WARC header can be decoded there,
and reads every record that starts inside its range, also where it ends beyond. So each record is
read once, whatever the size of the ranges.

Pages with equal payloads are stored once: the one with the smallest id is a response, the others
are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import time
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import shared_folder, stored
from triplake.sources.files import open_store

MAGIC = b"\x1f\x8b\x08"
BLOCK, HEADER = 1 << 16, 1 << 10
PAGE = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One compressed record. A revisit has the HTTP header of the page but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}"]
    head.append(f"WARC-Record-ID: <{uuid.uuid4().urn if page is None else f'{PAGE}{page}'}>")
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_revisit: int = 0, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write all pages to a new folder under the shared checkpoint folder; returns the list of archives
    (``path``, ``bytes``, ``records``). Only listed archives count: what a lost or repeated task
    left behind is not in the list. Null html is an empty payload. Payloads with fewer than
    ``least_revisit`` bytes are always stored. Of pages that repeat the smallest id, all are responses."""
    folder, date = shared_folder(pages.sparkSession, "warc"), time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    digest = F.unhex(F.sha1("payload"))
    repeated = rows.filter(F.length("payload") >= least_revisit).groupBy(digest.alias("digest")).agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(repeated.filter("n > 1").drop("n"), "repeated")
    first = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(repeated, digest == F.col("digest"), "left").select("page", "url", "payload", first.alias("refers_to"))

    def run(batches):
        system, root = open_store(folder)
        system.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            for page, link, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, count = system.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                data = record(page, link, body, refers_to, date)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= archive_bytes:
                    out.close()
                    yield _listed(f"{folder}/{name}", size, count)
                    out = None
        if out is not None:
            out.close()
            yield _listed(f"{folder}/{name}", size, count)

    return stored(rows.mapInArrow(run, "path string, bytes long, records long"), "archives")


def _listed(path: str, size: int, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size]), pa.array([count])], ["path", "bytes", "records"])


def _decode(data: bytes) -> bytes:
    """The first bytes of the gzip member at the start of ``data``; empty if there is none."""
    try:
        return zlib.decompressobj(31).decompress(data, 64)
    except zlib.error:
        return b""


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The content of all records that start in a byte range of a seekable file."""
    file.seek(start)
    at, held = start, b""
    while at < end:
        if len(held) < HEADER:
            held += file.read(BLOCK)
        found = held.find(MAGIC)
        if found or not _decode(held).startswith(b"WARC/"):
            if len(held) < len(MAGIC):
                return
            skipped = found if found > 0 else 1 if found == 0 else len(held) - len(MAGIC) + 1
            at, held = at + skipped, held[skipped:]
            continue
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not held:
                raise ValueError(f"archive ends inside the record at byte {at}")
            parts.append(member.decompress(held))
            at += len(held)
            held = b"" if member.eof else file.read(BLOCK)
        held = member.unused_data
        at -= len(held)
        yield b"".join(parts)


def parse(content: bytes) -> tuple:
    """Record id, target, type, referred id, digest, payload length and payload (None for a revisit)."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, first = (fields.get(k, "").strip("<>") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    page, first = (p.removeprefix(PAGE) if p.startswith(PAGE) else None for p in (page, first))
    return page, fields.get("WARC-Target-URI"), kind, first, digest, length, payload if kind == "response" else None


def read_archives(archives: DataFrame, split_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives (``path``, ``bytes``): ``page_id`` and ``refers_to`` as text, ``url``,
    ``record_type``, ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits, or without
    ``payloads``). Raises on a damaged record."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start"), "bytes")
    count = ranges.count()
    ranges = ranges.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def run(batches):
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                system, place = open_store(path)
                with system.open_input_file(place) as file:
                    rows, size = [], 0
                    for content in records_in(file, start, end):
                        row = parse(content)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(content) if payloads else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return ranges.repartition(max(1, min(count, 100_000))).mapInArrow(run, schema)
