"""Web archives: a writer that stores each payload once, and a splittable reader.

Archives are WARC files in which every record is a gzip member of its own.
Tasks read byte ranges: each looks for the gzip magic, takes a candidate for a
member only if its start decodes to a WARC header, and owns the records that
start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
# Decoded bytes needed to tell a record's header from chance.
HEADER_START = len(VERSION)
# Bytes read at a time past a record's start.
READ_BYTES = 1 << 20
RANGE_BYTES = 8 << 20
# Beyond this many ranges a task reads several.
MOST_TASKS = 50_000
# Names the records of pages without an id.
UNNAMED = "<urn:unnamed-page>"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member.  A revisit keeps the HTTP header, which states the payload's length, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    lines = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", UNNAMED if page is None else f"<urn:page:{quote(page, safe='')}>"),
        ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is not None:
        lines += [("WARC-Refers-To", f"<urn:page:{quote(refers_to, safe='')}>"), ("WARC-Profile", IDENTICAL)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*lines, ("Content-Length", len(block))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``folder``.

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the smallest id is the response and the others revisit it.  NULL html
    is an empty payload.  A page with a NULL id revisits an equal page that has
    one; without such a page it is a response that nothing refers to.  ``folder`` is a URI that the executors can write to.  A
    repeated or retried task writes its file under a new name and only its
    listing in the returned manifest makes it part of the archive.
    """
    body = F.coalesce(F.col(html), F.lit(""))

    @arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([payload_digest(t.as_py()) for t in texts], pa.string())

    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), body.alias("html"), F.octet_length(body).alias("size"))
    rows = rows.withColumn("digest", digests(F.encode("html", "UTF-8")))
    firsts = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    marked = rows.join(firsts, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "html",
        "digest",
        F.when((F.col("size") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        size = 0
        with store.open_output_stream(posixpath.join(path, name), compression=None) as out:
            for rows in batches:
                for row in zip(*(rows[c] for c in ("id", "url", "html", "digest", "refers_to"))):
                    page, link, text, digest, refers_to = (v.as_py() for v in row)
                    kind = "response" if refers_to is None else "revisit"
                    size += out.write(record(kind, page, link, text.encode("utf-8", "replace"), digest, refers_to))
        yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [size]})

    marked.mapInArrow(write, "name string, bytes long").write.mode("overwrite").parquet(f"{folder}/manifest")


class Window:
    """Bytes of a file from some place on, read as they are needed."""

    def __init__(self, file, at: int):
        self.file, self.start, self.data = file, at, b""

    def more(self) -> bool:
        self.file.seek(self.start + len(self.data))
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, upto: int) -> None:
        self.data, self.start = self.data[upto - self.start :], upto


def _starts_record(window: Window, at: int) -> bool:
    unpack, used, out = zlib.decompressobj(31), at - window.start, b""
    try:
        while len(out) < HEADER_START:
            if used >= len(window.data) and not window.more():
                return False
            out += unpack.decompress(window.data[used : used + 512], HEADER_START - len(out))
            used += 512
            if unpack.eof:
                break
    except zlib.error:
        return False
    return out == VERSION


def members(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of each record that starts in ``[start, end)``.

    Between records the search goes on byte by byte, so damaged stretches are
    skipped; a member cut off by the end of the file is left out.
    """
    window, at = Window(file, start), start
    while at < end:
        while (found := window.data.find(MAGIC, at - window.start)) < 0:
            at = max(at, window.start + len(window.data) - len(MAGIC) + 1)
            if at >= end or not window.more():
                return
        at = window.start + found
        if at >= end:
            return
        window.drop(at)
        if not _starts_record(window, at):
            at += 1
            continue
        unpack, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not unpack.eof:
                if used == len(window.data) and not window.more():
                    return
                parts.append(unpack.decompress(window.data[used:]))
                used = len(window.data)
        except zlib.error:
            at += 1
            continue
        yield at, b"".join(parts)
        at += used - len(unpack.unused_data)
        window.drop(at)


def parse(content: bytes) -> dict:
    """Fields of a record; ids and lengths as the headers state them."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    full = fields.get("WARC-Type") == "response"

    def page(name: str) -> str | None:
        m = re.fullmatch(r"<urn:page:(.*)>", fields.get(name, ""))
        return unquote(m[1]) if m else None

    return {
        "record_type": fields.get("WARC-Type"),
        "page": page("WARC-Record-ID"),
        "refers_to": page("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if full else None,
        "payload_bytes": len(payload) if full or not stated else int(stated[1]),
        "payload_digest": payload_digest(payload) if full else fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
    }


RECORD = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("page", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)
COLUMNS = (
    "file string, offset long, record_type string, page string, refers_to string, url string, payload binary, payload_bytes long, payload_digest string"
)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives in ``folder``'s manifest.

    ``page`` and ``refers_to`` are page ids as text, ``payload`` is NULL for
    revisits, and length and digest are those of the full payload.
    """
    files = spark.read.schema("name string, bytes long").parquet(f"{folder}/manifest")
    ranges = files.where("bytes > 0").select(
        "name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for rows in batches:
            for name, start in zip(rows["name"].to_pylist(), rows["start"].to_pylist()):
                held, size = [], 0
                with store.open_input_file(posixpath.join(path, name)) as file:
                    for at, content in members(file, start, start + range_bytes):
                        held.append({"file": name, "offset": at, **parse(content)})
                        size += len(content)
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, RECORD)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, RECORD)

    # Ranges are tiny rows with much work behind them: a stated number of
    # partitions keeps adaptive execution from merging them into one task.
    tasks = min(max(ranges.count(), 1), MOST_TASKS)
    return ranges.repartition(tasks, "name", "start").mapInArrow(read, COLUMNS)
