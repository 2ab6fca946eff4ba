"""Web pages as WARC archives with a two-level capture index.

Every page becomes one gzip member: a ``response`` record, or a ``revisit``
that refers to the first page with the same payload. The index lists captures
by reversed-host URL key and page id. It is cut into compressed blocks; each
index file ends with a sparse directory of its blocks, and the list of index
files names each one's first capture. A lookup searches the file list, one
directory and one block by bisection, then reads the record's byte range.

Files go through ``pyarrow.fs``, so any shared store it knows will do. A task
writes files of its own name; only those of successful tasks are indexed.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.components import written
from retailscope.session import work_path
from retailscope.sources.tables import read_table

# Payloads under this size are always stored in full.
MIN_SHARED_BYTES = 100
BLOCK_CAPTURES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "key string, page_id long, file string, offset long, length long"
FOUND = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
         "refers_to long, payload binary")


class Archive(NamedTuple):
    """Where an archive lies and, for each index file in order, its first
    capture, name and directory range."""

    path: str
    files: list[tuple[tuple[str, int], str, int, int]]


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels reversed, then the rest. A URL
    without a scheme is its own key; null gives an empty key."""
    pattern = r"(?s)^[^/?#]*?://([^/?#]*)(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    return F.coalesce(F.when(url.rlike(pattern), F.concat(host, F.lit(")"), F.regexp_extract(url, pattern, 2)))
                      .otherwise(url), F.lit(""))


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record of a page, uncompressed. Odd characters of the URL are percent-encoded."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind, more = "response", ""
    if refers_to is not None:
        kind, payload = "revisit", b""
        more = f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {PROFILE}\r\n"
    target = quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]")
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{more}"
            f"Content-Type: application/http;msgtype=response\r\n"
            f"Content-Length: {len(http) + len(payload)}\r\n\r\n").encode()
    return head + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int, int, str, str, int | None, bytes | None]:
    """Page id, payload size and digest, type, referred page and payload of a record.

    Raises ValueError when a stored payload doesn't match its digest.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rsplit(b": ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: int(fields[name].strip("<>").rsplit(":", 1)[1])
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), size, digest, "revisit", number("WARC-Refers-To"), None
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of page {number('WARC-Record-ID')}")
    return number("WARC-Record-ID"), size, digest, "response", None, payload


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches, converted some at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])


def write_archive(spark: SparkSession, pages: DataFrame, path: str,
                  date: str = "1970-01-01T00:00:00Z", block_captures: int = BLOCK_CAPTURES) -> Archive:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``path`` and index them.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES`` the least
    ``page_id`` is stored and the others refer to it. A null html is an empty
    payload; other columns are ignored; an empty table gives an empty archive.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("key"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "key", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, offset, made = f"pages-{uuid.uuid4().hex}.warc.gz", 0, []
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for page_id, url, key, text, digest, refers_to in _rows(batches):
                member = gzip.compress(record(page_id, url, text.encode("utf-8", "surrogatepass"), digest,
                                              refers_to, date), 6, mtime=0)
                out.write(member)
                made.append((key, page_id, name, offset, len(member)))
                offset += len(member)
                if len(made) == 5000:
                    yield _table(made, names)
                    made = []
        if made:
            yield _table(made, names)

    names = [c.split()[0] for c in CAPTURES.split(", ")]
    captures = written(spark, rows.mapInArrow(write, CAPTURES), "captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name, offset, block, directory = f"index-{uuid.uuid4().hex}.gz", 0, [], []
        rows = _rows(batches)
        row = next(rows, None)
        if row is None:
            return
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            while row is not None:
                block.append(row)
                row = next(rows, None)
                if row is None or len(block) == block_captures:
                    data = gzip.compress(json.dumps(block).encode(), 6, mtime=0)
                    out.write(data)
                    directory.append((block[0][:2], offset, len(data)))
                    offset, block = offset + len(data), []
            data = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(data)
        yield _table([(*directory[0][0], name, offset, len(data))], names)

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = written(spark, ordered.mapInArrow(index, CAPTURES), "index").collect()
    return Archive(path, sorted(((f["key"], f["page_id"]), f["file"], f["offset"], f["length"]) for f in files))


class Reader:
    """Finds captures of an archive; keeps the last directories and blocks read."""

    def __init__(self, archive: Archive):
        self.store, self.folder = fs.FileSystem.from_uri(archive.path)
        self.files = archive.files
        self.firsts = [f[0] for f in archive.files]
        self.open = lru_cache(64)(lambda name: self.store.open_input_file(f"{self.folder}/{name}"))
        self.directory = lru_cache(4)(self._entries)
        self.block = lru_cache(4)(self._entries)

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Decompressed bytes of one range of an archive file."""
        return gzip.decompress(self.open(name).read_at(length, offset))

    def _entries(self, name: str, offset: int, length: int) -> tuple[list[tuple[str, int]], list[Any]]:
        entries = json.loads(self.read(name, offset, length))
        return [tuple(e[0] if isinstance(e[0], list) else e[:2]) for e in entries], entries

    def find(self, key: str, page_id: int) -> bytes | None:
        """The record of a capture, or None."""
        wanted = (key, page_id)
        at = bisect.bisect_right(self.firsts, wanted) - 1
        if at < 0:
            return None
        _, name, offset, length = self.files[at]
        firsts, blocks = self.directory(name, offset, length)
        _, offset, length = blocks[bisect.bisect_right(firsts, wanted) - 1]
        captures, rows = self.block(name, offset, length)
        at = bisect.bisect_left(captures, wanted)
        return self.read(*rows[at][2:]) if at < len(captures) and captures[at] == wanted else None


def lookup(archive: Archive, pages: DataFrame) -> DataFrame:
    """What the archive holds of ``pages`` (``page_id``, ``url``): one row per
    capture found, with its payload (null for a revisit)."""
    names = [c.split()[0] for c in FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found = Reader(archive), []
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        to_batch = lambda: pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema)
        for key, page_id in _rows(batches):
            if (data := reader.find(key, page_id)) is not None:
                found.append(parse_record(data))
            if len(found) == 200:
                yield to_batch()
                found = []
        if found:
            yield to_batch()

    wanted = pages.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long"))
    return wanted.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id") \
        .mapInArrow(run, FOUND)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every one back through the index."""
    pages = read_table(spark, root, "pages")
    archive = write_archive(spark, pages, work_path(spark, "warc"))
    return lookup(archive, pages).drop("payload")
