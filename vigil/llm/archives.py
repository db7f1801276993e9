"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is one file: groups of records compressed as independent frames, then a
skippable frame that maps record identifiers to places within the frames, then a
seek table (the published Zstandard seekable format). A reader that wants one
record fetches the two tables at the end and decompresses one frame. Any
Zstandard tool decompresses the whole file to plain WARC 1.1.

Bundles are written by Spark's own text writer, one row per file, so they reach
any file system that Spark writes to and a retried task leaves no half-written
file. That writer ends each row with a separator; it is set to the byte that a
seek table ends with.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table
from vigil.storage import materialize, new_location

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20
INDEX_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(record_id: int, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds the HTTP headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-record:{record_id}>",
             f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:x-record:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class Bundle:
    """Builds the bytes of one bundle."""

    def __init__(self):
        self.frames, self.sizes, self.index, self.open, self.open_bytes, self.bytes = [], [], [], [], 0, 0

    def add(self, record_id: int, record: bytes) -> None:
        self.index.append((record_id, len(self.frames), self.open_bytes, len(record)))
        self.open.append(record)
        self.open_bytes += len(record)
        self.bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor(level=3).compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.open_bytes))
            self.open, self.open_bytes = [], 0

    def finish(self) -> bytes:
        self.end_frame()
        places = b"".join(struct.pack("<qIIQ", *entry) for entry in self.index)
        seeks = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEK_END)
        return b"".join([*self.frames, struct.pack("<II", INDEX_MAGIC, len(places)), places, struct.pack("<II", SEEK_MAGIC, len(seeks)), seeks])


def open_bundle(content: bytes) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
    """From the end of a bundle: where each frame lies (start, end), and where
    each record lies (record id, frame, offset in the frame, length)."""
    frames, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEK_END:
        raise ValueError("not a seekable bundle")
    table = len(content) - 9 - 8 * frames
    spans, at = [], 0
    for size, _ in struct.iter_unpack("<II", content[table:-9]):
        spans.append((at, at + size))
        at += size
    return spans, list(struct.iter_unpack("<qIIQ", content[at + 8:table - 8]))


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = lambda bundle: pa.RecordBatch.from_arrays([pa.array([bundle.finish()[:-1]], pa.binary())], ["bundle"])
    bundle = Bundle()
    for batch in batches:
        for record_id, uri, payload, refers_to in zip(*batch.columns):
            bundle.add(record_id.as_py(), _record(record_id.as_py(), uri.as_py(), payload.as_py() or b"", refers_to.as_py()))
            if bundle.bytes >= BUNDLE_BYTES:
                yield row(bundle)
                bundle = Bundle()
    if bundle.index:
        yield row(bundle)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` to bundles in ``folder``.

    ``pages`` needs ``page_id`` (unique, not null), ``url`` and ``html``; other
    columns are ignored. The payload is the html in UTF-8; null counts as empty.
    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is written whole and the others as revisits of it. A page
    without url has no target URI. An empty table writes no bundle."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    repeated = materialize(
        rows.select("page_id", digest.alias("digest")).where("digest is not null")
        .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    records = rows.withColumn("digest", digest).join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("response_id") != F.col("page_id"), F.col("response_id")).alias("refers_to"))
    (records.mapInArrow(_bundles, "bundle binary").select(F.col("bundle").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", chr(SEEK_END >> 24)).text(folder))


def _records(wanted: set[int] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "uri", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                content = content.as_py()
                spans, index = open_bundle(content)
                rows, opened, frame = [], -1, b""
                for record_id, number, offset, length in index:
                    if wanted is not None and record_id not in wanted:
                        continue
                    if number != opened:
                        frame, opened = zstandard.ZstdDecompressor().decompress(content[slice(*spans[number])]), number
                    head, http, payload = frame[offset:offset + length - 4].split(b"\r\n\r\n", 2)
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    refers_to = re.search(r"\d+", fields["WARC-Refers-To"].rpartition(":")[2]) if "WARC-Refers-To" in fields else None
                    rows.append((record_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to and int(refers_to[0]),
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b": ")[2]),
                                 None if refers_to else payload))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    return run


def read_archives(spark: SparkSession, folder: str, record_ids: set[int] | None = None) -> DataFrame:
    """The records of all bundles in ``folder``, or only those named, for which
    only the frames that hold them are decompressed. Revisits have no payload;
    digest and size are those of the full payload."""
    return (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        _records(record_ids), "record_id long, uri string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the bundles back and describe each record."""
    archive = new_location(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(spark, archive).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
