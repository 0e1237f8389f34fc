"""Web archives in seekable Zstandard bundles.

Records are grouped into independent frames.  A bundle ends with the seek table of the
seekable Zstandard format, and an index maps every record id to its frame and to the
offset inside that frame, so one record is read by decompressing one frame.  Bundles are
rows of a table, which Spark writes to any storage it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 8 * 1024 * 1024

#: Seekable format: magic number of the skippable frame with the table, and of the footer.
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1

BUNDLES = (
    "bundle binary, index array<struct<record_id:string,frame:int,offset:bigint,length:bigint>>"
)
RECORDS = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's HTTP header and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, and where the next one starts."""
    head = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
    begin = head + 4
    end = begin + int(fields["Content-Length"])
    http = data.index(b"\r\n\r\n", begin)
    size = int(re.search(rb"Content-Length: (\d+)", data[begin:http])[1])
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else data[http + 4 : end]
    name = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") if urn else None
    return {
        "record_id": name(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": name(fields.get("WARC-Refers-To")),
        "url": fields.get("WARC-Target-URI"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": size if revisit else len(payload),
        "payload": payload,
    }, end + 4


class BundleWriter:
    """Collects records into frames, and frames into one bundle."""

    def __init__(self):
        self.zstd = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[dict] = []
        self.open = bytearray()

    def add(self, record_id: str, data: bytes) -> None:
        self.index.append({"record_id": record_id, "frame": len(self.frames), "offset": len(self.open), "length": len(data)})
        self.open += data
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            frame = self.zstd.compress(bytes(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), len(self.open)))
            self.open = bytearray()

    def size(self) -> int:
        return sum(packed for packed, _ in self.sizes)

    def finished(self) -> tuple[bytes, list[dict]]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, FOOTER_MAGIC)
        return b"".join(self.frames) + struct.pack("<II", TABLE_MAGIC, len(table)) + table, self.index


def frame_bounds(bundle: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame, from the seek table at the end of the bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != FOOTER_MAGIC:
        raise ValueError("the bundle has no seek table")
    table = bundle[-9 - 8 * count : -9]
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        out.append((at, at + packed))
        at += packed
    return out


def read_record(bundle: bytes, frame: int, offset: int) -> dict:
    """One record by its index entry; only its frame is decompressed."""
    start, end = frame_bounds(bundle)[frame]
    return parse_record(zstandard.ZstdDecompressor().decompress(bundle[start:end]), offset)[0]


def _payload(html: str) -> Column:
    return F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")


def revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """(page, key, refers_to) of payloads that an earlier page id already has; ``key`` is the payload's SHA-1."""
    payload = _payload(html)
    keyed = materialize(
        pages.filter(F.octet_length(payload) >= least_bytes).select(F.col(page_id).alias("page"), F.sha1(payload).alias("key"))
    )
    first = keyed.groupBy("key").agg(F.min("page").alias("refers_to"), F.max("page").alias("last"))
    first = first.filter(F.col("refers_to") < F.col("last")).drop("last")
    return keyed.join(first, "key").filter(F.col("page") > F.col("refers_to")).select("page", "key", "refers_to").distinct()


def to_bundles(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Bundles of one record per page, with their index.

    Of equal payloads of ``least_bytes`` or more, the smallest page id gets the
    response and the others revisit it.  A null page is an empty payload; a null url
    leaves the target out.  A page id may repeat: each of its rows has a record, judged by
    its own payload.
    """
    repeats = broadcast_if_small(materialize(revisits(pages, page_id, html, least_bytes)))
    source = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.col(html).alias("html"), F.sha1(_payload(html)).alias("key"))
    rows = source.join(repeats, ["page", "key"], "left").select(
        F.col("page").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))

        def packed(writer: BundleWriter) -> pa.RecordBatch:
            bundle, index = writer.finished()
            return pa.RecordBatch.from_arrays([pa.array([bundle], pa.binary()), pa.array([index], kind)], ["bundle", "index"])

        writer = BundleWriter()
        for batch in batches:
            for page, link, body, first in zip(*batch.columns):
                body = (body.as_py() or "").encode()
                writer.add(page.as_py(), record(page.as_py(), link.as_py(), body, first.as_py(), date))
                if writer.size() >= BUNDLE_BYTES:
                    yield packed(writer)
                    writer = BundleWriter()
        if writer.index:
            yield packed(writer)

    return rows.mapInArrow(write, BUNDLES)


def read_bundles(bundles: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the bundles, frame by frame; digests and sizes are those of the full payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split(" ")[0] for c in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for bundle in batch.column(0):
                data = bundle.as_py()
                for start, end in frame_bounds(data):
                    frame, at, rows = zstandard.ZstdDecompressor().decompress(data[start:end]), 0, []
                    while at < len(frame):
                        found, at = parse_record(frame, at)
                        rows.append(found if with_payload else found | {"payload": None})
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return bundles.select("bundle").mapInArrow(read, RECORDS)
