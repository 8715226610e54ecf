"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with a record map (which frame and offset holds which record) and a seek table
(how long each frame is), both in frames that plain decompressors skip, so a
bundle is an ordinary ``.warc.zst`` as well.  Of pages with equal payloads one
is stored in full and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.frames import join_checked, saved
from tidewater.session import scratch_path

FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 8 * 1024 * 1024

# Numbers of the seekable format: skippable frames, and the end of a seek table.
MAP_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Collects records into frames, and closes them with the record map and the seek table."""

    def __init__(self) -> None:
        self.frames: list[tuple[int, int]] = []
        self.parts: list[bytes] = []
        self.open, self.open_bytes, self.size = [], 0, 0
        self.places: list[tuple[int, int, int]] = []

    def add(self, page_id: int | None, data: bytes) -> None:
        if self.open and self.open_bytes + len(data) > FRAME_BYTES:
            self.flush()
        self.places.append((-1 << 63 if page_id is None else page_id, len(self.frames), self.open_bytes))
        self.open.append(data)
        self.open_bytes += len(data)

    def flush(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.frames.append((len(frame), self.open_bytes))
            self.parts.append(frame)
            self.size += len(frame)
            self.open, self.open_bytes = [], 0

    def close(self) -> bytes:
        self.flush()
        places = zstandard.ZstdCompressor().compress(np.array(self.places, dtype="<i8").tobytes())
        self.parts.append(struct.pack("<II", MAP_MAGIC, len(places)) + places)
        self.frames.append((len(places) + 8, 0))
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, END_MAGIC)
        return b"".join(self.parts) + struct.pack("<II", TABLE_MAGIC, len(table)) + table


def read_bundle(data: bytes, wanted: set[int] | None = None) -> Iterator[bytes]:
    """The records of a bundle, or those of the wanted pages; only frames that hold one are decompressed."""
    count, _, end = struct.unpack("<IBI", data[-9:])
    if end != END_MAGIC:
        raise ValueError("not a seekable bundle")
    sizes = np.frombuffer(data[-9 - 8 * count:-9], dtype="<u4").reshape(-1, 2).astype(np.int64)
    starts = np.cumsum(sizes[:, 0]) - sizes[:, 0]
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[starts[-1] + 8:starts[-1] + sizes[-1, 0]]), dtype="<i8").reshape(-1, 3)
    ends = np.where(np.append(places[1:, 1] == places[:-1, 1], False), np.append(places[1:, 2], 0), sizes[places[:, 1], 1])
    held, frame = -1, b""
    for (page_id, number, offset), stop in zip(places.tolist(), ends.tolist()):
        if wanted is None or page_id in wanted:
            if number != held:
                held, frame = number, zstandard.ZstdDecompressor().decompress(data[starts[number]:starts[number] + sizes[number, 0]])
            yield frame[offset:stop]


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD`` of one record; a revisit has no payload of its own."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[len("<urn:page:"):-1]) if len(name) > len("<urn:page:>") else None
    if fields["WARC-Type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        return number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], "response", None, len(payload), digest, payload
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], "revisit", number(fields["WARC-Refers-To"]), length,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), None)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as bundles into a new folder, any that the session can write.

    Of equal payloads (null is empty) the largest ``page_id`` is stored, the
    others refer to it.  Pages without an id are always stored in full.  Rows
    that repeat an id are each judged by their own payload.
    """
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    digests = source.where("page_id is not null").select("page_id", "digest")
    shared = saved(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
                   .select("digest", "refers_to"), "shared-payloads")
    revisits = saved(join_checked(digests, shared, ["digest"], "inner", 96).where("page_id <> refers_to")
                     .select("page_id", "digest", "refers_to").distinct(), "revisits")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Bundle()
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                held.add(page_id.as_py(), record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), refers_to.as_py(), date))
                if held.size >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([held.close()[:-4]])], ["value"])
                    held = Bundle()
        if held.places:
            yield pa.RecordBatch.from_arrays([pa.array([held.close()[:-4]])], ["value"])

    bundles = join_checked(source, revisits, ["page_id", "digest"], "left", 96).drop("digest").mapInArrow(bundle, "value binary")
    # Spark's text writer puts one bundle into each file and ends it with the "line separator", here the seek
    # table's last four bytes.  So bundles are committed like any Spark output, on any storage Spark can write.
    (bundles.select(F.col("value").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", END_MAGIC).decode("latin-1")).text(folder))


def read_archives(spark: SparkSession, folder: str, page_ids: list[int] | None = None) -> DataFrame:
    """The records of all bundles in a folder, or those of the listed pages."""
    wanted = None if page_ids is None else set(page_ids)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for one in read_bundle(content.as_buffer(), wanted):
                    rows.append(parse_record(one))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in the shared scratch folder and list what the archives hold."""
    folder = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
