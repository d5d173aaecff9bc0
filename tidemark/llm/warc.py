"""Web archives as seekable Zstandard bundles, written and read by Spark tasks.

A bundle is a series of independent Zstandard frames, each with some whole
WARC records, followed by a seek table in a skippable frame (the published
seekable format), so any Zstandard tool reads it and a reader that knows a
record's frame and its offset in that frame decompresses nothing else.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize, scratch_dir, table_path

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
FRAMES_PER_TASK = 64
MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str, mode: str):
    """A stream on a local path or any URI that pyarrow has a file system for."""
    from pyarrow import fs

    files, path = fs.FileSystem.from_uri(uri)
    if mode == "w":
        files.create_dir(path.rpartition("/")[0])
        return files.open_output_stream(path, compression=None)
    return files.open_input_file(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that has
    the response's headers only and names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview | bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(fields, block, offset after the record) of the record at an offset."""
    data = bytes(data) if isinstance(data, memoryview) else data
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8").split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    begin = end + 4
    stop = begin + int(fields["Content-Length"])
    return fields, data[begin:stop], stop + 4


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self, uri: str):
        self.uri, self.out, self.frames, self.held, self.size = uri, _open(uri, "w"), [], [], 0
        self.written = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Takes one record; returns its frame and its offset in that frame."""
        if self.size + len(data) > FRAME_BYTES and self.held:
            self._flush()
        place = len(self.frames), self.size
        self.held.append(data)
        self.size += len(data)
        return place

    def _flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Random access to the frames of a bundle by its seek table."""

    def __init__(self, uri: str):
        self.file = _open(uri, "r")
        end = self.file.size()
        self.file.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        self.file.seek(end - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", self.file.read(8 * count)))
        self.frames, at = [], 0
        for packed, plain in sizes:
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        self.file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=plain)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        return parse_record(self.frame(frame), offset)[:2]


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], names=list(columns))


def plan_records(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to`` to (page_id, url, html).

    Of the pages with one payload of at least ``min_bytes`` bytes the one with
    the smallest id is stored; the others refer to it.  Only digests are
    compared, and only those that occur more than once are joined back."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("payload_digest", F.sha2(F.encode("html", "utf-8"), 256))
    shared = rows.filter(F.octet_length("html") >= min_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    joined = rows.join(materialize(shared), "payload_digest", "left")
    return joined.select("page_id", "url", "html", "payload_digest",
                         F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page and returns where each one is: page_id,
    bundle, frame, offset.

    ``pages`` has page_id, url and html; null html is an empty payload.  Every
    attempt of a task writes bundles of its own, and the returned table, kept
    in the checkpoint folder, lists those of the attempts that counted, so a
    task that runs again leaves no doubled records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, places = None, []
        for batch in batches:
            # Python's own numbers keep ids exact, also next to nulls.
            for page_id, url, html, digest, refers in zip(*[c.to_pylist() for c in batch.columns]):
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                data = record(page_id, url, html.encode("utf-8", "replace"), digest, refers, date)
                places.append((page_id, bundle.uri, *bundle.add(data)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
        if bundle is not None:
            bundle.close()
        yield _batch(places, {"page_id": pa.int64(), "bundle": pa.string(), "frame": pa.int32(), "offset": pa.int64()})

    return materialize(plan_records(pages).mapInArrow(write, "page_id long, bundle string, frame int, offset long"))


def read_archives(places: DataFrame) -> DataFrame:
    """Reads every record of the bundles named in ``places``: page_id, url,
    record_type, payload_bytes, payload_digest, refers_to and html (null for
    revisits).  A response's size and digest are taken from its payload, a
    revisit's from its headers.  Frames are the unit of work: their names are
    tiny rows, so the number of tasks follows from their count, not their size."""
    frames = materialize(places.select("bundle", "frame").distinct())
    tasks = max(frames.count() // FRAMES_PER_TASK, places.sparkSession.sparkContext.defaultParallelism)
    frames = frames.repartition(tasks, "bundle", "frame")

    def page(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: dict[str, list[int]] = {}
            for r in batch.to_pylist():
                wanted.setdefault(r["bundle"], []).append(r["frame"])
            for uri, numbers in wanted.items():
                reader = BundleReader(uri)
                for number in numbers:
                    data, at, rows = reader.frame(number), 0, []
                    while at < len(data):
                        fields, block, at = parse_record(data, at)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields["WARC-Type"]
                        if kind == "response":
                            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        else:
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, size, digest,
                                     page(fields.get("WARC-Refers-To")), payload.decode() if kind == "response" else None))
                    yield _batch(rows, columns)

    text, number = pa.string(), pa.int64()
    columns = {"page_id": number, "url": text, "record_type": text, "payload_bytes": number, "payload_digest": text,
               "refers_to": number, "html": text}
    return frames.mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, "
                                    "payload_digest string, refers_to long, html string")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every page of the table and reports what the archives hold."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    read = read_archives(write_archives(pages, scratch_dir(spark, "warc")))
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
