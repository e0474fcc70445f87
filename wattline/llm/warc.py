"""Web archives as seekable Zstandard bundles: WARC records in independent
frames, with a seek table at the end of each bundle and an index from record
identifiers to positions within frames."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.llm.batches import stored

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 24
SKIPPABLE, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
SEPARATOR = struct.pack("<I", FOOTER_MAGIC)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                captured_at: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the response holding it."""
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {captured_at}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '', url or '')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    block = b""
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    else:
        head.append("Content-Type: application/http;msgtype=response")
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                 .encode() + payload)
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def bundle(records: Iterable[bytes], level: int = 3) -> Iterator[bytes]:
    """Records as seekable Zstandard bundles, each without the last four bytes of its seek table.

    Records fill frames of about 256 KB, frames fill bundles of about 16 MB (a
    longer record has a frame of its own). The missing bytes are
    :data:`SEPARATOR`, which the writer appends to every file.
    """
    packer, frames, entries, open_, size, total = zstandard.ZstdCompressor(level=level), [], [], [], 0, 0

    def close_frame():
        data = packer.compress(b"".join(open_))
        frames.append(data)
        entries.append(struct.pack("<II", len(data), size))

    def close_bundle():
        table = b"".join(entries) + struct.pack("<IB", len(entries), 0)
        return b"".join(frames) + struct.pack("<II", SKIPPABLE, len(table) + 4) + table

    for record in records:
        if open_ and size + len(record) > FRAME_BYTES:
            close_frame()
            total, open_, size = total + size, [], 0
            if total >= BUNDLE_BYTES:
                yield close_bundle()
                frames, entries, total = [], [], 0
        open_.append(record)
        size += len(record)
    if open_:
        close_frame()
    if frames:
        yield close_bundle()


def seek_table(tail: bytes) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the end of a bundle that holds the whole table."""
    count, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != FOOTER_MAGIC:
        raise ValueError("no seek table at the end")
    starts, at = [], 0
    for packed, _ in struct.iter_unpack("<II", tail[-9 - 8 * count:-9]):
        starts.append((at, packed))
        at += packed
    return starts


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end position of the record at ``at`` in an unpacked frame."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    start = end + 4
    stop = start + int(headers["Content-Length"])
    return headers, data[start:stop], stop + 4


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number and number != "None" else None


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into bundles below ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest page_id is stored in full and the others refer to it. Repeated
    rows of that page are all stored in full. A NULL html is an empty payload.
    Spark's file commit publishes the bundles, so a task that runs twice leaves
    one copy, on any store that Spark can write to.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Stored, so that the join reads plain shuffles and Spark can split the rows of a frequent payload among tasks.
    shared = stored(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder")), "payload-holders")
    decided = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "holder",
        (F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
         & (F.octet_length("payload") >= min_revisit_bytes)).alias("revisit"))

    def pack(batches):
        records = (warc_record(page, url, payload, holder, revisit, captured_at)
                   for batch in batches
                   for start in range(0, batch.num_rows, 64)
                   for page, url, payload, holder, revisit in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns)))
        for data in bundle(records):
            yield pa.RecordBatch.from_arrays([pa.array([data], type=pa.binary())], names=["bundle"])

    # One row per file; the line separator is the end of the seek table.
    (decided.mapInArrow(pack, "bundle binary").select(F.col("bundle").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1"))
     .text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: what it says of its page and where it lies.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    and the index: file, frame_start, frame_bytes (where the frame lies in the
    file), record_start, record_bytes (where the record lies in the unpacked
    frame). Every stored payload is hashed again; a difference is an error.
    """
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, "
              "frame_start long, frame_bytes long, record_start long, record_bytes long")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.string() if " string" in c else pa.int64() for c in schema.split(", ")]

    def unpack(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                name, data = file.as_py(), content.as_py()
                for start, packed in seek_table(data):
                    frame, at, rows = zstandard.ZstdDecompressor().decompress(data[start:start + packed]), 0, []
                    while at < len(frame):
                        headers, block, end = parse_record(frame, at)
                        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"])
                        if headers["WARC-Type"] == "response":
                            payload = block[block.index(b"\r\n\r\n") + 4:]
                            if payload_digest(payload) != digest or len(payload) != size:
                                raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                        rows.append((_page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                                     _page(headers.get("WARC-Refers-To")), name, start, packed, at, end - at))
                        at = end
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(unpack, schema)


def read_record(spark: SparkSession, file: str, frame_start: int, frame_bytes: int,
                record_start: int) -> tuple[dict[str, str], bytes]:
    """Headers and block of one indexed record, reading and unpacking only its frame."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(file)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(target)
    try:
        stream.seek(frame_start)
        packed = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, frame_bytes))
    finally:
        stream.close()
    headers, block, _ = parse_record(zstandard.ZstdDecompressor().decompress(packed), record_start)
    return headers, block
