"""Web archives in seekable Zstandard bundles.

Records are grouped into independent frames of about FRAME_BYTES.  A bundle ends with a
seek table (the skippable frame of the Zstandard seekable format), and an index maps each
record to its frame and its offset in the unpacked frame, so one record is read by
unpacking one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.files import create, open_seekable

FRAME_BYTES = 1 << 20
LEVEL = 3
REVISIT_BYTES = 100
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "bundle string, frame int, ids array<long>, offsets array<long>"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the page holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: {record_uri(refers_to)}", f"WARC-Profile: {_PROFILE}"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview | bytes, offset: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of the record at ``offset``."""

    def headers(start: int) -> tuple[dict[str, str], int]:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8").split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    warc, at = headers(offset)
    http, body = headers(at)
    return warc, http, data[body : at + int(warc["Content-Length"])]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: packed and unpacked size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Start and packed size of every frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for packed in sizes:
        starts.append(starts[-1] + packed)
    return list(zip(starts, sizes, strict=False))


def _write_bundles(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task writes a file of its own; only the index of the task that succeeded is kept.
        name, packer = f"{folder}/{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=LEVEL)
        file, frames, index = None, [], []
        records, ids, offsets, size = [], [], [], 0

        def close_frame() -> None:
            nonlocal size
            packed = packer.compress(b"".join(records))
            file.write(packed)
            index.append({"bundle": name, "frame": len(frames), "ids": list(ids), "offsets": list(offsets)})
            frames.append((len(packed), size))
            size = 0
            for part in (records, ids, offsets):
                part.clear()

        for batch in batches:
            for page in batch.to_pylist():
                file = file or create(name)
                record = warc_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["digest"], page["refers_to"], date)
                if size and size + len(record) > FRAME_BYTES:
                    close_frame()
                records.append(record)
                ids.append(page["page_id"])
                offsets.append(size)
                size += len(record)
        if file:
            close_frame()
            file.write(seek_table(frames))
            file.close()
        yield pa.RecordBatch.from_pylist(index, pa.schema([("bundle", pa.string()), ("frame", pa.int32()), ("ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))]))

    return run


def _read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    unpacker, tables = zstandard.ZstdDecompressor(), {}
    for batch in batches:
        for row in batch.to_pylist():
            with open_seekable(row["bundle"]) as file:
                if row["bundle"] not in tables:
                    tables = {row["bundle"]: read_seek_table(file)}
                start, packed = tables[row["bundle"]][row["frame"]]
                file.seek(start)
                data = unpacker.decompress(file.read(packed))
            out = []
            for offset in row["offsets"]:
                warc, http, payload = parse_record(data, offset)
                revisit = warc["WARC-Type"] == "revisit"
                digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{warc['WARC-Record-ID']} in {row['bundle']} does not match its digest")
                out.append({
                    "page_id": _page_of(warc["WARC-Record-ID"]), "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                    "record_type": warc["WARC-Type"], "refers_to": _page_of(warc["WARC-Refers-To"]) if revisit else None,
                })
            yield pa.RecordBatch.from_pylist(out, schema)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the index, one row for each frame.

    A null html has an empty payload.  Of records with equal payloads of at least
    REVISIT_BYTES the one with the smallest page_id is the response, the others revisit it;
    rows repeated under that id are responses too, and a row without an id is always one.
    ``date`` is the capture time to record.  The result is lazy: save it, as every
    evaluation writes bundles anew.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    long = F.octet_length(F.coalesce("html", F.lit(""))) >= REVISIT_BYTES
    first = pages.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    return pages.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers).mapInArrow(_write_bundles(folder, date), INDEX)


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed frames: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Payloads of responses are checked against their digest.
    """
    return index.mapInArrow(_read_frames, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
