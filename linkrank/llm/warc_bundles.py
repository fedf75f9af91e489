"""WARC archives as seekable Zstandard bundles.

Each task writes its records to one ``.warc.zst`` file. Records are grouped
into frames that decompress on their own, and a seek table of all frames
closes the file, in the public seekable format that skips it when a plain
reader decompresses the whole. An index maps every record to its bundle, frame
and place inside the frame, so one record costs one small read.

Files are written and read through Arrow's file systems, in a folder that all
machines share. A task that runs again writes a new file; only files that the
index names count.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.storage import scratch_path

#: Uncompressed bytes after which a frame ends.
FRAME = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "page_id long, bundle string, frame int, frame_start long, start long, length long"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit without it."""
    revisit = refers_to is not None
    body = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Payload-Length"] = str(len(payload))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Appends records to one bundle and remembers where each one went."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.held: list[bytes] = []
        self.size = self.at = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int, int, int]:
        """Frame number, frame offset in the file, and the record's place in the frame."""
        place = (len(self.frames), self.at, self.size, len(record))
        self.held.append(record)
        self.size += len(record)
        if self.size >= FRAME:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        data = self.compress(b"".join(self.held))
        self.out.write(data)
        self.frames.append((len(data), self.size))
        self.at += len(data)
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Offset, compressed and uncompressed size of every frame, from a bundle's end."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    frames, at = [], 0
    for packed, plain in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((at, packed, plain))
        at += packed
    return frames


def write_bundles(pages: DataFrame, folder: str, min_payload: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive every page under ``folder`` and return the index of its records.

    ``pages`` has ``page_id, url, html``; a null page has an empty payload. Of
    pages with equal payloads of at least ``min_payload`` bytes the one with
    the largest id is stored, the others as revisits that refer to it; rows
    that repeat an id are stored each time. Pages without an id never refer to
    another. The index is written first, so its rows match files that exist.
    """
    spark = pages.sparkSession
    data = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", data.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= min_payload).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")
    )
    first = first.where("n > 1").select("digest", "stored")
    refers = F.when(F.col("page_id") < F.col("stored"), F.col("stored"))
    known = rows.select("page_id", "digest").join(first, "digest").select("page_id", "digest", refers.alias("refers_to"))
    known = known.where("refers_to is not null").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for i in range(batch.num_rows):
                page_id, url, payload, refers_to = (batch.column(c)[i].as_py() for c in range(4))
                writer = writer or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                place = writer.add(warc_record(page_id, url, payload, refers_to, date))
                places.append((page_id, writer.uri, *place))
            names = ["page_id", "bundle", "frame", "frame_start", "start", "length"]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*places, strict=True) if places else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        if writer:
            writer.close()

    index = f"{folder}/index"
    ready = rows.join(known, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    ready.mapInArrow(run, _INDEX).write.parquet(index)
    return spark.read.parquet(index)


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records back, each frame once.

    Returns ``page_id, url, record_type, refers_to, payload, payload_bytes,
    payload_digest``. A revisit has no payload of its own; its size and digest
    are those of the page it refers to. A response whose payload does not
    match its digest raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["bundle"])
                with system.open_input_file(path) as file:
                    start, packed, plain = read_seek_table(file)[row["frame"]]
                    file.seek(start)
                    frame = zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=plain)
                yield pa.RecordBatch.from_pylist([_row(frame[p["start"] : p["start"] + p["length"]]) for p in row["places"]], _RECORD)

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    return frames.mapInArrow(
        run,
        "page_id long, url string, record_type string, refers_to long, payload binary, "
        "payload_bytes long, payload_digest string",
    )


_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def _row(record: bytes) -> dict:
    fields, payload = parse_record(record)
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(fields["WARC-Payload-Length"]),
        "payload_digest": digest,
    }


def shared_folder(spark: SparkSession) -> str:
    """A new folder for bundles under the session's shared checkpoint folder."""
    path = scratch_path(spark, "warc")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
