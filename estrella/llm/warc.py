"""Web archives: a writer, and a reader that splits compressed files.

A WARC file is a row of gzip members, one for each record.  Members have no
index, so the reader deals out byte ranges: a task looks for gzip's first
bytes in its range, accepts a place only if the member there decodes to a WARC
header, and owns the records that start in its range, reading past the end of
the range where the last one does.  Each record is read exactly once, whatever
the size of the ranges.

Records whose payload repeats an earlier one are written as revisits: they
keep the length and digest of the payload and name the record that holds it.

Files are opened through Arrow's file systems, so folders may be local or on
shared storage (``file:``, ``hdfs:``, ``s3:``, ``gs:``).  Every attempt of a
task writes a file of its own name, and only the files of finished tasks are
listed; a lost executor leaves at most an unlisted file behind.

Null payloads are empty, null addresses stand as ``urn:x-unknown``.  Repeated rows are
written as often as they occur.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.llm.tables import stored

MAGIC = b"\x1f\x8b\x08"
LEAST_REPEATED = 100
"""Bytes of payload below which a record is always written whole."""
RANGE_BYTES = 32 << 20
CHUNK = 1 << 18
RECORD, NO_URL = "urn:x-record:", "urn:x-unknown"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def open_folder(path: str):
    """Arrow file system and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Records for rows ``(record_id, url, payload)``: of equal payloads the row
    with the smallest id is the response, the others refer to it."""
    rows = pages.select(
        "record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha2("payload", 256))
    repeated = rows.where(F.col("payload_bytes") >= LEAST_REPEATED).groupBy(F.col("payload_digest").alias("digest")).agg(
        F.min("record_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    # Stored, so that Spark knows the size and broadcasts a small table.
    rows = rows.join(stored(repeated, "warc-repeated"), F.col("payload_digest") == F.col("digest"), "left")
    revisit = F.coalesce(F.col("record_id") != F.col("first"), F.lit(False))
    return rows.select(
        F.col("record_id").cast("string").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "url", F.when(revisit, F.col("first").cast("string")).alias("refers_to"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"), "payload_bytes", "payload_digest",
    )


def _uri(record_id: str | None) -> str | None:
    return record_id and f"<{RECORD}{quote(record_id, safe='')}>"


def _id(uri: str | None) -> str | None:
    return uri and unquote(uri[1:-1].removeprefix(RECORD))


def member(record: dict, date: str) -> bytes:
    """A record as a gzip member; ``date`` is when it was written."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    block = http.encode() + record["payload"]
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": _uri(record["record_id"]),
        "WARC-Date": date,
        "WARC-Profile": SAME_PAYLOAD if record["record_type"] == "revisit" else None,
        "WARC-Refers-To": _uri(record["refers_to"]),
        "WARC-Target-URI": NO_URL if record["url"] is None else record["url"],
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    # A line break in a value would end its field.
    head = "".join(f"{k}: {re.sub(r'[\r\n]', ' ', str(v))}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write records below ``folder``, a file for each task; returns the stored
    list of files ``(path, bytes)``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name, file = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for i in range(batch.num_rows):
                file = file or system.open_output_stream(f"{root}/{name}", compression=None)
                file.write(member({k: batch.column(k)[i].as_py() for k in batch.schema.names}, date))
        if file:
            file.close()
            size = system.get_file_info(f"{root}/{name}").size
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return stored(records.mapInArrow(write, "path string, bytes long"), "warc-files")


def _decode(file, at: int, size: int) -> tuple[bytes, int] | None:
    """The record whose member starts at ``at`` and where the member ends."""
    unpacker, parts, position = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            chunk = file.read_at(min(CHUNK if parts else 4096, size - position), position)
            if not chunk:
                return None
            position += len(chunk)
            parts.append(unpacker.decompress(chunk))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    return b"".join(parts), position - len(unpacker.unused_data)


def records_in(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """The records whose members start in ``[start, end)``."""
    at = start
    while at < end:
        chunk = file.read_at(min(CHUNK, size - at, end - at + len(MAGIC) - 1), at)
        found = chunk.find(MAGIC)
        if found < 0:
            at += max(1, len(chunk) - len(MAGIC) + 1)
        elif record := _decode(file, at + found, size):
            yield record[0]
            at = record[1]
        else:
            at += found + 1


def parse(record: bytes) -> dict:
    """The fields of a record; lengths and digests of responses are taken from
    the payload itself."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] != "revisit"
    return {
        "record_id": _id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "url": None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"],
        "refers_to": _id(fields.get("WARC-Refers-To")),
        "payload": payload,
        "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``files`` (rows ``path, bytes``), read in byte ranges."""
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
            for name, kind in (field.split() for field in FIELDS.split(", "))
        ])
        for one in (row for batch in batches for row in batch.to_pylist()):
            system, path = open_folder(one["path"])
            with system.open_input_file(path) as file:
                rows, held = [], 0
                for record in records_in(file, one["bytes"], one["start"], min(one["start"] + range_bytes, one["bytes"])):
                    rows.append(parse(record))
                    held += len(record)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A fixed number of tasks: the rows are small, what they stand for is not.
    tasks = max(1, min(ranges.count(), 10_000))
    return ranges.repartition(tasks).mapInArrow(read, FIELDS)
