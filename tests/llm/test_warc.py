from __future__ import annotations

import gzip
import hashlib
import random
import re

import pyarrow as pa

from estrella.llm.warc import member, parse, read_warc, records_in, with_revisits, write_warc


DATE = "2024-05-06T07:08:09Z"


def record(i, payload):
    return {"record_id": str(i), "record_type": "response", "url": None, "refers_to": None, "payload": payload,
            "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def test_every_record_is_read_once_whatever_the_ranges():
    rng = random.Random(10)
    # Random bytes do not compress, so gzip's first bytes stand in them as they are.
    payloads = [b"", b"\x1f\x8b\x08" * 9, rng.randbytes(3000) + b"\x1f\x8b\x08\x00" + rng.randbytes(500), b"WARC/1.1\r\n\r\n" * 3, b"x" * 70_000]
    data = b"".join(member(record(i, p), DATE) for i, p in enumerate(payloads))
    assert gzip.decompress(data).count(b"WARC-Record-ID") == len(payloads)
    file = pa.BufferReader(data)
    for size in (1, 2, 3, 7, 100, 1000, len(data)):
        found = [parse(r) for start in range(0, len(data), size) for r in records_in(file, len(data), start, min(start + size, len(data)))]
        assert [f["payload"] for f in found] == payloads


def test_pages_come_back_from_their_archives(spark, workdir):
    long = b"long page " * 20
    # Made-up addresses; one holds a line break.
    rows = [(3, "http://a/?x=1", long), (1, "http://b/\r\nWARC-Type: x", long), (2, None, b"short"), (4, "", b"short"), (5, "é", None), (9, "u", long), (1, "again", long)]
    pages = spark.createDataFrame(rows, "record_id long, url string, payload binary")
    files = write_warc(with_revisits(pages).repartition(3), workdir)
    got = sorted((int(r.record_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read_warc(files, 97).collect())
    want = sorted(
        (i, *(("revisit", "1") if p == long and i != 1 else ("response", None)), len(p or b""), hashlib.sha256(p or b"").hexdigest()) for i, _, p in rows
    )
    assert got == want


def test_no_pages(spark, workdir):
    pages = spark.createDataFrame([], "record_id long, url string, payload binary")
    assert read_warc(write_warc(with_revisits(pages), workdir)).count() == 0


def test_records_have_their_mandatory_fields():
    revisit = record(8, b"") | {"record_type": "revisit", "refers_to": "a b", "url": "http://a/", "payload_bytes": 120}
    for one in (record(7, b"text"), revisit):
        raw = gzip.decompress(member(one, DATE))
        head = dict(line.split(": ", 1) for line in raw.split(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "WARC-Payload-Digest", "Content-Type", "Content-Length"} <= head.keys()
        assert re.fullmatch(r"<[a-z]+:\S+>", head["WARC-Record-ID"]) and head["WARC-Date"] == DATE
        assert ("WARC-Profile" in head) == ("WARC-Refers-To" in head) == (one["record_type"] == "revisit")
        assert {k: parse(raw)[k] for k in ("record_id", "refers_to", "url", "payload_bytes")} == {
            k: one[k] for k in ("record_id", "refers_to", "url", "payload_bytes")}
