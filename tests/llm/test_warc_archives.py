"""Web archives: written pages come back whole, and any byte ranges give what a reader from the start finds."""

import base64
import gzip
import hashlib
import os
import random
import re

import pytest

from grantlens.llm import warc_archives


def read_from_start(data):
    """Payloads of plain records, read one after another."""
    out, at = [], 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at) + 4
        size = int(re.search(rb"Content-Length: (\d+)", data[at:head])[1])
        out.append(data[head : head + size])
        at = head + size + 4
    return out


def record(payload, extra=b""):
    return b"WARC/1.0\r\nWARC-Type: resource\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (extra, len(payload), payload)


def payloads(rng, n):
    """Made-up payloads, many of which quote signatures and whole records."""
    parts = [b"WARC/1.0\r\n", b"\nWARC/", b"\r\n", b"\n", b"text", b"\xff\xfe\x00", b"\r\n\r\n", b"Content-Length: 3\r\n"]
    out = [b"".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(n)]
    out += [record(b"inner " + x) for x in out[:5]] + [b"\r\n\r\n" + record(x) * 3 for x in out[:5]]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("range_bytes", [199, 1 << 20])
def test_records_by_byte_ranges(spark, tmp_folder, range_bytes):
    rng = random.Random(range_bytes)
    expected = {}
    for name, n in (("a.warc", 12), ("b.warc", 1), ("c.warc.gz", 9)):
        data = b"".join(record(p, b"WARC-Target-URI: http://made.up/WARC/1.0\r\n") for p in payloads(rng, n))
        with open(os.path.join(tmp_folder, name), "wb") as f:
            f.write(gzip.compress(data) if name.endswith("gz") else data)
        expected[name] = sorted(read_from_start(data))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        got = warc_archives.records(spark, tmp_folder).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {n: sorted(bytes(r.payload) for r in got if r.file.endswith(n)) for n in expected} == expected
    assert all(r.intact for r in got)


def test_broken_archives(spark, tmp_folder):
    good = record(b"good")
    files = {"cut": good + record(b"x" * 50)[:-30], "other": b"text\n" + good, "wrong": good + good.replace(b": 4", b": 3") + good}
    for name, data in files.items() | {("empty", b"")}:
        with open(os.path.join(tmp_folder, name), "wb") as f:
            f.write(data)
    got = [(os.path.basename(r.file), bytes(r.payload), r.intact) for r in warc_archives.records(spark, tmp_folder).collect()]
    assert sorted(got) == [("cut", b"good", True), ("cut", b"x" * 24, False), ("wrong", b"goo", True), ("wrong", b"good", True)]


@pytest.mark.parametrize("revisit_bytes", [0, 4])
def test_pages_come_back(spark, tmp_folder, revisit_bytes):
    html = [None, "", "same", "same", "<p>é中</p>", "WARC/1.1\r\n\r\n", "\nWARC/1.0\r\nContent-Length: 0\r\n\r\n", "a", "a", "same"]
    html += ["long " * 500_000, "ends\r\n\r\n", "ends\n"]
    rows = [(i, h, "http://made.up/a b\r\nX: y" if i % 3 else None, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, latest string")
    folder = os.path.join(tmp_folder, "archives")
    warc_archives.write_pages(pages, folder, revisit_bytes)
    found = warc_archives.records(spark, folder)
    got = {}
    for r in found.withColumn("page_id", warc_archives.page_id(found.record_id, "long")).collect():
        got[r.page_id] = (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload).decode())
        assert r.intact
    expected = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        again = last != i and len(data) >= revisit_bytes
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("revisit", f"<page:{last}>") if again else ("response", None)
        expected[i] = (*kind, len(data), digest, "" if again else data.decode())
    assert got == expected


def test_repeated_and_missing_ids(spark, tmp_folder):
    pages = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, "u", "x"), (None, "u", "y")], "page_id long, url string, html string")
    warc_archives.write_pages(pages, os.path.join(tmp_folder, "archives"))
    got = warc_archives.records(spark, os.path.join(tmp_folder, "archives")).collect()
    assert sorted((r.record_id, r.record_type) for r in got) == [("<page:1>", "response")] * 2 + [("<page:>", "response"), ("<page:>", "revisit")]


def test_empty_table(spark, tmp_folder):
    folder = os.path.join(tmp_folder, "archives")
    warc_archives.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc_archives.records(spark, folder).collect() == []
