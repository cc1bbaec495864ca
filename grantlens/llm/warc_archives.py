"""Web archives (WARC): writing pages, and reading records back from any byte range.

A reader that starts inside an archive can't tell a record from a payload that
quotes one: both show the signature ``WARC/``. So every task notes, for each
signature at the start of a line, where the record would end if it were one, and
with it the place of the next record. A file's first byte starts a record; what its chain of
such pointers reaches are the records, everything else is payload. Within a byte range the
chain is followed in one step, and across ranges by pointer jumping, which
doubles the distance in each round.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.session import fresh_folder, stored

#: No record header has a line that starts so, but for its first.
MARK = "\nWARC/"
CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
FIELD = re.compile(rb"^([^\r\n:]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)

PIECES = "file string, block bigint, seq int, at bigint, size bigint, next bigint, ends bigint, whole boolean, body binary"
RECORDS = """file string, record_type string, record_id string, target_uri string, date string, refers_to string,
payload_bytes bigint, payload_digest string, payload binary, intact boolean"""


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of ``payload`` as 32 base-32 characters."""
    digits = F.sha1(payload)  # five of them make four characters
    places = F.sequence(F.lit(0), F.lit(31))

    def letter(i: Column) -> Column:
        five = F.conv(F.substring(digits, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        bits = F.call_function("shiftright", five, 15 - 5 * (i % 4)).bitwiseAND(F.lit(31))
        return F.substring(F.lit(BASE32), bits + 1, F.lit(1))

    return F.array_join(F.transform(places, letter), "")


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def write_pages(pages: DataFrame, folder: str, revisit_bytes: int = 0, compression: str = "none") -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to archives in a new ``folder``.

    Of pages with equal content of at least ``revisit_bytes`` bytes, the one with the
    largest page_id is written in full, and the others as revisits of it. NULL
    html counts as empty. Rows that repeat a page_id and its content are each written
    in full. Other columns don't matter. ``compression`` may be gzip; such
    files are read by one task each.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("content"))
    large = F.octet_length("html") >= revisit_bytes
    latest = stored(
        rows.where(large).groupBy("content").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "repeated-pages",
    )
    known = rows.join(latest, "content", "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull(), F.lit(False))
    bare = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")  # white space would end the field
    http = F.concat(
        F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
        F.octet_length("html").cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    time = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page_uri(F.col("page_id"))),
        ("WARC-Date", time),
        ("WARC-Target-URI", F.when(bare != "", bare)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html").cast("binary")))),
        ("WARC-Refers-To", F.when(again, _page_uri(F.col("latest")))),
        ("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    record = F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)
    known.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", compression).text(folder)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut before every signature, with the columns PIECES.

    ``block`` is the byte range that a task has read, ``seq`` the piece's number in it. The other
    places count from the start of the range: ``at`` is the signature, ``size`` the bytes up to
    the next one, ``ends`` the end of the record that may start here, and ``next`` the one after it (NULL if none can);
    ``whole`` says that the piece holds all of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, seq, place = None, 0, 0
        for batch in batches:
            rows = []
            for value, file, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if where != (file, block):
                    where, seq, place = (file, block), 0, 0
                first = block == 0 and seq == 0
                body = value if first else b"WARC/" + value
                at = place if first else place - 5
                head = body.find(b"\r\n\r\n") + 4
                if head < 4 and body.endswith(b"\r\n\r"):  # the signature after it took the line feed
                    head = len(body) + 1
                size = dict(_fields(body[:head])).get("content-length", "") if head >= 4 and VERSION.match(body) else ""
                ends = at + head + int(size) if size.isascii() and size.isdigit() else None
                whole = ends is not None and ends <= at + len(body)
                rows.append((file, block, seq, at, len(value) + len(MARK), ends and ends + 4, ends, whole, body))
                seq, place = seq + 1, place + len(value) + len(MARK)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES, strict=True)], names=PIECE_NAMES)

    lines = spark.read.option("lineSep", MARK).text(path)
    found = lines.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    return found.mapInArrow(run, PIECES)


PIECE_NAMES = [c.split()[0] for c in PIECES.split(", ")]
PIECE_TYPES = [pa.string(), pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.bool_(), pa.binary()]


def _fields(header: bytes) -> list[tuple[str, str]]:
    return [(k.decode("utf-8", "replace").lower(), v.decode("utf-8", "replace")) for k, v in FIELD.findall(header)]


def _ranges(cut: DataFrame) -> DataFrame:
    """(file, block, seq, at, next, ends): one row for each byte range, with arrays that hold places in the file."""
    ranges = cut.groupBy("file", "block").agg(
        F.sum("size").alias("size"), F.sort_array(F.collect_list(F.struct("seq", "at", "next", "ends", "whole"))).alias("p")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = ranges.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    places = [F.transform(f"p.{c}", lambda x: x + F.col("base")).alias(c) for c in ("at", "next", "ends")]
    return base.select("file", "block", "p.seq", "p.whole", *places)


def _followed(at: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every candidate the last one that its chain reaches in the range, and whether the chain goes on behind it."""
    target = np.minimum(np.searchsorted(at, following), len(at) - 1)
    inside = at[target] == following
    jump = np.where(inside, target, np.arange(len(at)))
    while not np.array_equal(jump, further := jump[jump]):
        jump = further
    return jump, (following > at[-1])[jump]


def _links(ranges: DataFrame) -> DataFrame:
    """(file, block, at, to, last, ends): where the chain of each candidate leaves its range.

    ``last`` is the chain's last record in the range, and ``ends`` the end of that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at, following, ends = (
                    batch.column(c)[row].values.fill_null(-1).to_numpy() for c in ("at", "next", "ends")
                )
                jump, leaves = _followed(at, following)
                yield pa.record_batch(
                    {
                        "file": pa.array([batch.column("file")[row].as_py()] * len(at), pa.string()),
                        "block": np.full(len(at), batch.column("block")[row].as_py()),
                        "at": at,
                        "to": pa.array(following[jump], mask=~leaves),
                        "last": at[jump],
                        "ends": ends[jump],
                    }
                )

    return ranges.mapInArrow(run, "file string, block bigint, at bigint, to bigint, last bigint, ends bigint")


def _entries(links: DataFrame) -> DataFrame:
    """(file, at): the candidates at which the chain from the start of each file enters a byte range."""
    entered = links.select("file", F.col("to").alias("at")).where("at IS NOT NULL").distinct()
    starts = links.where("at = 0").select("file", "at")
    jumps = stored(
        links.join(entered.unionByName(starts).distinct(), ["file", "at"], "left_semi").select("file", "at", "to"), "archive-jumps"
    )
    reached = starts
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).where("to IS NOT NULL").select("file", F.col("to").alias("at"))
        reached = stored(reached.unionByName(further), "archive-entries")
        after = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("far"))
        jumps = stored(jumps.join(after, ["file", "to"]).select("file", "at", F.col("far").alias("to")), "archive-jumps")
    return reached


def _exceptions(ranges: DataFrame) -> DataFrame:
    """(file, block, seq, record): all pieces that aren't a whole record.

    ``record`` is the place of the record to which the piece belongs; NULL if no record reaches it.
    """
    links = stored(_links(ranges), "archive-links")
    entries = links.join(_entries(links), ["file", "at"]).select("file", "block", F.col("at").alias("entry"), "last", F.col("ends").alias("last_ends"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_record = F.when(F.col("last").isNotNull(), F.struct("last", "last_ends"))
    known = (
        ranges.join(entries, ["file", "block"], "left")
        .withColumn("open", F.last(open_record, ignorenulls=True).over(before))
        .select("file", "block", "seq", "at", "next", "ends", "whole", "entry", F.col("open.last").alias("record"), F.col("open.last_ends").alias("until"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                record, until, expected = row["record"], row["until"] or 0, row["entry"]
                rows = []
                for seq, at, following, ends, whole in zip(*(row[c] for c in ("seq", "at", "next", "ends", "whole")), strict=True):
                    if at == expected and following is not None:
                        record, until, expected = at, ends, following
                    if at != record or not whole:
                        rows.append((seq, record if at == record or at < until else None))
                if rows:
                    numbers, owners = zip(*rows, strict=True)
                    yield pa.record_batch(
                        {
                            "file": pa.array([row["file"]] * len(rows), pa.string()),
                            "block": pa.array([row["block"]] * len(rows), pa.int64()),
                            "seq": pa.array(numbers, pa.int32()),
                            "record": pa.array(owners, pa.int64()),
                        }
                    )

    return known.mapInArrow(run, "file string, block bigint, seq int, record bigint")


def _parsed(file: str, parts: list[bytes]) -> tuple:
    """The columns RECORDS of one record, whose pieces are ``parts``."""
    data = b"\n".join(parts)
    head = data.find(b"\r\n\r\n") + 4
    fields = dict(_fields(data[:head]))
    size = int(fields["content-length"])
    block, kind = data[head : head + size], fields.get("warc-type")
    payload, n_bytes = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = dict(_fields(http)).get("content-length", "")
        n_bytes = int(declared) if declared.isascii() and declared.isdigit() else None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    intact = len(block) == size
    if kind == "revisit":
        digest = declared
    else:
        n_bytes, intact = len(payload), intact and declared in (None, digest)
    names = ("warc-record-id", "warc-target-uri", "warc-date", "warc-refers-to")
    return (file, kind, *(fields.get(n) for n in names), n_bytes, digest, payload, intact)


def records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, with the columns RECORDS.

    For HTTP responses the payload is the page without the HTTP header. A revisit has an empty payload, and
    size and digest of the page that it stands for. ``intact`` is false if the record is
    cut off or its digest is wrong. What follows a record of wrong length can't be
    told from payload and is left out, as are files that don't start with a record. Compressed
    files (.gz) are read whole by one task each.
    """
    cut = pieces(spark, path)
    folder = fresh_folder(spark, "archive-pieces")
    cut.write.option("compression", "zstd").parquet(folder)
    cut = spark.read.schema(cut.schema).parquet(folder)
    ranges = stored(_ranges(cut), "archive-ranges")
    odd = stored(_exceptions(ranges), "archive-exceptions")
    key = ["file", "block", "seq"]
    whole = cut.join(odd, key, "left_anti").select("file", F.array("body").alias("parts"))
    several = (
        cut.join(odd.where("record IS NOT NULL"), key)
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("block", "seq", "body"))).alias("p"))
        .select("file", F.col("p.body").alias("parts"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = [_parsed(f, p) for f, p in zip(*(c.to_pylist() for c in part.columns), strict=True)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)

    names = [c.split()[0] for c in re.split(r",\s+", RECORDS)]
    types = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.binary(), pa.bool_()]
    return whole.unionByName(several).mapInArrow(run, RECORDS)


def page_id(uri: Column, kind: str) -> Column:
    """The page_id, of type ``kind``, in a record id that ``write_pages`` made."""
    return F.url_decode(F.nullif(F.regexp_extract(uri, "^<page:(.*)>$", 1), F.lit(""))).cast(kind)
