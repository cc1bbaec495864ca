"""Near-duplicate texts by SimHash, found through the codewords of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in the lower or the upper half. Each half is searched with anchors: the
codewords of the Hamming code on 31 bits plus one free bit. Every half lies
within one bit of exactly one codeword with its own free bit, its home anchor.
By the triangle inequality a partner with one bit more or less lies within two
bits of that anchor. So each fingerprint is copied to all anchors within two
bits (17 at most), and homes and copies are compared anchor by anchor.

Only distinct fingerprints are compared: any number of exact copies counts
once. A fingerprint has a bounded number of others within the distance, so the
links grow with the number of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.operators.graph import component_labels
from grantlens.session import stored

SHINGLES_AT_ONCE = 1 << 16

# Bit p of a half stands at position p of the Hamming code; MASKS[i] has the
# positions whose number has bit i set. Position 0 is the free bit.
MASKS = [sum(1 << p for p in range(32) if p >> i & 1) for i in range(5)]


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash over the XXH64 of all word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # lower() of bytes changes A-Z alone
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = partial(xxhash.xxh64_intdigest, seed=seed)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        part = words[i : min(n, i + SHINGLES_AT_ONCE) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(min(shingle_words, len(words)))), strict=False))
        h = np.fromiter(map(digest, shingles), np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch(
                {"doc_id": batch.column(0), "fp": np.array(found, np.uint64).view(np.int64)}
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, fp bigint")


def _syndrome(half: Column) -> Column:
    """Number of the position to flip for reaching the home anchor; 0 for a codeword."""
    bits = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(m))) % 2, i) for i, m in enumerate(MASKS)]
    return bits[0] + bits[1] + bits[2] + bits[3] + bits[4]


def _bit(position: Column) -> Column:
    return F.element_at(F.array(*[F.lit(1 << p).cast("long") for p in range(32)]), position + 1)


def _halves(fps: DataFrame) -> DataFrame:
    """One row for each half of a fingerprint: its number, its value and its syndrome."""
    low = F.lit(0xFFFFFFFF)
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.col("fp").bitwiseAND(low).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fp", 32).alias("half")),
    )
    return fps.select("fp", F.explode(halves).alias("h")).select(
        "fp", "h.side", "h.half", _syndrome(F.col("h.half")).cast("int").alias("syndrome")
    )


def links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in ``fps`` (column ``fp``) within ``max_bits``.

    Each pair comes once. ``max_bits`` may be 0 to 3, which the two halves cover.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    halves = _halves(fps.select("fp").where("fp IS NOT NULL").distinct())
    half, s = F.col("half"), F.col("syndrome")
    home = F.when(s == 0, half).otherwise(half.bitwiseXOR(_bit(s)))
    homes = halves.select("side", home.alias("anchor"), F.col("fp").alias("a"))
    two_off = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)), lambda p: p < p.bitwiseXOR(s)),
        lambda p: half.bitwiseXOR(_bit(p)).bitwiseXOR(_bit(p.bitwiseXOR(s))),
    )
    near = F.concat(F.array(half.bitwiseXOR(_bit(s))), F.when(s == 0, F.array(half)).otherwise(two_off))
    copies = halves.select("side", F.explode(near).alias("anchor"), F.col("fp").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = homes.join(copies, ["side", "anchor"]).where((F.col("a") != F.col("b")) & (apart <= max_bits))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Fingerprints within ``max_bits`` are linked; ``component_id`` is the smallest
    doc_id reachable over links, the row's own included. A NULL text and one
    without words have fingerprint zero and are linked like any other. Rows with
    a repeated doc_id are kept; a NULL doc_id gets the component of its equals.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "first-of-fingerprint")
    groups = component_labels(links(first, max_bits)).withColumnsRenamed({"node": "fp", "component": "group"})
    linked = first.join(groups, "fp")
    smallest = linked.groupBy("group").agg(F.min("first_id").alias("group_id"))
    moved = linked.join(smallest, "group").select("fp", "group_id")
    names = stored(
        first.join(moved, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id")),
        "fingerprint-components",
    )
    return marked.join(names, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
