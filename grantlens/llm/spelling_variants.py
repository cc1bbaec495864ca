"""Words that differ by one letter, found by comparing blocks of words densely.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Then their common prefix and their common suffix together reach the
length of the longer word minus one. To compare only words that can be near,
each word is cut into three parts: one edit leaves two of them as they are, so
near words share a block named by what is outside the third part. A block is a
matrix of code points; whole columns of pairs are compared at once. Blocks of
many words are cut into tiles, and every pair of tiles is a block of its own.

The commonest near word of a rare word is taken for its usual spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import LOWER, runs, slices, text_bytes
from grantlens.session import stored

PARTS = 3
#: Words of a tile; a block holds one or two tiles.
TILE_WORDS = 2048
#: Characters of a tile, for words of unusual length.
TILE_CHARS = 1 << 20
#: Rows gathered before they are compared, and characters compared at once.
CHUNK_ROWS = 50_000
CHUNK_CHARS = 1 << 21


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF."""
    plain = (LOWER[data] >= 97) & (LOWER[data] <= 122)
    lead = data == 0xC3  # starts the two bytes of U+00C0 to U+00FF, and nothing else
    plain |= lead
    plain[1:] |= lead[:-1]
    return plain


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the words of all texts with at least ``min_length`` letters and ``min_count`` occurrences.

    A word is a longest run of letters (A-Z, a-z, U+00C0 to U+00FF); only A-Z is lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(b, "text", 1 << 23) for b in batches):
            data, offsets = text_bytes(part.column("text"))
            inside = letters(data)
            starts, ends, _ = runs(inside, offsets)
            accents = np.concatenate(([0], np.cumsum(data == 0xC3)))
            long = ends - starts - (accents[ends] - accents[starts]) >= min_length
            border = np.zeros(len(data) + 1, np.int8)
            border[starts[long]] = 1
            border[ends[long]] -= 1
            kept = LOWER[data[np.cumsum(border[:-1], dtype=np.int8).view(bool)]]
            at = np.concatenate(([0], np.cumsum((ends - starts)[long])))
            words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(kept))
            found = words.value_counts()
            yield pa.record_batch({"word": found.field("values").cast(pa.string()), "n": found.field("counts")})

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def blocks(words: DataFrame) -> DataFrame:
    """(slot, block, pair, tile, word, n): every word in each block where a near word may be.

    ``slot`` stands for the length of the longer word and the part that may differ.
    ``tile`` is the word's tile, and ``pair`` is set where two different tiles meet.
    """
    slots = F.array(*[F.struct(F.lit(more).alias("more"), F.lit(k).alias("k")) for more in (0, 1) for k in range(PARTS)])
    cut = words.select("word", "n", F.length("word").alias("size"), F.explode(slots).alias("s"))
    cut = cut.select("word", "n", "size", (F.col("size") + F.col("s.more")).alias("longer"), "s.k")
    head = F.expr(f"substring(word, 1, cast(longer * k div {PARTS} AS int))")
    tail = F.expr(f"right(word, cast(longer - longer * (k + 1) div {PARTS} AS int))")
    placed = cut.select(
        (F.col("longer") * PARTS + F.col("k")).alias("slot"), F.xxhash64(head, tail).alias("block"), "word", "n", "size"
    )
    tiles = F.greatest(F.ceil(F.count(F.lit(1)) / TILE_WORDS), F.ceil(F.sum("size") / TILE_CHARS)).cast("int")
    large = stored(placed.groupBy("slot", "block").agg(tiles.alias("tiles")).where("tiles > 1"), "large-blocks")
    tiled = placed.join(large, ["slot", "block"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = tiled.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    return met.select(
        "slot", F.xxhash64("block", low, high).alias("block"), (low != high).alias("pair"), "tile", "word", "n"
    )


def _matrix(words: list[str]) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    codes = np.array(words, np.str_).view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.uint8) if codes.max() < 256 else codes


def near_pairs(slot: np.ndarray, name: np.ndarray, apart: np.ndarray, tile: np.ndarray, words: list[str]):
    """Row numbers (a, b) of the near words in all blocks; over all slots each pair of words comes once.

    Rows with equal ``name`` make a block and stand together; where ``apart`` is set, words of one tile aren't compared.
    """
    forward, backward = _matrix(words), _matrix([w[::-1] for w in words])
    size = np.fromiter(map(len, words), np.int64, len(words))
    longer, part = slot // PARTS, slot % PARTS
    low, high = longer * part // PARTS, longer * (part + 1) // PARTS
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = 1
    while len(a := np.flatnonzero(name[:-step] == name[step:])):
        b = a + step
        fits = (np.maximum(size[a], size[b]) == longer[a]) & (~apart[a] | (tile[a] != tile[b]))
        a, b = a[fits], b[fits]
        prefix = np.argmin(forward[a] == forward[b], axis=1)
        here = (prefix >= low[a]) & (prefix < high[a])  # else the pair is found in the slot of another part
        a, b, prefix = a[here], b[here], prefix[here]
        suffix = np.argmin(backward[a] == backward[b], axis=1)
        near = prefix + suffix >= longer[a] - 1
        left.append(a[near])
        right.append(b[near])
        step += 1
    return np.concatenate(left), np.concatenate(right)


def _compared(slot: np.ndarray, name: np.ndarray, rows: pa.Table) -> pa.RecordBatch:
    """Number of near words, and the commonest of them, for every row that has any in its block."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    a, b = near_pairs(slot, name, rows.column("pair").to_numpy(), rows.column("tile").to_numpy(), words)
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    known = np.unique(b)
    rank = np.zeros(len(words), np.int64)
    rank[known[np.lexsort((np.array([words[i] for i in known], np.str_), -n[known]))]] = np.arange(len(known))
    order = np.lexsort((rank[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    names = rows.column("word").combine_chunks()
    best = pa.StructArray.from_arrays([pa.array(-n[b[first]]), names.take(pa.array(b[first]))], ["less", "word"])
    return pa.record_batch(
        {"word": names.take(pa.array(a[first])), "n_near": np.diff(first, append=len(a)), "best": best}
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): near words of every word that has some, with a row for each block where they are.

    ``best`` is a struct (less, word) for the commonest near word, at equal
    counts the first in code-point order; ``less`` is its count, negative.
    """

    def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            slot, block = batch.column("slot").to_numpy(), batch.column("block").to_numpy()
            starts = np.flatnonzero((slot[1:] != slot[:-1]) | (block[1:] != block[:-1])) + 1
            if len(starts) and sum(b.num_rows for b in waiting) + batch.num_rows >= CHUNK_ROWS:
                yield pa.Table.from_batches([*waiting, batch.slice(0, starts[-1])])
                batch, waiting = batch.slice(starts[-1]), []
            waiting.append(batch)
        if waiting:
            yield pa.Table.from_batches(waiting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            slot, block = table.column("slot").to_numpy(), table.column("block").to_numpy()
            new = np.concatenate(([True], (slot[1:] != slot[:-1]) | (block[1:] != block[:-1])))
            name, starts = np.cumsum(new), np.append(np.flatnonzero(new), len(new))
            width = slot[starts[1:] - 1] // PARTS  # grows, since slots are in order
            i = 0
            while i < len(width):
                chars = (starts[i + 1 :] - starts[i]) * width[i:]
                j = i + max(1, int(np.searchsorted(chars, CHUNK_CHARS, side="right")))
                own = slice(starts[i], starts[j])
                yield _compared(slot[own], name[own], table.slice(starts[i], starts[j] - starts[i]))
                i = j

    dealt = blocks(words).repartition("slot", "block").sortWithinPartitions("slot", "block")
    return dealt.mapInArrow(run, "word string, n_near bigint, best struct<less: bigint, word: string>")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for all words with a form: forms are followed to the last, twice as far in each round."""
    roots = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )


def grouped(docs: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of the texts in ``docs`` (column text).

    ``n`` counts occurrences, ``n_near`` the words that differ by one letter.
    ``form`` is the commonest of these (at equal counts the first in code-point
    order) if it occurs at least ``dominance`` times as often, which must be more than once; else
    NULL. ``root`` is the last word reached by going from form to form; a word without a form is its own.
    NULL and empty texts have no words; repeated rows count each time; other columns don't matter.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more")
    words = stored(word_counts(docs, min_length, min_count), "word-counts")
    none = F.lit(None).cast("struct<less: bigint, word: string>")
    rows = near_words(words).select("word", F.lit(0).cast("long").alias("n"), "n_near", "best").unionByName(
        words.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.alias("best"))
    )
    sums = rows.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    forms = stored(
        sums.select(
            "word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        ),
        "spelling-forms",
    )
    return forms.join(_roots(forms), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
