"""Removal of repeated passages by windows of three lines.

Every three consecutive lines form a window, and windows overlap. A window that
occurs anywhere earlier in the corpus is a repetition, and all lines it covers
go. One or two lines of more than 50 words together are such a window too; other
single repeated lines, such as headings, stay. "Earlier" is the order of
doc_id and line. Each removed line is still there at some earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import lines_of, mixed, slices, with_columns, words_of
from grantlens.session import stored

WINDOW = 3
#: Shorter runs of lines count as windows if they have more words than this.
LONG = 50


def windows(docs: DataFrame) -> DataFrame:
    """(key, key2, doc_id, text_key, first, last, again) for every window of non-blank lines of ``docs``.

    ``key`` and ``key2`` together are a hash of 128 bits, which is equal for equal windows only.
    ``first`` and ``last`` are line numbers, ``text_key`` is a hash of the whole
    text, and ``again`` marks windows that occur earlier in the same text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            hashes, text, number = lines_of(batch.column("text"))
            words = words_of(batch.column("text"))
            breaks = np.concatenate(([0], np.cumsum(words.data == 0x0A)))
            line = breaks[words.starts] + np.repeat(np.arange(len(words.counts)), words.counts)
            n_words = np.concatenate(([0], np.cumsum(np.unique(line, return_counts=True)[1])))
            for size in range(1, WINDOW + 1):
                at = np.arange(max(0, len(text) - size + 1))
                at = at[text[at] == text[at + size - 1]]
                if size < WINDOW:
                    at = at[n_words[at + size] - n_words[at] > LONG]
                keys = np.full((len(at), 2), size, np.uint64)
                for k in range(size):
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k])
                order = np.lexsort((at, keys[:, 1], keys[:, 0], text[at]))
                again = np.zeros(len(at), bool)
                same = (keys[order][1:] == keys[order][:-1]).all(axis=1) & (text[at][order][1:] == text[at][order][:-1])
                again[order[1:][same]] = True
                rows = pa.array(text[at])
                yield pa.record_batch(
                    {
                        "key": keys[:, 0].copy().view(np.int64),
                        "key2": keys[:, 1].copy().view(np.int64),
                        "doc_id": batch.column("doc_id").take(rows),
                        "text_key": batch.column("text_key").take(rows),
                        "first": number[at].astype(np.int32),
                        "last": number[at + size - 1].astype(np.int32),
                        "again": again,
                    }
                )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, f"key bigint, key2 bigint, doc_id {ids}, text_key bigint, first int, last int, again boolean"
    )


def repetitions(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans): per document the line ranges of windows that occur earlier in the corpus."""
    found = stored(windows(docs), "line-windows")
    earliest = stored(
        found.groupBy("key", "key2")
        .agg(F.min("doc_id").alias("earliest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-windows",
    )
    later = found.join(earliest, ["key", "key2"]).where(F.col("again") | (F.col("doc_id") > F.col("earliest")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_repetitions(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of repeated windows cut out of ``text``, and their number in ``n_removed_lines``.

    ``docs`` needs doc_id, the key, and text. Blank lines don't count for
    windows and go with the window around them. Texts without
    windows, empty and NULL ones included, stay as they are. So do rows
    without a doc_id, and the repeated windows of rows that share one.
    """

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        texts, removed = [], []
        for text, spans in zip(part.column("text"), part.column("spans"), strict=True):
            if not spans.is_valid:
                texts.append(text.as_py())
                removed.append(0)
                continue
            lines, own = text.as_py().split("\n"), spans.as_py()
            change = np.zeros(len(lines) + 1, np.int64)
            np.add.at(change, [s["first"] for s in own], 1)
            np.add.at(change, [s["last"] + 1 for s in own], -1)
            stays = np.cumsum(change)[:-1] == 0
            texts.append("\n".join([line for line, stay in zip(lines, stays, strict=True) if stay]))
            removed.append(int((~stays).sum()))
        return [pa.array(texts, pa.string()), pa.array(removed, pa.int32())]

    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_removed_lines"))).alias("others")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), others)
    joined = keyed.join(repetitions(docs), ["doc_id", "text_key"], "left").select("text", "spans", "others")
    return (
        with_columns(joined, "text string, n_removed_lines int", cut)
        .select("others.*", "text", "n_removed_lines")
        .select(*(c for c in docs.columns if c != "n_removed_lines"), "n_removed_lines")
    )
