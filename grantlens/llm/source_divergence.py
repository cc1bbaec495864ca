"""How far the vocabularies of text sources differ, per language.

Terms are counted by sorting pointers: for a slice of texts, every pointer to
the start of a word is put in order of the word behind it, eight letters at a
time (a multikey sort). Equal words then stand in one run, whose length and number of texts
per source are the counts. Only these leave the slice.

Each source's counts, smoothed over all kept terms of its language, give
shares in parts of a billion. The triangular discrimination of two shares p and q,
(p - q)^2 / (p + q), adds up over all terms to the divergence of two sources,
and ranks the terms that a source uses more than its language does. All
arithmetic is on whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.words import LOWER, runs, slices, text_bytes
from grantlens.session import stored

#: Text sorted at once.
SLICE_BYTES = 1 << 22
#: Shares are counted in parts of this.
SCALE = 1_000_000_000
#: Terms times sources in one step of the comparison.
CELLS = 1 << 20

#: Bytes of UTF-8 text that belong to terms: ASCII letters, and all bytes of other characters.
IN_TERM = np.arange(256) >= 0x80
IN_TERM[[*range(65, 91), *range(97, 123)]] = True


def sorted_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers' order by the words they start, and which places in that order begin a new word.

    Equal words keep the order of their pointers. No word may hold a zero byte.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)

    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    places, depth = order.copy(), 0  # whole runs of words that are equal so far
    while len(places):
        words = order[places]
        left = ends[words] - starts[words] - depth
        keys = eights[np.minimum(starts[words] + depth, len(data))].view(">u8")[:, 0].astype(np.uint64)
        unused = np.clip(8 - left, 0, 7).astype(np.uint64) * np.uint64(8)
        keys = np.where(left > 0, keys >> unused << unused, np.uint64(0))
        own = np.cumsum(new[places])
        inner = np.lexsort((keys, own)) if depth else np.argsort(keys, kind="stable")
        order[places], keys, left = words[inner], keys[inner], left[inner]
        new[places[0]] = True
        new[places[1:]] |= keys[1:] != keys[:-1]
        heads = np.flatnonzero(new[places])
        size = np.diff(heads, append=len(places))
        unsure = (np.maximum.reduceat(left, heads) > 8) & (size > 1)
        places = places[np.repeat(unsure, size)]
        depth += 8
    return order, new


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of every term, and the rows that hold it.

    Counts come from slices of the texts; several rows may stand for one term of a source.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(b, "text", SLICE_BYTES) for b in batches):
            part = part.take(pc.sort_indices(part, [("lang", "ascending"), ("source", "ascending")]))
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * (len(source.dictionary) + 1) + source.indices.to_numpy()
            data, offsets = text_bytes(part.column("text"))
            data = LOWER[data]
            starts, ends, counts = runs(IN_TERM[data], offsets)
            if not len(starts):
                continue
            order, new = sorted_words(data, starts, ends)
            text = np.repeat(np.arange(len(counts)), counts)[order]
            owner = group[text]
            head = new.copy()  # of a term in a group
            head[1:] |= owner[1:] != owner[:-1]
            fresh = head.copy()
            fresh[1:] |= text[1:] != text[:-1]
            at = np.flatnonzero(head)
            first = order[at]
            size = ends[first] - starts[first]
            places = np.repeat(starts[first] - np.cumsum(size) + size, size) + np.arange(size.sum())
            terms = pa.LargeStringArray.from_buffers(
                len(at), pa.py_buffer(np.concatenate(([0], np.cumsum(size)))), pa.py_buffer(data[places])
            )
            rows = pa.array(text[at])
            yield pa.record_batch(
                {
                    "lang": part.column("lang").take(rows),
                    "source": part.column("source").take(rows),
                    "term": terms.cast(pa.string()),
                    "n": np.diff(at, append=len(order)),
                    "n_docs": np.add.reduceat(fresh.astype(np.int64), at),
                }
            )

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n bigint, n_docs bigint"
    )


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, uses) for the terms in at least ``min_docs`` rows of a language; ``uses`` has (source, n)."""
    by_source = (
        term_counts(docs)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    return terms.where(F.col("n_docs") >= min_docs).drop("n_docs")


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of ``n`` in ``total``, in parts of SCALE; in decimals, as the product may exceed a long."""
    parts = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return F.call_function("div", parts, (total + 2 * n_terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + SCALE * n // total in 64-bit numbers, by long division in steps of three digits; n must not exceed total."""
    out = np.zeros(np.broadcast_shapes(n.shape, total.shape), np.int64)
    for _ in range(3):
        n = n * 1000
        out = out * 1000 + n // total
        n = n % total
    return out + 1


def _pair_sums(terms: DataFrame, languages: DataFrame) -> DataFrame:
    """(lang, a, b, value): divergence of each two sources by parts, as positions in the language's list of sources."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            for k, name in enumerate(lang.dictionary):
                own = batch.filter(pc.equal(lang.indices, k))
                sources = own.column("sources")[0].values
                totals = sources.field("total").to_numpy() + 2 * own.column("n_terms")[0].as_py()
                uses = own.column("uses")
                column = pc.index_in(uses.flatten().field("source"), value_set=sources.field("source")).to_numpy()
                row = pc.list_parent_indices(uses).to_numpy()
                n = uses.flatten().field("n").to_numpy()
                sums = np.zeros((len(sources), len(sources)), np.int64)
                step = max(1, CELLS // len(sources))
                for low in range(0, own.num_rows, step):
                    here = slice(*np.searchsorted(row, (low, low + step)))
                    table = np.full((len(sources), min(step, own.num_rows - low)), 2, np.int64)
                    table[column[here], row[here] - low] += n[here]
                    p = shares(table, totals[:, None])
                    for a in range(len(sources) - 1):
                        apart = p[a + 1 :] - p[a]
                        sums[a, a + 1 :] += (apart * apart // (p[a + 1 :] + p[a])).sum(axis=1)
                a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
                yield pa.record_batch(
                    {
                        "lang": pa.array([name.as_py()] * len(a), pa.string()),
                        "a": a.astype(np.int32),
                        "b": b.astype(np.int32),
                        "value": (sums + sums.T)[a, b],
                    }
                )

    joined = terms.join(languages, "lang").select("lang", "uses", "sources", "n_terms")
    parts = joined.mapInArrow(compare, "lang string, a int, b int, value bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audited(docs: DataFrame, min_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of ``docs`` differs from the others of its language.

    With part ``pair``, item is another source of the language and value the
    divergence from it, summed over all terms in at least ``min_docs`` rows of the language. With
    part ``term``, item is one of the ``most_terms`` terms that the source uses most beyond the whole
    language. Ranks go by falling value, then by item.

    ``docs`` needs text, lang and source; NULL counts as an empty string in each, and
    repeated rows count each time. A source without terms is compared like any other; a
    language's only source has no pairs. The comparison costs terms times
    squared sources for each language, as its result has a row for every two sources.
    """
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = stored(kept_terms(filled, min_docs), "kept-terms")
    used = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("use")).select(
        "lang", "term", "lang_n", "use.source", "use.n"
    )
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(
        filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]),
        "source-totals",
    )
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    languages = stored(
        sources.groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total"))
        .join(sizes, "lang", "left")
        .fillna(0, ["n_terms"]),
        "language-sources",
    )

    listed = languages.select("lang", F.posexplode("sources").alias("a", "one"), "sources")
    pairs = listed.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other"))
    pair = (
        pairs.where("a != b")
        .join(_pair_sums(terms, languages), ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked_pairs = pair.withColumn("rank", F.row_number().over(order))

    known = used.join(sources, ["lang", "source"]).join(languages.drop("sources"), "lang")
    p = _share(F.col("n"), F.col("total"), F.col("n_terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    term = known.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    marked = term.where("p > q").select("lang", "source", "part", "item", _distance(F.col("p"), F.col("q")).alias("value"))
    ranked_terms = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return ranked_pairs.unionByName(ranked_terms)
