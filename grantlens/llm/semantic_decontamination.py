"""Benchmark passages in a corpus, verbatim or reworded, by latent semantic retrieval.

Benchmark items are vectors over hashed telling words, those that few documents or
few items have. A randomised singular value decomposition gives a basis of their
space. Every document is cut into overlapping windows of words, as long as the items
need; a window that holds enough of an item by its projection on that space is a
candidate, and is read word by word:

* when the longest common subsequence holds most of the item's telling words, in
  order, the item has leaked;
* when it holds only a part of them, the text is a paraphrase, and counts if the
  answer, the item's last sentence, is there as well.

A window's other words don't count against it, and all telling words count alike. So
each stretch that the second step would accept is a candidate, however many documents
hold the item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import Words, slices, words_of

BUCKET_BITS = 18
STEP = 16
#: Longer items are searched by equal parts of so many words at most.
PART_WORDS = 64
#: Widths of windows in steps, by the length of the part: the narrower for up to half of PART_WORDS.
WIDTHS = (3, 6)
OVERSAMPLING = 10
#: Parts that are searched in one pass over the documents, about. The basis then leaves out next to nothing of them.
PARTS_AT_ONCE = 200


class Item(NamedTuple):
    item_id: int
    words: list[int]  # hashes of the telling words in order
    answer: list[int]  # those of the last sentence
    length: int  # all words


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def term_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each hashed term occurs, and the number of texts."""
    size = 1 << BUCKET_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1, np.int64)
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            words = words_of(batch.column("text"), plain=True)
            at = buckets(words.hashes)
            seen = np.zeros(size, bool)
            for first, end in zip(words.firsts, words.firsts[1:], strict=False):
                seen[own := at[first:end]] = True
                once = np.flatnonzero(seen) if end - first > size // 16 else np.unique(own)
                totals[once] += 1
                seen[own] = False
            totals[-1] += batch.num_rows
        found = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": found, "n": totals[found]})

    parts = docs.select("text").mapInArrow(run, "bucket bigint, n bigint")
    rows = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(size + 1, np.int64)
    n[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return n[:-1], int(n[-1])


def telling_terms(docs: DataFrame, benchmark: DataFrame, least_weight: float) -> np.ndarray:
    """Which hashed terms are telling.

    Terms whose inverse document frequency, from 0 (in each text) to 1 (in one), is
    below ``least_weight`` and that are also common among benchmark items are function
    words. Others are telling however frequent they are, for a leaked passage may have
    been copied to a large part of the corpus.
    """
    n, n_docs = term_counts(docs)
    in_items, n_items = term_counts(benchmark)
    weights = np.log((n_docs + 1) / (n + 1)) / np.log(n_docs + 2)
    common = (in_items >= 3) & (in_items >= 0.05 * n_items)
    return (weights >= least_weight) | ~common


def telling_words(hashes: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Which words of an item stand for it: the telling ones, or all if these are very few."""
    own = telling[buckets(hashes)]
    return own if own.sum() >= 4 else np.ones(len(hashes), bool)


def parts_of(hashes: np.ndarray, telling: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The words that stand for an item, for each of its parts, and the length of the part."""
    own = telling_words(hashes, telling)
    for part in np.array_split(np.arange(len(hashes)), -(-len(hashes) // PART_WORDS) or 1):
        if own[part].any():
            yield hashes[part][own[part]], len(part)


class Terms(NamedTuple):
    """The terms of the items searched at once: a row number for each bucket, -1 for others."""

    rows: np.ndarray
    telling: np.ndarray  # by bucket

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and row number of every word that is such a term."""
        rows = self.rows[buckets(hashes)]
        at = np.flatnonzero(rows >= 0)
        return at, rows[at]


def latent_basis(items: DataFrame, terms: Terms, rank: int, turns: int = 2, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors (term by dimension) of the matrix of the parts of ``items`` (text).

    Randomised subspace iteration. The matrix stays distributed; each turn adds up
    its product with itself and the current basis, cell by cell.
    """
    n_terms = int(terms.rows.max()) + 1

    def product(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in chain.from_iterable(slices(b, "text") for b in batches):
                words = words_of(batch.column("text"), plain=True)
                for first, end in zip(words.firsts, words.firsts[1:], strict=False):
                    for part, _ in parts_of(words.hashes[first:end], terms.telling):
                        own = np.unique(terms.of(part)[1])
                        total[own] += basis[own].sum(axis=0)
            cells = np.flatnonzero(total)
            yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

        parts = items.select("text").mapInArrow(run, "cell bigint, value double")
        cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(basis.size)
        out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return out.reshape(basis.shape)

    basis = np.random.default_rng(seed).standard_normal((n_terms, min(n_terms, rank + OVERSAMPLING)))
    for _ in range(turns):
        basis = np.linalg.qr(product(basis))[0]
    _, turned = np.linalg.eigh(basis.T @ product(basis))
    return basis @ turned[:, ::-1][:, :rank]


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if hit := row & places.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


class Searcher:
    """Finds the items of one block in slices of documents."""

    def __init__(
        self,
        rows: list[tuple[int, str | None]],
        terms: Terms,
        basis: np.ndarray,
        least_overlap: float,
        least_paraphrase: float,
    ):
        self.terms = terms
        self.latent = basis.astype(np.float32)
        self.limits = least_overlap, least_paraphrase
        self.items: list[Item] = []
        parts: dict[int, list[np.ndarray]] = {width: [] for width in WIDTHS}
        part_of: dict[int, list[int]] = {width: [] for width in WIDTHS}
        for item_id, text in rows:
            words = words_of(pa.array([text], pa.string()), plain=True).hashes
            if not len(words):
                continue
            answer = words_of(pa.array(re.split(r"(?<=[.!?])\s+", text.strip())[-1:]), plain=True).hashes
            self.items.append(Item(item_id, self._telling(words), self._telling(answer), len(words)))
            for part, length in parts_of(words, terms.telling):
                own = np.unique(terms.of(part)[1])
                vector = basis[own].sum(axis=0)
                width = WIDTHS[length > PART_WORDS // 2]
                # Scaled so that the part's own terms count in full although the basis may leave some of them out.
                parts[width].append(vector * (len(own) / (vector @ vector) / len(part)))
                part_of[width].append(len(self.items) - 1)
        self.parts = {width: np.array(x, np.float32) for width, x in parts.items() if x}
        self.part_of = {width: np.array(x, np.int64) for width, x in part_of.items()}

    def _telling(self, hashes: np.ndarray) -> list[int]:
        return hashes[telling_words(hashes, self.terms.telling)].tolist()

    def _candidates(self, words: Words) -> np.ndarray:
        """Rows (item, first word, end) of windows that hold enough words of a part of the item, in any order."""
        at, rows = self.terms.of(words.hashes)
        # Windows begin every few words from each text's first word on. The last ones of a text may count words of the
        # next one too, which adds candidates and loses none.
        per = -(-words.counts // STEP)
        steps = np.cumsum(per) - per
        text = np.repeat(np.arange(len(per)), per)
        first = words.firsts[text] + (np.arange(len(text)) - steps[text]) * STEP
        ends = np.searchsorted(at, np.append(first, len(words.hashes)))
        vectors = np.zeros((len(first) + max(WIDTHS), self.latent.shape[1]), np.float32)
        some = np.flatnonzero(ends[1:] > ends[:-1])
        for own in np.array_split(some, len(some) // 1024 + 1):
            if len(own):
                low = ends[own[0]]
                vectors[own] = np.add.reduceat(self.latent[rows[low : ends[own[-1] + 1]]], ends[own] - low, axis=0)
        found = [np.zeros((0, 3), np.int64)]
        for width, parts in self.parts.items():
            shares = vectors @ parts.T
            held = sum(shares[i : i + len(first)] for i in range(width))
            window, part = np.nonzero(held >= self.limits[1] - 0.01)
            end = np.minimum(first[window] + width * STEP, words.firsts[text[window] + 1])
            found.append(np.stack((self.part_of[width][part], first[window], end), axis=1))
        return np.concatenate(found)

    def search(self, words: Words) -> Iterator[tuple[int, int, float, float]]:
        """(text number, item id, share of the item in order, share of its answer) for each leak, once per pair."""
        least_overlap, least_paraphrase = self.limits
        if not len(self.parts) or not len(words.hashes):
            return
        firsts = words.firsts.tolist()
        best: dict[tuple[int, int], tuple[float, float]] = {}
        candidates = self._candidates(words)
        texts = np.searchsorted(words.firsts, candidates[:, 1], side="right") - 1
        for text, (item, first, end) in zip(texts.tolist(), candidates.tolist(), strict=True):
            own = self.items[item]
            if best.get((text, item), (0, 0))[0] >= 1:
                continue
            # The item may begin before the window and end after it.
            low = max(firsts[text], first - own.length)
            stretch = words.hashes[low : min(firsts[text + 1], end + own.length)].tolist()
            overlap = _common(own.words, stretch) / len(own.words)
            if overlap >= least_paraphrase:
                answer = _common(own.answer, stretch) / len(own.answer)
                best[text, item] = max(best.get((text, item), (0, 0)), (overlap, answer))
        for (text, item), (overlap, answer) in best.items():
            if overlap >= least_overlap or answer >= least_overlap:
                yield text, self.items[item].item_id, overlap, answer


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 256,
    least_overlap: float = 0.8,
    least_paraphrase: float = 0.5,
    least_weight: float = 0.25,
) -> DataFrame:
    """(doc_id, item_id, overlap, answer_overlap) for every document of ``docs`` that holds a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``overlap`` is the
    share of the item's telling words found in order. Case and ASCII punctuation
    don't count. Items and texts that are NULL or have no words match nothing.
    The items are searched in blocks of bounded size, each in one pass over all
    documents.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, item_id bigint, overlap double, answer_overlap double"
    telling = telling_terms(docs, benchmark, least_weight)
    n_parts = benchmark.select(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / PART_WORDS))).first()[0] or 0
    n_blocks = -(-n_parts // PARTS_AT_ONCE) or 1
    found = []
    for block in range(n_blocks):
        items = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block)
        rows = [(r.item_id, r.text) for r in items.orderBy("item_id").collect()]
        words = [words_of(pa.array([t], pa.string()), plain=True).hashes for _, t in rows]
        parts = [part for hashes in words for part, _ in parts_of(hashes, telling)]
        if not parts:
            continue
        own = np.unique(buckets(np.concatenate(parts)))
        numbers = np.full(len(telling), -1, np.int32)
        numbers[own] = np.arange(len(own))
        terms = Terms(numbers, telling)
        basis = latent_basis(items, terms, rank)
        searcher = Searcher(rows, terms, basis, least_overlap, least_paraphrase)

        def run(batches: Iterator[pa.RecordBatch], searcher: Searcher = searcher) -> Iterator[pa.RecordBatch]:
            for batch in chain.from_iterable(slices(b, "text") for b in batches):
                hits = list(searcher.search(words_of(batch.column("text"), plain=True)))
                text, item, overlap, answer = zip(*hits, strict=True) if hits else ((), (), (), ())
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(text, pa.int64())),
                        "item_id": pa.array(item, pa.int64()),
                        "overlap": pa.array(overlap, pa.float64()),
                        "answer_overlap": pa.array(answer, pa.float64()),
                    }
                )

        found.append(docs.select("doc_id", "text").mapInArrow(run, schema))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
