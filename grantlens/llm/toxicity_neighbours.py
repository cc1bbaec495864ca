"""Toxicity by the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF vectors,
over all words that any example has. Words that are clearly more frequent in toxic
examples than in clean ones weigh more. The search is exact. It uses an inverted
index whose postings are cut into blocks of examples; each block knows the largest
weight of every term in it, so that many blocks are ruled out by an upper bound. The
labels of the nearest examples vote with their cosines, and the vote is turned into a
probability by what the same vote says about the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from grantlens.llm.words import Words, slices, words_of
from grantlens.session import stored

BLOCK = 64
NEIGHBOURS = 15
#: Blocks that are searched first; each further step takes four times as many.
FIRST_BLOCKS = 4
#: Weight of the base rate in a vote, in examples of cosine 1.
PRIOR = 0.5

Vector = tuple[np.ndarray, np.ndarray]  # term numbers, weights of unit length


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class NeighbourIndex:
    """Labelled examples by term, in blocks with their largest weights.

    A cell holds the postings of one term in one block. Cells are ordered by term
    and block, postings by cell.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[Vector], n_terms: int, base_rate: float):
        # Examples with the same leading term share blocks, which keeps the bounds tight.
        order = sorted(range(len(vectors)), key=lambda i: (*vectors[i][0][np.argsort(-vectors[i][1])][:2].tolist(), i))
        self.ids, self.labels, self.base_rate = ids[order], labels[order], base_rate
        self.n_blocks = -(-len(order) // BLOCK)
        term = np.concatenate([vectors[i][0] for i in order]).astype(np.int64)
        place = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        by_term = np.argsort(term, kind="stable")
        self.places = place[by_term].astype(np.int32)
        self.weights = np.concatenate([vectors[i][1] for i in order])[by_term]
        cells, first = np.unique(term[by_term] * self.n_blocks + self.places // BLOCK, return_index=True)
        self.first_posting = np.append(first, len(term))
        self.cell_block = (cells % self.n_blocks).astype(np.int32)
        self.cell_max = np.maximum.reduceat(self.weights, first) if len(first) else np.zeros(0)
        self.first_cell = np.searchsorted(cells // self.n_blocks, np.arange(n_terms + 1))

    def nearest(self, vector: Vector, n: int = NEIGHBOURS, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``n`` nearest examples, without the number ``but``.

        Equal cosines are ordered by number. Examples without a common term don't count.
        """
        terms, weights = vector
        starts, ends = self.first_cell[terms], self.first_cell[terms + 1]
        cells, weights = _ranges(starts, ends), np.repeat(weights, ends - starts)
        blocks = self.cell_block[cells]
        bounds = np.bincount(blocks, weights * self.cell_max[cells], self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, FIRST_BLOCKS
        while done < len(order):
            least = cosines[-1] - 1e-9 if len(cosines) == n else 0
            chosen = order[done : done + step]
            chosen = chosen[(bounds[chosen] > 0) & (bounds[chosen] >= least)]
            if not len(chosen):
                break
            wanted = np.zeros(self.n_blocks, bool)
            wanted[chosen] = True
            some = np.flatnonzero(wanted[blocks])
            starts, ends = self.first_posting[cells[some]], self.first_posting[cells[some] + 1]
            postings = _ranges(starts, ends)
            found = np.bincount(
                self.places[postings], np.repeat(weights[some], ends - starts) * self.weights[postings], len(self.ids)
            ).round(9)
            hit = np.flatnonzero((found > 0) & (found >= least - 1e-9) & (self.ids != but))
            if len(hit) > n:
                hit = hit[found[hit] >= np.partition(found[hit], -n)[-n]]
            places, cosines = np.concatenate((places, hit)), np.concatenate((cosines, found[hit]))
            best = np.lexsort((self.ids[places], -cosines))[:n]
            places, cosines = places[best], cosines[best]
            done, step = done + step, step * 4
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, each weighted by its squared cosine, drawn to the base rate."""
        weights = cosines**2
        return float((weights @ self.labels[places] + PRIOR * self.base_rate) / (weights.sum() + PRIOR))


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (vote, probability) of the non-decreasing function closest to the labels.

    The function has steps; each gives its lowest and its highest vote. Votes between
    two steps belong on the line between them.
    """
    order = np.argsort(votes, kind="stable")
    steps: list[list[float]] = []  # sum of labels, number, lowest vote, highest vote
    for vote, label in zip(votes[order].tolist(), labels[order].tolist(), strict=True):
        if steps and steps[-1][3] == vote:
            steps[-1] = [steps[-1][0] + label, steps[-1][1] + 1, steps[-1][2], vote]
        else:
            steps.append([label, 1, vote, vote])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            total, n, _, last = steps.pop()
            steps[-1] = [steps[-1][0] + total, steps[-1][1] + n, steps[-1][2], last]
    return np.array([s[2:] for s in steps]).ravel(), np.repeat([s[0] / s[1] for s in steps], 2)


def _term_counts(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and count of every known term (sorted hashes) in each text."""
    if not len(terms):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.hashes)
    text = np.repeat(np.arange(len(words.counts)), words.counts)[hit]
    pairs, counts = np.unique(text * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


def _vectors(words: Words, terms: np.ndarray, term_weights: np.ndarray) -> Iterator[Vector]:
    """The unit vector of every text; empty where it has no known term."""
    text, term, counts = _term_counts(words, terms)
    ends = np.searchsorted(text, np.arange(len(words.counts) + 1))
    for a, b in zip(ends, ends[1:], strict=False):
        weights = (1 + np.log(counts[a:b])) * term_weights[term[a:b]]
        yield term[a:b], weights / np.sqrt((weights**2).sum()) if b > a else weights


def _vocabulary(examples: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all words of the examples, and how much more each counts for marking toxic texts.

    The factor is 1 for most words. It grows with the lower confidence bound of the
    log-odds that a toxic text has the word. Toxic texts count only once for each
    word that stands before it: the words of a copied passage always stand in the
    same place and say nothing about other texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            words = words_of(batch.column("text"), plain=True)
            text = np.repeat(np.arange(len(words.counts)), words.counts)
            before = np.concatenate((np.zeros(min(1, len(text)), np.uint64), words.hashes[:-1])).view(np.int64)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[text]
            rows = pd.DataFrame({"text": text, "term": words.hashes.view(np.int64), "before": before * toxic, "toxic": toxic})
            rows = rows.drop_duplicates(["text", "term"])
            yield pa.record_batch({c: rows[c] for c in ("term", "before", "toxic")})

    found = examples.select("text", "toxic").mapInArrow(run, "term bigint, before bigint, toxic int")
    places = found.groupBy("term", "before").agg(F.max("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    rows = places.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    terms = rows["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    toxic, clean = (rows[c].to_numpy()[order] + 0.5 for c in ("toxic", "clean"))
    log_odds = np.log(toxic / (n_toxic + 1)) - np.log(clean / (n_clean + 1))
    return terms[order], 1 + 2 * np.maximum(0, log_odds - 1.5 * np.sqrt(1 / toxic + 1 / clean))


def _document_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts with each term, over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            totals[-1] += batch.num_rows
            term = _term_counts(words_of(batch.column("text"), plain=True), terms)[1]
            totals[:-1] += np.bincount(term, minlength=len(terms))
        some = np.flatnonzero(totals)
        yield pa.record_batch({"term": some, "n": totals[some]})

    rows = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 1, np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def _index(examples: DataFrame, terms: np.ndarray, term_weights: np.ndarray) -> tuple[NeighbourIndex, pd.Index]:
    """The index over all examples, and their doc_ids by number."""
    kind = examples.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            found = list(_vectors(words_of(batch.column("text"), plain=True), terms, term_weights))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "toxic": batch.column("toxic"),
                    "term": pa.array([x for x, _ in found], pa.list_(pa.int32())),
                    "weight": pa.array([x for _, x in found], pa.list_(pa.float64())),
                }
            )

    schema = f"doc_id {kind}, toxic int, term array<int>, weight array<double>"
    rows = examples.mapInArrow(run, schema).orderBy("doc_id").toArrow().to_pandas()
    ids, names = pd.factorize(rows["doc_id"])  # numbers in the order of the ids
    labels = rows["toxic"].to_numpy()
    vectors = list(zip(rows["term"], rows["weight"], strict=True))
    return NeighbourIndex(ids, labels, vectors, len(terms), float(labels.mean())), names


def scored(docs: DataFrame, labels: DataFrame, max_examples: int = 3_000, least_score: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted, evidence) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic 0 or 1) names the examples; rows with a NULL label
    are left out. At most ``max_examples`` of them, chosen by a hash of their
    doc_id, make up the index; how frequent a term is comes from all texts.
    ``score`` is the probability of the label 1, ``predicted`` is 1 from
    ``least_score`` on, and ``evidence`` lists the doc_ids of the nearest
    examples. A text is never its own neighbour. Texts that share no word with
    an example, NULL and empty ones included, get the score that goes with the
    examples' share of toxic ones. So do all texts if the labels are all alike.
    """
    kind = docs.schema["doc_id"].dataType
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples")
    sizes = dict(examples.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not (n_toxic and n_clean):
        rate = F.lit(n_toxic / max(1, n_toxic + n_clean))
        none = F.array().cast(f"array<{kind.simpleString()}>")
        return docs.select(
            "doc_id", rate.alias("score"), (rate >= least_score).cast("int").alias("predicted"), none.alias("evidence")
        )
    terms, factors = _vocabulary(examples, n_toxic, n_clean)
    n_docs, with_term = _document_counts(docs, terms)
    term_weights = factors * np.log1p(n_docs / np.maximum(with_term, 1))
    index, names = _index(examples, terms, term_weights)

    def votes(batch: pa.RecordBatch) -> tuple[np.ndarray, list[list]]:
        """The vote on every text, and the doc_ids of its neighbours."""
        own = names.get_indexer(batch.column("doc_id").to_pandas())
        found, evidence = np.zeros(batch.num_rows), []
        for i, v in enumerate(_vectors(words_of(batch.column("text"), plain=True), terms, term_weights)):
            places, cosines = index.nearest(v, but=own[i])
            found[i] = index.vote(places, cosines)
            evidence.append(names[index.ids[places]].tolist())
        return found, evidence

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            yield pa.record_batch({"vote": votes(batch)[0], "toxic": batch.column("toxic")})

    judged = examples.repartition(examples.sparkSession.sparkContext.defaultParallelism)
    judged = judged.mapInArrow(vote, "vote double, toxic int").toArrow()
    points, probability = calibration(judged["vote"].to_numpy(), judged["toxic"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            found, evidence = votes(batch)
            scores = np.interp(found, points, probability)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "score": scores,
                    "predicted": (scores >= least_score).astype(np.int32),
                    "evidence": pa.array(evidence, pa.list_(to_arrow_type(kind))),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind.simpleString()}, score double, predicted int, evidence array<{kind.simpleString()}>"
    )
