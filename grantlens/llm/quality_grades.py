"""Quality classifier: ordinal regression on graded ratings.

A text has one score, the sum of learned weights over its hashed features.
Ordered thresholds cut the scores into grades (cumulative-link model):
P(grade >= k) = sigmoid(score - threshold[k]). All grades share the weights, so
rare grades profit from the others.

Features are the three-byte sequences of the text and immediate word
repetitions, hashed into a fixed number of buckets. A feature's value is the
square root of its share, so long and short texts are on the same scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import per_text, slices, with_columns, words_of

BUCKETS = 1 << 15


class GradeModel(NamedTuple):
    """Weights by bucket, and one threshold for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each score (row) and each grade k from 1 on (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and values of each text's features; none for texts without words."""
    words = words_of(texts)
    b = words.data.astype(np.uint32)
    codes = np.zeros(len(b), np.uint32)
    codes[2:] = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(0x9E3779B1)
    buckets = (codes >> np.uint32(17)).astype(np.int32)  # the upper 15 bits
    again = np.zeros(len(words.hashes), np.int64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.firsts[:-1][words.counts > 0]] = 0
    repeats = per_text(again, words.firsts)
    for i, n_words in enumerate(words.counts):
        if not n_words:
            yield np.zeros(0, np.int32), np.zeros(0, np.float32)
            continue
        own = buckets[words.offsets[i] + 2 : words.offsets[i + 1]]
        counts = np.bincount(own, minlength=1)
        at = np.flatnonzero(counts)
        values = np.sqrt(counts[at] / max(1, len(own)))
        yield (
            np.append(at, BUCKETS).astype(np.int32),
            np.append(values, np.sqrt(repeats[i] / n_words)).astype(np.float32),
        )


def fit(
    docs: DataFrame, grades: DataFrame, max_examples: int = 5000, rounds: int = 250, penalty: float = 1e-5
) -> GradeModel:
    """Learn from the texts of ``docs`` (doc_id, text) rated in ``grades`` (doc_id, grade 0, 1, 2, ...).

    At most ``max_examples`` ratings are used, chosen by a hash of their doc_id;
    their features are gathered on the driver, where the fit takes a few seconds.
    NULL grades are left out. Without any rating every text gets the highest grade.
    """
    chosen = grades.where("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            found = list(_features(batch.column("text")))
            yield pa.record_batch(
                {
                    "grade": batch.column("grade"),
                    "at": pa.array([x for x, _ in found], pa.list_(pa.int32())),
                    "value": pa.array([x for _, x in found], pa.list_(pa.float32())),
                }
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "grade")
        .mapInArrow(run, "grade int, at array<int>, value array<float>")
        .toArrow()
        .combine_chunks()
    )
    grade = rows["grade"].to_numpy()
    weights = np.zeros(BUCKETS + 1)
    if not len(grade) or not grade.max():
        return GradeModel(weights, np.full(int(grade.max(initial=0)) or 1, -50.0))
    at, value = (rows[c].combine_chunks().flatten().to_numpy() for c in ("at", "value"))
    sizes = np.array([len(x) for x in rows["at"]])
    row, firsts = np.repeat(np.arange(len(grade)), sizes), np.concatenate(([0], np.cumsum(sizes)))
    above = grade[:, None] >= np.arange(1, grade.max() + 1)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = -np.log(share / (1 - share))
    # Adam on the cumulative log loss; sorting the thresholds keeps them ordered.
    state = np.zeros((2, len(weights) + len(thresholds)))
    for turn in range(1, rounds + 1):
        scores = per_text(value * weights[at], firsts)
        error = GradeModel(weights, thresholds).tail(scores) - above
        slope = np.concatenate(
            (
                np.bincount(at, value * error.sum(axis=1)[row], len(weights)) / len(grade) + penalty * weights,
                -error.mean(axis=0),
            )
        )
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        step = 0.3 * state[0] / (1 - 0.9**turn) / (np.sqrt(state[1] / (1 - 0.99**turn)) + 1e-6)
        weights = weights - step[: len(weights)]
        thresholds = np.sort(thresholds - step[len(weights) :])
    return GradeModel(weights, thresholds)


def graded(docs: DataFrame, model: GradeModel, least_grade: int = 1, least_tail: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` and ``accepted``.

    ``tail_probability`` is P(grade >= ``least_grade``); a text is accepted when
    it reaches ``least_tail``. A text without words, and a NULL text, has
    expected grade and probability 0. Columns of these names are replaced.
    """

    def marks(part: pa.RecordBatch) -> list[pa.Array]:
        found = list(_features(part.column("text")))
        tail = model.tail(np.array([float(value @ model.weights[at]) for at, value in found]))
        tail[[not len(at) for at, _ in found]] = 0
        return [pa.array(tail.sum(axis=1)), pa.array(tail[:, least_grade - 1]), pa.array(tail[:, least_grade - 1] >= least_tail)]

    return with_columns(docs, "expected_grade double, tail_probability double, accepted boolean", marks)
