"""Quality rules on how a public vocabulary cuts a text into tokens.

Text that a tokenizer was made for needs few tokens: its fertility (characters
per token) is high, hardly any token is a single fallback byte, and the tokens
are neither all alike nor all different. The bands for these three measures come
from the corpus itself, one set per language, so that languages the vocabulary
knows less well are judged by their own standard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import Words, mixed, per_text, repeated, slices, words_of
from grantlens.session import stored

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"

#: Words whose tokens a Python worker keeps; the table starts anew when full.
MOST_WORDS = 300_000


class WordPieces:
    """Token ids of words, each encoded on its own, as white space always separates tokens."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.vocab_size())])
        self.known: dict[int, list[int]] = {}

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the number of ids of each word."""
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = [(h, i) for h, i in zip(distinct.tolist(), first.tolist(), strict=True) if h not in self.known]
        texts = [words.data[words.starts[i] : words.ends[i]].tobytes().decode() for _, i in new]
        self.known.update(zip((h for h, _ in new), self.processor.encode(texts, num_threads=1), strict=True))
        ids = [self.known[h] for h in distinct.tolist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        counts = sizes[which]
        steps = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        return flat[np.repeat(starts[which], counts) + steps], counts


@cache
def word_pieces(model: bytes) -> WordPieces:
    """One table per Python worker and vocabulary."""
    return WordPieces(model)


def _entropy(ids: np.ndarray) -> float:
    """Shannon entropy in bits of the distribution of ids."""
    if not len(ids):
        return 0.0
    n = np.bincount(ids)
    n = n[n > 0]
    return float(np.log2(len(ids)) - (n * np.log2(n)).sum() / len(ids))


def _duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _repeat_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a window of three words found twice or more in it."""
    h, text = words.hashes, np.repeat(np.arange(len(words.counts)), words.counts)
    covered = np.zeros(len(h), bool)
    if len(h) > 2:
        factor = np.uint64(0x9E3779B97F4A7C15)
        keys = mixed(mixed(mixed(h[:-2]) * factor + h[1:-1]) * factor + h[2:])
        keys = mixed(keys + text[:-2].astype(np.uint64) * factor)
        whole = np.flatnonzero(text[:-2] == text[2:])
        found = whole[repeated(keys[whole])]
        for k in range(3):
            covered[found + k] = True
    return per_text(covered.astype(np.int64), words.firsts)


def measured(docs: DataFrame, model: bytes) -> DataFrame:
    """Counts and token measures of every whole text of ``docs`` (doc_id, text, lang).

    A word is a run of characters other than blank and U+0009 to U+000D. A NULL
    text has no words; without words all measures are 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(model)
        symbol = np.isin(np.arange(256), list(SYMBOLS))
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            words = words_of(batch.column("text"))
            ids, counts = pieces.of(words)
            n_tokens = per_text(counts, words.firsts)
            ends = np.concatenate(([0], np.cumsum(n_tokens)))
            open_bytes = np.zeros(len(words.data) + 1, np.int64)
            begins = (words.data & 0xC0) != 0x80  # the first byte of each character
            np.cumsum(begins, out=open_bytes[1:])
            chars = per_text(open_bytes[words.ends] - open_bytes[words.starts], words.firsts)
            at_least_one = np.maximum(n_tokens, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang": batch.column("lang"),
                    "n_words": words.counts.astype(np.int64),
                    "word_chars": chars,
                    "n_symbols": per_text(symbol[words.data].astype(np.int64), words.offsets),
                    "n_dup_lines": np.array([_duplicate_lines(t.as_py()) for t in batch.column("text")], np.int64),
                    "n_repeat_words": _repeat_words(words),
                    "n_tokens": n_tokens,
                    "chars_per_token": chars / at_least_one,
                    "byte_share": np.diff(np.concatenate(([0], np.cumsum(pieces.is_byte[ids])))[ends]) / at_least_one,
                    "token_entropy": np.array([_entropy(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]),
                }
            )

    long = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        run,
        f"doc_id {ids}, lang string, {long}, n_tokens bigint, "
        "chars_per_token double, byte_share double, token_entropy double",
    )


def judged(docs: DataFrame, model: bytes, width: float = 2.5, least_width: float = 0.03) -> DataFrame:
    """``measured`` rows with ``base_failed`` and ``kept``.

    ``model`` is the content of a sentencepiece vocabulary file. ``base_failed``
    marks texts under 50 words and texts of which over half the words lie in
    repeated three-word windows. Of the others a text is kept when each measure
    lies within its language's band: the quartiles of the texts that pass the
    base rules, widened by ``width`` times their distance and by ``least_width``
    times the median at least (for the byte share, by ``least_width`` itself).
    Texts without a language share one band.
    """
    few, repeats = F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    rows = stored(measured(docs, model).withColumn("base_failed", few | repeats), "token-measures")
    quartiles = rows.where(~F.col("base_failed")).groupBy("lang").agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_quartiles") for m in MEASURES)
    )
    inside = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(f"{m}_quartiles")[i] for i in range(3))
        room = F.greatest(width * (high - low), F.lit(least_width) * (1 if m == "byte_share" else middle))
        inside = inside & F.col(m).between(low - room, high + room)
    bands = quartiles.withColumnRenamed("lang", "band_lang")
    return rows.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        *rows.columns, F.coalesce(~F.col("base_failed") & inside, F.lit(False)).alias("kept")
    )
