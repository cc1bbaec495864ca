"""Words of many texts at once, as arrays over an Arrow batch.

A word is a run of characters other than blank and U+0009 to U+000D. Words are
identified by a 64-bit hash of their UTF-8 bytes. The hash of every word in a
batch comes from one prefix sum over the bytes: with an odd base P, the sum of
``byte * P**position`` over a word, divided by ``P**start``, does not depend on
where the word stands. Long strings that collide under such sums are known whatever
the base, so long words get a cryptographic hash. Lines have one of 128 bits, as text
is cut where they are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK = 1 << 19
#: Bytes from which on a word is long.
LONG_WORD = 64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z in lower case, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: ASCII letters in lower case; ASCII signs and controls as blanks; other bytes as they are.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions below ``n``."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """The words of a slice of texts, in text order."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # first byte of the word in ``data``
    ends: np.ndarray  # byte after the word
    counts: np.ndarray  # words per text
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # of the texts in ``data``; one more than there are texts

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word; one more than there are texts."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and their offsets; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64, len(texts) + 1, texts.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return raw, offsets - first


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes, none across two texts, and their number in each text."""
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] |= solid[heads]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[tails] |= solid[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def words_of(texts: pa.Array, plain: bool = False) -> Words:
    """Split and hash the words of all texts; ``plain`` ignores case and ASCII punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(texts) if plain else texts)
    if plain:
        data = PLAIN[data]
    starts, ends, counts = runs(~IS_SPACE[data], offsets)
    return Words(_hashes(data, starts, ends), starts, ends, counts, data, offsets)


def lines_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash (two numbers), text number and line number of every line with a word.

    White space around a line doesn't count.
    """
    data, offsets = text_bytes(texts)
    breaks = np.concatenate(([0], np.cumsum(data == 0x0A)))
    solid = np.flatnonzero(~IS_SPACE[data])
    text = np.searchsorted(offsets, solid, side="right") - 1
    line = breaks[solid] + text  # texts follow each other without a break
    edge = np.flatnonzero(np.diff(line)) + 1
    if not len(solid):
        return np.zeros((0, 2), np.uint64), solid, solid
    first, last = np.concatenate(([0], edge)), np.concatenate((edge, [len(solid)])) - 1
    text = text[first]
    return _digests(data, solid[first], solid[last] + 1, 16), text, breaks[solid[first]] - breaks[offsets[text]]


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Cryptographic hashes of ``size`` bytes, as rows of 64-bit numbers."""
    view = memoryview(data)
    found = b"".join([blake2b(view[a:b], digest_size=size).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    return np.frombuffer(found, np.uint64).reshape(-1, size // 8)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK)))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        at = starts[i:j] - low
        out[i:j] = mixed((sums[ends[i:j] - low] - sums[at]) * down[at])
        i = j
    long = np.flatnonzero(ends - starts >= LONG_WORD)
    out[long] = _digests(data, starts[long], ends[long], 8)[:, 0]
    return out


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, and one row at least."""
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def with_columns(docs: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns ``ddl``, computed from slices of bounded text size.

    ``compute`` gets a slice with all columns of ``docs`` and returns the new ones.
    Columns of the same names are replaced.
    """
    new = StructType.fromDDL(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                others = [(n, c) for n, c in zip(part.schema.names, part.columns, strict=True) if n not in new.names]
                names = [n for n, _ in others] + new.names
                yield pa.record_batch([c for _, c in others] + compute(part), names=names)

    return docs.mapInArrow(run, StructType([*(f for f in docs.schema if f.name not in new.names), *new]))


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one row per word) within each text; zero for a text without words."""
    sums = np.zeros((len(firsts) - 1, *values.shape[1:]), values.dtype)
    full = firsts[1:] > firsts[:-1]
    if full.any():
        sums[full] = np.add.reduceat(values, firsts[:-1][full], axis=0)
    return sums


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
