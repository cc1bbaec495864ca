"""Byte-pair encoding and decoding by an automaton over tokens.

The merges of a vocabulary are compiled, in their order, into a deterministic
automaton whose arcs are tokens and whose accepted paths are the encodings.
The automaton starts with one state and an arc per byte. The merge of ``u`` and
``v`` into ``w`` adds a gadget:

* wherever ``u`` and then ``v`` could follow, an arc ``w`` leads to the state
  that ``v`` led to;
* the state after ``u`` loses its arc ``v``.

The state after a token thus depends on the token alone, so the automaton is a
table of pairs: which token may follow which. Of all pairs only a few occur, and
the gadgets that touch a pair can be read off its two tokens' merges, so a
cell of the table is worked out when it is first needed.

Exactly one path spells a given word. The encoder follows it arc by arc; the
decoder joins the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import with_columns


def split_pattern(letters: str, digits: str, spaces: str) -> str:
    """The split of byte-level vocabularies, for character classes written without brackets.

    Contractions, then letters, digits or other signs with one blank before them,
    then white space, of which the last character goes to what follows.
    """
    return (
        rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
        rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


ANY_SCRIPT = regex.compile(split_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))

# The same classes spelled out for characters below U+0250, where the plain module is twice as fast.
LATIN = re.compile(
    split_pattern("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0")
)
BEYOND_LATIN = re.compile("[^\x00-\u024f]")


def splitter(text: str) -> re.Pattern | regex.Pattern:
    """The compiled split pattern that suits the characters of ``text``."""
    return ANY_SCRIPT if BEYOND_LATIN.search(text) else LATIN


#: Entries that the tables of words and of token pairs may hold before they start anew.
MOST_WORDS = 150_000
MOST_PAIRS = 150_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


WORDS_AT_ONCE = 1 << 16


class WordTable(dict):
    """The encodings of the words met last; starts anew when full."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.encode_word = automaton.encode_word

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= MOST_WORDS:
            self.clear()
        ids = self[word] = self.encode_word(word.encode())
        return ids


class TokenAutomaton:
    """The automaton of one vocabulary, with special tokens cut out of texts first."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.labels = [b""] * size
        for token, i in vocabulary.items():
            if all(letter in letters for letter in token):
                self.labels[i] = bytes(letters[letter] for letter in token)
        for token, i in special.items():
            self.labels[i] = token.encode()
        self.made_at = [0] * size
        self.parts = [(-1, -1)] * size
        self.merge_at: dict[tuple[int, int], int] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.arcs = {self.labels[i]: i for i in vocabulary.values() if len(self.labels[i]) == 1}
        found = set(self.arcs.values())
        for at, (left, right) in enumerate(merges, 1):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if self.made_at[w]:
                raise ValueError(f"two merges make the token {left + right!r}")
            if {u, v} <= found and self._may_follow(u, v, at - 1):
                found.add(w)
                self.arcs[self.labels[w]] = w
            self.made_at[w], self.parts[w] = at, (u, v)
            self.merge_at[u, v] = at
        self.longest: dict[bytes, int] = {}  # by an arc's first three bytes
        for label in self.arcs:
            self.longest[label[:3]] = max(self.longest.get(label[:3], 0), len(label))
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = WordTable(self)

    @classmethod
    def from_json(cls, definition: str) -> TokenAutomaton:
        """Read a byte-level vocabulary file in the JSON format of the tokenizers library."""
        d = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in d["model"]["merges"]]
        return cls(d["model"]["vocab"], merges, {t["content"]: t["id"] for t in d["added_tokens"]})

    def _may_follow(self, x: int, y: int, at: int) -> bool:
        """Whether the state after ``x`` has an arc ``y`` once the first ``at`` merges are built in."""
        while True:
            if self.merge_at.get((x, y), at + 1) <= at:
                return False
            made_x, made_y = self.made_at[x], self.made_at[y]
            if not made_x and not made_y:
                return True
            if made_x >= made_y:  # the state after x began as the one after its right part
                x, at = self.parts[x][1], min(at, made_x - 1)
            else:  # the arc y began where its left part could follow
                y, at = self.parts[y][0], min(at, made_y)

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The arcs of the one path that spells ``word``.

        Takes the longest arc that may follow and steps back where the path ends
        early. Only one path leads to any position, so a position from which the
        word's end is out of reach needs no second visit.
        """
        arcs, follows, longest, end = self.arcs, self.follows, self.longest, len(word)
        path: list[int] = []
        ends = [0]
        closed = set()
        at = 0
        reach = min(end, longest.get(word[:3], 2))
        while at < end:
            for to in range(reach, at, -1):
                y = arcs.get(word[at:to])
                if y is None or to in closed:
                    continue
                if path:
                    may = follows.get((path[-1], y))
                    if may is None:
                        may = follows[path[-1], y] = self._may_follow(path[-1], y, len(self.merge_at))
                    if not may:
                        continue
                path.append(y)
                ends.append(to)
                at, reach = to, min(end, to + longest.get(word[to : to + 3], 2))
                break
            else:
                closed.add(at)
                path.pop()
                reach = ends.pop() - 1
                at = ends[-1]
        return tuple(path)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; none for NULL."""
        if len(self.follows) > MOST_PAIRS:
            self.follows.clear()
        out: list[int] = []
        for part in self.special_pattern.split(text or "") if self.special else (text or "",):
            if part in self.special:
                out.append(self.special[part])
            else:
                for i in range(0, len(words := splitter(part).findall(part)), WORDS_AT_ONCE):
                    out.extend(chain.from_iterable(map(self.words.__getitem__, words[i : i + WORDS_AT_ONCE])))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that the labels of the arcs spell; bytes that are no UTF-8 become U+FFFD."""
        labels = self.labels
        return b"".join([labels[i] for i in ids]).decode("utf-8", "replace")


@cache
def automaton(definition: str) -> TokenAutomaton:
    """One automaton per Python worker and vocabulary."""
    return TokenAutomaton.from_json(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``tokens``, the ids of the whole column ``text``, and ``round_trip``.

    ``definition`` is the content of the vocabulary file. ``round_trip`` says
    whether the ids decode to the same text. NULL counts as an empty text and gets
    an empty array. Columns of these names are replaced.
    """

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        found = automaton(definition)
        ids, same = [], []
        for text in part.column("text"):
            text = text.as_py() or ""
            ids.append(np.array(found.encode(text), np.int32))
            same.append(found.decode(ids[-1].tolist()) == text)
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())]

    return with_columns(docs, "tokens array<int>, round_trip boolean", run)


def decode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``text`` spelled from the column ``tokens``; a NULL array gives an empty text."""

    @F.pandas_udf("string")
    def texts(tokens):
        found = automaton(definition)
        return tokens.map(lambda ids: "" if ids is None else found.decode(ids))

    return docs.withColumn("text", texts("tokens"))


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs`` (doc_id, text).

    Encodes every whole text and decodes the ids again. The digests are those of
    the decimal ids joined by commas and of the decoded text in UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(definition)
        names = [str(i) for i in range(len(found.labels))]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = found.encode(text.as_py())
                listed = ",".join([names[i] for i in ids])
                decoded = found.decode(ids)
                rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, decoded))))
            n, listed, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_tokens": pa.array(n, pa.int64()),
                    "ids_sha256": pa.array(listed, pa.string()),
                    "decoded_sha256": pa.array(decoded, pa.string()),
                }
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
