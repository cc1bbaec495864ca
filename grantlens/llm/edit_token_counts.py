"""Token counts that follow edits without encoding whole texts again.

A document keeps a segment tree over its pre-tokens (the pieces that a byte-level
vocabulary encodes one by one). Leaves hold some tens of pre-tokens; every node
has the characters and tokens below it. An edit is located by the characters,
the leaves that it touches are encoded anew together with as much text around
them as can change the split, and the sums above are updated. A leaf that has grown
to twice its size is split, so that later edits stay as cheap.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.bpe_automaton import split_pattern, splitter

LEAF_PRE_TOKENS = 32
#: Where a pre-token ends depends on fewer characters after it than this.
LOOK_AHEAD = 3
MOST_WORDS = 400_000


class WordCounts(dict):
    """Tokens of pre-tokens by a ranks file; starts anew when full."""

    def __init__(self, ranks: str):
        super().__init__()
        merges = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding(
            "ranks", pat_str=split_pattern(r"\p{L}", r"\p{N}", r"\s"), mergeable_ranks=merges, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        n = self[word] = len(self.encode(word))
        return n


@cache
def word_counts(ranks: str) -> WordCounts:
    """One table per Python worker and vocabulary."""
    return WordCounts(ranks)


def in_leaves(chars: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of leaves over pre-tokens, whose own are given."""
    at = np.arange(0, len(chars), LEAF_PRE_TOKENS)
    return (np.add.reduceat(chars, at), np.add.reduceat(tokens, at)) if len(at) else (chars, tokens)


class SegmentTree:
    """Characters and tokens of a document, summed over a binary tree of leaves.

    Node 1 is the root, the children of node i are 2i and 2i + 1, and the last
    half of the arrays are the leaves.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.n_leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, counts: WordCounts) -> SegmentTree:
        words = splitter(text).findall(text)
        lengths, tokens = (np.fromiter(map(f, words), np.int64, len(words)) for f in (len, counts.__getitem__))
        return cls.over(*in_leaves(lengths, tokens))

    @classmethod
    def over(cls, leaf_chars: np.ndarray, leaf_tokens: np.ndarray) -> SegmentTree:
        """A balanced tree over these leaves."""
        n = 1 << max(0, len(leaf_chars) - 1).bit_length()
        chars, tokens = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)
        chars[n : n + len(leaf_chars)], tokens[n : n + len(leaf_tokens)] = leaf_chars, leaf_tokens
        while n > 1:
            for nodes in (chars, tokens):
                nodes[n // 2 : n] = nodes[n : 2 * n : 2] + nodes[n + 1 : 2 * n : 2]
            n //= 2
        return cls(chars, tokens)

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, first = 1, 0
        while node < self.n_leaves:
            node *= 2
            if char >= first + self.chars[node]:
                first += int(self.chars[node])
                node += 1
        return node - self.n_leaves, first

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and update the sums above it."""
        node = leaf + self.n_leaves
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node and (more_chars or more_tokens):
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, counts: WordCounts) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; the new text and the characters encoded for it.

        Places beyond the end of the text mean its end.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        new = text[:start] + inserted + text[end:]
        shift = len(new) - len(text)
        leaf, first = self.leaf_at(max(0, start - LOOK_AHEAD))
        # Encode from the leaf's start until the split meets the start of a later leaf again.
        last, bound = leaf, first + int(self.chars[leaf + self.n_leaves])
        at, lengths, tokens = first, [], []
        for m in splitter(new).finditer(new, first):
            at = m.end()
            lengths.append(len(m[0]))
            tokens.append(counts[m[0]])
            while last + 1 < self.n_leaves and (bound < end or bound + shift < at):
                last += 1
                bound += int(self.chars[last + self.n_leaves])
            if bound >= end and bound + shift == at:
                break
        else:
            last = self.n_leaves - 1
        if len(lengths) >= 2 * LEAF_PRE_TOKENS:
            self.replace(leaf, last + 1, *in_leaves(np.array(lengths), np.array(tokens)))
        else:
            self.put(leaf, sum(lengths), sum(tokens))
            for other in range(leaf + 1, last + 1):
                self.put(other, 0, 0)
        return new, at - first

    def replace(self, start: int, end: int, leaf_chars: np.ndarray, leaf_tokens: np.ndarray) -> None:
        """Put new leaves in the place of those from ``start`` to ``end``, drop empty ones, and balance the tree."""
        n = self.n_leaves
        chars = np.concatenate((self.chars[n : n + start], leaf_chars, self.chars[n + end :]))
        tokens = np.concatenate((self.tokens[n : n + start], leaf_tokens, self.tokens[n + end :]))
        balanced = SegmentTree.over(chars[chars > 0], tokens[chars > 0])
        self.chars, self.tokens, self.n_leaves = balanced.chars, balanced.tokens, balanced.n_leaves


def counted(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the segment tree of ``text`` in ``tree``: arrays of characters and tokens by node.

    ``ranks`` is the content of a byte-level ranks file. The first node's tokens
    are the count of the whole text. NULL counts as an empty text.
    """

    @F.pandas_udf("struct<chars array<bigint>, tokens array<bigint>>")
    def tree(texts: pd.Series) -> pd.DataFrame:
        counts = word_counts(ranks)
        found = [SegmentTree.of(t or "", counts) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in found], "tokens": [t.tokens for t in found]})

    return docs.withColumn("tree", tree("text"))


def edited(docs: DataFrame, ranks: str) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and ``tree``, in order.

    An edit is a struct of ``start`` and ``removed``, in characters, and
    ``inserted``; places refer to the text after the edits before it. Adds
    ``n_tokens_before``, ``n_tokens`` and ``n_encoded_chars``, the characters that
    had to be encoded. NULL edits change nothing, NULL texts count as empty.
    """

    @F.pandas_udf(
        "struct<text string, tree struct<chars array<bigint>, tokens array<bigint>>, "
        "n_tokens_before bigint, n_tokens bigint, n_encoded_chars bigint>"
    )
    def apply(texts: pd.Series, chars: pd.Series, tokens: pd.Series, edits: pd.Series) -> pd.DataFrame:
        counts = word_counts(ranks)
        rows = []
        for text, c, t, own in zip(texts, chars, tokens, edits, strict=True):
            tree, text, encoded = SegmentTree(np.array(c), np.array(t)), text or "", 0
            before = int(tree.tokens[1])
            for e in own if own is not None else ():
                if e is not None:
                    text, n = tree.edit(text, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", counts)
                    encoded += n
            rows.append((text, {"chars": tree.chars, "tokens": tree.tokens}, before, int(tree.tokens[1]), encoded))
        return pd.DataFrame(rows, columns=["text", "tree", "n_tokens_before", "n_tokens", "n_encoded_chars"])

    new = ("text", "tree", "n_tokens_before", "n_tokens", "n_encoded_chars")
    kept = F.struct(*(c for c in docs.columns if c not in new)).alias("kept")
    changed = apply("text", "tree.chars", "tree.tokens", "edits").alias("changed")
    return docs.select(kept, changed).select("kept.*", "changed.*")
