"""Token counts after edits against counting the whole new text."""

import os
import random

import pytest

from grantlens.llm import edit_token_counts
from grantlens.llm.edit_token_counts import SegmentTree, WordCounts


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        return f.read()


def test_any_edits_match_a_full_count(ranks):
    rng = random.Random(11)
    counts = WordCounts(ranks)
    parts = ["the", "'", "re", "'s", " ", "  ", "\n", "12", "é", "日本", ".", "word", "ll", " a", "\t\n "]

    def some(n):
        return "".join(rng.choices(parts, k=n))

    for _ in range(300):
        text = some(rng.randrange(400))
        tree = SegmentTree.of(text, counts)
        assert tree.tokens[1] == len(counts.encode(text))
        for _ in range(8):
            start, removed = rng.randrange(len(text) + 3), rng.choice([0, 0, 1, 3, 200])
            text, _n = tree.edit(text, start, removed, some(rng.choice([0, 1, 2, 60])), counts)
            assert tree.tokens[1] == len(counts.encode(text))
            assert tree.chars[1] == len(text)


def test_a_small_edit_encodes_little(ranks):
    counts = WordCounts(ranks)
    text = "some words in a row. " * 5000
    tree = SegmentTree.of(text, counts)
    new, encoded = tree.edit(text, 50_000, 4, "other", counts)
    assert tree.tokens[1] == len(counts.encode(new))
    assert encoded < 500


def test_a_small_edit_after_a_large_one_encodes_little(ranks):
    counts = WordCounts(ranks)
    text = "a short text"
    tree = SegmentTree.of(text, counts)
    text, encoded = tree.edit(text, 7, 0, "some words in a row. " * 20_000, counts)
    assert encoded > 400_000
    for start, removed, inserted in ((200_000, 1, "x"), (9, 0, "y "), (100_000, 200_000, ""), (50_000, 3, "z")):
        text, encoded = tree.edit(text, start, removed, inserted, counts)
        assert encoded < 500
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(counts.encode(text)))


def test_leaves_that_grow_by_small_edits_are_split(ranks):
    counts = WordCounts(ranks)
    text = "start "
    tree = SegmentTree.of(text, counts)
    most = 0
    for i in range(2000):
        text, encoded = tree.edit(text, len(text) // 2, 0, f" word{i % 7}", counts)
        most = max(most, encoded)
    assert tree.tokens[1] == len(counts.encode(text))
    assert most < 1000


def test_tables(spark, ranks):
    rows = [(1, "one two", [(0, 3, "three"), (99, 1, "!")]), (2, None, [(0, 0, "new")]), (3, "", None), (4, "same", [None])]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<start int, removed int, inserted string>>"
    ).selectExpr("*", "1 AS n_tokens")
    got = edit_token_counts.edited(edit_token_counts.counted(docs, ranks), ranks)
    assert {r.doc_id: (r.text, r.n_tokens_before, r.n_tokens) for r in got.collect()} == {
        1: ("three two!", 2, 3), 2: ("new", 0, 1), 3: ("", 0, 0), 4: ("same", 1, 1)
    }
    assert edit_token_counts.edited(edit_token_counts.counted(docs.limit(0), ranks), ranks).collect() == []
