"""Spelling variants against a search that deletes letters word by word."""

import random
import re
from collections import Counter, defaultdict

import pytest

from grantlens.llm import spelling_variants

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plainly(texts, min_length=5, min_count=3):
    found = Counter(w.translate(LOWER) for t in texts for w in LETTERS.findall(t or ""))
    n = {w: c for w, c in found.items() if len(w) >= min_length and c >= min_count}
    gaps = defaultdict(set)
    for w in n:
        for i in range(len(w)):
            gaps[w[:i], w[i + 1 :]].add(w)  # replaced
            gaps[w[:i] + w[i + 1 :]].add(w)  # deleted
        gaps[w].add(w)
    near = {w: set() for w in n}
    for key, words in gaps.items():
        for a in words:
            near[a] |= {b for b in words if a != b and (isinstance(key, tuple) or key in (a, b))}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n)


def texts_of(rng, letters, n_words, size):
    words = ["".join(rng.choices(letters, k=rng.randrange(2, size))) for _ in range(n_words)]
    weights = [1 / (i + 1) for i in range(n_words)]
    return [" ".join(rng.choices(words, weights, k=80)) for _ in range(60)]


@pytest.mark.parametrize("tile_words", [2048, 5])
def test_random_words(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile_words)
    rng = random.Random(3)
    texts = texts_of(rng, "abé", 300, 8) + texts_of(rng, "ABbÿ", 200, 12)
    texts += [None, "", " ", "1 2", "colour " * 9 + "color " * 3, "中wordy中wordy wordy'words words words", "x" * 70_000]
    texts += ["y" * 3000 + " " + "y" * 3001] * 3 + ["straße STRAßE Straße Étoile étoile " * 3]
    df = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants.grouped(df)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, got.collect())) == plainly(texts)


def test_forms_are_followed_to_the_last(spark):
    text = " ".join(["aaaaa"] * 3 + ["aaaab"] * 6 + ["aaabb"] * 12 + ["aabbb"] * 24 + ["abbbb"] * 48 + ["bbbbb"] * 96)
    got = spelling_variants.grouped(spark.createDataFrame([(text,)], "text string"))
    assert {r.word: r.root for r in got.collect()} == dict.fromkeys(set(text.split()), "bbbbb")


def test_empty_table(spark):
    assert spelling_variants.grouped(spark.createDataFrame([], "text string")).collect() == []
