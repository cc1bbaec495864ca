"""Divergence of sources against a plain count of all terms in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from grantlens.llm import source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plainly(docs, min_docs, most_terms):
    n, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in TERMS.findall(text or "")]
        n[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in n}:
        kept = {t for t, k in seen[lang].items() if k >= min_docs}
        groups = {s: {t: c[t] for t in kept} for (g, s), c in n.items() if g == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}

        def share(counts):
            total = sum(counts.values()) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c + 2) // total for t, c in counts.items()}

        def value(a, b):
            return (a - b) ** 2 // (a + b)

        p, q = {s: share(c) for s, c in groups.items()}, share(whole)
        for s in groups:
            pairs = [(o, sum(value(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, value(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, rows, most in (("pair", pairs, None), ("term", terms, most_terms)):
                rows.sort(key=lambda r: (-r[1], r[0].encode()))
                out += [(lang, s, part, i, v, k) for k, (i, v) in enumerate(rows[:most], 1)]
    return sorted(out)


def test_random_documents(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 40)
    rng = random.Random(5)
    words = ["".join(rng.choices("abABé中zÀ", k=rng.choice([1, 2, 3, 9, 17, 18]))) for _ in range(60)]
    words += ["prefix", "prefixe", "prefixes", "eightlet", "eightlett", "eightletterssixteen", "eightletterssixteens"]
    docs = [
        (" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(40))), rng.choice(["en", "de"]), rng.choice("rst"))
        for _ in range(150)
    ]
    docs += [(None, None, None), ("", "en", "empty"), ("alone here", "xx", "s"), ("a b", "yy", None), ("c", "yy", "s")]
    docs += [("long" * 50_000 + " " + "long" * 50_000 + "s", "en", "r")] * 4 + [docs[0]] * 3
    df = spark.createDataFrame([(*d, "clash") for d in docs], "text string, lang string, source string, term string")
    got = source_divergence.audited(df, min_docs=4, most_terms=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plainly(docs, 4, 5)


def test_shares_beyond_64_bits():
    n, total = 3 * 10**12 + 7, 9 * 10**14 + 11
    assert source_divergence.shares(np.array([n]), np.array([total]))[0] == 1 + 10**9 * n // total


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.audited(df).collect() == []
