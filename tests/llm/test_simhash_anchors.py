"""SimHash near-duplicates against brute force over all pairs."""

import random

import numpy as np
import xxhash

from grantlens.llm import simhash_anchors
from grantlens.llm.words import repeated, words_of


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def union(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_links_match_all_pairs(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(60)]
    fps = set(base) | {0, 1, 2**64 - 1}
    for x in base:
        for bits in (1, 2, 3, 3, 3, 4, 5):
            fps.add(x ^ sum(1 << b for b in rng.sample(range(64), bits)))
    fps = np.array(sorted(fps), np.uint64).view(np.int64)
    df = spark.createDataFrame([(int(x),) for x in fps] * 2 + [(None,)], "fp long")
    want = {
        (int(min(a, b)), int(max(a, b)))
        for i, a in enumerate(fps)
        for b in fps[i + 1 :]
        if (int(a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    assert len(want) > 200
    got = [(r.a, r.b) for r in simhash_anchors.links(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_near_duplicates_of_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "two words", "A b C\u001fd Été", "x " * 40000]
    for _ in range(20):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        texts += [" ".join(words), " ".join(words[:-1]), " ".join(["changed", *words[1:]]).upper()]
    rows = [(i + 10, t, "extra") for i, t in enumerate(texts)]
    got = simhash_anchors.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    fps = [plain_fingerprint(t) for t in texts]
    n = len(fps)
    roots = union(n, [(a, b) for a in range(n) for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= 3])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i + 10: (f"{fps[i]:016x}", roots[i] + 10) for i in range(n)
    }


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash_anchors.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_are_split_and_hashed_alike_anywhere():
    import pyarrow as pa

    texts = ["b a", None, "", "a x  b\n", "a", " b", "long" * 300000 + " b"]
    words = words_of(pa.array(texts))
    flat = [w for t in texts for w in (t or "").encode().split()]
    assert [words.data[s:e].tobytes() for s, e in zip(words.starts, words.ends, strict=True)] == flat
    assert words.counts.tolist() == [len((t or "").encode().split()) for t in texts]
    ids = {}
    for w, h in zip(flat, words.hashes.tolist(), strict=True):
        assert ids.setdefault(w, h) == h
    assert len(set(ids.values())) == len(ids)
    assert repeated(np.array([3, 1, 3, 2], np.uint64)).tolist() == [True, False, True, False]
