"""Repeated three-line windows against a plain search over all documents in order."""

import random

import pyarrow as pa

from grantlens.llm import line_windows
from grantlens.llm.words import words_of


def plainly(docs):
    """Keep the first place of every window; cut all lines of later ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        solid = [(line.strip(" \t\r\x0b\f"), i) for i, line in enumerate(lines) if line.strip(" \t\r\x0b\f")]
        gone = set()
        for a, b, c in zip(solid, solid[1:], solid[2:]):
            if (key := (a[0], b[0], c[0])) in seen:
                gone |= set(range(a[1], c[1] + 1))
            seen.add(key)
        out[doc_id] = (text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_random_documents(spark):
    rng = random.Random(2)
    docs = {i: "\n".join(rng.choices(["a", " a\t", "b", "c", "d", "", "  "], k=rng.randrange(14))) for i in range(60)}
    docs |= {100: None, 101: "", 102: "a\nb", 103: "x\ny\nz\n" * 4, 104: "x\ny\nz", 105: "new\n\nx\n\ny\n\nz\nend"}
    rows = [(t, "s", i, "clash") for i, t in docs.items()]
    df = spark.createDataFrame(rows, "text string, source string, doc_id long, spans string")
    got = line_windows.without_repetitions(df)
    assert got.columns == [*df.columns, "n_removed_lines"]
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()} == plainly(docs)
    assert {(r.source, r.spans) for r in got.collect()} == {("s", "clash")}


def test_long_passages_in_one_or_two_lines(spark):
    one, half, short = (" ".join(f"{start}{i}" for i in range(n)) for start, n in (("a", 51), ("b", 26), ("c", 50)))
    rows = [(1, f"{one}\nx\n{half}\n{half} end\ny\n{short}"), (2, f"new\n{one}"), (3, f"{half}\n\n{half} end\nnew"), (4, short)]
    got = line_windows.without_repetitions(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "new", 3: "new", 4: short}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert line_windows.without_repetitions(df).collect() == []


def test_rows_that_share_an_id(spark):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb\nc\ny"), (2, "x\na\nb\nc\ny"), (2, "short"), (None, "a\nb\nc")]
    got = line_windows.without_repetitions(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, "a\nb\nc", 0), (2, "short", 0), (2, "x\ny", 3), (2, "x\ny", 3), (None, "a\nb\nc", 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_lines_that_collide_under_sums_of_powers(spark):
    """Thue-Morse words and their mirrors have equal polynomial hashes modulo 2**64, whatever the base."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    assert len(set(words_of(pa.array([f"{one} {other}"])).hashes.tolist())) == 2
    rows = [(1, f"x\n{one}\ny"), (2, f"x\n{other}\ny"), (3, f"x\n{one}\ny\nend")]
    got = line_windows.without_repetitions(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: rows[1][1], 3: "end"}
