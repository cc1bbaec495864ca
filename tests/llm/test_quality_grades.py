"""The ordinal quality classifier on texts made up for the test."""

import random

from grantlens.llm import quality_grades


def made_up(grade, rng):
    words = [rng.choice(["river", "stone", "light", "garden", "winter"]) for _ in range(40)]
    if grade == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " ".join(w + ("-buy" if grade == 1 and i % 3 == 0 else "") for i, w in enumerate(words))


def test_held_out_grades(spark):
    rng = random.Random(4)
    rows = [(i, made_up(i % 3, rng), i % 3) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, accepted string")
    grades = spark.createDataFrame([(i, g if i % 7 else None) for i, _, g in rows if i < 300], "doc_id long, grade int")
    model = quality_grades.fit(docs, grades)
    assert sorted(model.thresholds) == list(model.thresholds)
    got = {r.doc_id: r for r in quality_grades.graded(docs, model).collect()}
    held_out = [(got[i], g) for i, _, g in rows if i >= 300]
    assert all(abs(r.expected_grade - g) < 0.5 for r, g in held_out)
    assert all(r.accepted == (g >= 1) for r, g in held_out)


def test_odd_texts_and_missing_ratings(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "word " * 100_000)], "doc_id long, text string")
    model = quality_grades.fit(docs, spark.createDataFrame([(4, None), (9, 0)], "doc_id long, grade int"))
    got = {r.doc_id: (r.accepted, r.expected_grade > 0.99) for r in quality_grades.graded(docs, model).collect()}
    assert got == {1: (False, False), 2: (False, False), 3: (False, False), 4: (True, True), 5: (True, True)}
    assert quality_grades.graded(docs.limit(0), model).collect() == []
