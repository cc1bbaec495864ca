"""Every stage of the corpus pipeline on small made-up documents whose columns have clashing names."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, accepted string, text string, n_removed_lines string, n_chars int"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture
def table(spark):
    def make(texts):
        rows = [(i, "own", t, "own", None if t is None else len(t)) for i, t in texts.items()]
        return spark.createDataFrame(rows, COLUMNS)

    return make


def kept(stage, spark, docs, folder=""):
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all((r.accepted, r.n_removed_lines) == ("own", "own") for r in rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_poor_texts_go(spark, table, tmp_folder):
    rng = random.Random(1)
    texts = {i: prose(rng, 80) if i % 2 else "buy $$$ now ### " * 20 for i in range(200)} | {200: None, 201: ""}
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_folder}/labels.parquet")
    got = kept(corpus_pipeline.keep_good_quality, spark, table(texts), tmp_folder)
    assert got == {i: t for i, t in texts.items() if i % 2 and i < 200}


def test_repeated_lines_go(spark, table):
    texts = {1: "a\nb\nc", 2: "new\na\nb\nc", 3: "a\nb\nc", 4: None, 5: ""}
    assert kept(corpus_pipeline.cut_repeated_lines, spark, table(texts)) == {1: "a\nb\nc", 2: "new", 4: None, 5: ""}


def test_near_duplicates_go(spark, table):
    rng = random.Random(2)
    one, other = prose(rng, 300), prose(rng, 300)
    got = kept(corpus_pipeline.keep_one_of_near_duplicates, spark, table({1: one, 2: other, 3: one, 4: None, 5: ""}))
    assert got == {1: one, 2: other, 4: None}


def test_benchmark_items_go(spark, table, tmp_folder):
    rng = random.Random(3)
    item, one, other = prose(rng, 30), prose(rng, 200), prose(rng, 200)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    docs = table({1: one, 2: f"{other} {item} {one}", 3: None, 4: ""})
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, tmp_folder) == {1: one, 3: None, 4: ""}
