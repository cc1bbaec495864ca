"""Classifier accuracy and save/load, and the error bounds of the approximate aggregates."""

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from grantlens.operators import approx, classifier, forecast
from grantlens.plans import jobs


def test_classifier_learns_and_reloads(spark, data_dir, tmp_folder):
    tables = jobs.clean_tables(spark, os.path.join(data_dir, "sf0.01"))
    training = classifier.abstract_training_set(tables).checkpoint()
    path = os.path.join(tmp_folder, "model")
    model, summary = classifier.train_abstract_classifier(training, path)
    metrics = classifier.classifier_metrics(model, training).collect()
    assert metrics[0].accuracy >= 0.7
    assert sum(r["count"] for r in metrics) == training.where("split = 'test'").count()
    reloaded, _ = classifier.train_abstract_classifier(training, path)
    a = classifier.classify_abstracts(model, tables.g_abstract).orderBy("patent_id").collect()
    b = classifier.classify_abstracts(PipelineModel.load(path), tables.g_abstract).orderBy("patent_id").collect()
    assert a == b
    assert isinstance(reloaded, PipelineModel)
    weights = {r.label: r.class_weight for r in summary.collect()}
    assert len(weights) == len(classifier._labels(model))


def test_blank_text_gets_no_prediction(spark, data_dir, tmp_folder):
    tables = jobs.clean_tables(spark, os.path.join(data_dir, "sf0.01"))
    model, _ = classifier.train_abstract_classifier(classifier.abstract_training_set(tables), os.path.join(tmp_folder, "m"))
    texts = spark.createDataFrame([("x", None), ("y", "   "), ("z", "solar grid")], "patent_id string, abstract_text string")
    got = {r.patent_id: (r.prediction, r.confidence) for r in classifier.classify_abstracts(model, texts).collect()}
    assert got["x"] == (None, 0.0) and got["y"] == (None, 0.0)
    assert got["z"][0] is not None and 0 < got["z"][1] <= 1


def test_approx_bounds(spark, data_dir):
    tables = jobs.clean_tables(spark, os.path.join(data_dir, "sf0.01"))
    exact = {(r.country, r.year): r["count"] for r in jobs.run_country_year_output_table(spark, os.path.join(data_dir, "sf0.01")).collect()}
    est = {(r.country, r.year): r.patents_estimate for r in approx.approx_country_year_output(tables).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert (est[k] == v) if v <= 100 else abs(est[k] - v) <= 0.1 * v

    p = tables.patents.select("patent_id", F.year("filing_date").alias("filing_year"))
    ex_inv = {r.filing_year: r.n for r in tables.patent_inventors.join(p, "patent_id").groupBy("filing_year").agg(F.count_distinct("inventor_id").alias("n")).collect()}
    est_inv = {r.filing_year: r.inventors_estimate for r in approx.approx_inventor_count_by_year(tables).collect()}
    assert set(ex_inv) == set(est_inv)
    for k, v in ex_inv.items():
        assert (est_inv[k] == v) if v <= 100 else abs(est_inv[k] - v) <= 0.05 * v


def test_team_quantiles_within_rank_band(spark, data_dir):
    tables = jobs.clean_tables(spark, os.path.join(data_dir, "sf0.01"))
    team = tables.patent_inventors.groupBy("patent_id").agg(F.count(F.lit(1)).alias("t"))
    per = tables.patents.select("patent_id", F.year("filing_date").alias("y")).join(team, "patent_id", "left").fillna(0, ["t"]).collect()
    by_year = {}
    for r in per:
        by_year.setdefault(r.y, []).append(r.t)
    for r in approx.approx_team_size_quantiles(tables).collect():
        teams = sorted(by_year[r.filing_year])
        m = len(teams)
        assert r.patents == m
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = min(max(math.ceil((q - 0.01) * m), 1), m)
            hi = min(max(math.ceil((q + 0.01) * m), 1), m)
            assert teams[lo - 1] <= got <= teams[hi - 1]


def test_heavy_assignees_bounds(spark, data_dir):
    tables = jobs.clean_tables(spark, os.path.join(data_dir, "sf0.01"))
    links = tables.patent_companies.repartition(4)
    exact = {r.company_id: r["count"] for r in links.groupBy("company_id").count().collect()}
    n = sum(exact.values())
    got = {r.company_id: r.links_estimate for r in approx.heavy_hitters(links, "company_id", 0.01, 2000).collect()}
    for c, e in exact.items():
        if e >= 0.01 * n:
            assert c in got
        if e < 0.009 * n:
            assert c not in got
    for c, v in got.items():
        assert exact[c] - 0.001 * n <= v <= exact[c] + 0.001 * n


def test_heavy_hitters_with_few_counters(spark):
    # One key holds a third of the rows; tiny summaries must still find it.
    rows = [("hot",)] * 300 + [(f"k{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "company_id string").repartition(6)
    got = {r.company_id: r.links_estimate for r in approx.heavy_hitters(df, "company_id", 0.2, 20).collect()}
    assert set(got) == {"hot"}
    assert 300 - 900 / 21 <= got["hot"] <= 300


def test_four_distinct_points_give_four_clusters(spark):
    for far in (50.0, 1e4, 1e7):
        points = [("a", 1.0, 0.1), ("b", 1.5, 0.2), ("c", 2.0, -0.1), ("d", far, 0.0)]
        got = forecast.trajectory_clusters(spark.createDataFrame(points, "country string, volume double, growth double"))
        assert len({r.cluster for r in got.collect()}) == 4


def test_small_approximate_counts_are_exact(spark):
    rows = spark.range(100 * 60).selectExpr("id % 60 AS g", "concat('x', id) AS v")
    got = rows.groupBy("g").agg(approx.approx_distinct("v").alias("n"))
    assert {r.n for r in got.collect()} == {100.0}
