"""Forecasts, growth, trajectories and anomalies on small series built here."""

import datetime

from pyspark.sql import functions as F

from grantlens.operators import forecast


def test_volume_forecast_line(spark):
    annual = spark.createDataFrame([(2022, 10), (2023, 20), (2024, 30)], "year int, count bigint")
    rows = forecast.volume_forecast(annual).collect()
    assert [r.year for r in rows] == [2025, 2026, 2027, 2028, 2029]
    first = rows[0]
    assert abs(first.predicted_count - 40) < 1e-9
    assert abs(first.lower_ci - 36) < 1e-9 and abs(first.upper_ci - 44) < 1e-9


def test_volume_forecast_single_and_empty(spark):
    one = spark.createDataFrame([(2024, 7)], "year int, count bigint")
    assert {r.predicted_count for r in forecast.volume_forecast(one).collect()} == {7.0}
    empty = spark.createDataFrame([], "year int, count bigint")
    assert forecast.volume_forecast(empty).count() == 0


def _summary(spark, rows):
    return spark.createDataFrame(
        [(y, s, "ALL", c) for s, y, c in rows], "year int, cpc_section string, country string, count bigint"
    )


def test_sector_growth_rules(spark):
    rows = [("A", 2004 + i, 10 + i) for i in range(4)] + [("B", 2004 + i, 5) for i in range(5)]
    out = {r.cpc_section: r.predicted_3yr_growth_pct for r in forecast.sector_growth(_summary(spark, rows)).collect()}
    assert set(out) == {"B"}
    assert abs(out["B"]) < 1e-6


def test_sector_growth_weights(spark):
    counts = [3, 8, 2, 9, 4, 7, 5]
    rows = [("G", 2010 + i, c) for i, c in enumerate(counts)]
    got = forecast.sector_growth(_summary(spark, rows)).collect()[0].predicted_3yr_growth_pct
    n = len(counts)
    latest_first = counts[::-1]
    pred = sum(c * (((n - k + 1) / n) ** n - ((n - k) / n) ** n) for k, c in enumerate(latest_first, start=1))
    assert abs(got - 100 * (pred - latest_first[0]) / (latest_first[0] + 1e-5)) < 1e-9


def test_trajectory_features(spark):
    cy = spark.createDataFrame(
        [("US", 2013, 10), ("US", 2016, 30), ("CN", 2016, 6)], "country string, year int, count bigint"
    )
    got = {r.country: (r.volume, r.growth) for r in forecast.trajectory_features(cy).collect()}
    assert got == {"US": (30.0, (30 - 10) / 11), "CN": (6.0, 6.0)}
    single = spark.createDataFrame([("US", 2013, 10)], "country string, year int, count bigint")
    assert forecast.trajectory_features(single).count() == 0


def test_trajectory_clusters_stable(spark):
    pts = [(f"c{i}", float(v), float(g)) for i, (v, g) in enumerate(
        [(1, 0.1), (1.2, 0.2), (50, 0.5), (52, 0.4), (10, 3.0), (11, 2.8), (5, -0.5), (6, -0.4), (5.5, -0.6)]
    )]
    feats = spark.createDataFrame(pts, "country string, volume double, growth double")
    out = forecast.trajectory_clusters(feats).collect()
    clusters = {}
    for r in out:
        clusters.setdefault(r.cluster, []).append((r.volume, r.growth))
    means = {c: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for c, v in clusters.items()}
    for r in out:
        dist = {c: (r.volume - m[0]) ** 2 + (r.growth - m[1]) ** 2 for c, m in means.items()}
        assert dist[r.cluster] == min(dist.values())
    names = {r.cluster: r.cluster_name for r in out}
    leader = max(means, key=lambda c: means[c][0])
    assert names[leader] == "Established Leaders"
    assert len(set(names.values())) == len(names) == 4


def test_constant_series_has_no_anomalies(spark):
    months = [(datetime.date(2010, m, 1), 5) for m in range(1, 13)]
    df = spark.createDataFrame(months, "month date, count bigint")
    assert forecast.volume_anomalies(df).where(F.col("is_anomaly")).count() == 0
