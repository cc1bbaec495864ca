"""Forecasts, growth scores, trajectory clustering and anomaly flags on yearly and monthly counts.

The series here are aggregates over bounded domains (years, months,
sections, countries), so windows without a partition key only ever hold a
few hundred rows. The fits are closed-form aggregates (least squares via
``regr_slope``/``regr_intercept``) or MLlib estimators.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.operators.summaries import ALL_COUNTRIES

# Names given to trajectory clusters: the first goes to the cluster with the
# largest centroid volume, the others to the rest by falling centroid growth.
MOST_STARTS = 20
CLUSTER_NAMES = ("Established Leaders", "Rising Stars", "Emerging", "Declining")


def _line_fit(series: DataFrame, x: str, y: str) -> DataFrame:
    """One row (a, b, last_x, n) of the least-squares line y = a + b*x; one point gives b = 0."""
    return series.agg(
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("b"),
        F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias("a"),
        F.max(x).alias("last_x"),
        F.count(F.lit(1)).alias("n"),
    )


def volume_forecast(annual: DataFrame, horizon: int = 5) -> DataFrame:
    """Straight-line forecast of yearly counts for ``horizon`` years after the last, with +-10% bounds."""
    fit = _line_fit(annual.select(F.col("year").cast("double").alias("x"), F.col("count").cast("double").alias("y")), "x", "y")
    years = fit.where(F.col("n") > 0).select(
        "a",
        "b",
        F.explode(
            F.sequence(F.col("last_x").cast("int") + 1, F.col("last_x").cast("int") + horizon)
        ).alias("year"),
    )
    pred = F.col("a") + F.col("b") * F.col("year")
    return years.select(
        F.col("year").cast("int"),
        pred.alias("predicted_count"),
        (pred * 0.9).alias("lower_ci"),
        (pred * 1.1).alias("upper_ci"),
    ).orderBy("year")


def sector_growth(
    summary: DataFrame, year_start: int = 2004, year_end: int = 2024, min_years: int = 5
) -> DataFrame:
    """Growth to a year after the series per section, from the bootstrap-tree limit.

    A fully grown tree queried after the last year returns the count of the
    latest year in its bootstrap sample. With n years, the k-th latest year is
    the latest one in a sample with probability ((n-k+1)/n)^n - ((n-k)/n)^n,
    so the averaged forest converges to that weighted sum of counts.
    """
    series = (
        summary.where((F.col("country") == ALL_COUNTRIES) & F.col("year").between(year_start, year_end))
        .groupBy("cpc_section", "year")
        .agg(F.sum("count").cast("double").alias("count"))
    )
    by_section = Window.partitionBy("cpc_section")
    k = F.row_number().over(by_section.orderBy(F.desc("year")))
    n = F.count(F.lit(1)).over(by_section)
    ranked = series.select("cpc_section", "count", k.alias("k"), n.alias("n"))
    weight = F.pow((F.col("n") - F.col("k") + 1) / F.col("n"), F.col("n")) - F.pow(
        (F.col("n") - F.col("k")) / F.col("n"), F.col("n")
    )
    scored = ranked.where(F.col("n") >= min_years).groupBy("cpc_section").agg(
        F.sum(F.col("count") * weight).alias("pred"),
        F.max(F.when(F.col("k") == 1, F.col("count"))).alias("last"),
    )
    return scored.select(
        "cpc_section",
        (100.0 * (F.col("pred") - F.col("last")) / (F.col("last") + 0.00001)).alias(
            "predicted_3yr_growth_pct"
        ),
    ).orderBy(F.desc("predicted_3yr_growth_pct"), "cpc_section")


def trajectory_features(country_year: DataFrame, split_year: int = 2015) -> DataFrame:
    """Per country: mean yearly output from ``split_year`` on (volume) and its growth over the earlier mean.

    Means are over all years present for any country, a missing year counting
    0; a side with no years gives 0. Fewer than two years give no rows.
    """
    everyone = Window.partitionBy()
    early_year = F.when(F.col("year") < split_year, F.col("year"))
    late_year = F.when(F.col("year") >= split_year, F.col("year"))
    rows = country_year.select(
        "country",
        "year",
        F.col("count").cast("double").alias("count"),
        F.size(F.collect_set(early_year).over(everyone)).alias("n_early"),
        F.size(F.collect_set(late_year).over(everyone)).alias("n_late"),
    )
    per_country = rows.groupBy("country").agg(
        F.sum(F.when(F.col("year") < split_year, F.col("count")).otherwise(0.0)).alias("early_sum"),
        F.sum(F.when(F.col("year") >= split_year, F.col("count")).otherwise(0.0)).alias("late_sum"),
        F.first("n_early").alias("n_early"),
        F.first("n_late").alias("n_late"),
    )
    early = F.when(F.col("n_early") > 0, F.col("early_sum") / F.col("n_early")).otherwise(0.0)
    late = F.when(F.col("n_late") > 0, F.col("late_sum") / F.col("n_late")).otherwise(0.0)
    both_sides = (F.col("n_early") > 0) & (F.col("n_late") > 0)
    return per_country.where(F.col("n_early") + F.col("n_late") >= 2).select(
        "country",
        late.alias("volume"),
        F.when(both_sides, (late - early) / (early + 1.0)).otherwise(0.0).alias("growth"),
    )


def trajectory_clusters(features: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means (k=4) on unscaled (volume, growth), clusters named by their centroids.

    Lloyd iterations run to an exact fixed point (tolerance 0), so each
    country sits in the cluster of its nearest centroid and every centroid is
    its cluster's mean. Fewer distinct points than k give fewer clusters.
    """
    spark = features.sparkSession
    # One row per country; checkpointing keeps the iterative fit from
    # recomputing the upstream plan on every Lloyd step.
    points = features.select("country", "volume", "growth").checkpoint()
    distinct_points = points.select("volume", "growth").distinct().count()
    schema = "country string, volume double, growth double, cluster int, cluster_name string"
    if distinct_points == 0:
        return spark.createDataFrame([], schema)
    if distinct_points == 1:
        return points.select(
            "country", "volume", "growth", F.lit(0).alias("cluster"), F.lit(CLUSTER_NAMES[0]).alias("cluster_name")
        )
    vec = VectorAssembler(inputCols=["volume", "growth"], outputCol="features").transform(points)
    wanted = min(k, distinct_points)
    # A start can leave a cluster empty, for example beside a far outlier; another start then fills it.
    for start in range(seed, seed + MOST_STARTS):
        model = KMeans(
            k=wanted, seed=start, maxIter=1000, tol=0.0, featuresCol="features", predictionCol="cluster"
        ).fit(vec)
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            break
    # The model holds at most k centres: naming them is bookkeeping on k rows.
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    leader = max(centres, key=lambda c: (c[1], -c[0]))
    rest = sorted((c for c in centres if c[0] != leader[0]), key=lambda c: (-c[2], c[0]))
    names = [(leader[0], CLUSTER_NAMES[0])] + [
        (c[0], CLUSTER_NAMES[1 + i]) for i, c in enumerate(rest)
    ]
    labels = spark.createDataFrame(names, "cluster int, cluster_name string")
    scored = model.transform(vec).select("country", "volume", "growth", F.col("cluster").cast("int"))
    return scored.join(F.broadcast(labels), "cluster").select(
        "country", "volume", "growth", "cluster", "cluster_name"
    )


def volume_anomalies(monthly: DataFrame, year_start: int = 2004, year_end: int = 2024, q: float = 0.95) -> DataFrame:
    """Months whose count departs from the linear trend by more than the q-th percentile residual."""
    series = monthly.where(F.year("month").between(year_start, year_end))
    everyone = Window.partitionBy()
    x = F.months_between("month", F.min("month").over(everyone)).cast("double")
    pts = series.select("month", F.col("count").cast("long"), x.alias("x"), F.col("count").cast("double").alias("y"))
    fitted = pts.select(
        "month",
        "count",
        "x",
        "y",
        F.coalesce(F.regr_slope("y", "x").over(everyone), F.lit(0.0)).alias("b"),
        F.coalesce(F.regr_intercept("y", "x").over(everyone), F.avg("y").over(everyone)).alias("a"),
    )
    scored = fitted.select(
        "month", "count", F.round(F.abs(F.col("y") - (F.col("a") + F.col("b") * F.col("x"))), 6).alias("anomaly_score")
    )
    threshold = F.percentile("anomaly_score", q).over(everyone)
    return scored.select(
        "month", "count", "anomaly_score", (F.col("anomaly_score") > threshold).alias("is_anomaly")
    ).orderBy("month")


# Reference SQL (DuckDB), appended to the clean-table and summary CTEs -----------

_ANNUAL_SERIES = """
annual AS (SELECT year::INT AS year, sum(count)::DOUBLE AS count FROM patent_yearly_summary
           WHERE country = 'ALL' AND year BETWEEN 2004 AND 2024 GROUP BY ALL)"""

VOLUME_FORECAST_SQL = f"""
, {_ANNUAL_SERIES},
fit AS (SELECT coalesce(regr_slope(count, year), 0) AS b, coalesce(regr_intercept(count, year), avg(count)) AS a,
               max(year) AS last, count(*) AS n FROM annual)
SELECT y::INT AS year, a + b * y AS predicted_count, 0.9 * (a + b * y) AS lower_ci, 1.1 * (a + b * y) AS upper_ci
FROM fit, range(1, 6) r(h), LATERAL (SELECT last + h AS y) WHERE n > 0
"""

SECTOR_GROWTH_SQL = """
, s AS (SELECT cpc_section, year, sum(count)::DOUBLE AS c FROM patent_yearly_summary
        WHERE country = 'ALL' AND year BETWEEN 2004 AND 2024 GROUP BY ALL),
r AS (SELECT cpc_section, c, row_number() OVER (PARTITION BY cpc_section ORDER BY year DESC) AS k,
             count(*) OVER (PARTITION BY cpc_section) AS n FROM s)
SELECT cpc_section,
       100.0 * (sum(c * (pow((n - k + 1) / n, n) - pow((n - k) / n, n))) - max(c) FILTER (WHERE k = 1))
             / (max(c) FILTER (WHERE k = 1) + 0.00001) AS predicted_3yr_growth_pct
FROM r WHERE n >= 5 GROUP BY cpc_section
"""

TRAJECTORY_FEATURES_SQL = """
, cy AS (
  SELECT pc.country, year(p.filing_date)::INT AS year, count(DISTINCT p.patent_id)::DOUBLE AS count
  FROM patents p JOIN patent_countries pc ON p.patent_id = pc.patent_id
  WHERE year(p.filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL),
ny AS (SELECT count(DISTINCT year) FILTER (WHERE year < 2015) AS ne,
              count(DISTINCT year) FILTER (WHERE year >= 2015) AS nl FROM cy),
f AS (SELECT country, sum(count) FILTER (WHERE year < 2015) AS es, sum(count) FILTER (WHERE year >= 2015) AS ls
      FROM cy GROUP BY country)
SELECT country,
       CASE WHEN nl > 0 THEN coalesce(ls, 0) / nl ELSE 0 END AS volume,
       CASE WHEN ne > 0 AND nl > 0
            THEN (coalesce(ls, 0) / nl - coalesce(es, 0) / ne) / (coalesce(es, 0) / ne + 1) ELSE 0 END AS growth
FROM f, ny WHERE ne + nl >= 2
"""

VOLUME_ANOMALIES_SQL = """
, m AS (SELECT date_trunc('month', filing_date)::DATE AS month, count(*)::BIGINT AS count
        FROM patents WHERE filing_date IS NOT NULL AND year(filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL),
x AS (SELECT month, count, datediff('month', min(month) OVER (), month)::DOUBLE AS x FROM m),
fit AS (SELECT coalesce(regr_slope(count, x), 0) AS b, coalesce(regr_intercept(count, x), avg(count)) AS a FROM x),
s AS (SELECT month, count, round(abs(count - (a + b * x)), 6) AS anomaly_score FROM x, fit)
SELECT month, count, anomaly_score, anomaly_score > (SELECT quantile_cont(anomaly_score, 0.95) FROM s) AS is_anomaly FROM s
"""
