"""Approximate aggregates for very large link tables.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), built on
  the map side and merged per group, so no (group, id) pairs are shuffled.
  At small cardinalities the sketch keeps exact coupons, so small groups
  come out exact.
* Team-size quantiles use ``percentile_approx`` (a mergeable quantile
  summary with rank error 1/accuracy).
* Heavy assignees use Misra-Gries summaries: each partition keeps at most
  ``counters`` candidates, with estimates low by at most rows/(counters+1);
  merged summaries are summed, so the undercount is at most N/(counters+1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.functions.columns import year_window
from grantlens.operators.clean import CleanTables

# Counts below 2**12 are exact: the sketch then still holds every distinct value's hash.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_k)).cast("double")


def approx_country_year_output(tables: CleanTables, year_start: int = 2004, year_end: int = 2024) -> DataFrame:
    """Estimated distinct patents per (inventor country, grant year)."""
    p = tables.patents.where(year_window("filing_date", year_start, year_end)).select(
        "patent_id", F.year("filing_date").alias("year")
    )
    rows = tables.patent_inventors.join(tables.inventor_countries, "inventor_id").join(p, "patent_id")
    return rows.groupBy("country", "year").agg(approx_distinct("patent_id").alias("patents_estimate")).select(
        "country", F.col("year").cast("int"), "patents_estimate"
    )


def approx_inventor_count_by_year(tables: CleanTables) -> DataFrame:
    """Estimated distinct inventors per grant year over patents with inventor links."""
    p = tables.patents.select("patent_id", F.year("filing_date").alias("filing_year"))
    rows = tables.patent_inventors.join(p, "patent_id")
    return rows.groupBy("filing_year").agg(approx_distinct("inventor_id").alias("inventors_estimate")).select(
        F.col("filing_year").cast("int"), "inventors_estimate"
    )


def approx_team_size_quantiles(tables: CleanTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of inventors per patent, per grant year."""
    team = tables.patent_inventors.groupBy("patent_id").agg(F.count(F.lit(1)).alias("team"))
    per_patent = tables.patents.select("patent_id", F.year("filing_date").alias("filing_year")).join(
        team, "patent_id", "left"
    ).select("filing_year", F.coalesce("team", F.lit(0)).cast("int").alias("team"))
    q = F.percentile_approx("team", [0.5, 0.9], accuracy)
    return per_patent.groupBy("filing_year").agg(F.count(F.lit(1)).cast("long").alias("patents"), q.alias("_q")).select(
        F.col("filing_year").cast("int"),
        "patents",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for value, n in pdf["key"].value_counts(dropna=False).items():
                counts[value] = counts.get(value, 0) + int(n)
                if len(counts) > 4 * counters:
                    counts = _reduce(counts, counters)
        counts = _reduce(counts, counters)
        out = pd.DataFrame({"key": list(counts.keys()), "count": list(counts.values()), "rows": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "count": [0], "rows": [rows]})], ignore_index=True)

    return summarize


def _reduce(counts: dict[str, int], counters: int) -> dict[str, int]:
    """Misra-Gries reduction: subtract the (counters+1)-th largest count, keep positives."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {k: v - cut for k, v in counts.items() if v > cut}


def heavy_hitters(keys: DataFrame, key: str, share: float, counters: int) -> DataFrame:
    """Keys with an estimated share of rows at or above ``share`` (estimates low by <= N/(counters+1))."""
    summaries = keys.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _misra_gries(counters), "key string, count long, rows long"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("estimate"), F.sum("rows").alias("rows"))
    # Any key over the threshold is among the `counters` largest estimates, so
    # the final step sees a bounded table: those candidates plus the row total.
    top = (
        merged.where(F.col("key").isNotNull())
        .orderBy(F.desc("estimate"), F.asc("key"))
        .limit(counters)
        .select("key", "estimate", F.lit(0).cast("long").alias("rows"))
    )
    total = merged.where(F.col("key").isNull()).select("key", F.lit(0).cast("long").alias("estimate"), "rows")
    bounded = top.unionByName(total)
    n = F.sum("rows").over(Window.partitionBy())
    slack = 1.0 / (counters + 1)
    return (
        bounded.select("key", "estimate", n.alias("n"))
        .where(F.col("key").isNotNull() & (F.col("estimate") >= (share - slack) * F.col("n")))
        .select(F.col("key").alias(key), F.col("estimate").cast("long").alias("links_estimate"))
    )


def approx_heavy_assignees(tables: CleanTables, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Companies holding at least ``share`` of all patent-company links, found in one pass."""
    return heavy_hitters(tables.patent_companies, "company_id", share, counters)
