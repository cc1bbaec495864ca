"""The three summary tables the dashboards read.

* ``patent_yearly_summary``  distinct classified patents per (year, section,
  inventor country) plus an ``ALL`` row per (year, section) that also counts
  patents without inventors.
* ``company_yearly_summary`` distinct patents per (year, company), typed.
* ``monthly_volume_summary`` dated patents per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.columns import company_type
from grantlens.operators.clean import CleanTables

ALL_COUNTRIES = "ALL"


def patent_countries(tables: CleanTables) -> DataFrame:
    """Distinct (patent_id, country) pairs over inventor links.

    A patent appears once per country of its inventors. Deduplicating here
    means later distinct counts of patents per country are plain counts.
    """
    return (
        tables.patent_inventors.join(tables.inventor_countries, "inventor_id")
        .select("patent_id", "country")
        .distinct()
    )


def classified_patents(tables: CleanTables) -> DataFrame:
    """Dated, classified patents as (patent_id, year, cpc_section)."""
    return tables.patents.where(
        F.col("filing_date").isNotNull() & F.col("cpc_section").isNotNull()
    ).select("patent_id", F.year("filing_date").alias("year"), "cpc_section")


def patent_yearly_summary(tables: CleanTables) -> DataFrame:
    """Distinct classified patents per (year, cpc_section, country), plus ``ALL`` rows."""
    classified = classified_patents(tables)
    by_country = (
        classified.join(patent_countries(tables), "patent_id")
        .groupBy("year", "cpc_section", "country")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_rows = (
        classified.groupBy("year", "cpc_section")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("year", "cpc_section", F.lit(ALL_COUNTRIES).alias("country"), "count")
    )
    return by_country.unionByName(all_rows).select(
        F.col("year").cast("int"), "cpc_section", "country", F.col("count").cast("long")
    )


def company_yearly_summary(tables: CleanTables) -> DataFrame:
    """Distinct dated patents per (year, company_id), with the company typed by name."""
    dated = tables.patents.where(F.col("filing_date").isNotNull()).select(
        "patent_id", F.year("filing_date").alias("year")
    )
    counts = (
        tables.patent_companies.join(dated, "patent_id")
        .groupBy("year", "company_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.join(tables.companies, "company_id").select(
        F.col("year").cast("int"),
        "company_id",
        F.col("count").cast("long"),
        company_type("company_name").alias("type"),
    )


def monthly_volume_summary(tables: CleanTables) -> DataFrame:
    """Dated patents per month (first day of the month), classified or not."""
    return monthly_counts(tables.patents.where(F.col("filing_date").isNotNull()))


def monthly_counts(patents: DataFrame) -> DataFrame:
    return (
        patents.groupBy(F.trunc("filing_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("month", F.col("count").cast("long"))
    )


# Reference SQL (DuckDB), appended to the clean-table CTEs -----------------------

PATENT_COUNTRIES_CTE = """,
patent_countries AS (
  SELECT DISTINCT pi.patent_id, i.country
  FROM patent_inventors pi JOIN inventors i ON pi.inventor_id = i.inventor_id),
classified AS (
  SELECT patent_id, year(filing_date)::INT AS year, cpc_section FROM patents
  WHERE filing_date IS NOT NULL AND cpc_section IS NOT NULL),
patent_yearly_summary AS (
  SELECT c.year, c.cpc_section, pc.country, count(*)::BIGINT AS count
  FROM classified c JOIN patent_countries pc ON c.patent_id = pc.patent_id
  GROUP BY ALL
  UNION ALL
  SELECT year, cpc_section, 'ALL' AS country, count(*)::BIGINT AS count FROM classified GROUP BY ALL)
"""

PATENT_YEARLY_SUMMARY_SQL = "SELECT * FROM patent_yearly_summary"

MONTHLY_VOLUME_SUMMARY_SQL = """
SELECT date_trunc('month', filing_date)::DATE AS month, count(*)::BIGINT AS count
FROM patents WHERE filing_date IS NOT NULL GROUP BY ALL
"""
