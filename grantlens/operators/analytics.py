"""Dashboard analytics: volumes, breakdowns, shares, matrices and indicator joins.

Most analytics take a :class:`PatentFilter` (inclusive grant years,
inventor countries, technology sections; an empty list means no filter).
Two country semantics exist and are kept apart on purpose:

* *inventor-row* filters keep only inventor rows of the listed countries
  (country outputs, matrices, grant delay);
* *any-inventor* filters keep a patent when at least one of its inventors is
  from a listed country (monthly volume, assignee types).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.functions.columns import is_government, is_university, year_window
from grantlens.operators.clean import CleanTables
from grantlens.operators.summaries import ALL_COUNTRIES, monthly_counts, patent_countries

DAYS_PER_MONTH = 30.4375


@dataclass(frozen=True)
class PatentFilter:
    """Inclusive grant-year range plus optional inventor-country and section lists."""

    year_start: int = 2004
    year_end: int = 2024
    countries: Sequence[str] = field(default_factory=tuple)
    sections: Sequence[str] = field(default_factory=tuple)


DEFAULT_FILTER = PatentFilter()


def filtered_patents(tables: CleanTables, f: PatentFilter, classified: bool = False) -> DataFrame:
    """Patents inside the year range (and section list); country filters are applied elsewhere."""
    p = tables.patents.where(year_window("filing_date", f.year_start, f.year_end))
    if classified:
        p = p.where(F.col("cpc_section").isNotNull())
    if f.sections:
        p = p.where(F.col("cpc_section").isin(*f.sections))
    return p


def with_any_inventor_from(tables: CleanTables, patents: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Patents with at least one inventor from ``countries`` (no-op for an empty list)."""
    if not countries:
        return patents
    hits = patent_countries(tables).where(F.col("country").isin(*countries)).select("patent_id")
    return patents.join(hits, "patent_id", "left_semi")


def summary_rows(summary: DataFrame, f: PatentFilter) -> DataFrame:
    """Yearly-summary rows in range: the listed countries' rows, else the ``ALL`` rows."""
    rows = summary.where(F.col("year").between(f.year_start, f.year_end))
    if f.countries:
        rows = rows.where(F.col("country").isin(*f.countries))
    else:
        rows = rows.where(F.col("country") == ALL_COUNTRIES)
    if f.sections:
        rows = rows.where(F.col("cpc_section").isin(*f.sections))
    return rows


def annual_volume(summary: DataFrame, f: PatentFilter = DEFAULT_FILTER) -> DataFrame:
    """Classified patents per year with % growth over the previous year present.

    With a country list a patent shared by two listed countries counts twice.
    """
    yearly = summary_rows(summary, f).groupBy("year").agg(F.sum("count").cast("long").alias("count"))
    # One row per year: the window holds a bounded number of rows.
    prev = F.lag("count").over(Window.orderBy("year"))
    growth = F.try_divide((F.col("count") - prev) * 100.0, prev.cast("double"))
    return yearly.select(
        F.col("year").cast("int"),
        "count",
        F.when(prev == 0, F.lit(None).cast("double")).otherwise(growth).alias("yoy_growth"),
    ).orderBy("year")


def monthly_volume(tables: CleanTables, f: PatentFilter) -> DataFrame:
    """Qualifying patents per month, recomputed from the filtered patents."""
    p = filtered_patents(tables, f)
    p = with_any_inventor_from(tables, p, f.countries)
    return monthly_counts(p.where(F.col("filing_date").isNotNull())).orderBy("month")


def technology_breakdown(summary: DataFrame, f: PatentFilter) -> DataFrame:
    """Classified patents per (year, section) from the summary's country (or ALL) rows."""
    return (
        summary_rows(summary, f)
        .groupBy("year", "cpc_section")
        .agg(F.sum("count").cast("long").alias("count"))
        .select(F.col("year").cast("int"), "cpc_section", "count")
        .orderBy("year", "cpc_section")
    )


def country_year_output(tables: CleanTables, f: PatentFilter = DEFAULT_FILTER) -> DataFrame:
    """Distinct patents per (inventor country, grant year), classified or not."""
    p = filtered_patents(tables, f).select("patent_id", F.year("filing_date").alias("year"))
    pc = patent_countries(tables)
    if f.countries:
        pc = pc.where(F.col("country").isin(*f.countries))
    return (
        p.join(pc, "patent_id")
        .groupBy("country", "year")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .select("country", F.col("year").cast("int"), "count")
    )


def country_totals(tables: CleanTables, f: PatentFilter = DEFAULT_FILTER) -> DataFrame:
    """Patent output per inventor country summed over the years."""
    return (
        country_year_output(tables, f)
        .groupBy("country")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def company_market_share(
    tables: CleanTables, n: int = 50, split_year: int = 2014, first_year: int = 2004, last_year: int = 2024
) -> DataFrame:
    """The n largest company names by linked patents, with two period counts and shares."""
    years = tables.patents.select("patent_id", F.year("filing_date").alias("year"))
    links = tables.patent_companies.join(tables.company_names, "company_id").join(years, "patent_id")
    per_name = links.groupBy("company_name").agg(
        F.count_if(F.col("year").between(first_year, split_year - 1)).alias("count_2000s"),
        F.count_if(F.col("year").between(split_year, last_year)).alias("count_2010s"),
        F.count(F.lit(1)).alias("total_count"),
    )
    top = per_name.orderBy(F.desc("total_count"), F.asc("company_name")).limit(n)
    kept_total = F.sum("total_count").over(Window.partitionBy())
    change = F.when(F.col("count_2000s") == 0, F.lit(0.0)).otherwise(
        (F.col("count_2010s") - F.col("count_2000s")) * 100.0 / F.col("count_2000s")
    )
    return top.select(
        "company_name",
        F.col("count_2000s").cast("long"),
        F.col("count_2010s").cast("long"),
        F.col("total_count").cast("long"),
        (F.col("total_count") * 100.0 / kept_total).alias("market_share"),
        change.alias("decade_change_pct"),
    ).orderBy(F.desc("total_count"), F.asc("company_name"))


def inventor_careers(tables: CleanTables, n: int = 50) -> DataFrame:
    """The n most prolific inventors: count, first and last year, greatest section."""
    p = tables.patents.select("patent_id", F.year("filing_date").alias("year"), "cpc_section")
    careers = (
        tables.patent_inventors.join(p, "patent_id")
        .groupBy("inventor_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("patent_count"),
            F.min("year").cast("int").alias("first_year"),
            F.max("year").cast("int").alias("last_year"),
            F.max("cpc_section").alias("top_cpc"),
        )
    )
    top = careers.join(tables.inventors, "inventor_id").orderBy(
        F.desc("patent_count"), F.asc("inventor_id")
    ).limit(n)
    return top.select("full_name", "country", "patent_count", "first_year", "last_year", "top_cpc")


def country_section_cells(tables: CleanTables, f: PatentFilter) -> DataFrame:
    """Distinct classified patents per (inventor country, section) under an inventor-row filter."""
    p = filtered_patents(tables, f, classified=True).select("patent_id", "cpc_section")
    pc = patent_countries(tables)
    if f.countries:
        pc = pc.where(F.col("country").isin(*f.countries))
    return p.join(pc, "patent_id").groupBy("country", "cpc_section").agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )


def country_technology_matrix(tables: CleanTables, f: PatentFilter = DEFAULT_FILTER, n: int = 15) -> DataFrame:
    """Zero-filled (country x section) counts for the n countries with the largest totals."""
    cells = country_section_cells(tables, f)
    top = (
        cells.groupBy("country")
        .agg(F.sum("count").alias("_total"))
        .orderBy(F.desc("_total"), F.asc("country"))
        .limit(n)
        .select("country")
    )
    # Section codes form a small fixed domain (A-H, Y), so their list is
    # gathered the way pivot would gather it, including sections whose only
    # cells lie outside the kept countries.
    sections = [r[0] for r in cells.select("cpc_section").distinct().orderBy("cpc_section").collect()]
    if not sections:
        return cells.limit(0).select("country", "cpc_section", "count")
    wide = (
        cells.join(F.broadcast(top), "country")
        .groupBy("country")
        .pivot("cpc_section", sections)
        .sum("count")
        .na.fill(0)
    )
    return (
        wide.unpivot("country", sections, "cpc_section", "count")
        .select("country", "cpc_section", F.col("count").cast("long"))
        .orderBy("country", "cpc_section")
    )


def grant_delay(tables: CleanTables, f: PatentFilter = DEFAULT_FILTER) -> DataFrame:
    """Mean months from application to grant per (inventor country, section).

    Each (patent, inventor) pair weighs once, so large teams weigh more.
    """
    if tables.applications is None:
        raise ValueError("grant_delay needs the applications table")
    p = filtered_patents(tables, f, classified=True).select("patent_id", "cpc_section", "filing_date")
    inv = tables.inventor_countries
    if f.countries:
        inv = inv.where(F.col("country").isin(*f.countries))
    apps = tables.applications.select("patent_id", "application_date")
    pairs = (
        p.join(apps, "patent_id", "left")
        .join(tables.patent_inventors, "patent_id")
        .join(inv, "inventor_id")
    )
    delay = F.datediff("filing_date", "application_date") / F.lit(DAYS_PER_MONTH)
    return pairs.groupBy("country", "cpc_section").agg(F.avg(delay).alias("grant_delay_months"))


def country_trend_comparison(
    summary: DataFrame, countries: Sequence[str] = ("US", "CN"), year_start: int = 2004, year_end: int = 2024
) -> DataFrame:
    """Classified patents per year for the listed countries side by side, zero-filled (long form)."""
    countries = list(countries)
    rows = summary.where(
        F.col("year").between(year_start, year_end) & F.col("country").isin(*countries)
    )
    wide = rows.groupBy("year").pivot("country", countries).agg(F.sum("count")).na.fill(0)
    return (
        wide.unpivot("year", countries, "country", "count")
        .select(F.col("year").cast("int"), "country", F.col("count").cast("long"))
        .orderBy("year", "country")
    )


def assignee_type_trends(tables: CleanTables, f: PatentFilter = DEFAULT_FILTER) -> DataFrame:
    """(patent, company) pairs per year typed University / Government / Corporate.

    The University and Government tests are independent, so a name matching
    both counts in both; Corporate matches neither.
    """
    p = with_any_inventor_from(tables, filtered_patents(tables, f), f.countries)
    p = p.select("patent_id", F.year("filing_date").alias("year"))
    pairs = tables.patent_companies.join(p, "patent_id").join(tables.company_names, "company_id")
    uni = is_university("company_name")
    gov = is_government("company_name")
    per_year = pairs.groupBy("year").agg(
        F.count_if(uni).alias("University"),
        F.count_if(gov).alias("Government"),
        F.count_if(~uni & ~gov).alias("Corporate"),
    )
    return (
        per_year.unpivot("year", ["University", "Government", "Corporate"], "type", "count")
        .select(F.col("year").cast("int"), "type", F.col("count").cast("long"))
        .orderBy("year", "type")
    )


def indicator_values(indicators: DataFrame, name: str) -> DataFrame:
    return indicators.where(F.col("indicator") == name).select("country", "year", "value")


def section_trend(tables: CleanTables, f: PatentFilter, section: str) -> DataFrame:
    """Patents of one technology section per grant year."""
    p = with_any_inventor_from(tables, filtered_patents(tables, f), f.countries)
    return p.where(F.col("cpc_section") == section).groupBy(F.year("filing_date").alias("year")).count()


def green_technology_trend(
    tables: CleanTables, indicators: DataFrame, f: PatentFilter = DEFAULT_FILTER, section: str = "Y"
) -> DataFrame:
    """Section Y patents per year beside world CO2 emissions."""
    if f.sections and section not in f.sections:
        return tables.patents.sparkSession.createDataFrame(
            [], "year int, green_count bigint, co2_emissions_mt double"
        )
    green = section_trend(tables, f, section).withColumnRenamed("count", "green_count")
    co2 = indicator_values(indicators, "co2_emissions_mt").where(
        F.col("country") == ALL_COUNTRIES
    ).select("year", F.col("value").alias("co2_emissions_mt"))
    return green.join(co2, "year", "left").select(
        F.col("year").cast("int"), "green_count", "co2_emissions_mt"
    ).orderBy("year")


def gdp_vs_output(
    tables: CleanTables, indicators: DataFrame, f: PatentFilter = DEFAULT_FILTER
) -> DataFrame:
    """Country totals beside each country's latest GDP in range, with their Pearson correlation."""
    gdp = (
        indicator_values(indicators, "gdp_trillions_usd")
        .where(F.col("year").between(f.year_start, f.year_end) & F.col("value").isNotNull())
        .groupBy("country")
        .agg(F.max_by("value", "year").alias("gdp_trillions"))
    )
    rows = country_totals(tables, f).join(gdp, "country", "left")
    # One row per country: the window holds a bounded number of rows.
    both = F.col("gdp_trillions").isNotNull()
    x = F.when(both, F.col("count").cast("double"))
    y = F.when(both, F.col("gdp_trillions"))
    r = F.corr(x, y).over(Window.partitionBy())
    return rows.select(
        "country",
        F.col("count").cast("long"),
        "gdp_trillions",
        F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r).alias("correlation"),
    ).orderBy(F.desc("count"), "country")


def rd_vs_output(
    tables: CleanTables,
    indicators: DataFrame,
    countries: Sequence[str] = ("US", "CN", "JP", "DE", "KR"),
    f: PatentFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Yearly output of the listed countries beside their R&D spending share of GDP."""
    out = country_year_output(tables, f).where(F.col("country").isin(*countries))
    rd = indicator_values(indicators, "rd_spending_pct_gdp").select(
        "country", "year", F.col("value").alias("rd_spending_pct")
    )
    return out.join(rd, ["country", "year"], "left").select(
        "year", "country", "count", "rd_spending_pct"
    ).orderBy("year", "country")


def company_name_variants(tables: CleanTables) -> DataFrame:
    """Company names found under several ids once case is ignored, also where it changes the length (ß, SS)."""
    folded = F.lower(F.replace(F.upper("company_name"), F.lit("ẞ"), F.lit("SS")))  # the capital ß has no longer form
    named = tables.companies.select("company_id", "company_name", folded.alias("name_key"))
    groups = named.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("ids"), F.count_distinct("company_name").alias("spellings")
    ).where(F.col("ids") > 1)
    members = named.join(groups.select("name_key"), "name_key", "left_semi").select("company_id", "name_key")
    patents = (
        tables.patent_companies.join(members, "company_id")
        .groupBy("name_key")
        .agg(F.count_distinct("patent_id").alias("patent_count"))
    )
    return groups.join(patents, "name_key", "left").select(
        "name_key",
        F.col("ids").cast("long"),
        F.col("spellings").cast("long"),
        F.coalesce("patent_count", F.lit(0)).cast("long").alias("patent_count"),
    )


# Reference SQL (DuckDB), appended to the clean-table and summary CTEs -----------
# Written for the default parameters of the registered jobs.

ANNUAL_VOLUME_SQL = """
SELECT year, count, CASE WHEN prev = 0 THEN NULL ELSE 100.0 * (count - prev) / prev END AS yoy_growth
FROM (SELECT year, count, lag(count) OVER (ORDER BY year) AS prev FROM (
  SELECT year::INT AS year, sum(count)::BIGINT AS count FROM patent_yearly_summary
  WHERE country = 'ALL' AND year BETWEEN 2004 AND 2024 GROUP BY ALL))
"""

MONTHLY_VOLUME_SQL = """
SELECT date_trunc('month', p.filing_date)::DATE AS month, count(*)::BIGINT AS count
FROM patents p
WHERE year(p.filing_date) BETWEEN 2010 AND 2020 AND p.cpc_section IN ('G', 'H')
  AND EXISTS (SELECT 1 FROM patent_countries pc WHERE pc.patent_id = p.patent_id AND pc.country IN ('US'))
GROUP BY ALL
"""

TECHNOLOGY_BREAKDOWN_SQL = """
SELECT year::INT AS year, cpc_section, sum(count)::BIGINT AS count FROM patent_yearly_summary
WHERE country IN ('US', 'JP') AND year BETWEEN 2004 AND 2024 GROUP BY ALL
"""

COUNTRY_YEAR_OUTPUT_SQL = """
SELECT pc.country, year(p.filing_date)::INT AS year, count(DISTINCT p.patent_id)::BIGINT AS count
FROM patents p JOIN patent_countries pc ON p.patent_id = pc.patent_id
WHERE year(p.filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL
"""

COUNTRY_TOTALS_SQL = f"""
SELECT country, sum(count)::BIGINT AS count FROM ({COUNTRY_YEAR_OUTPUT_SQL}) GROUP BY ALL
"""

COMPANY_MARKET_SHARE_SQL = """
SELECT company_name, count_2000s, count_2010s, total_count,
       total_count * 100.0 / sum(total_count) OVER () AS market_share,
       CASE WHEN count_2000s = 0 THEN 0.0 ELSE (count_2010s - count_2000s) * 100.0 / count_2000s END AS decade_change_pct
FROM (
  SELECT c.company_name,
         count(*) FILTER (WHERE year(p.filing_date) BETWEEN 2004 AND 2013)::BIGINT AS count_2000s,
         count(*) FILTER (WHERE year(p.filing_date) BETWEEN 2014 AND 2024)::BIGINT AS count_2010s,
         count(*)::BIGINT AS total_count
  FROM patent_companies pc JOIN companies c ON pc.company_id = c.company_id
  JOIN patents p ON pc.patent_id = p.patent_id
  GROUP BY c.company_name ORDER BY total_count DESC, c.company_name LIMIT 50)
"""

INVENTOR_CAREERS_SQL = """
SELECT i.full_name, i.country, c.patent_count, c.first_year, c.last_year, c.top_cpc
FROM (SELECT pi.inventor_id, count(*)::BIGINT AS patent_count, min(year(p.filing_date))::INT AS first_year,
             max(year(p.filing_date))::INT AS last_year, max(p.cpc_section) AS top_cpc
      FROM patent_inventors pi JOIN patents p ON pi.patent_id = p.patent_id GROUP BY ALL) c
JOIN inventors i ON c.inventor_id = i.inventor_id
ORDER BY c.patent_count DESC, c.inventor_id LIMIT 50
"""

COUNTRY_TECHNOLOGY_MATRIX_SQL = """
, cells AS (
  SELECT pc.country, p.cpc_section, count(DISTINCT p.patent_id)::BIGINT AS count
  FROM patents p JOIN patent_countries pc ON p.patent_id = pc.patent_id
  WHERE p.cpc_section IS NOT NULL AND year(p.filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL),
top AS (SELECT country FROM cells GROUP BY country ORDER BY sum(count) DESC, country LIMIT 15),
secs AS (SELECT DISTINCT cpc_section FROM cells)
SELECT t.country, s.cpc_section, coalesce(c.count, 0)::BIGINT AS count
FROM top t CROSS JOIN secs s LEFT JOIN cells c ON c.country = t.country AND c.cpc_section = s.cpc_section
"""

GRANT_DELAY_SQL = """
SELECT i.country, p.cpc_section, avg(datediff('day', a.application_date, p.filing_date) / 30.4375) AS grant_delay_months
FROM patents p JOIN patent_inventors pi ON p.patent_id = pi.patent_id
JOIN inventors i ON pi.inventor_id = i.inventor_id
LEFT JOIN applications a ON p.patent_id = a.patent_id
WHERE p.cpc_section IS NOT NULL AND year(p.filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL
"""

COUNTRY_TREND_COMPARISON_SQL = """
, yc AS (SELECT year, country, sum(count) AS count FROM patent_yearly_summary
         WHERE country IN ('US', 'CN') AND year BETWEEN 2004 AND 2024 GROUP BY ALL)
SELECT y.year::INT AS year, c.country, coalesce(yc.count, 0)::BIGINT AS count
FROM (SELECT DISTINCT year FROM yc) y CROSS JOIN (VALUES ('US'), ('CN')) c(country)
LEFT JOIN yc ON yc.year = y.year AND yc.country = c.country
"""

ASSIGNEE_TYPE_TRENDS_SQL = """
, t AS (
  SELECT year(p.filing_date)::INT AS year,
         count(*) FILTER (WHERE regexp_matches(c.company_name, '(?i)univ|college|institute'))::BIGINT AS University,
         count(*) FILTER (WHERE regexp_matches(c.company_name, '(?i)gov|national|department'))::BIGINT AS Government,
         count(*) FILTER (WHERE NOT regexp_matches(c.company_name, '(?i)univ|college|institute|gov|national|department'))::BIGINT AS Corporate
  FROM patent_companies pc JOIN patents p ON pc.patent_id = p.patent_id
  JOIN companies c ON pc.company_id = c.company_id
  WHERE year(p.filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL)
SELECT year, 'University' AS type, University AS count FROM t
UNION ALL SELECT year, 'Government', Government FROM t
UNION ALL SELECT year, 'Corporate', Corporate FROM t
"""

GREEN_TECHNOLOGY_TREND_SQL = """
SELECT g.year, g.green_count, i.value AS co2_emissions_mt
FROM (SELECT year(filing_date)::INT AS year, count(*)::BIGINT AS green_count FROM patents
      WHERE cpc_section = 'Y' AND year(filing_date) BETWEEN 2004 AND 2024 GROUP BY ALL) g
LEFT JOIN indicators i ON i.indicator = 'co2_emissions_mt' AND i.country = 'ALL' AND i.year = g.year
"""

GDP_VS_OUTPUT_SQL = f"""
, t AS ({COUNTRY_TOTALS_SQL}),
g AS (SELECT country, arg_max(value, year) AS gdp FROM indicators
      WHERE indicator = 'gdp_trillions_usd' AND year BETWEEN 2004 AND 2024 AND value IS NOT NULL GROUP BY ALL),
r AS (SELECT t.country, t.count, g.gdp FROM t LEFT JOIN g ON t.country = g.country)
SELECT country, count, gdp AS gdp_trillions,
       (SELECT CASE WHEN count(*) FILTER (WHERE gdp IS NOT NULL) < 2 OR var_pop(gdp) = 0 OR var_pop(count) FILTER (WHERE gdp IS NOT NULL) = 0
                    THEN NULL ELSE corr(count, gdp) END FROM r) AS correlation
FROM r
"""

RD_VS_OUTPUT_SQL = f"""
SELECT o.year, o.country, o.count, i.value AS rd_spending_pct
FROM ({COUNTRY_YEAR_OUTPUT_SQL}) o
LEFT JOIN indicators i ON i.indicator = 'rd_spending_pct_gdp' AND i.country = o.country AND i.year = o.year
WHERE o.country IN ('US', 'CN', 'JP', 'DE', 'KR')
"""

COMPANY_NAME_VARIANTS_SQL = """
, g AS (SELECT lower(company_name) AS name_key, count(*)::BIGINT AS ids, count(DISTINCT company_name)::BIGINT AS spellings
        FROM companies GROUP BY ALL HAVING count(*) > 1)
SELECT g.name_key, g.ids, g.spellings,
       (SELECT count(DISTINCT pc.patent_id) FROM patent_companies pc JOIN companies c ON pc.company_id = c.company_id
        WHERE lower(c.company_name) = g.name_key)::BIGINT AS patent_count
FROM g
"""
