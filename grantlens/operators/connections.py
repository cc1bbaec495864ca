"""How companies, inventors and technologies connect: places, moves between companies, classes that meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.functions.columns import key, text
from grantlens.operators.clean import UNKNOWN_COMPANY_ID, UNKNOWN_INVENTOR_ID, CleanTables
from grantlens.session import stored


def assignee_location_share(tables: CleanTables, company_countries: DataFrame) -> DataFrame:
    """Patent-company links per country of the company, with each country's share of all links in percent."""
    links = tables.patent_companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    per_country = links.join(company_countries, "company_id").groupBy("country").agg(F.sum("n").alias("link_count"))
    # One row per country: the window holds a bounded number of rows.
    share = 100 * F.col("link_count") / F.sum("link_count").over(Window.partitionBy())
    return per_country.select("country", "link_count", share.alias("share_pct"))


def inventor_moves(tables: CleanTables) -> DataFrame:
    """Moves of inventors from one company to another, read from successive patents with one known company.

    The patents are put in order over all tasks by range, so an inventor with
    very many patents is spread; each range learns the patent before it.
    """
    sole = (
        tables.patent_companies.groupBy("patent_id")
        .agg(F.min("company_id").alias("company_id"), F.count(F.lit(1)).alias("n"))
        .where((F.col("n") == 1) & (F.col("company_id") != UNKNOWN_COMPANY_ID))
    )
    order = ["inventor_id", "filing_date", "patent_id"]
    rows = (
        tables.patent_inventors.where(F.col("inventor_id") != UNKNOWN_INVENTOR_ID)
        .join(sole.drop("n"), "patent_id")
        .join(tables.patents.select("patent_id", "filing_date"), "patent_id")
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
    )
    rows = stored(rows, "inventor-patents")
    here = F.struct("inventor_id", "company_id")
    ends = rows.groupBy("part").agg(F.max_by(here, F.struct(*order)).alias("end"))
    # One row per range.
    before = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("before"))
    previous = F.coalesce(F.lag(here).over(Window.partitionBy("part").orderBy(*order)), "before")
    moves = (
        rows.join(F.broadcast(before), "part")
        .withColumn("previous", previous)
        .where("previous.inventor_id = inventor_id AND previous.company_id != company_id")
    )
    return moves.groupBy(
        F.col("previous.company_id").alias("from_company"), F.col("company_id").alias("to_company")
    ).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("inventor_id").alias("inventors"),
        F.max(F.year("filing_date")).alias("last_year"),
    )


def technology_convergence(patents: DataFrame, g_cpc_current: DataFrame, split_year: int = 2014) -> DataFrame:
    """Pairs of technology classes on the same patents, before and from ``split_year`` on, and their lift.

    ``lift`` is how many times more often than by chance the two classes meet.
    """
    lines = g_cpc_current.select(key("patent_id").alias("patent_id"), text("cpc_class").alias("class"))
    classes = lines.where("class IS NOT NULL").groupBy("patent_id").agg(F.sort_array(F.collect_set("class")).alias("c"))
    classified = stored(
        patents.select("patent_id", F.year("filing_date").alias("year")).join(classes, "patent_id").drop("patent_id"),
        "patent-classes",
    )
    pairs = F.transform(
        "c",
        lambda a, i: F.transform(
            F.slice("c", i + 2, F.size("c")), lambda b: F.struct(a.alias("class_a"), b.alias("class_b"))
        ),
    )
    both = (
        classified.select("year", F.inline(F.flatten(pairs)))
        .groupBy("class_a", "class_b")
        .agg(
            F.count_if(F.col("year") < split_year).alias("count_2000s"),
            F.count_if(F.col("year") >= split_year).alias("count_2010s"),
        )
    )
    # The entry '' stands for all patents. One row per class: the window holds a bounded number of rows.
    counts = classified.select(F.explode(F.concat("c", F.array(F.lit("")))).alias("class")).groupBy("class").count()
    all_patents = F.max(F.when(F.col("class") == "", F.col("count"))).over(Window.partitionBy())
    counts = counts.withColumn("n", all_patents)
    a = counts.select(F.col("class").alias("class_a"), F.col("count").alias("a"), "n")
    b = counts.select(F.col("class").alias("class_b"), F.col("count").alias("b"))
    together = F.col("count_2000s") + F.col("count_2010s")
    lift = F.col("n") * together / (F.col("a").cast("double") * F.col("b"))
    return both.join(a, "class_a").join(b, "class_b").select(*both.columns, lift.alias("lift"))


# Reference SQL (DuckDB), appended to the clean-table CTEs ----------------------

INVENTOR_MOVES_SQL = """
, sole AS (SELECT patent_id, min(company_id) AS company_id FROM patent_companies GROUP BY ALL
           HAVING count(*) = 1 AND min(company_id) <> 'unknown_comp'),
steps AS (
  SELECT inventor_id, company_id, year(filing_date) AS year,
         lag(company_id) OVER (PARTITION BY inventor_id ORDER BY filing_date, patent_id) AS previous
  FROM patent_inventors JOIN sole USING (patent_id) JOIN patents USING (patent_id) WHERE inventor_id <> 'unknown_inv')
SELECT previous, company_id, count(*), count(DISTINCT inventor_id), max(year)
FROM steps WHERE previous <> company_id GROUP BY ALL
"""

TECHNOLOGY_CONVERGENCE_SQL = """
, classes AS (
  SELECT DISTINCT p.patent_id, year(p.filing_date) AS year, c.class
  FROM (SELECT regexp_replace(patent_id, '^[\\s"]+|[\\s"]+$', '', 'g') AS patent_id,
               nullif(trim(trim(trim(cpc_class), '"')), '') AS class FROM g_cpc_current) c
  JOIN patents p ON p.patent_id = c.patent_id WHERE c.class IS NOT NULL),
n AS (SELECT class, count(*) AS n FROM classes GROUP BY ALL)
SELECT a.class, b.class, count(*) FILTER (WHERE a.year < 2014), count(*) FILTER (WHERE a.year >= 2014),
       (SELECT count(DISTINCT patent_id) FROM classes) * count(*)
       / ((SELECT n FROM n WHERE n.class = a.class) * (SELECT n FROM n WHERE n.class = b.class))::DOUBLE
FROM classes a JOIN classes b ON a.patent_id = b.patent_id AND a.class < b.class GROUP BY a.class, b.class
"""
