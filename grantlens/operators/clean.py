"""Builders of the clean tables from raw bulk lines.

Each builder is a lazy DataFrame plan: parse and normalise the raw strings
with column expressions, keep the lines of surviving patents with a
semi-join, then keep the first line per key. The six core tables are

* ``patents``           one row per granted patent dated inside the year window
* ``inventors``         one row per inventor id (``unknown_inv`` for missing ids)
* ``companies``         one row per assignee id (``unknown_comp`` for missing ids)
* ``patent_inventors``  distinct (patent_id, inventor_id) links
* ``patent_companies``  distinct (patent_id, company_id) links
* ``g_abstract``        one abstract per patent (the first delivered wins)

plus ``applications`` (one application date per patent) when the raw
application file is given.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.columns import (
    clean_company_name,
    entity_id,
    key,
    person_name,
    standardize_country,
    strict_date,
    text,
    year_window,
)
from grantlens.operators.dedup import first_by_key
from grantlens.session import stored
from grantlens.sources.raw import RawTables

UNKNOWN_INVENTOR_ID = "unknown_inv"
UNKNOWN_COMPANY_ID = "unknown_comp"
DEFAULT_YEARS = (2004, 2024)

PATENT_COLUMNS = [
    "patent_id",
    "title",
    "description",
    "filing_date",
    "publication_date",
    "main_classification",
    "locarno_classification",
    "cpc_section",
]


def patent_lines(g_patent: DataFrame) -> DataFrame:
    """Normalised grant lines: key id, strict date, text title, line number, and the release time where there is one."""
    return g_patent.select(
        key("patent_id").alias("patent_id"),
        strict_date("patent_date").alias("grant_date"),
        text("patent_title").alias("title"),
        F.col("line_no"),
        *(c for c in g_patent.columns if c == "release_ts"),
    )


def dated_in_window(lines: DataFrame, year_start: int, year_end: int) -> DataFrame:
    """Lines whose grant date is a real date inside the inclusive year window."""
    return lines.where(F.col("grant_date").isNotNull() & year_window("grant_date", year_start, year_end))


def primary_cpc(g_cpc_current: DataFrame) -> DataFrame:
    """First classification line with a non-empty section, per patent: (patent_id, cpc_section)."""
    lines = g_cpc_current.select(
        key("patent_id").alias("patent_id"), text("cpc_section").alias("cpc_section"), "line_no"
    ).where(F.col("cpc_section").isNotNull())
    return first_by_key(lines, ["patent_id"], columns=["cpc_section"]).drop("line_no")


def patents_from_lines(first_lines: DataFrame, cpc: DataFrame) -> DataFrame:
    """Shape chosen grant lines (patent_id, grant_date, title) into the patents table."""
    null = F.lit(None).cast("string")
    return first_lines.join(cpc, "patent_id", "left").select(
        "patent_id",
        F.coalesce("title", F.lit("Unknown Title")).alias("title"),
        null.alias("description"),
        F.col("grant_date").alias("filing_date"),
        F.col("grant_date").alias("publication_date"),
        null.alias("main_classification"),
        null.alias("locarno_classification"),
        "cpc_section",
    )


def build_patents(
    g_patent: DataFrame, g_cpc_current: DataFrame, years: tuple[int, int] = DEFAULT_YEARS
) -> DataFrame:
    """Clean patents: first surviving line per id, default title, primary section."""
    lines = dated_in_window(patent_lines(g_patent), *years).where(F.col("patent_id") != "")
    first = first_by_key(lines, ["patent_id"], columns=["grant_date", "title"])
    return patents_from_lines(first, primary_cpc(g_cpc_current))


def of_patents(lines: DataFrame, patents: DataFrame) -> DataFrame:
    """Lines whose ``patent_id`` is a clean patent (semi-join on the id alone)."""
    return lines.join(patents.select("patent_id"), "patent_id", "left_semi")


def inventor_lines(g_inventor: DataFrame, patents: DataFrame) -> DataFrame:
    lines = g_inventor.select(
        key("patent_id").alias("patent_id"),
        entity_id("inventor_id", UNKNOWN_INVENTOR_ID).alias("inventor_id"),
        person_name("disambig_inventor_name_first", "disambig_inventor_name_last").alias("full_name"),
        key("location_id").alias("location_id"),
        "line_no",
    )
    return of_patents(lines, patents)


def inventors_from_lines(lines: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """One inventor per id from the first of ``inventor_lines``; country looked up through locations."""
    first = first_by_key(lines, ["inventor_id"], columns=["full_name", "location_id"])
    name = F.when(F.col("full_name") == "", F.lit("Unknown Inventor")).otherwise(F.col("full_name"))
    if locations is None:
        return first.select("inventor_id", name.alias("full_name"), F.lit("Unknown").alias("country"))
    places = locations.select("location_id", F.col("country").alias("_place_country"))
    return first.join(places, "location_id", "left").select(
        "inventor_id", name.alias("full_name"), standardize_country("_place_country").alias("country")
    )


def assignee_lines(g_assignee: DataFrame, patents: DataFrame) -> DataFrame:
    raw_name = F.coalesce(
        text("disambig_assignee_organization"),
        person_name("disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last"),
    )
    lines = g_assignee.select(
        key("patent_id").alias("patent_id"),
        entity_id("assignee_id", UNKNOWN_COMPANY_ID).alias("company_id"),
        raw_name.alias("raw_name"),
        key("location_id").alias("location_id"),
        "line_no",
    )
    return of_patents(lines, patents)


def companies_from_lines(lines: DataFrame) -> DataFrame:
    """One company per id from the first of ``assignee_lines``, legal-form words removed from the name."""
    first = first_by_key(lines, ["company_id"], columns=["raw_name"])
    return first.select("company_id", clean_company_name("raw_name").alias("company_name"))


def build_company_countries(g_assignee: DataFrame, patents: DataFrame, locations: DataFrame) -> DataFrame:
    """(company_id, country): where the first line of each company places it."""
    first = first_by_key(assignee_lines(g_assignee, patents), ["company_id"], columns=["location_id"])
    places = locations.select("location_id", F.col("country").alias("_place_country"))
    return first.join(places, "location_id", "left").select(
        "company_id", standardize_country("_place_country").alias("country")
    )


def links_from_lines(lines: DataFrame, id_column: str) -> DataFrame:
    """The distinct links of patents with the inventors or companies in their lines."""
    return lines.select("patent_id", id_column).distinct()


def abstract_lines(g_abstract: DataFrame, patents: DataFrame) -> DataFrame:
    lines = g_abstract.select(
        key("patent_id").alias("patent_id"), text("patent_abstract").alias("abstract_text"), "line_no"
    )
    return of_patents(lines, patents)


def build_abstracts(g_abstract: DataFrame, patents: DataFrame) -> DataFrame:
    """First abstract line per patent; blank text stays as a NULL abstract."""
    first = first_by_key(abstract_lines(g_abstract, patents), ["patent_id"], columns=["abstract_text"])
    return first.select("patent_id", "abstract_text")


def application_lines(g_application: DataFrame, patents: DataFrame) -> DataFrame:
    lines = g_application.select(
        key("patent_id").alias("patent_id"),
        key("application_id").alias("application_id"),
        strict_date("filing_date").alias("application_date"),
        "line_no",
    )
    return of_patents(lines, patents)


def build_applications(g_application: DataFrame, patents: DataFrame) -> DataFrame:
    """First application line per patent; a date after the grant is treated as unknown."""
    first = first_by_key(
        application_lines(g_application, patents),
        ["patent_id"],
        columns=["application_id", "application_date"],
    )
    grant = patents.select("patent_id", "filing_date")
    return first.join(grant, "patent_id").select(
        "patent_id",
        "application_id",
        F.when(F.col("application_date") <= F.col("filing_date"), F.col("application_date")).alias(
            "application_date"
        ),
    )


@dataclass
class CleanTables:
    """The clean relational tables every analytic reads."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    patent_inventors: DataFrame
    patent_companies: DataFrame
    g_abstract: DataFrame
    applications: DataFrame | None = None

    @cached_property
    def inventor_countries(self) -> DataFrame:
        """(inventor_id, country), stored once, so that joins can split inventors with very many patents."""
        return stored(self.inventors.select("inventor_id", "country"), "inventor-countries")

    @cached_property
    def company_names(self) -> DataFrame:
        """(company_id, company_name), stored once, so that joins can split companies with very many patents."""
        return stored(self.companies.select("company_id", "company_name"), "company-names")

    @classmethod
    def from_raw(cls, raw: RawTables, years: tuple[int, int] = DEFAULT_YEARS) -> "CleanTables":
        return cls.from_patents(raw, build_patents(raw.g_patent, raw.g_cpc_current, years))

    @classmethod
    def from_patents(cls, raw: RawTables, patents: DataFrame) -> "CleanTables":
        """The dependent tables of a given patents table (lines of those patents only)."""
        inventors = inventor_lines(raw.g_inventor_disambiguated, patents)
        return cls.from_lines(raw, patents, inventors, assignee_lines(raw.g_assignee_disambiguated, patents))

    @classmethod
    def from_lines(cls, raw: RawTables, patents: DataFrame, inventors: DataFrame, assignees: DataFrame) -> "CleanTables":
        """The same, from the lines of inventors and assignees that belong to the patents."""
        return cls(
            patents=patents,
            inventors=inventors_from_lines(inventors, raw.locations),
            companies=companies_from_lines(assignees),
            patent_inventors=links_from_lines(inventors, "inventor_id"),
            patent_companies=links_from_lines(assignees, "company_id"),
            g_abstract=build_abstracts(raw.g_patent_abstract, patents),
            applications=(
                build_applications(raw.g_application, patents)
                if raw.g_application is not None
                else None
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "CleanTables":
        """Read tables written by :meth:`write` (``applications`` when present)."""
        out = {}
        for f in fields(cls):
            path = os.path.join(folder, f.name)
            if f.name == "applications" and not _exists(spark, path):
                out[f.name] = None
                continue
            out[f.name] = spark.read.parquet(path)
        return cls(**out)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}

    def write(self, folder: str) -> "CleanTables":
        """Write every table as Parquet under ``folder``, replacing earlier output."""
        for name, df in self.tables().items():
            df.write.mode("overwrite").parquet(os.path.join(folder, name))
        return self


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


# Reference SQL (DuckDB) -------------------------------------------------------
# The same clean tables stated as SQL over the raw tables registered as views
# under their names; tests compare the DataFrame builders with it. Each
# expression below states one rule of the builders above in SQL.


def _sql_strip(v: str) -> str:
    return f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"


def _sql_key(v: str) -> str:
    return f"regexp_replace({v}, '^[\\s\"]+|[\\s\"]+$', '', 'g')"


def _sql_text(v: str) -> str:
    s = _sql_strip(v)
    lead = f"length(regexp_extract({s}, '^\"*'))"
    trail = f"length(regexp_extract({s}, '\"*$'))"
    inner = (
        f"CASE WHEN {lead} = length({s}) THEN '' "
        f"ELSE substring({s}, least({lead}, {trail}) + 1, length({s}) - 2 * least({lead}, {trail})) END"
    )
    return f"nullif({_sql_strip(inner)}, '')"


def _sql_date(v: str) -> str:
    k = _sql_key(v)
    return (
        f"CASE WHEN regexp_matches({k}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_strptime({k}, '%Y-%m-%d')::DATE END"
    )


def _sql_entity(v: str, sentinel: str) -> str:
    k = _sql_key(v)
    return f"CASE WHEN coalesce({k}, '') = '' THEN '{sentinel}' ELSE {k} END"


def _sql_person(first: str, last: str) -> str:
    return _sql_strip(f"concat_ws(' ', {_sql_text(first)}, {_sql_text(last)})")


def _sql_country(v: str) -> str:
    up = f"upper({_sql_strip(v)})"
    return (
        f"CASE WHEN {up} IS NULL OR {up} = '' THEN 'Unknown' "
        f"WHEN {up} IN ('U.S.', 'USA', 'UNITED STATES') THEN 'US' ELSE {up} END"
    )


_W = "[^\\p{L}\\p{N}_]"
_SUFFIX_WORDS = "ltd|inc|corp|corporation|llc|limited"
_DOTTED_WORDS = "ltd|inc|corp|llc"


def _sql_company_name(v: str) -> str:
    # A dotted legal word followed by a word character loses its dot; any
    # legal word followed by a non-word character or the end loses the word.
    # Each pass runs twice because adjacent words share a boundary character.
    s = v
    for _ in range(2):
        s = f"regexp_replace({s}, '(?i)(^|{_W})({_DOTTED_WORDS})\\.([\\p{{L}}\\p{{N}}_])', '\\1\\3', 'g')"
    for _ in range(2):
        s = f"regexp_replace({s}, '(?i)(^|{_W})({_SUFFIX_WORDS})({_W}|$)', '\\1\\3', 'g')"
    collapsed = _sql_strip(f"regexp_replace({s}, '\\s+', ' ', 'g')")
    return f"coalesce(nullif({collapsed}, ''), 'Unknown Company')"


CLEAN_TABLES_SQL = f"""
WITH
p_lines AS (
  SELECT {_sql_key('patent_id')} AS patent_id, {_sql_date('patent_date')} AS grant_date,
         {_sql_text('patent_title')} AS title, release_ts, line_no
  FROM g_patent),
p_first AS (
  SELECT * FROM p_lines
  WHERE patent_id <> '' AND grant_date BETWEEN DATE '2004-01-01' AND DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1),
cpc_first AS (
  SELECT patent_id, cpc_section FROM (
    SELECT {_sql_key('patent_id')} AS patent_id, {_sql_text('cpc_section')} AS cpc_section, line_no
    FROM g_cpc_current) WHERE cpc_section IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1),
patents AS (
  SELECT p.patent_id, coalesce(p.title, 'Unknown Title') AS title, NULL::VARCHAR AS description,
         p.grant_date AS filing_date, p.grant_date AS publication_date,
         NULL::VARCHAR AS main_classification, NULL::VARCHAR AS locarno_classification, c.cpc_section
  FROM p_first p LEFT JOIN cpc_first c ON p.patent_id = c.patent_id),
inv_lines AS (
  SELECT * FROM (
    SELECT {_sql_key('patent_id')} AS patent_id, {_sql_entity('inventor_id', UNKNOWN_INVENTOR_ID)} AS inventor_id,
           {_sql_person('disambig_inventor_name_first', 'disambig_inventor_name_last')} AS full_name,
           {_sql_key('location_id')} AS location_id, line_no
    FROM g_inventor_disambiguated) l
  WHERE l.patent_id IN (SELECT patent_id FROM patents)),
inventors AS (
  SELECT i.inventor_id, CASE WHEN i.full_name = '' THEN 'Unknown Inventor' ELSE i.full_name END AS full_name,
         {_sql_country('loc.country')} AS country
  FROM (SELECT * FROM inv_lines QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1) i
  LEFT JOIN locations loc ON i.location_id = loc.location_id),
patent_inventors AS (SELECT DISTINCT patent_id, inventor_id FROM inv_lines),
asg_lines AS (
  SELECT * FROM (
    SELECT {_sql_key('patent_id')} AS patent_id, {_sql_entity('assignee_id', UNKNOWN_COMPANY_ID)} AS company_id,
           coalesce({_sql_text('disambig_assignee_organization')},
                    {_sql_person('disambig_assignee_individual_name_first', 'disambig_assignee_individual_name_last')}) AS raw_name,
           line_no
    FROM g_assignee_disambiguated) l
  WHERE l.patent_id IN (SELECT patent_id FROM patents)),
companies AS (
  SELECT company_id, {_sql_company_name('raw_name')} AS company_name
  FROM asg_lines QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY line_no) = 1),
patent_companies AS (SELECT DISTINCT patent_id, company_id FROM asg_lines),
g_abstract AS (
  SELECT patent_id, abstract_text FROM (
    SELECT {_sql_key('patent_id')} AS patent_id, {_sql_text('patent_abstract')} AS abstract_text, line_no
    FROM g_patent_abstract) l
  WHERE l.patent_id IN (SELECT patent_id FROM patents)
  QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1),
applications AS (
  SELECT a.patent_id, a.application_id,
         CASE WHEN a.application_date <= p.filing_date THEN a.application_date END AS application_date
  FROM (
    SELECT {_sql_key('patent_id')} AS patent_id, {_sql_key('application_id')} AS application_id,
           {_sql_date('filing_date')} AS application_date, line_no
    FROM g_application) a
  JOIN patents p ON a.patent_id = p.patent_id
  QUALIFY row_number() OVER (PARTITION BY a.patent_id ORDER BY a.line_no) = 1)
"""


def clean_table_sql(name: str) -> str:
    """Reference SQL for one clean table."""
    return CLEAN_TABLES_SQL + f"SELECT * FROM {name}"
