"""Patents as nested records for search and sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.columns import key, text
from grantlens.operators.clean import CleanTables, assignee_lines, inventor_lines
from grantlens.session import stored
from grantlens.sources.raw import RawTables


def _named(lines: DataFrame, entities: DataFrame, entity: str, names: list[str]) -> DataFrame:
    """Per patent, its distinct entities in the order of their first lines."""
    links = lines.groupBy("patent_id", entity).agg(F.min("line_no").alias("at")).join(entities, entity)
    entries = F.sort_array(F.collect_list(F.struct("at", entity, *names)))
    return links.groupBy("patent_id").agg(
        F.transform(entries, lambda x: F.struct(*(x[n].alias(n) for n in (entity, *names)))).alias("entries")
    )


def patent_documents(raw: RawTables, tables: CleanTables) -> DataFrame:
    """One record per clean patent with its abstract, inventors, companies and classification subclasses.

    Inventors and companies keep the order in which the patent names them. Lists
    without entries are empty.
    """
    people = stored(tables.inventors.select("inventor_id", "full_name", "country"), "inventors")
    inventors = _named(
        inventor_lines(raw.g_inventor_disambiguated, tables.patents).drop("full_name"),
        people, "inventor_id", ["full_name", "country"],
    )
    companies = _named(
        assignee_lines(raw.g_assignee_disambiguated, tables.patents), tables.company_names, "company_id", ["company_name"]
    )
    subclasses = (
        raw.g_cpc_current.select(key("patent_id").alias("patent_id"), text("cpc_subclass").alias("subclass"))
        .groupBy("patent_id")
        .agg(F.sort_array(F.collect_set("subclass")).alias("cpc_subclasses"))
    )
    return (
        tables.patents.join(tables.g_abstract, "patent_id", "left")
        .join(inventors.withColumnRenamed("entries", "inventors"), "patent_id", "left")
        .join(companies.withColumnRenamed("entries", "companies"), "patent_id", "left")
        .join(subclasses, "patent_id", "left")
        .select(
            "patent_id", "title", "filing_date", "cpc_section", "abstract_text",
            *(F.coalesce(c, F.array()).alias(c) for c in ("inventors", "companies", "cpc_subclasses")),
        )
    )
