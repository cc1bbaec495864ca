"""The batch run: raw files -> clean tables -> summary tables -> report files.

Each stage reads what the previous stage wrote, so a later stage never
recomputes an earlier one and a failure leaves the earlier outputs intact.

Layout under the output folder::

    clean/<table>       the six clean tables (Parquet)
    summaries/<table>   the three summary tables (Parquet; the yearly and
                        monthly ones partitioned by period so an incremental
                        refresh can replace single periods)
    reports/...         CSV and JSON report files
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import analytics, forecast, summaries
from grantlens.operators.clean import (
    DEFAULT_YEARS,
    CleanTables,
    abstract_lines,
    assignee_lines,
    build_patents,
    dated_in_window,
    inventor_lines,
    patent_lines,
)
from grantlens.session import stored
from grantlens.sources.raw import RawTables
from grantlens.sources.sinks import export_csv, export_json_array, export_json_records

SUMMARY_TABLES = ("patent_yearly_summary", "company_yearly_summary", "monthly_volume_summary")
REPORT_MESSAGE = "Pipeline phase 4 reports successfully generated."

logger = logging.getLogger(__name__)


def _count_rows(name: str, rows_in: DataFrame, written: DataFrame, empty_keys: DataFrame | None) -> DataFrame:
    """One report row: each input row is tagged with the counter it adds to, then summed."""

    def tagged(df: DataFrame, i: int, o: int, e: int) -> DataFrame:
        return df.select(F.lit(i).alias("i"), F.lit(o).alias("o"), F.lit(e).alias("e"))

    parts = tagged(rows_in, 1, 0, 0).unionByName(tagged(written, 0, 1, 0))
    if empty_keys is not None:
        parts = parts.unionByName(tagged(empty_keys, 0, 0, 1))
    total = parts.agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("rows_out"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("empty_keys"),
    )
    return total.select(
        F.lit(name).alias("table_name"),
        "rows_in",
        "rows_out",
        "empty_keys",
        (F.col("rows_in") - F.col("rows_out") - F.col("empty_keys")).cast("long").alias("duplicates"),
    )


def raw_to_clean_tables(
    raw: RawTables, out_dir: str, years: tuple[int, int] = DEFAULT_YEARS
) -> tuple[CleanTables, DataFrame]:
    """Build and write the six clean tables (and applications when given), replacing earlier output.

    Returns the tables as read back from ``out_dir`` and a report per table:
    rows_in = raw lines reaching the table's dedup, rows_out = rows written,
    empty_keys = lines dropped for an empty key, duplicates = the rest.
    """
    spark = raw.g_patent.sparkSession
    # Patents first: every other table keeps the lines of the stored patents,
    # so the grant-line dedup runs once.
    patents_path = os.path.join(out_dir, "patents")
    build_patents(raw.g_patent, raw.g_cpc_current, years).write.mode("overwrite").parquet(patents_path)
    patents = spark.read.parquet(patents_path)
    # Two tables and the report come from these lines; stored, they take one scan of each raw table.
    inv = stored(inventor_lines(raw.g_inventor_disambiguated, patents), "inventor-lines")
    asg = stored(assignee_lines(raw.g_assignee_disambiguated, patents), "assignee-lines")
    built = CleanTables.from_lines(raw, patents, inv, asg)
    for name, df in built.tables().items():
        if name != "patents":
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    written = CleanTables.read(spark, out_dir)
    dated = dated_in_window(patent_lines(raw.g_patent), *years)
    empty = dated.where(F.col("patent_id").isNull() | (F.col("patent_id") == ""))
    abstracts = abstract_lines(raw.g_patent_abstract, patents)
    report = reduce(
        DataFrame.unionByName,
        [
            _count_rows("patents", dated, written.patents, empty),
            _count_rows("inventors", inv, written.inventors, None),
            _count_rows("companies", asg, written.companies, None),
            _count_rows("patent_inventors", inv, written.patent_inventors, None),
            _count_rows("patent_companies", asg, written.patent_companies, None),
            _count_rows("g_abstract", abstracts, written.g_abstract, None),
        ],
    )
    return written, report


#: The bulk file whose lines each clean table is made of.
SOURCE_FILES = {
    "patents": "g_patent",
    "inventors": "g_inventor_disambiguated",
    "patent_inventors": "g_inventor_disambiguated",
    "companies": "g_assignee_disambiguated",
    "patent_companies": "g_assignee_disambiguated",
    "g_abstract": "g_patent_abstract",
}


def tsv_files_to_clean_tables(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[CleanTables, DataFrame]:
    """Build and write the clean tables from the tab-separated bulk files in ``base_dir``.

    Rejected lines are kept under ``{out_dir}/rejected``. Returns the tables as written, and for each its
    name, the lines read and rejected of the file that it comes from, and its rows.
    """
    raw, account = RawTables.read_tsv_accounted(spark, base_dir, os.path.join(out_dir, "rejected"))
    tables, report = raw_to_clean_tables(raw, os.path.join(out_dir, "clean"))
    sources = spark.createDataFrame(list(SOURCE_FILES.items()), "table_name string, file_name string")
    rows = report.join(sources, "table_name").join(account, "file_name")
    return tables, rows.select("table_name", "lines_read", "lines_rejected", "rows_out")


def build_summaries(tables: CleanTables) -> dict[str, DataFrame]:
    return {
        "patent_yearly_summary": summaries.patent_yearly_summary(tables),
        "company_yearly_summary": summaries.company_yearly_summary(tables),
        "monthly_volume_summary": summaries.monthly_volume_summary(tables),
    }


def _summary_partition(name: str) -> str | None:
    return {"patent_yearly_summary": "year", "monthly_volume_summary": "month"}.get(name)


def write_summary(df: DataFrame, path: str, name: str) -> None:
    writer = df.write.mode("overwrite")
    part = _summary_partition(name)
    if part:
        writer = writer.partitionBy(part)
    writer.parquet(path)


SUMMARY_COLUMNS = {
    "patent_yearly_summary": ["year int", "cpc_section string", "country string", "count bigint"],
    "company_yearly_summary": ["year int", "company_id string", "count bigint", "type string"],
    "monthly_volume_summary": ["month date", "count bigint"],
}


def read_summary(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored summary with its declared column types (partition columns included)."""
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(c.split()[0]).cast(c.split()[1]).alias(c.split()[0]) for c in SUMMARY_COLUMNS[name]]
    )


def refresh_summaries(tables: CleanTables, out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replace the three summary tables under ``out_dir``; report rows and count totals."""
    spark = tables.patents.sparkSession
    kept = {}
    for name, df in build_summaries(tables).items():
        path = os.path.join(out_dir, name)
        write_summary(df, path, name)
        kept[name] = read_summary(spark, path, name)
    report = reduce(
        DataFrame.unionByName,
        [
            df.agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
            ).select(F.lit(name).alias("table_name"), "rows", "total")
            for name, df in kept.items()
        ],
    )
    return kept, report


@dataclass
class ReportOutputs:
    top_inventors: DataFrame
    top_companies: DataFrame
    country_trends: DataFrame
    technology_clusters: DataFrame
    patent_forecasts: DataFrame
    summary: DataFrame


def export_reports(tables: CleanTables, stored_summaries: dict[str, DataFrame], out_dir: str) -> ReportOutputs:
    """Write the four CSV reports, the forecast JSON array and the run summary record."""
    spark = tables.patents.sparkSession
    country_year = analytics.country_year_output(tables)
    outputs = {
        "top_inventors": export_csv(analytics.inventor_careers(tables), os.path.join(out_dir, "top_inventors")),
        "top_companies": export_csv(analytics.company_market_share(tables), os.path.join(out_dir, "top_companies")),
        "country_trends": export_csv(country_year, os.path.join(out_dir, "country_trends")),
        "technology_clusters": export_csv(
            forecast.trajectory_clusters(forecast.trajectory_features(country_year)),
            os.path.join(out_dir, "technology_clusters"),
        ),
    }
    annual = analytics.annual_volume(stored_summaries["patent_yearly_summary"])
    forecasts = forecast.volume_forecast(annual).checkpoint()
    export_json_array(forecasts, os.path.join(out_dir, "patent_forecasts"))
    counts = {name: df.count() for name, df in outputs.items()}
    clusters = outputs["technology_clusters"].select("cluster").distinct().count()
    summary = spark.createDataFrame(
        [
            (
                "success",
                counts["top_inventors"],
                counts["top_companies"],
                forecasts.count(),
                clusters,
                REPORT_MESSAGE,
            )
        ],
        "status string, top_inventors_count bigint, top_companies_count bigint, "
        "forecast_years_predicted bigint, clusters_generated bigint, message string",
    )
    export_json_records(summary, os.path.join(out_dir, "summary"))
    return ReportOutputs(patent_forecasts=forecasts, summary=summary, **outputs)


def full_refresh_run(raw: RawTables, out_dir: str) -> DataFrame:
    """Run raw -> clean -> summaries -> reports in order, stopping at the first failing stage.

    Returns one row per stage that ran: stage, ok, rows_written.
    """
    spark = raw.g_patent.sparkSession
    results: list[tuple[str, bool, int]] = []
    clean_dir = os.path.join(out_dir, "clean")
    summary_dir = os.path.join(out_dir, "summaries")
    report_dir = os.path.join(out_dir, "reports")
    state: dict = {}

    def clean_stage() -> int:
        tables, report = raw_to_clean_tables(raw, clean_dir)
        state["tables"] = tables
        return int(report.agg(F.sum("rows_out")).first()[0] or 0)

    def summary_stage() -> int:
        kept, report = refresh_summaries(state["tables"], summary_dir)
        state["summaries"] = kept
        return int(report.agg(F.sum("rows")).first()[0] or 0)

    def report_stage() -> int:
        out = export_reports(state["tables"], state["summaries"], report_dir)
        return sum(
            df.count()
            for df in (out.top_inventors, out.top_companies, out.country_trends, out.technology_clusters, out.patent_forecasts)
        )

    for name, stage in (
        ("raw_to_clean_tables", clean_stage),
        ("refresh_summaries", summary_stage),
        ("export_reports", report_stage),
    ):
        try:
            written = stage()
        except Exception:
            logger.exception("stage %s failed", name)
            results.append((name, False, 0))
            break
        results.append((name, True, written))
    return spark.createDataFrame(results, "stage string, ok boolean, rows_written bigint")
