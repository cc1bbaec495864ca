"""Ready-to-run jobs over a folder of raw bulk tables.

Each ``run_*`` function takes a session and the folder holding the raw
tables (``g_patent.parquet``, ``g_inventor_disambiguated.parquet``, ...),
builds the clean tables it needs as one lazy plan and returns the result
DataFrame with the default parameters of the analytic. Jobs that write
files put them in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import (
    analytics,
    approx,
    classifier,
    connections,
    dashboard,
    documents,
    forecast,
    full_text,
    graph,
    maintenance,
    reports,
    summaries,
    text_mining,
)
from grantlens.operators.analytics import PatentFilter
from grantlens.operators.clean import CleanTables, build_company_countries, build_patents
from grantlens.plans import batch, incremental
from grantlens.session import checkpoint_root, fresh_folder, stored
from grantlens.sources import sinks, xml_records
from grantlens.sources.raw import RawTables, read_table
from grantlens.streaming import ingest

logger = logging.getLogger(__name__)


def clean_tables(spark: SparkSession, base_dir: str) -> CleanTables:
    checkpoint_root(spark)
    return CleanTables.from_raw(RawTables.read(spark, base_dir))


def indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "indicators")


# Summary tables ------------------------------------------------------------


def run_patent_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, summaries.patent_yearly_summary(clean_tables(spark, base_dir)), "patent_yearly_summary")


def run_company_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, summaries.company_yearly_summary(clean_tables(spark, base_dir)), "company_yearly_summary")


def run_monthly_volume_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, summaries.monthly_volume_summary(clean_tables(spark, base_dir)), "monthly_volume_summary")


# Named queries --------------------------------------------------------------


def run_top_inventors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_inventors(clean_tables(spark, base_dir))


def run_top_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_companies(clean_tables(spark, base_dir))


def run_patents_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.patents_by_country(clean_tables(spark, base_dir))


def run_patents_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.patents_by_year(clean_tables(spark, base_dir))


def run_patent_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.patent_details(clean_tables(spark, base_dir))


def run_yearly_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yearly_team_stats(clean_tables(spark, base_dir))


def run_inventor_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.inventor_ranks(clean_tables(spark, base_dir))


def run_corpus_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.corpus_overview(clean_tables(spark, base_dir))


# Analytics ------------------------------------------------------------------


def run_annual_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.annual_volume(run_patent_yearly_summary(spark, base_dir))


def run_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    f = PatentFilter(2010, 2020, countries=("US",), sections=("G", "H"))
    return analytics.monthly_volume(clean_tables(spark, base_dir), f)


def run_technology_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    f = PatentFilter(countries=("US", "JP"))
    return analytics.technology_breakdown(run_patent_yearly_summary(spark, base_dir), f)


def run_country_year_output_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.country_year_output(clean_tables(spark, base_dir))


def run_country_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.country_totals(clean_tables(spark, base_dir))


def run_inventor_careers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.inventor_careers(clean_tables(spark, base_dir))


def run_country_technology_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.country_technology_matrix(clean_tables(spark, base_dir))


def run_grant_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.grant_delay(clean_tables(spark, base_dir))


def run_country_trend_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.country_trend_comparison(run_patent_yearly_summary(spark, base_dir))


def run_assignee_type_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.assignee_type_trends(clean_tables(spark, base_dir))


def run_green_technology_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.green_technology_trend(clean_tables(spark, base_dir), indicators(spark, base_dir))


def run_gdp_vs_output(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.gdp_vs_output(clean_tables(spark, base_dir), indicators(spark, base_dir))


def run_rd_vs_output(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rd_vs_output(clean_tables(spark, base_dir), indicators(spark, base_dir))


def run_company_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.company_name_variants(clean_tables(spark, base_dir))


def run_company_market_share_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.company_market_share(clean_tables(spark, base_dir))


# Graph, forecasts and text -----------------------------------------------------


def run_coinventor_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.coinventor_edges(clean_tables(spark, base_dir))


def run_coinventor_graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.coinventor_graph_size(clean_tables(spark, base_dir))


def run_coinventor_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.coinventor_components(clean_tables(spark, base_dir))


def run_volume_forecast_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.volume_forecast(run_annual_volume(spark, base_dir))


def run_sector_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.sector_growth(run_patent_yearly_summary(spark, base_dir))


def run_trajectory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.trajectory_features(run_country_year_output_table(spark, base_dir))


def run_trajectory_clusters_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.trajectory_clusters(run_trajectory_features(spark, base_dir))


def run_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.volume_anomalies(run_monthly_volume_summary(spark, base_dir))


def run_keyword_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.keyword_trends(text_mining.yearly_documents(clean_tables(spark, base_dir)))


#: Inventions that the prior-art search looks for by default.
INVENTIONS = (
    "Solar battery storage for a photovoltaic panel",
    "Catheter with an antibody dosage for the patient",
    "Wireless antenna and semiconductor circuit",
)


def run_prior_art_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.prior_art_search(clean_tables(spark, base_dir), INVENTIONS)


def run_filtered_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    f = PatentFilter(2010, 2020, countries=("US", "JP"), sections=("G", "H", "Y"))
    return dashboard.filtered_dashboard(clean_tables(spark, base_dir), f)


# Connections --------------------------------------------------------------------


def run_assignee_location_share(spark: SparkSession, base_dir: str) -> DataFrame:
    raw, tables = RawTables.read(spark, base_dir), clean_tables(spark, base_dir)
    countries = build_company_countries(raw.g_assignee_disambiguated, tables.patents, raw.locations)
    return connections.assignee_location_share(tables, countries)


def run_inventor_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return connections.inventor_moves(clean_tables(spark, base_dir))


def run_technology_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables.read(spark, base_dir)
    return connections.technology_convergence(clean_tables(spark, base_dir).patents, raw.g_cpc_current)


def run_patent_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested patent records, written as one JSON object per line and returned."""
    found = documents.patent_documents(RawTables.read(spark, base_dir), clean_tables(spark, base_dir))
    found = _written(spark, found, "patent-documents")
    found.write.json(fresh_folder(spark, "patent-documents-json"))
    return found


# Classifier -------------------------------------------------------------------


def _model_path(spark: SparkSession, base_dir: str) -> str:
    """Saved-model folder for one table set, under the shared checkpoint folder."""
    digest = hashlib.md5(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), f"abstract_classifier-{digest}")


def run_abstract_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return classifier.abstract_training_set(clean_tables(spark, base_dir))


def run_train_abstract_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    _, summary = classifier.train_abstract_classifier(
        run_abstract_training_set(spark, base_dir), _model_path(spark, base_dir)
    )
    return summary


def run_classifier_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    training_set = run_abstract_training_set(spark, base_dir)
    model, _ = classifier.train_abstract_classifier(training_set, _model_path(spark, base_dir))
    return classifier.classifier_metrics(model, training_set)


def run_classify_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = clean_tables(spark, base_dir)
    model, _ = classifier.train_abstract_classifier(
        classifier.abstract_training_set(tables), _model_path(spark, base_dir)
    )
    return classifier.classify_abstracts(model, tables.g_abstract)


# Grant XML --------------------------------------------------------------------


def checked_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return xml_records.checked_records(read_table(spark, base_dir, "grant_xml"))


def _report_problems(checked: DataFrame) -> None:
    """Store and log how many records are malformed or lack a bibliography."""
    counts = stored(xml_records.record_problems(checked), "xml-problems").first()
    logger.info("%d malformed records, %d without bibliography", counts.malformed, counts.without_bibliography)


def run_xml_split_records(spark: SparkSession, base_dir: str) -> DataFrame:
    records = stored(checked_xml(spark, base_dir).drop("grant", "title"), "xml-records")
    _report_problems(records)
    return xml_records.xml_split_records(records)


def run_xml_bibliography(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = stored(checked_xml(spark, base_dir).drop("record"), "xml-elements")
    _report_problems(parsed)
    return xml_records.xml_bibliography(parsed)


def run_xml_key_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return xml_records.xml_key_info(checked_xml(spark, base_dir))


def run_patents_with_full_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean patents completed with description, national class and application date from the grant XML."""
    checkpoint_root(spark)
    raw = RawTables.read(spark, base_dir)
    records = xml_records.split_records(read_table(spark, base_dir, "grant_xml"))
    completed = full_text.patents_with_full_text(build_patents(raw.g_patent, raw.g_cpc_current), records)
    return _written(spark, completed, "patents_with_full_text")


def run_patent_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claims of every patent in the grant XML, and which claims each builds on."""
    checkpoint_root(spark)
    claims, left_out = full_text.patent_claims(xml_records.split_records(read_table(spark, base_dir, "grant_xml")))
    for row in left_out.collect():  # one row for each of three reasons
        logger.info("%d records left out: %s", row.records, row.reason)
    return _written(spark, claims, "patent_claims")


def run_xml_sample_records(spark: SparkSession, base_dir: str) -> DataFrame:
    records = xml_records.split_records(read_table(spark, base_dir, "grant_xml"))
    return xml_records.xml_sample_records(records, os.path.join(fresh_folder(spark, "xml-sample"), "sample"))


# Clean tables, written ------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a table as Parquet to a fresh folder and read it back."""
    path = fresh_folder(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_clean_patents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).patents, "patents")


def run_clean_inventors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).inventors, "inventors")


def run_clean_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).companies, "companies")


def run_patent_inventor_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).patent_inventors, "patent_inventors")


def run_patent_company_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).patent_companies, "patent_companies")


def run_clean_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).g_abstract, "g_abstract")


def run_clean_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, clean_tables(spark, base_dir).applications, "applications")


# Reports written as files -------------------------------------------------------------


def _report(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    return sinks.export_csv(df, os.path.join(fresh_folder(spark, label), label))


def run_country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, reports.country_share(clean_tables(spark, base_dir)), "country_share")


def run_country_year_output(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, run_country_year_output_table(spark, base_dir), "country_trends")


def run_company_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, run_company_market_share_table(spark, base_dir), "top_companies")


def run_inventor_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, run_inventor_careers_table(spark, base_dir), "top_inventors")


def run_trajectory_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, run_trajectory_clusters_table(spark, base_dir), "technology_clusters")


def run_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    forecasts = run_volume_forecast_table(spark, base_dir).checkpoint()
    sinks.export_json_array(forecasts, os.path.join(fresh_folder(spark, "forecast"), "patent_forecasts"))
    return forecasts


# Maintenance and batch stages --------------------------------------------------------


def run_dedup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.dedup_audit(RawTables.read(spark, base_dir))


def run_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.integrity_audit(clean_tables(spark, base_dir))


def run_raw_to_clean_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    _, report = batch.raw_to_clean_tables(RawTables.read(spark, base_dir), fresh_folder(spark, "clean"))
    return report


def run_cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete every clean patent granted in 2010, writing the four reduced tables."""
    tables, _ = batch.raw_to_clean_tables(RawTables.read(spark, base_dir), fresh_folder(spark, "clean"))
    doomed = tables.patents.where(F.year("filing_date") == 2010).select("patent_id")
    reduced, report = maintenance.cascade_delete(tables, doomed)
    report = report.checkpoint()
    out = fresh_folder(spark, "after-delete")
    for name in ("patents", "patent_inventors", "patent_companies", "g_abstract"):
        getattr(reduced, name).write.mode("overwrite").parquet(os.path.join(out, name))
    return report


def run_append_new_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store patents released before 2020, append the later batch twice; return the table."""
    raw = RawTables.read(spark, base_dir)
    cutoff = F.to_timestamp(F.lit("2020-01-01T00:00:00Z"))
    path = os.path.join(fresh_folder(spark, "append"), "patents")
    build_patents(raw.g_patent.where(F.col("release_ts") < cutoff), raw.g_cpc_current).write.parquet(path)
    later = build_patents(raw.g_patent.where(F.col("release_ts") >= cutoff), raw.g_cpc_current)
    for turn in ("first", "repeated"):
        report = maintenance.append_new_keys(path, later)
        logger.info("%s append: %d inserted, %d skipped", turn, report.inserted, report.skipped)
        spark.createDataFrame([report]).write.parquet(os.path.join(os.path.dirname(path), f"{turn}-append-report"))
    return spark.read.parquet(path)


def run_upsert_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge releases before 2020 into a table, then merge the later releases into it."""
    g_patent = read_table(spark, base_dir, "g_patent")
    cutoff = F.to_timestamp(F.lit("2020-01-01T00:00:00Z"))
    candidates = maintenance.release_candidates(g_patent)
    first_path = fresh_folder(spark, "upsert")
    maintenance.upsert_last_wins(None, candidates.where(F.col("release_ts") < cutoff)).write.parquet(first_path)
    merged_path = fresh_folder(spark, "upsert")
    maintenance.upsert_last_wins(
        spark.read.parquet(first_path), candidates.where(F.col("release_ts") >= cutoff)
    ).write.parquet(merged_path)
    return spark.read.parquet(merged_path).select("patent_id", "title", "filing_date", "release_ts")


def run_patent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every released version of each patent with the time span in which it held."""
    candidates = maintenance.release_candidates(read_table(spark, base_dir, "g_patent"))
    return _written(spark, maintenance.patent_history(candidates), "patent_history")


def run_refresh_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, _ = batch.raw_to_clean_tables(RawTables.read(spark, base_dir), fresh_folder(spark, "clean"))
    _, report = batch.refresh_summaries(tables, fresh_folder(spark, "summaries"))
    return report


def run_export_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, _ = batch.raw_to_clean_tables(RawTables.read(spark, base_dir), fresh_folder(spark, "clean"))
    written, _ = batch.refresh_summaries(tables, fresh_folder(spark, "summaries"))
    return batch.export_reports(tables, written, fresh_folder(spark, "reports")).summary


def run_full_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch.full_refresh_run(RawTables.read(spark, base_dir), fresh_folder(spark, "full-run"))


def run_incremental_summary_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental.incremental_summary_refresh(RawTables.read(spark, base_dir), fresh_folder(spark, "incremental"))


# Streams ------------------------------------------------------------------------


def run_stream_patent_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    job = ingest.PatentReleaseStream(fresh_folder(spark, "release-stream"))
    job.run_available(spark, os.path.join(base_dir, "g_patent.parquet"))
    return job.patents(spark)


def run_stream_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    job = ingest.PatentReleaseStream(fresh_folder(spark, "release-stream"))
    job.run_available(spark, os.path.join(base_dir, "g_patent.parquet"))
    return job.monthly_volume(spark)


def run_stream_xml_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    job = ingest.GrantXmlStream(fresh_folder(spark, "xml-stream"))
    job.run_available(spark, os.path.join(base_dir, "grant_xml.parquet"))
    return job.bibliography(spark)


# Approximate aggregates ------------------------------------------------------------


def run_approx_country_year_output(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_country_year_output(clean_tables(spark, base_dir))


def run_approx_inventor_count_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_inventor_count_by_year(clean_tables(spark, base_dir))


def run_approx_team_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_team_size_quantiles(clean_tables(spark, base_dir))


def run_approx_heavy_assignees(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_assignees(clean_tables(spark, base_dir))


def run_patent_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.patent_type_mix(read_table(spark, base_dir, "g_patent"))
