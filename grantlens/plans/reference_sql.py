"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each statement runs over the raw tables registered as views under their
own names. The tests compare each job with its statement.
"""

from __future__ import annotations

from grantlens.operators import (
    analytics,
    classifier,
    clean,
    connections,
    forecast,
    graph,
    reports,
    summaries,
    text_mining,
)
from grantlens.plans.jobs import INVENTIONS

_BASE = clean.CLEAN_TABLES_SQL + summaries.PATENT_COUNTRIES_CTE

CLEAN_TABLE_JOBS = {
    "clean_patents": "patents",
    "clean_inventors": "inventors",
    "clean_companies": "companies",
    "patent_inventor_links": "patent_inventors",
    "patent_company_links": "patent_companies",
    "clean_abstracts": "g_abstract",
}


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference statement."""
    bodies = {
        "patent_yearly_summary": summaries.PATENT_YEARLY_SUMMARY_SQL,
        "monthly_volume_summary": summaries.MONTHLY_VOLUME_SUMMARY_SQL,
        "patents_by_country": reports.PATENTS_BY_COUNTRY_SQL,
        "patents_by_year": reports.PATENTS_BY_YEAR_SQL,
        "patent_details": reports.PATENT_DETAILS_SQL,
        "yearly_team_stats": reports.YEARLY_TEAM_STATS_SQL,
        "inventor_ranks": reports.INVENTOR_RANKS_SQL,
        "country_share": reports.COUNTRY_SHARE_SQL,
        "corpus_overview": reports.CORPUS_OVERVIEW_SQL,
        "annual_volume": analytics.ANNUAL_VOLUME_SQL,
        "monthly_volume": analytics.MONTHLY_VOLUME_SQL,
        "technology_breakdown": analytics.TECHNOLOGY_BREAKDOWN_SQL,
        "country_year_output": analytics.COUNTRY_YEAR_OUTPUT_SQL,
        "country_totals": analytics.COUNTRY_TOTALS_SQL,
        "company_market_share": analytics.COMPANY_MARKET_SHARE_SQL,
        "inventor_careers": analytics.INVENTOR_CAREERS_SQL,
        "country_technology_matrix": analytics.COUNTRY_TECHNOLOGY_MATRIX_SQL,
        "grant_delay": analytics.GRANT_DELAY_SQL,
        "country_trend_comparison": analytics.COUNTRY_TREND_COMPARISON_SQL,
        "assignee_type_trends": analytics.ASSIGNEE_TYPE_TRENDS_SQL,
        "green_technology_trend": analytics.GREEN_TECHNOLOGY_TREND_SQL,
        "gdp_vs_output": analytics.GDP_VS_OUTPUT_SQL,
        "rd_vs_output": analytics.RD_VS_OUTPUT_SQL,
        "company_name_variants": analytics.COMPANY_NAME_VARIANTS_SQL,
        "coinventor_edges": graph.COINVENTOR_EDGES_SQL,
        "coinventor_graph_size": graph.COINVENTOR_GRAPH_SIZE_SQL,
        "volume_forecast": forecast.VOLUME_FORECAST_SQL,
        "sector_growth": forecast.SECTOR_GROWTH_SQL,
        "trajectory_features": forecast.TRAJECTORY_FEATURES_SQL,
        "volume_anomalies": forecast.VOLUME_ANOMALIES_SQL,
        "keyword_trends": text_mining.KEYWORD_TRENDS_SQL,
        "prior_art_search": text_mining.prior_art_sql(INVENTIONS),
        "inventor_moves": connections.INVENTOR_MOVES_SQL,
        "technology_convergence": connections.TECHNOLOGY_CONVERGENCE_SQL,
        "abstract_training_set": classifier.ABSTRACT_TRAINING_SET_SQL,
        "train_abstract_classifier": classifier.TRAIN_ABSTRACT_CLASSIFIER_SQL,
    }
    out = {name: _joined(body) for name, body in bodies.items()}
    out |= {job: clean.clean_table_sql(table) for job, table in CLEAN_TABLE_JOBS.items()}
    # Reads the raw grant lines alone, without the clean-table CTEs.
    out["patent_type_mix"] = reports.PATENT_TYPE_MIX_SQL
    return out


def _joined(body: str) -> str:
    """Append a query to the shared CTEs; bodies starting with ',' add CTEs of their own."""
    if body.lstrip().startswith(","):
        return _BASE.rstrip() + body
    return _BASE + body
