"""The yearly panels of a dashboard under one filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators import analytics
from grantlens.operators.analytics import PatentFilter
from grantlens.operators.clean import CleanTables
from grantlens.operators.forecast import volume_forecast
from grantlens.operators.summaries import patent_yearly_summary
from grantlens.operators.text_mining import keyword_trends, yearly_documents
from grantlens.session import stored


def filtered_dashboard(tables: CleanTables, f: PatentFilter) -> DataFrame:
    """(panel, year, label, value) for all panels; panels without a label of their own have 'ALL'."""
    summary = stored(patent_yearly_summary(tables), "yearly-summary")
    annual = stored(analytics.annual_volume(summary, f), "annual-volume")
    panels = {
        "annual_volume": (annual, F.lit("ALL"), "count"),
        "technology_breakdown": (analytics.technology_breakdown(summary, f), F.col("cpc_section"), "count"),
        "country_year_output": (analytics.country_year_output(tables, f), F.col("country"), "count"),
        "assignee_type_trends": (analytics.assignee_type_trends(tables, f), F.col("type"), "count"),
        "green_technology_trend": (analytics.section_trend(tables, f, "Y"), F.lit("Y"), "count"),
        "keyword_trends": (keyword_trends(yearly_documents(tables, f)), F.col("keyword"), "score"),
        "volume_forecast": (volume_forecast(annual), F.lit("ALL"), "predicted_count"),
    }
    rows = [
        df.select(F.lit(panel).alias("panel"), "year", label.alias("label"), F.col(value).cast("double").alias("value"))
        for panel, (df, label, value) in panels.items()
    ]
    return reduce(DataFrame.unionAll, rows)
