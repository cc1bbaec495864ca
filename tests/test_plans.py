"""Plan checks: no cartesian products or row-at-a-time Python, pruned scans, pushed filters."""

import os
import re

import pytest

from grantlens.operators import analytics
from grantlens.operators.analytics import PatentFilter
from grantlens.operators.clean import CleanTables
from grantlens.plans import batch
from grantlens.sources.raw import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_clean_parquet(spark, data_dir, tmp_folder):
    batch.raw_to_clean_tables(RawTables.read(spark, os.path.join(data_dir, "sf0.001")), tmp_folder)
    tables = CleanTables.read(spark, tmp_folder)
    plan = _plan(analytics.monthly_volume(tables, PatentFilter(2010, 2020)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(filing_date,2010-01-01\)", plan)
