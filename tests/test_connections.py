"""Company places, nested patent records and dashboard panels, on small tables and against the tables they come from."""

import os

import pytest
from pyspark.sql import functions as F

from grantlens.operators import connections
from grantlens.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_link_shares_add_up(spark, base):
    rows = jobs.run_assignee_location_share(spark, base).collect()
    assert sum(r.link_count for r in rows) == jobs.clean_tables(spark, base).patent_companies.count()
    assert sum(r.share_pct for r in rows) == pytest.approx(100)


def test_classes_that_meet(spark):
    patents = spark.sql("SELECT id AS patent_id, CAST(day AS DATE) AS filing_date FROM VALUES "
                        "('1', '2005-01-01'), ('2', '2014-01-01'), ('3', '2010-01-01'), ('4', '2011-01-01') v(id, day)")
    lines = [("1", "B1"), ("1", "A1"), ("1", "A1"), ("2", "A1"), ("2", ' "B1" '), ("3", "A1"), ("4", None), ("9", "B1")]
    got = connections.technology_convergence(patents, spark.createDataFrame(lines, "patent_id string, cpc_class string"))
    assert [tuple(r) for r in got.collect()] == [("A1", "B1", 1, 1, 3 * 2 / (3 * 2))]


def test_documents_hold_every_link(spark, base):
    docs = jobs.run_patent_documents(spark, base)
    tables = jobs.clean_tables(spark, base)
    sizes = docs.agg(F.count("*"), F.sum(F.size("inventors")), F.sum(F.size("companies"))).first()
    assert tuple(sizes) == tuple(t.count() for t in (tables.patents, tables.patent_inventors, tables.patent_companies))
    assert docs.where("cpc_subclasses IS NULL").count() == 0


def test_dashboard_panels(spark, base):
    rows = jobs.run_filtered_dashboard(spark, base).collect()
    assert len({(r.panel, r.year, r.label) for r in rows}) == len(rows)
    totals = {r.year: r.value for r in rows if r.panel == "annual_volume"}
    parts = dict.fromkeys(totals, 0)
    for r in rows:
        if r.panel == "technology_breakdown":
            parts[r.year] += r.value
    assert totals == parts and totals
