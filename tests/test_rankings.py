"""Rankings and the company summary on small made-up tables with known answers."""

from datetime import date
from types import SimpleNamespace

import pytest

from grantlens.operators import summaries


@pytest.fixture(scope="module")
def tables(spark):
    """Inventor and company number k has k patents; two pairs have equal counts, and company 0 has none."""
    counts = {**{k: k for k in range(12)}, 12: 11, 13: 5}
    links = [(f"p{i}", f"{k:02d}") for k, n in counts.items() for i in range(n)]
    names = {1: "State University", 2: "National Lamps", 3: "University of the Government"}
    return SimpleNamespace(
        patents=spark.createDataFrame([(f"p{i}", date(2010 + i % 2, 1, 5)) for i in range(11)] + [("p99", None)], "patent_id string, filing_date date"),
        inventors=spark.createDataFrame([(f"{k:02d}", f"I{k}", "US") for k in counts], "inventor_id string, full_name string, country string"),
        companies=spark.createDataFrame([(f"{k:02d}", names.get(k, f"C{k}")) for k in counts], "company_id string, company_name string"),
        patent_inventors=spark.createDataFrame(links, "patent_id string, inventor_id string"),
        patent_companies=spark.createDataFrame([*links, ("p99", "01")], "patent_id string, company_id string"),
    )


def test_company_yearly_summary(tables):
    got = {(r.year, r.company_id): (r["count"], r.type) for r in summaries.company_yearly_summary(tables).collect()}
    assert got[2010, "01"] == (1, "University") and (2011, "01") not in got
    assert got[2010, "02"] == got[2011, "02"] == (1, "Government")
    assert (got[2010, "03"], got[2011, "03"]) == ((2, "University"), (1, "University"))
    assert (got[2010, "11"], got[2011, "11"]) == ((6, "Corporate"), (5, "Corporate"))
