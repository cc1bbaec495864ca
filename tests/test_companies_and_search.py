"""Company name variants and prior-art search on small made-up tables."""

from types import SimpleNamespace

from grantlens.operators import analytics, text_mining


def test_company_names_that_differ_in_case(spark):
    names = ["Große AG", "GROSSE AG", "GROẞE AG", "Société X", "SOCIÉTÉ X", "Societe X", "Single", "ΣΑΣ", "σας"]
    companies = spark.createDataFrame(list(enumerate(names)), "company_id long, company_name string")
    links = spark.createDataFrame([("p1", 0), ("p1", 1), ("p2", 2), ("p3", 5)], "patent_id string, company_id long")
    got = analytics.company_name_variants(SimpleNamespace(companies=companies, patent_companies=links)).collect()
    assert {(r.name_key, r.ids, r.spellings, r.patent_count) for r in got} == {
        ("grosse ag", 3, 3, 2), ("société x", 2, 2, 0), ("σας", 2, 2, 0),
    }


def test_hits_on_a_term_that_all_abstracts_have(spark):
    """With this many abstracts of equal length, the weight of the common term rounds to zero."""
    n = 3_000_000
    abstracts = spark.range(n).selectExpr("cast(id AS string) patent_id", "'lamp' abstract_text")
    patents = abstracts.selectExpr("patent_id", "'title' title")
    got = text_mining.prior_art_search(SimpleNamespace(patents=patents, g_abstract=abstracts), ["A lamp"], 3).collect()
    assert [(r["rank"], r.patent_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, "0", 0.0), (2, "1", 0.0), (3, "10", 0.0)]
