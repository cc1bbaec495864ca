"""Edge cases of the cleaning expressions, on rows built here."""

import datetime

from pyspark.sql import functions as F

from grantlens.functions.columns import (
    clean_company_name,
    company_type,
    is_government,
    is_university,
    key,
    standardize_country,
    strict_date,
    text,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_text_peels_matched_quotes(spark):
    got = _one(spark, ['"""a"""', '"a', '"', '"a ""b"" c"', None, '  "x" ', '""', '\t"q"\n'], text)
    assert got == ["a", '"a', None, 'a ""b"" c', None, "x", None, "q"]


def test_key_strips_quotes_and_space(spark):
    assert _one(spark, [' "7000001" ', '""', None, "\t7000002\n"], key) == ["7000001", "", None, "7000002"]


def test_strict_date(spark):
    values = ["2019-02-30", "2011/06/14", "20150113", "0000-00-00", "2004-01-01", "junk", None, ' "2020-05-01" ']
    got = _one(spark, values, strict_date)
    assert got == [None, None, None, None, datetime.date(2004, 1, 1), None, None, datetime.date(2020, 5, 1)]


def test_country_standardization(spark):
    got = _one(spark, ["usa", "U.S.", "de", None, "", " United States ", " us "], standardize_country)
    assert got == ["US", "US", "DE", "Unknown", "Unknown", "US", "US"]


def test_company_suffix_removal(spark):
    values = ["Acme, Inc.", "Zeta Corporation", "Incline Labs", "LLC", "Foo Corp. Bar", "Big Ltd.Co", "  ", None]
    got = _one(spark, values, clean_company_name)
    assert got == ["Acme, .", "Zeta", "Incline Labs", "Unknown Company", "Foo . Bar", "Big Co", "Unknown Company", "Unknown Company"]


def test_company_types(spark):
    names = ["National Institute", "Acme International", "State University", "Acme Corp"]
    assert _one(spark, names, company_type) == ["University", "Government", "University", "Corporate"]
    assert _one(spark, names, is_university) == [True, False, True, False]
    assert _one(spark, names, is_government) == [True, True, False, False]
