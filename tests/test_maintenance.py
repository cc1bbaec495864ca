"""Audits, appends, upserts, deletes and the batch stages."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from grantlens.operators import maintenance
from grantlens.operators.clean import PATENT_COLUMNS, CleanTables, build_patents
from grantlens.operators.dedup import dedup_counts, first_by_key
from grantlens.plans import batch, incremental, jobs
from grantlens.sources.raw import RawTables
from tests.helpers import assert_same_rows


def test_dedup_counts_fixture(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5)], "k string, line_no long")
    row = dedup_counts("t", df, [F.col("k")]).collect()[0]
    assert (row.rows_in, row.rows_out, row.empty_keys, row.duplicates) == (5, 2, 2, 1)
    first = {r.k: r.v for r in first_by_key(df.where("k <> ''").withColumn("v", F.col("line_no") * 10), ["k"]).collect()}
    assert first == {"a": 10, "b": 50}


def test_append_keeps_stored_and_is_idempotent(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t")
    spark.createDataFrame([("1", "old")], "patent_id string, title string").write.parquet(path)
    batch_rows = spark.createDataFrame([("1", "new"), ("2", "two")], "patent_id string, title string")
    first = maintenance.append_new_keys(path, batch_rows)
    second = maintenance.append_new_keys(path, batch_rows)
    assert (first.inserted, first.skipped) == (1, 1)
    assert (second.inserted, second.skipped) == (0, 2)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("1", "old"), ("2", "two")]


def test_append_with_missing_keys_and_several_columns(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t")
    spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (9, "a", "old")], "x int, y string, v string").write.parquet(path)
    rows = spark.createDataFrame([("new", "a", 1), ("new", "c", 1), ("new", "a", 5), ("new", None, None)], "v string, y string, x int")
    report = maintenance.append_new_keys(path, rows, ["x", "y"])
    assert (report.inserted, report.skipped) == (3, 1)
    assert sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=str) == sorted(
        [(1, "a", "old"), (1, "b", "old"), (9, "a", "old"), (1, "c", "new"), (5, "a", "new"), (None, None, "new")], key=str
    )
    assert maintenance.append_new_keys(path, rows.limit(0), ["x", "y"]).inserted == 0


def test_integrity_audit_counts_every_rule(spark):
    """Made-up tables that break every rule at least once."""
    day, long = date(2020, 1, 7), "x" * 100_000

    def table(ddl, *rows):
        return spark.createDataFrame(list(rows), ddl)

    patents = ", ".join(f"{c} {'date' if c.endswith('_date') else 'string'}" for c in PATENT_COLUMNS)
    tables = CleanTables(
        patents=table(patents, *[(i, t, None, day, day, None, None, "G") for i, t in (("1", "t"), ("1", "t"), ("2", None), (None, "t"), (long, "t"))]),
        inventors=table("inventor_id string, full_name string, country string", ("a", "A", "US"), ("a", "A", "US"), ("b", None, "US"), ("c", "C", long)),
        companies=table("company_id string, company_name string", ("x", "X"), ("x", "Y"), ("y", None), (long, "Z")),
        patent_inventors=table("patent_id string, inventor_id string", ("1", "a"), ("1", "a"), ("3", "a"), ("1", "z"), (long, "a")),
        patent_companies=table("patent_id string, company_id string", ("1", "x"), ("1", "x"), ("1", "z"), ("9", "z"), ("1", long)),
        g_abstract=table("patent_id string, abstract_text string", ("1", "t"), ("1", "u"), ("9", None), (long, "t")),
    )
    got = {(r.table_name, r.rule): r.violations for r in maintenance.integrity_audit(tables).collect()}
    names = ("patents", "inventors", "companies", "patent_inventors", "patent_companies", "g_abstract")
    expected = {(name, "primary_key"): n for name, n in zip(names, (2, 1, 1, 1, 1, 1), strict=True)}
    expected |= {(name, "length"): 1 for name in names} | {(name, "not_null"): 1 for name in names[:3]}
    assert got == expected | {("patent_inventors", "foreign_key"): 2, ("patent_companies", "foreign_key"): 2, ("g_abstract", "foreign_key"): 1}


def test_append_equals_clean_patents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assert_same_rows(jobs.run_append_new_keys(spark, base).collect(), jobs.run_clean_patents(spark, base).collect())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_history_shows_the_table_as_of_any_time(spark, data_dir, table_set):
    g = RawTables.read(spark, os.path.join(data_dir, table_set)).g_patent
    candidates = maintenance.release_candidates(g).checkpoint()
    history = maintenance.patent_history(candidates.union(candidates)).checkpoint()
    released = [r[0] for r in candidates.select("release_ts").distinct().orderBy("release_ts").collect()]
    for time in (released[0], released[len(released) // 2], released[-1]):
        held = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
        expected = maintenance.upsert_last_wins(None, candidates.where(F.col("release_ts") <= time))
        columns = ["patent_id", "title", "filing_date"]
        assert_same_rows(held.select(columns).collect(), expected.select(columns).collect())
    assert history.where("version > 1").count() > 0


def test_history_of_made_up_releases(spark):
    day = date(2020, 1, 7)
    rows = [("1", "a", day, 1, 0), ("1", "a", day, 2, 1), ("1", "b", day, 3, 2), ("1", "A", day, 3, 9), ("1", "a", day, 4, 3)]
    df = spark.createDataFrame(rows, "patent_id string, title string, filing_date date, release_ts long, line_no long")
    got = sorted(tuple(r) for r in maintenance.patent_history(df).collect())
    assert got == [("1", 1, "a", day, 1, 3), ("1", 2, "A", day, 3, 4), ("1", 3, "a", day, 4, None)]


def test_upsert_is_order_independent(spark, data_dir):
    g = RawTables.read(spark, os.path.join(data_dir, "sf0.01")).g_patent
    cands = maintenance.release_candidates(g)
    whole = maintenance.upsert_last_wins(None, cands).collect()
    parts = cands.randomSplit([0.3, 0.3, 0.4], seed=7)
    stored = None
    for part in reversed(parts):
        stored = maintenance.upsert_last_wins(stored, part).checkpoint()
    assert_same_rows(stored.collect(), whole)
    assert_same_rows(jobs.run_upsert_last_wins(spark, os.path.join(data_dir, "sf0.01")).collect(),
                     [r[:4] for r in whole])


def test_upsert_newest_release_wins(spark):
    import datetime

    t0 = datetime.datetime(2020, 1, 1)
    t1 = datetime.datetime(2021, 1, 1)
    stored = spark.createDataFrame(
        [("1", "old", datetime.date(2010, 1, 5), t0, 1)], "patent_id string, title string, filing_date date, release_ts timestamp, line_no long"
    )
    newer = spark.createDataFrame(
        [("1", "new", datetime.date(2010, 1, 12), t1, 9)], "patent_id string, title string, filing_date date, release_ts timestamp, line_no long"
    )
    assert maintenance.upsert_last_wins(stored, newer).collect()[0].title == "new"
    assert maintenance.upsert_last_wins(newer, stored).collect()[0].title == "new"


def test_cascade_delete_is_idempotent(spark, data_dir, tmp_folder):
    raw = RawTables.read(spark, os.path.join(data_dir, "sf0.01"))
    tables, _ = batch.raw_to_clean_tables(raw, tmp_folder)
    doomed = tables.patents.where(F.year("filing_date") == 2010).select("patent_id")
    reduced, report = maintenance.cascade_delete(tables, doomed)
    rows = {r.table_name: r for r in report.collect()}
    assert rows["patents"].rows_deleted == doomed.count()
    assert all(r.rows_after == r.rows_before - r.rows_deleted for r in rows.values())
    again = {r.table_name: r.rows_deleted for r in maintenance.cascade_delete(reduced, doomed)[1].collect()}
    assert set(again.values()) == {0}


def test_integrity_audit_clean_tables_are_clean(spark, data_dir):
    out = jobs.run_integrity_audit(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(out) == 18
    assert {r.violations for r in out} == {0}


def test_raw_to_clean_rerun_is_identical(spark, data_dir, tmp_folder):
    raw = RawTables.read(spark, os.path.join(data_dir, "sf0.01"))
    first, report = batch.raw_to_clean_tables(raw, os.path.join(tmp_folder, "a"))
    second, _ = batch.raw_to_clean_tables(raw, os.path.join(tmp_folder, "b"))
    for name, df in first.tables().items():
        assert_same_rows(df.collect(), second.tables()[name].collect())
    rep = {r.table_name: r for r in report.collect()}
    assert rep["patents"].rows_out == first.patents.count()
    assert all(r.rows_in == r.rows_out + r.empty_keys + r.duplicates for r in rep.values())


def test_incremental_refresh_equals_full(spark, data_dir, tmp_folder):
    base = os.path.join(data_dir, "sf0.01")
    got = incremental.incremental_summary_refresh(RawTables.read(spark, base), tmp_folder)
    assert_same_rows(got.collect(), jobs.run_patent_yearly_summary(spark, base).collect())


def test_full_refresh_run(spark, data_dir):
    out = {r.stage: r for r in jobs.run_full_refresh_run(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert list(out) == ["raw_to_clean_tables", "refresh_summaries", "export_reports"]
    assert all(r.ok for r in out.values())


def test_full_refresh_stops_at_failure(spark, tmp_folder):
    empty = spark.createDataFrame([], "x string")
    broken = RawTables(empty, empty, empty, empty, empty)
    out = batch.full_refresh_run(broken, tmp_folder).collect()
    assert [(r.stage, r.ok) for r in out] == [("raw_to_clean_tables", False)]


def test_batch_patents_only_from_window(spark, data_dir):
    raw = RawTables.read(spark, os.path.join(data_dir, "sf0.01"))
    years = build_patents(raw.g_patent, raw.g_cpc_current).select(F.year("filing_date").alias("y"))
    lo, hi = years.agg(F.min("y"), F.max("y")).collect()[0]
    assert lo >= 2004 and hi <= 2024
