"""Incremental refresh of the yearly and monthly summaries after appending a batch of grants.

The summaries are stored partitioned by year and by month. After a batch of
new patents is appended (stored keys win), only the periods the batch can
change are recomputed and their partitions replaced:

* years and months of the inserted patents, and
* years of patents whose inventors' records changed because the new lines
  moved an inventor's first line (and so possibly the inventor's country).

The result equals a full refresh over all lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators import summaries
from grantlens.operators.clean import CleanTables, build_patents
from grantlens.operators.maintenance import append_new_keys
from grantlens.plans.batch import read_summary, write_summary
from grantlens.sources.raw import RawTables


def _replace_periods(df: DataFrame, path: str, name: str) -> None:
    """Overwrite only the period partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy({"patent_yearly_summary": "year", "monthly_volume_summary": "month"}[name])
        .parquet(path)
    )


def incremental_summary_refresh(raw: RawTables, out_dir: str, cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Build summaries from lines released before ``cutoff`` (UTC), append the later batch,
    recompute only the affected periods and return the final yearly summary."""
    spark = raw.g_patent.sparkSession
    before = raw.g_patent.where(F.col("release_ts") < F.to_timestamp(F.lit(f"{cutoff}Z")))
    after = raw.g_patent.where(F.col("release_ts") >= F.to_timestamp(F.lit(f"{cutoff}Z")))
    patents_path = os.path.join(out_dir, "patents")
    yearly_path = os.path.join(out_dir, "patent_yearly_summary")
    monthly_path = os.path.join(out_dir, "monthly_volume_summary")

    build_patents(before, raw.g_cpc_current).write.mode("overwrite").parquet(patents_path)
    old = CleanTables.from_patents(raw, spark.read.parquet(patents_path))
    write_summary(summaries.patent_yearly_summary(old), yearly_path, "patent_yearly_summary")
    write_summary(summaries.monthly_volume_summary(old), monthly_path, "monthly_volume_summary")
    old_inventors = old.inventors.checkpoint()

    stored_ids = spark.read.parquet(patents_path).select("patent_id")
    batch = build_patents(after, raw.g_cpc_current)
    inserted = batch.join(stored_ids, "patent_id", "left_anti").checkpoint()
    append_new_keys(patents_path, batch)
    new = CleanTables.from_patents(raw, spark.read.parquet(patents_path))

    changed = (
        new.inventors.select("inventor_id", "country")
        .join(old_inventors.select("inventor_id", F.col("country").alias("_old")), "inventor_id", "left")
        .where(F.col("_old").isNull() | (F.col("_old") != F.col("country")))
        .select("inventor_id")
    )
    touched = new.patent_inventors.join(changed, "inventor_id", "left_semi").select("patent_id")
    years_of = new.patents.select("patent_id", F.year("filing_date").alias("year"))
    # Periods are years and months: both sets are bounded by the calendar.
    years = (
        inserted.select(F.year("filing_date").alias("year"))
        .unionByName(years_of.join(touched, "patent_id", "left_semi").select("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )
    months = inserted.select(F.trunc("filing_date", "month").alias("month")).where(F.col("month").isNotNull()).distinct()

    affected = new.patents.join(
        F.broadcast(years), F.year(new.patents.filing_date) == years.year, "left_semi"
    )
    partial = CleanTables(
        patents=affected,
        inventors=new.inventors,
        companies=new.companies,
        patent_inventors=new.patent_inventors,
        patent_companies=new.patent_companies,
        g_abstract=new.g_abstract,
    )
    yearly = summaries.patent_yearly_summary(partial)
    _replace_periods(yearly, yearly_path, "patent_yearly_summary")
    monthly_patents = new.patents.join(
        F.broadcast(months), F.trunc(new.patents.filing_date, "month") == months.month, "left_semi"
    )
    monthly = summaries.monthly_counts(monthly_patents.where(F.col("filing_date").isNotNull()))
    _replace_periods(monthly, monthly_path, "monthly_volume_summary")
    return read_summary(spark, yearly_path, "patent_yearly_summary")
