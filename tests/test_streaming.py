"""Streams: batch boundaries and restarts do not change the final tables."""

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.operators import maintenance
from grantlens.operators.summaries import monthly_counts
from grantlens.sources.raw import read_table
from grantlens.streaming.ingest import GrantXmlStream, PatentReleaseStream
from tests.helpers import assert_same_rows


def _split_into_files(df, folder, column, n):
    # Deliver the lines as n files in order of the column, several per run.
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(column)))
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_release_stream_with_restart(spark, data_dir, tmp_folder):
    base = os.path.join(data_dir, "sf0.01")
    g = read_table(spark, base, "g_patent")
    landing = os.path.join(tmp_folder, "landing")
    staged = _split_into_files(g, os.path.join(tmp_folder, "staged"), "release_ts", 4)
    job = PatentReleaseStream(os.path.join(tmp_folder, "out"), buckets=8)
    os.makedirs(landing)
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i in (1, 3):
            job.run_available(spark, landing, max_files_per_trigger=1)
    expected = maintenance.upsert_last_wins(None, maintenance.release_candidates(g))
    assert_same_rows(job.patents(spark).collect(), expected.select("patent_id", "title", "filing_date", "release_ts").collect())
    months = monthly_counts(expected)
    assert_same_rows(job.monthly_volume(spark).collect(), months.collect())
    rejects = job.rejects(spark).agg(F.sum("lines")).collect()[0][0]
    assert rejects == g.count()
