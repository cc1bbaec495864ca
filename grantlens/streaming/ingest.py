"""Continuous ingestion of grant releases and grant XML with Structured Streaming.

Both jobs read their raw files as a stream with an explicit schema and apply
each micro-batch with ``foreachBatch`` to tables kept in a folder of their
own. The stream's checkpoint folder records progress, so a stopped job
resumes with the next unprocessed files.

The stored tables are partitioned into hash buckets of their key. A batch
rewrites only the buckets its keys fall into, by merging the stored rows of
those buckets with the batch rows; the merge is a max (or min) per key, so
replaying a batch after a failure gives the same table, and the result does
not depend on how the lines are cut into batches or in which order they
arrive. Late lines are merged like any other line; nothing is dropped.

Release job (``PatentReleaseStream``) keeps
    patents/bucket=k      newest surviving release per patent
    month_counts/bucket=k patents per grant month, for the patents of bucket k
    rejects/batch_id=n    lines with an empty key or an unusable date, counted
XML job (``GrantXmlStream``) keeps
    bibliography/bucket=k first copy of each document number
    quarantine/batch_id=n malformed and bibliography-less records
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.operators.clean import patent_lines
from grantlens.operators.dedup import first_by_key_desc
from grantlens.operators.maintenance import UPSERT_COLUMNS, release_candidates
from grantlens.sources import xml_records
from grantlens.sources.raw import RAW_SCHEMAS

DEFAULT_BUCKETS = 64


def _bucket(key_col: str, buckets: int):
    return F.pmod(F.xxhash64(key_col), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def _stream_reader(spark: SparkSession, schema, source_path: str, max_files_per_trigger: int | None):
    """A file-stream reader over a folder of files, or over one file.

    A single file is named through a one-item glob, since the file source
    takes a plain path as a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(source_path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        source_path = f"{p.getParent().toString()}/{{{p.getName()}}}"
    return reader.parquet(source_path)


def _replace_buckets(df: DataFrame, path: str, part: str = "bucket") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )


def _stored_buckets(spark: SparkSession, path: str, touched: list[int]) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("bucket").isin(touched))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table; empty if no batch had a row for it yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("bucket")


class PatentReleaseStream:
    """Merge streamed grant release lines into a patents table, newest release winning."""

    def __init__(self, out_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.out_dir = out_dir
        self.buckets = buckets
        self.patents_path = os.path.join(out_dir, "patents")
        self.months_path = os.path.join(out_dir, "month_counts")
        self.rejects_path = os.path.join(out_dir, "rejects")
        self.checkpoint_path = os.path.join(out_dir, "_progress")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = patent_lines(batch)
        rejected = lines.agg(
            F.count_if(F.col("patent_id").isNull() | (F.col("patent_id") == "")).alias("empty_keys"),
            F.count_if(F.col("grant_date").isNull()).alias("bad_dates"),
            F.count(F.lit(1)).alias("lines"),
        ).select(F.lit(batch_id).cast("long").alias("batch_id"), "lines", "empty_keys", "bad_dates")
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(self.rejects_path)

        candidates = release_candidates(batch).withColumn("bucket", _bucket("patent_id", self.buckets))
        # Bucket ids are bounded by the bucket count.
        touched = [r[0] for r in candidates.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = _stored_buckets(spark, self.patents_path, touched)
        rows = candidates.select(*UPSERT_COLUMNS, "bucket")
        if stored is not None:
            rows = stored.select(*UPSERT_COLUMNS, "bucket").unionByName(rows)
        merged = first_by_key_desc(rows, ["patent_id"], ["release_ts", "line_no"]).checkpoint()
        _replace_buckets(merged, self.patents_path)
        months = merged.groupBy("bucket", F.trunc("filing_date", "month").alias("month")).agg(
            F.count(F.lit(1)).cast("long").alias("count")
        )
        _replace_buckets(months, self.months_path)

    def start(self, spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = _stream_reader(spark, RAW_SCHEMAS["g_patent"], source_path, max_files_per_trigger)
        return (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )

    def run_available(self, spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file present now, then stop."""
        query = self.start(spark, source_path, max_files_per_trigger)
        query.awaitTermination()

    def patents(self, spark: SparkSession) -> DataFrame:
        return _table(spark, self.patents_path, "patent_id string, title string, filing_date date, release_ts timestamp")

    def monthly_volume(self, spark: SparkSession) -> DataFrame:
        return (
            _table(spark, self.months_path, "month date, count bigint")
            .groupBy("month")
            .agg(F.sum("count").cast("long").alias("count"))
        )

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejects_path)


class GrantXmlStream:
    """Ingest streamed grant XML chunks into a bibliography table keyed by document number."""

    def __init__(self, out_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.out_dir = out_dir
        self.buckets = buckets
        self.table_path = os.path.join(out_dir, "bibliography")
        self.quarantine_path = os.path.join(out_dir, "quarantine")
        self.checkpoint_path = os.path.join(out_dir, "_progress")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = xml_records.checked_records(batch).checkpoint()
        found = xml_records.xml_bibliography(checked)
        place = ["chunk_id", "doc_index"]
        numbered = found.where(F.col("doc_number") != "").select(*place, F.lit(True).alias("numbered"))
        bad = checked.join(numbered, place, "left").where("numbered IS NULL").select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            "chunk_id",
            "doc_index",
            "record",
            F.when(~F.col("well_formed"), "malformed")
            .when(~F.col("has_bibliography"), "no_bibliography")
            .otherwise("no_document_number")
            .alias("reason"),
        )
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.quarantine_path
        )
        good = (
            found.where(F.col("doc_number") != "").withColumn("bucket", _bucket("doc_number", self.buckets))
        )
        touched = [r[0] for r in good.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = _stored_buckets(spark, self.table_path, touched)
        cols = ["doc_number", "chunk_id", "doc_index", *xml_records.BIBLIOGRAPHY_COLUMNS[1:], "bucket"]
        rows = good.select(*cols)
        if stored is not None:
            rows = stored.select(*cols).unionByName(rows)
        merged = _earliest(rows).checkpoint()
        _replace_buckets(merged, self.table_path)

    def start(self, spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = _stream_reader(spark, RAW_SCHEMAS["grant_xml"], source_path, max_files_per_trigger)
        return (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )

    def run_available(self, spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> None:
        self.start(spark, source_path, max_files_per_trigger).awaitTermination()

    def bibliography(self, spark: SparkSession) -> DataFrame:
        return _table(spark, self.table_path, ", ".join(f"{c} string" for c in xml_records.BIBLIOGRAPHY_COLUMNS))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path)


def _earliest(rows: DataFrame) -> DataFrame:
    """Per document number, the row of the smallest (chunk_id, doc_index)."""
    carried = [c for c in rows.columns if c not in ("doc_number", "chunk_id", "doc_index")]
    best = F.min(F.struct("chunk_id", "doc_index", *carried)).alias("_b")
    return rows.groupBy("doc_number").agg(best).select(
        "doc_number", *[F.col(f"_b.{c}").alias(c) for c in ["chunk_id", "doc_index", *carried]]
    )

