"""Staged CSV files of patents and abstracts, loaded into one typed table.

The files have a header, commas between fields and values in double quotes
(inner ones doubled). Any other character inside a value is data, line breaks
included. Records are copied to Parquet in one pass; those with another
number of fields than the header are set aside.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.columns import DATE_PATTERN
from grantlens.operators.dedup import first_by_key
from grantlens.session import stored
from grantlens.sources.sinks import csv_reader

PATENTS = ("patent_id", "title", "filing_date")
ABSTRACTS = ("patent_id", "abstract_text")


def staged_records(spark: SparkSession, path: str, columns: tuple[str, ...], rejects_dir: str) -> DataFrame:
    """The records of a CSV file, or of a folder of them, with all ``columns`` as strings and ``place``, their order.

    Empty values are NULL. Broken records go to ``rejects_dir`` as (file, record).
    """
    schema = ", ".join(f"{c} string" for c in (*columns, "broken"))
    found = csv_reader(spark).schema(schema).option("columnNameOfCorruptRecord", "broken").csv(path)
    # A file is read by one task, so its records have rising ids.
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    records = stored(found.select("*", place.alias("place")), "staged-records")
    records.where("broken IS NOT NULL").select("place.file", F.col("broken").alias("record")).write.parquet(rejects_dir)
    return records.where("broken IS NULL").select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns), "place")


def load_staged_csv(spark: SparkSession, patents_path: str, abstracts_path: str, rejects_dir: str) -> DataFrame:
    """(patent_id, title, filing_date, abstract_text): the first record of each patent_id with its first abstract.

    Ids are compared exactly as written, and records without one are left out. ``filing_date`` is NULL unless it is a real day
    written yyyy-MM-dd. Broken records are kept in ``rejects_dir`` under patents and abstracts.
    """
    patents = staged_records(spark, patents_path, PATENTS, os.path.join(rejects_dir, "patents"))
    abstracts = staged_records(spark, abstracts_path, ABSTRACTS, os.path.join(rejects_dir, "abstracts"))
    known = first_by_key(patents.where("patent_id IS NOT NULL"), ["patent_id"], "place")
    texts = first_by_key(abstracts.where("patent_id IS NOT NULL"), ["patent_id"], "place").drop("place")
    day = F.when(F.col("filing_date").rlike(DATE_PATTERN), F.try_to_date("filing_date", "yyyy-MM-dd"))
    return known.join(texts, "patent_id", "left").select("patent_id", "title", day.alias("filing_date"), "abstract_text")
