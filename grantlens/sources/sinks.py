"""Report sinks (headered CSV, JSON arrays, JSON records) and a relational-database connector.

Reports are small, bounded results (top-k lists, per-country or per-year
rows), so each is written as a single file; tables are written as Parquet
by the jobs that build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


#: A character that no text holds. It stands for NULL while a file is read, and disables an escape that would eat NUL characters.
NO_CHARACTER = "\uffff"
#: Quotes inside values are doubled; backslashes, line breaks and white space are data.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": NO_CHARACTER,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reads headered CSV files whose quoted values may hold anything, line breaks included; one task for each file.

    An empty field is NULL, and an empty string stands in quotes.
    """
    return spark.read.options(**CSV_FORMAT, multiLine=True, nullValue=NO_CHARACTER, emptyValue="")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a bounded report as one headered CSV file (folder ``path``) and read it back unchanged."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return csv_reader(df.sparkSession).schema(df.schema).csv(path)


def export_json_array(df: DataFrame, path: str) -> None:
    """Write the rows as one JSON array of records, sorted by their first column; empty gives ``[]``.

    Meant for bounded results (a few forecast years): the array is built in
    one aggregate row.
    """
    records = F.sort_array(F.collect_list(F.struct(*df.columns)))
    df.agg(F.to_json(records).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def export_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines in one file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """The whole text of a small single-file output folder (for checks and summaries)."""
    rows = spark.read.text(path, wholetext=True).collect()
    return "".join(r[0] for r in rows)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table from a relational database over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Bulk-append rows to a database table over JDBC, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
