"""Readers for the raw grant bulk files and the two reference tables.

The bulk files arrive as tab-separated text in which every field is a raw
string (quotes and padding included) plus a ``line_no`` giving the line's
position in the delivered file. They may be stored as Parquet (one table
per file) or kept as the original TSV; both readers apply an explicit
schema, so no inference pass runs over the data.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from grantlens.session import stored

S = T.StringType()
logger = logging.getLogger(__name__)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


LINE_NO = T.StructField("line_no", T.LongType(), True)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "g_patent": T.StructType(
        _strings(
            "patent_id",
            "patent_type",
            "patent_date",
            "patent_title",
            "wipo_kind",
            "num_claims",
            "withdrawn",
            "filename",
        )
        + [T.StructField("release_ts", T.TimestampType(), True), LINE_NO]
    ),
    "g_inventor_disambiguated": T.StructType(
        _strings(
            "patent_id",
            "inventor_sequence",
            "inventor_id",
            "disambig_inventor_name_first",
            "disambig_inventor_name_last",
            "gender_code",
            "location_id",
        )
        + [LINE_NO]
    ),
    "g_assignee_disambiguated": T.StructType(
        _strings(
            "patent_id",
            "assignee_sequence",
            "assignee_id",
            "disambig_assignee_individual_name_first",
            "disambig_assignee_individual_name_last",
            "disambig_assignee_organization",
            "assignee_type",
            "location_id",
        )
        + [LINE_NO]
    ),
    "g_patent_abstract": T.StructType(_strings("patent_id", "patent_abstract") + [LINE_NO]),
    "g_cpc_current": T.StructType(
        _strings(
            "patent_id",
            "cpc_sequence",
            "cpc_section",
            "cpc_class",
            "cpc_subclass",
            "cpc_group",
            "cpc_type",
        )
        + [LINE_NO]
    ),
    "g_application": T.StructType(
        _strings(
            "application_id",
            "patent_id",
            "patent_application_type",
            "filing_date",
            "series_code",
        )
        + [LINE_NO]
    ),
    "grant_xml": T.StructType(
        [
            T.StructField("chunk_id", T.LongType(), True),
            T.StructField("file_name", S, True),
            T.StructField("content", S, True),
        ]
    ),
    "locations": T.StructType(
        _strings("location_id", "city", "state", "country")
        + [
            T.StructField("latitude", T.DoubleType(), True),
            T.StructField("longitude", T.DoubleType(), True),
        ]
    ),
    "indicators": T.StructType(
        _strings("indicator", "country")
        + [
            T.StructField("year", T.IntegerType(), True),
            T.StructField("value", T.DoubleType(), True),
        ]
    ),
}

TSV_ACCOUNT = T.StructType(
    [T.StructField("file_name", S), T.StructField("lines_read", T.LongType()), T.StructField("lines_rejected", T.LongType())]
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``{base_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _tsv_header(spark: SparkSession, path: str) -> str:
    """The first line of the first file."""
    files = spark.read.text(path).inputFiles()
    first = spark.read.text(min(files)).where("value != ''").limit(1).collect() if files else []
    if not first:
        raise ValueError(f"empty bulk file: {path}")
    return first[0][0]


def land_tsv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Copy the lines of a bulk file to Parquet, in one pass over the text, and return the copy.

    Every line that isn't empty gives a row, the header included: ``columns`` (default: all) hold its
    fields as they are, or ``_rejected`` the whole line if it has more fields than the header. Short
    lines are padded with NULLs. Lines end at LF, CR or CRLF, and quotes don't group. ``_file``, ``_start`` and ``_row`` order the lines.
    """
    header = _tsv_header(spark, path)
    names = [h.strip().strip('"').strip() for h in header.split("\t")]
    wanted = columns or names
    missing = [c for c in wanted if c not in names]
    if missing:
        raise ValueError(f"columns {missing} not in header of {path}")
    fields = F.split("value", "\t", -1)
    fits = F.size(fields) <= len(names)
    lines = spark.read.text(path).where("value != ''").select(
        *[F.when(fits, F.get(fields, F.lit(names.index(c)))).alias(c) for c in wanted],
        F.when(~fits, F.col("value")).alias("_rejected"),
        (F.col("value") == header).alias("_header"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return stored(lines, "bulk-lines")


def tsv_rows(landed: DataFrame) -> DataFrame:
    """The lines of ``land_tsv`` without headers, with ``line_no``, the 0-based position behind the first header.

    A delivery in several files may repeat the header in each. Positions follow the
    order of file names and lines, and order every "first line wins" rule
    downstream. They come from the line counts of byte ranges, so no task sees more than its range.
    """
    ranges = landed.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_row0"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.select("_file", "_start", "_row0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    at_top = F.col("_header") & (F.col("_start") == 0) & (F.col("_row") == F.col("_row0"))
    numbered = landed.join(placed, ["_file", "_start"]).where(~at_top)
    line_no = F.col("_before") + F.col("_row") - F.col("_row0") - 1
    return numbered.select(*[c for c in landed.columns if not c.startswith("_")], "_rejected", "_file", line_no.alias("line_no"))


def scan_raw_tsv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The usable lines of a headered, tab-separated bulk file: every field a string, quotes kept, and ``line_no``."""
    return tsv_rows(land_tsv(spark, path, columns)).where("_rejected IS NULL").drop("_rejected", "_file")


@dataclass
class RawTables:
    """The raw bulk tables of one delivery, as DataFrames."""

    g_patent: DataFrame
    g_inventor_disambiguated: DataFrame
    g_assignee_disambiguated: DataFrame
    g_patent_abstract: DataFrame
    g_cpc_current: DataFrame
    g_application: DataFrame | None = None
    locations: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        names = [
            "g_patent",
            "g_inventor_disambiguated",
            "g_assignee_disambiguated",
            "g_patent_abstract",
            "g_cpc_current",
            "g_application",
            "locations",
        ]
        return cls(**{n: read_table(spark, base_dir, n) for n in names})

    @classmethod
    def read_tsv(cls, spark: SparkSession, base_dir: str, rejects_dir: str) -> "RawTables":
        """The tables of ``read_tsv_accounted``."""
        return cls.read_tsv_accounted(spark, base_dir, rejects_dir)[0]

    @classmethod
    def read_tsv_accounted(cls, spark: SparkSession, base_dir: str, rejects_dir: str) -> tuple["RawTables", DataFrame]:
        """Read ``{base_dir}/{table}.tsv`` bulk files, and ``locations.parquet`` beside them.

        Returns the tables and an account with a row for each file: (file_name, lines_read, lines_rejected),
        headers and empty lines left out. Lines with more fields than their header are written to
        ``{rejects_dir}/{table}`` with the file they come from. Only g_patent must be
        there; another missing file gives a warning, an empty table and zeros.
        """
        tables, accounts = {}, []
        for name in ("g_patent", *(f for f in cls.__dataclass_fields__ if f not in ("g_patent", "locations"))):
            path = os.path.join(base_dir, f"{name}.tsv")
            columns = [f.name for f in RAW_SCHEMAS[name] if f.name not in ("line_no", "release_ts")]
            if not _exists(spark, path):
                if name == "g_patent":
                    raise FileNotFoundError(path)
                logger.warning("%s is missing; going on without it", path)
                tables[name] = spark.createDataFrame([], RAW_SCHEMAS[name])
                accounts.append(spark.createDataFrame([(name, 0, 0)], TSV_ACCOUNT))
                continue
            rows = tsv_rows(land_tsv(spark, path, columns))
            rejected = rows.where("_rejected IS NOT NULL").select(F.col("_file").alias("file"), F.col("_rejected").alias("line"))
            rejected.write.parquet(os.path.join(rejects_dir, name))
            tables[name] = rows.where("_rejected IS NULL").drop("_rejected", "_file")
            accounts.append(rows.select(F.lit(name), F.count(F.lit(1)), F.count("_rejected")).toDF(*TSV_ACCOUNT.fieldNames()))
        if _exists(spark, os.path.join(base_dir, "locations.parquet")):
            tables["locations"] = read_table(spark, base_dir, "locations")
        else:
            logger.warning("locations.parquet is missing; inventors get no country")
            tables["locations"] = spark.createDataFrame([], RAW_SCHEMAS["locations"])
        return cls(**tables), reduce(DataFrame.unionByName, accounts)
