"""Table maintenance: audits, appends, upserts and cascading deletes.

Writes always go to a path given by the caller. An upsert writes its merged
result to a new path instead of overwriting the table it reads, so a failed
job never leaves a half-written table behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.functions.columns import key
from grantlens.operators.clean import (
    CleanTables,
    dated_in_window,
    patent_lines,
    DEFAULT_YEARS,
)
from grantlens.operators.dedup import dedup_counts, first_by_key_desc
from grantlens.session import stored
from grantlens.sources.raw import RawTables

# Declared maximum lengths (characters) of the clean tables' columns.
COLUMN_LIMITS = {
    "patent_id": 32,
    "cpc_section": 10,
    "inventor_id": 64,
    "full_name": 500,
    "country": 100,
    "company_id": 64,
    "company_name": 500,
}

# Required (NOT NULL) non-key columns per table.
REQUIRED_COLUMNS = {
    "patents": ["title"],
    "inventors": ["full_name", "country"],
    "companies": ["company_name"],
}

PRIMARY_KEYS = {
    "patents": ["patent_id"],
    "inventors": ["inventor_id"],
    "companies": ["company_id"],
    "patent_inventors": ["patent_id", "inventor_id"],
    "patent_companies": ["patent_id", "company_id"],
    "g_abstract": ["patent_id"],
}

# (column, parent table, parent key) references per child table.
FOREIGN_KEYS = {
    "patent_inventors": [("patent_id", "patents", "patent_id"), ("inventor_id", "inventors", "inventor_id")],
    "patent_companies": [("patent_id", "patents", "patent_id"), ("company_id", "companies", "company_id")],
    "g_abstract": [("patent_id", "patents", "patent_id")],
}


def dedup_audit(raw: RawTables) -> DataFrame:
    """Per raw file: lines, distinct non-empty keys kept, empty keys, duplicates dropped."""
    specs: list[tuple[str, DataFrame, list[Column]]] = [
        ("g_patent", raw.g_patent, [key("patent_id")]),
        ("g_inventor_disambiguated", raw.g_inventor_disambiguated, [key("patent_id"), key("inventor_id")]),
        ("g_assignee_disambiguated", raw.g_assignee_disambiguated, [key("patent_id"), key("assignee_id")]),
        ("g_patent_abstract", raw.g_patent_abstract, [key("patent_id")]),
        ("g_cpc_current", raw.g_cpc_current, [key("patent_id"), key("cpc_sequence")]),
    ]
    if raw.g_application is not None:
        specs.append(("g_application", raw.g_application, [key("application_id")]))
    parts = [dedup_counts(name, df, cols) for name, df, cols in specs]
    return reduce(DataFrame.unionByName, parts)


def _rule(table: str, rule: str, violations: Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(violations, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def integrity_audit(tables: CleanTables) -> DataFrame:
    """Violations of primary keys, required columns, lengths and foreign keys, per table and rule."""
    t = tables.tables()
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        df = t[name]
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counted = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct(*keys)).alias("d"),
            F.count_if(null_key).alias("z"),
        )
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                (F.col("n") - F.col("d") + F.col("z")).cast("long").alias("violations"),
            )
        )
        if name in REQUIRED_COLUMNS:
            missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[name]])
            parts.append(_rule(name, "not_null", F.count_if(missing), df))
        limited = [c for c in df.columns if c in COLUMN_LIMITS]
        too_long = reduce(
            lambda a, b: a | b,
            [F.coalesce(F.length(c) > COLUMN_LIMITS[c], F.lit(False)) for c in limited],
        )
        parts.append(_rule(name, "length", F.count_if(too_long), df))
        if name in FOREIGN_KEYS:
            checked = df
            flags = []
            for i, (col, parent, parent_key) in enumerate(FOREIGN_KEYS[name]):
                ids = t[parent].select(F.col(parent_key).alias(col)).distinct().withColumn(f"_found{i}", F.lit(True))
                checked = checked.join(ids, col, "left")
                flags.append(F.col(f"_found{i}").isNull())
            orphan = reduce(lambda a, b: a | b, flags)
            parts.append(_rule(name, "foreign_key", F.count_if(orphan), checked))
    return reduce(DataFrame.unionByName, parts)


def cascade_delete(tables: CleanTables, patent_ids: DataFrame) -> tuple[CleanTables, DataFrame]:
    """Remove the given patents with their links and abstracts; inventors and companies stay.

    Returns the reduced tables (lazy) and a report per affected table with
    rows_before, rows_deleted and rows_after.
    """
    ids = patent_ids.select("patent_id").distinct()
    kept = {}
    report = []
    for name in ("patents", "patent_inventors", "patent_companies", "g_abstract"):
        df = getattr(tables, name)
        flagged = df.join(ids.withColumn("_deleted", F.lit(True)), "patent_id", "left")
        report.append(
            flagged.agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.count_if(F.col("_deleted").isNotNull()).alias("rows_deleted"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows_before").cast("long"),
                F.col("rows_deleted").cast("long"),
                (F.col("rows_before") - F.col("rows_deleted")).cast("long").alias("rows_after"),
            )
        )
        kept[name] = df.join(ids, "patent_id", "left_anti")
    reduced = CleanTables(
        patents=kept["patents"],
        inventors=tables.inventors,
        companies=tables.companies,
        patent_inventors=kept["patent_inventors"],
        patent_companies=kept["patent_companies"],
        g_abstract=kept["g_abstract"],
        applications=tables.applications,
    )
    return reduced, reduce(DataFrame.unionByName, report)


@dataclass(frozen=True)
class AppendReport:
    inserted: int
    skipped: int


def append_new_keys(target_path: str, batch: DataFrame, keys: Sequence[str] = ("patent_id",)) -> AppendReport:
    """Append batch rows whose key is not yet stored at ``target_path``; stored rows win.

    Appending the same batch again inserts nothing. Of the stored table only the keys are read, and
    only of row groups that overlap the batch's range of keys; new rows are stored in order, which keeps
    the ranges narrow. Keys reach the comparison with the batch only if the batch has them, so
    a small batch is sent to the stored keys, and these aren't shuffled.
    """
    keys = list(keys)
    table = batch.sparkSession.read.parquet(target_path)
    rows = stored(batch.select(*table.columns), "append-batch")
    first, last = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
    near = table.select(*keys).where(F.col(keys[0]).between(first, last))
    known = stored(near.join(rows.select(*keys), keys, "left_semi").distinct(), "known-keys")
    fresh = stored(rows.join(known, keys, "left_anti").sort(*keys), "new-rows")
    inserted = fresh.count()
    if inserted:
        fresh.write.mode("append").parquet(target_path)
    return AppendReport(inserted=inserted, skipped=rows.count() - inserted)


UPSERT_COLUMNS = ["patent_id", "title", "filing_date", "release_ts", "line_no"]


def release_candidates(g_patent: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Surviving grant lines as upsert candidates: (patent_id, title, filing_date, release_ts, line_no)."""
    lines = dated_in_window(patent_lines(g_patent), *years).where(F.col("patent_id") != "")
    return lines.select(
        "patent_id",
        F.coalesce("title", F.lit("Unknown Title")).alias("title"),
        F.col("grant_date").alias("filing_date"),
        "release_ts",
        "line_no",
    )


def upsert_last_wins(stored: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge candidate rows into a stored table keyed by patent_id; the latest release wins.

    Ties on release time go to the greater line number. The merge is a
    max over (release_ts, line_no) per key, so it gives the same table
    whatever the batch order or batch boundaries.
    """
    rows = candidates.select(*UPSERT_COLUMNS)
    if stored is not None:
        rows = stored.select(*UPSERT_COLUMNS).unionByName(rows)
    return first_by_key_desc(rows, ["patent_id"], ["release_ts", "line_no"]).select(*UPSERT_COLUMNS)


def patent_history(candidates: DataFrame) -> DataFrame:
    """(patent_id, version, title, filing_date, valid_from, valid_to): every version of each patent and when it held.

    ``candidates`` are release candidates. Of those released at the same instant the greatest line number
    counts, and a release that changes neither title nor date makes no version. The rows that hold at any
    instant are what ``upsert_last_wins`` makes of the releases up to then. ``valid_to`` is NULL for the newest.
    """
    releases = first_by_key_desc(candidates, ["patent_id", "release_ts"], ["line_no"])
    in_time = Window.partitionBy("patent_id").orderBy("release_ts")  # a patent has a few releases
    before = F.lag(F.struct("title", "filing_date")).over(in_time)
    changes = releases.withColumn("before", before).where(~F.struct("title", "filing_date").eqNullSafe(F.col("before")))
    return changes.select(
        "patent_id",
        F.row_number().over(in_time).alias("version"),
        "title",
        "filing_date",
        F.col("release_ts").alias("valid_from"),
        F.lead("release_ts").over(in_time).alias("valid_to"),
    )
