"""Shared helpers for the tests: reference-SQL runs in DuckDB and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = [
    "g_patent",
    "g_inventor_disambiguated",
    "g_assignee_disambiguated",
    "g_patent_abstract",
    "g_cpc_current",
    "g_application",
    "grant_xml",
    "locations",
    "indicators",
]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base_dir, t)}.parquet'")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected) -> None:
    a = normalized(actual)
    b = normalized(expected)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in SQL: {only_b}")
