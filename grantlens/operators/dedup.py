"""First-line-per-key deduplication and its audit.

"First" is the smallest ``line_no`` (the position of the line in the
delivered file). The dedup is one ``groupBy`` whose aggregate keeps the row
with the smallest order value; Spark combines partial results on the map
side, so a key that holds a third of all lines still leaves each map task as
a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(
    df: DataFrame, keys: Sequence[str], order: str = "line_no", columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    Rows whose order values tie are exact copies in the bulk files, so any of
    them may be kept; the struct comparison makes the pick deterministic
    anyway. ``columns`` lists the carried columns (default: all others).
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys and c != order]
    best = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in carried])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *carried]]
    )


def first_by_key_desc(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (latest version wins)."""
    keys = list(keys)
    order = list(order)
    carried = [c for c in (columns or df.columns) if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *carried]]
    )


def empty_key(cols: Sequence[Column]) -> Column:
    """True when any key part is NULL or empty."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNull() | (c == "")
    return cond


def dedup_counts(table_name: str, df: DataFrame, key_cols: Sequence[Column]) -> DataFrame:
    """One-row audit of a first-row-per-key dedup over ``df``.

    rows_in = lines; empty_keys = lines with a NULL or empty key part;
    rows_out = distinct keys among the rest; duplicates = the remainder.
    """
    named = df.select(*[c.alias(f"_k{i}") for i, c in enumerate(key_cols)])
    parts = [F.col(f"_k{i}") for i in range(len(key_cols))]
    is_empty = empty_key(parts)
    agg = named.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_empty).alias("empty_keys"),
        F.count_distinct(F.when(~is_empty, F.struct(*parts))).alias("rows_out"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows_in").cast("long"),
        F.col("rows_out").cast("long"),
        F.col("empty_keys").cast("long"),
        (F.col("rows_in") - F.col("empty_keys") - F.col("rows_out")).cast("long").alias("duplicates"),
    )
