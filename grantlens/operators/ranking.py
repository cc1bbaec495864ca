"""Exact row ranks within groups without gathering a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each whole
group inside a single task, which fails when one group holds a large share
of the rows. Here the rows are range-partitioned on (group, order) so a big
group spreads over many tasks; each task numbers its rows, and the rank is
that local number plus the count of the group's rows in earlier partitions
(a small table of partitions x groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank per group following ``order`` (which must make rows unique)."""
    groups, order = list(groups), list(order)
    n_parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (
        df.repartitionByRange(n_parts, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    ).checkpoint()
    blocks = ordered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return ordered.join(blocks, ["_part", *groups]).select(
        *df.columns,
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias(rank_col),
    )
