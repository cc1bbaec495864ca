"""Session settings and the shared working folder.

Jobs that write tables, checkpoints or reports take an explicit output
folder. When a caller does not give one, they use a fresh sub-folder of the
cluster's checkpoint folder (``spark.checkpoint.dir``), which a cluster sets
to shared storage so that outputs survive the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "grantlens", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on; used by the command-line entry point."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def is_single_machine(master: str) -> bool:
    """Whether driver and executors are one process, so that they share every folder."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a single-machine session without one gets a fresh local folder.

    Raises ValueError on a cluster without ``spark.checkpoint.dir``: a local
    folder there would spread the files over the disks of separate machines.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="grantlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage like a checkpoint. The copy carries its size but not its
    partitioning, so later joins can broadcast it when small and split hot keys.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
