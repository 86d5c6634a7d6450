"""Session helpers shared by the jobs: UTC pinning and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Fingerprints, partitions and day boundaries are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is. Only a local session without that setting gets a private folder,
    registered once; on a cluster such a folder would be a different one on
    every machine, so the job is refused instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to storage that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="alertlake-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage that its scheme names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Move a folder within one storage."""
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in (old, new))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot move {old} to {new}")


def fresh_name(prefix: str) -> str:
    """A unique identifier usable as a table or namespace name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Evaluate ``df`` once into Parquet under the shared folder and read it
    back: the lineage is cut, later actions reuse the stored rows, and a lost
    executor costs a re-read rather than a recomputation. (A reliable RDD
    checkpoint would evaluate the plan twice.)"""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Counts:
    """Numbers taken from rows while a job read them; see ``observed``."""

    def __init__(self, seen: Observation) -> None:
        self._seen = seen

    def __getitem__(self, name: str) -> int:
        try:
            return self._seen.get[name] or 0
        except Py4JJavaError:  # Spark found the result empty before it read any row
            return 0


def observed(df: DataFrame, **counts: Column) -> tuple[DataFrame, Counts]:
    """``df`` and its ``counts``, sums or counts over all rows. They are there after the
    first job that reads ``df`` whole, so that counting takes no pass of its own."""
    seen = Observation()
    return df.observe(seen, *(c.alias(name) for name, c in counts.items())), Counts(seen)
