"""Reading landed tables and choosing where jobs write their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster that setting must name storage every executor can reach. Only a
    local session without the setting gets a fresh private folder, which is then
    also used as its checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="courtline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/courtline/{job}/{uuid.uuid4().hex}"


def store(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet to a new folder under the shared root and read it back.

    Reading the written table back cuts the lineage, so later stages and
    retries after a lost executor start from the stored files instead of
    recomputing the whole plan.
    """
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
