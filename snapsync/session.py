"""Session settings and the shared work folder for checkpoints and snapshots."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators rely on: UTC, ANSI casts, AQE with skew joins."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system.  Only a local
    session without the setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running snapsync jobs")
    local = tempfile.mkdtemp(prefix="snapsync-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the work folder for one run's outputs."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Write a step's rows to a new shared folder and read them back.

    This cuts the lineage: whatever reads the result starts from the written
    files, on any executor, and never repeats the work behind them.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
