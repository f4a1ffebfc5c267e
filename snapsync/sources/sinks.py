"""Writing snapshots, appends and keyed change sets.

Parquet tables are immutable here: a run writes each new table snapshot into
a fresh run folder and never overwrites an input.  A run folder only counts
once its ``_committed`` marker exists, so a failed run leaves nothing that a
reader would take for a result.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapsync.sources.tables import read_if_present


class RunFolder:
    """One run's table snapshots and its commit marker.

    Every attempt at a run writes to a folder of its own, and the marker names
    the one that succeeded, so a restart after a crash overwrites nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = uuid.uuid4().hex
        self.started_at = dt.datetime.now(dt.timezone.utc)
        self.metrics: dict[str, dict] = {}

    def path(self, name: str) -> str:
        return f"{self.tables}/{name}.parquet"

    @property
    def tables(self) -> str:
        """Folder of this run's snapshots, readable as the state of a next run."""
        return f"{self.root}/attempts/{self.attempt}/tables"

    def write(self, name: str, df: DataFrame, metrics: dict[str, Column] | None = None) -> DataFrame:
        """Write ``df`` as snapshot ``name`` and return it read back (lineage cut).

        ``metrics`` are aggregate columns computed during the write itself
        (``Observation``, no extra pass); they land in ``self.metrics[name]``.
        Columns whose names start with ``__`` may feed the metrics and are not
        written.
        """
        obs = None
        if metrics:
            obs = Observation(name)
            df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
        df = df.select(*[c for c in df.columns if not c.startswith("__")])
        df.write.mode("errorifexists").parquet(self.path(name))
        if obs is not None:
            self.metrics[name] = dict(obs.get)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def commit(self, manifest: dict) -> None:
        body = json.dumps({"started_at": self.started_at.isoformat(),
                           "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "attempt": self.attempt,
                           **manifest}, default=str)
        self.spark.range(1).select(F.lit(body).alias("manifest")).write.mode(
            "errorifexists").text(f"{self.root}/_committed")

    def is_committed(self) -> bool:
        return committed_manifest(self.spark, self.root) is not None


def committed_manifest(spark: SparkSession, root: str) -> dict | None:
    """What the run under ``root`` committed, or None if it didn't."""
    marker = read_if_present(lambda: spark.read.text(f"{root.rstrip('/')}/_committed"))
    row = marker.first() if marker is not None else None
    return json.loads(row[0]) if row else None


def committed_tables(spark: SparkSession, root: str) -> str | None:
    """The ``tables`` folder that the run under ``root`` committed, or None if it didn't."""
    manifest = committed_manifest(spark, root)
    return manifest and f"{root.rstrip('/')}/attempts/{manifest['attempt']}/tables"


def run_state(spark: SparkSession, tables: str) -> list[str] | None:
    """Names of the tables that a run left in its ``tables`` folder; None for any other folder.

    Raises if the run, or this attempt at it, was never committed.
    """
    attempt = re.fullmatch(r"(.*)/attempts/([^/]+)/tables/?", tables)
    if not attempt:
        return None
    manifest = committed_manifest(spark, attempt[1])
    if manifest is None or manifest["attempt"] != attempt[2]:
        raise ValueError(f"{tables} belongs to a run that was not committed")
    return manifest["tables"]


def append_sink(df: DataFrame, target: str, *, table: str | None = None, jdbc_options: dict | None = None) -> int:
    """Append rows to a Parquet folder or a JDBC table; no write when there are none."""
    if df.isEmpty():
        return 0
    if target.startswith("jdbc:"):
        df.write.format("jdbc").options(url=target, dbtable=table, **(jdbc_options or {})).mode("append").save()
    else:
        df.write.mode("append").parquet(target)
    return 1


def keyed_change_sink(changes: DataFrame, staging: str, *, table: str | None = None,
                      jdbc_options: dict | None = None) -> None:
    """Write a keyed change set (action, key, values) to a staging table.

    The target database applies the staging table with its own ``MERGE``;
    Spark never rewrites the target table in full.  For Parquet the staging
    folder is written once per run (``errorifexists``).
    """
    if staging.startswith("jdbc:"):
        changes.write.format("jdbc").options(url=staging, dbtable=table, **(jdbc_options or {})).mode(
            "overwrite").save()
    else:
        changes.write.mode("errorifexists").parquet(staging)
