"""The history of sync runs: reading it from run folders, and watching it for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.session import configure
from snapsync.sources.tables import read_if_present

MANIFEST = "started_at timestamp, counts array<struct<stage: string, rows: bigint>>"


def committed_runs(spark: SparkSession, runs: str) -> DataFrame:
    """``(id, started_at, committed, counts)`` of all sync runs with a folder under ``runs``.

    Only committed runs have a marker to read; others are left out.  A run's
    id is its start in microseconds.
    """
    markers = read_if_present(lambda: configure(spark).read.text(f"{runs.rstrip('/')}/*/_committed"))
    if markers is None:
        markers = spark.createDataFrame([], "value string")
    found = markers.select(F.from_json("value", MANIFEST).alias("m")).where("m.counts is not null")
    return found.select(F.unix_micros("m.started_at").alias("id"), "m.started_at", F.lit(True).alias("committed"), "m.counts")


def stage_history(runs: DataFrame, usual_over: int = 7) -> DataFrame:
    """Each committed run's stage counts next to the previous one and the mean of the latest before it.

    A stage that a run lists again counts as last listed.  Rows number one per
    run and stage, so a stage's history sorts within one task.
    """
    listed = (runs.where("committed").select(F.col("id").alias("run_id"), "started_at", F.posexplode("counts").alias("at", "c"))
              .where("c.stage is not null and c.rows is not null")
              .groupBy("run_id", "started_at", F.col("c.stage").alias("stage")).agg(F.max_by("c.rows", "at").alias("rows")))
    earlier = Window.partitionBy("stage").orderBy("started_at", "run_id")
    return listed.select("*", F.lag("rows").over(earlier).alias("previous_rows"),
                         F.avg("rows").over(earlier.rowsBetween(-usual_over, -1)).alias("usual_rows"))


def sync_run_history(spark: SparkSession, base: str) -> DataFrame:
    """Stage counts of the runs in ``sync_runs`` next to what was usual before."""
    return stage_history(configure(spark).read.parquet(f"{base.rstrip('/')}/sync_runs.parquet"))


# Independent SQL (DuckDB) stating what the query above returns.
SYNC_RUN_HISTORY_SQL = """
WITH x AS (SELECT id, started_at, unnest(counts) AS c, generate_subscripts(counts, 1) AS place FROM sync_runs WHERE committed),
s AS (SELECT id AS run_id, started_at, c.stage AS stage, arg_max(c.rows, place) AS rows FROM x
      WHERE c.stage IS NOT NULL AND c.rows IS NOT NULL GROUP BY ALL)
SELECT *, lag(rows) OVER w AS previous_rows,
       avg(rows) OVER (PARTITION BY stage ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
FROM s WINDOW w AS (PARTITION BY stage ORDER BY started_at, run_id)
"""
