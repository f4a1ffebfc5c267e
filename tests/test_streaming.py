"""Streams that stop and restart must neither lose nor re-apply a landing.

The landings are re-split into several files in shuffled order (a later
file can carry an older version of a record); the stream first sees half of
the files, stops, then restarts on the same checkpoint after the rest arrive.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from snapsync.plans import feed_reports as feeds
from snapsync.plans import sync
from snapsync.sources.tables import table_path
from snapsync.streaming.completeness_stream import run_completeness_stream
from snapsync.streaming.entry_stream import run_entry_stream
from tests.conftest import data_root, spark_rows


def _split_landings(spark, base: str, table: str, parts: int) -> list[str]:
    staged = tempfile.mkdtemp(prefix="landings-")
    (spark.read.parquet(table_path(base, table)).repartition(parts, F.rand(7))
     .write.mode("overwrite").parquet(f"{staged}/all"))
    return sorted(os.path.join(f"{staged}/all", f) for f in os.listdir(f"{staged}/all") if f.endswith(".parquet"))


def test_entry_stream_restart_equals_batch(spark):
    base = f"{data_root()}/sf0.01"
    files = _split_landings(spark, base, "entry_pages", 6)
    source = tempfile.mkdtemp(prefix="source-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for f in files[:3]:
        shutil.copy(f, source)
    run_entry_stream(spark, source, table_path(base, "mirror_entries"), out, max_files_per_trigger=1)
    for f in files[3:]:
        shutil.copy(f, source)
    final = run_entry_stream(spark, source, table_path(base, "mirror_entries"), out, max_files_per_trigger=2)
    assert spark_rows(final) == spark_rows(sync.time_entries_upserted(spark, base))


def test_completeness_stream_restart_counts_each_landing_once(spark):
    base = f"{data_root()}/sf0.01"
    source = {feed: tempfile.mkdtemp(prefix=f"{feed}-") for feed in ["users", "issues", "time_entries"]}
    tables = {"users": "user_pages", "issues": "issue_pages", "time_entries": "entry_pages"}
    split = {feed: _split_landings(spark, base, tables[feed], 4) for feed in source}
    out = tempfile.mkdtemp(prefix="completeness-out-")
    for feed, files in split.items():
        for f in files[:2]:
            shutil.copy(f, source[feed])
    run_completeness_stream(spark, source, out)
    for feed, files in split.items():
        for f in files[2:]:
            shutil.copy(f, source[feed])
    final = run_completeness_stream(spark, source, out)
    assert spark_rows(final) == spark_rows(feeds.feed_completeness(spark, base))


def test_ledger_stream_posts_each_entry_once(spark):
    from snapsync.streaming.ledger_stream import stream_post_entries_to_ledger
    base = f"{data_root()}/odd"
    before = spark.read.parquet(table_path(base, "work_ledger"))
    after = stream_post_entries_to_ledger(spark, base)
    added = after.join(before.select("id"), "id", "left_anti")
    assert added.count() == added.select("source_entry_id").distinct().count()
    held = before.where(F.col("source_entry_id").isNotNull()).select("source_entry_id")
    assert added.join(held, "source_entry_id", "left_semi").count() == 0
    assert after.count() == after.select("id").distinct().count()
