"""Tables kept as small changes, and the streams built on them; rows are made up for the tests."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from snapsync.plans import feed_reports, sync
from snapsync.sources.merged_table import MergedTable
from snapsync.sources.tables import table_path
from snapsync.streaming.completeness_stream import CompletenessMonitor, run_completeness_stream
from snapsync.streaming.entry_stream import EntryMirror, run_entry_stream
from snapsync.streaming.ledger_stream import LedgerPoster, run_ledger_stream
from tests.conftest import data_root, spark_rows
from tests.test_streaming import _split_landings

SCHEMA = "id bigint, value bigint"


def last(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def test_every_step_stays_readable_while_parts_are_compacted(spark):
    root = tempfile.mkdtemp(prefix="merged-")
    table, want = MergedTable(spark, root, SCHEMA, last, most_parts=3), {}
    for step in range(6):
        changes = [(step % 4, 10 * step), (100 + step, step)]
        table.append(step, spark.createDataFrame(changes, SCHEMA))
        # A repeated step changes nothing.
        table.append(step, spark.createDataFrame([(0, 10 ** 6)], SCHEMA))
        want[step] = (want[step - 1] if step else {}) | dict(changes)
        assert len(table.parts(step)) <= 4
    assert table.last_step() == 5
    for step, rows in want.items():
        assert {r["id"]: r["value"] for r in table.read(step).collect()} == rows


def test_only_completed_steps_count(spark):
    table = MergedTable(spark, tempfile.mkdtemp(prefix="merged-"), SCHEMA, last)
    rows = spark.createDataFrame([(1, 1)], SCHEMA)
    assert table.last_step() is None and table.read(None).count() == 0
    table.add(0, rows)
    assert table.last_step() is None
    with pytest.raises(ValueError, match="not completed"):
        table.add(1, rows)
    with pytest.raises(ValueError, match="not completed"):
        table.read(0)


def size_of_plan(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("\n")


def test_streams_in_many_steps_write_changes_only_and_equal_the_batch(spark):
    base = f"{data_root()}/sf0.001"
    files = _split_landings(spark, base, "entry_pages", 6)
    source, out = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="stream-")
    for half in (files[:2], files[2:]):
        for name in half:
            shutil.copy(name, source)
        ledger, posted = run_ledger_stream(spark, source, base, out, max_files_per_trigger=1, most_parts=2)
    mirror = EntryMirror(spark, table_path(base, "mirror_entries"), f"{out}/mirror_stream", most_parts=2)
    steps = mirror.versions.last_step()
    assert steps == len(files) - 1 >= 3
    assert spark_rows(mirror.latest()) == spark_rows(sync.time_entries_upserted(spark, base))
    came = spark.read.parquet(files[-1]).count()
    assert mirror.versions.scan(mirror.versions.parts(steps)[-1:]).count() <= 100 * came
    # Plans don't grow with the number of steps.
    assert size_of_plan(mirror.read(steps)) <= size_of_plan(mirror.read(1))
    poster = LedgerPoster(spark, base, out)
    assert size_of_plan(poster.ledger(steps)) <= size_of_plan(poster.ledger(1))

    before = spark.read.parquet(table_path(base, "work_ledger"))
    added = ledger.join(before.select("id"), "id", "left_anti")
    assert added.count() == added.select("source_entry_id").distinct().count() > 0
    assert ledger.count() == before.count() + added.count() == ledger.select("id").distinct().count()
    flagged = posted.where("posted").join(added.select(F.col("source_entry_id").alias("id")), "id", "left_semi")
    assert flagged.count() == added.count()
    # All at once posts the same entries.
    once = run_ledger_stream(spark, table_path(base, "entry_pages"), base, tempfile.mkdtemp(prefix="stream-"))[0]
    assert spark_rows(once.select("source_entry_id")) == spark_rows(ledger.select("source_entry_id"))


def test_the_monitor_keeps_bitmaps_instead_of_ids(spark):
    base = f"{data_root()}/sf0.01"
    tables = {"users": "user_pages", "issues": "issue_pages", "time_entries": "entry_pages"}
    out, source = tempfile.mkdtemp(prefix="monitor-"), {feed: tempfile.mkdtemp(prefix="landings-") for feed in tables}
    split = {feed: _split_landings(spark, base, table, 3) for feed, table in tables.items()}
    for at in range(3):
        for feed in tables:
            for name in split[feed][at::3]:
                shutil.copy(name, source[feed])
        found = run_completeness_stream(spark, source, out, most_parts=1)
    want = feed_reports.feed_completeness(spark, base)
    assert spark_rows(found) == spark_rows(want)
    monitor = CompletenessMonitor(spark, out)
    kept = monitor.ids.read(monitor.ids.last_step()).count()
    assert kept * 100 < want.agg(F.sum("distinct_ids")).first()[0]
