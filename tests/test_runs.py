"""Jobs around whole sync runs: repairs, catching up, change sets, history and the sync as a stream."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.operators.joins import numbered
from snapsync.plans import history_jobs, ledger_jobs, repair_jobs, sync_run
from snapsync.plans.inputs import Tables
from snapsync.sources.sinks import committed_tables
from snapsync.sources.tables import table_path
from snapsync.streaming.sync_stream import run_sync_stream
from tests.conftest import data_root, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/sf0.001"


def test_rows_are_numbered_within_equal_keys(spark):
    rows = spark.range(1000).select((F.col("id") % 7 == 0).cast("int").alias("k"), (-F.col("id")).alias("id"))
    got = {r["id"]: r["n"] for r in numbered(rows, ["k"], "id").collect()}
    for rest in (True, False):
        ids = sorted(i for i in got if (i % 7 == 0) == rest)
        assert [got[i] for i in ids] == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_backfill_finds_what_its_sql_states(spark, size):
    folder = f"{data_root()}/{size}"
    found = repair_jobs.backfill_ledger_sources(spark, folder)
    assert spark_rows(found) == duck_rows(duck(folder), repair_jobs.LEDGER_SOURCES_SQL, found.columns)


def test_entries_found_by_a_backfill_are_not_posted_again(spark, base):
    out = tempfile.mkdtemp(prefix="backfill-")
    found = repair_jobs.backfill_ledger_sources(spark, base, f"{out}/run").where("source_entry_id is not null")
    posted = ledger_jobs.post_entries(spark, base, state=committed_tables(spark, f"{out}/run"))
    assert found.count() > 0
    assert spark.read.parquet(posted.path("_new_rows")).join(found.select("source_entry_id"), "source_entry_id").count() == 0


def test_a_repair_leaves_one_row_per_entry_and_a_second_changes_nothing(spark, base):
    first = repair_jobs.repair_postings(spark, base)
    second = repair_jobs.repair_postings(spark, base, state=first.tables)
    before, after = Tables(spark, base), Tables(spark, base, first.tables)
    ledger, entries = after.table("work_ledger"), after.table("mirror_entries")
    sourced = ledger.where("source_entry_id is not null")
    assert sourced.count() == sourced.select("source_entry_id").distinct().count()
    assert sourced.join(entries.where("retracted"), F.col("source_entry_id") == entries["id"]).count() == 0
    assert sourced.alias("l").join(entries.alias("e"), F.expr("l.source_entry_id = e.id")).where(
        "not e.posted or e.ledger_id <> l.id").count() == 0
    removed = spark.read.parquet(first.path("work_ledger_removed"))
    assert ledger.count() + removed.count() == before.table("work_ledger").count()
    for name in ("work_ledger", "mirror_entries"):
        assert spark_rows(after.table(name)) == spark_rows(Tables(spark, base, second.tables).table(name))


def test_catching_up_posts_nothing_twice_and_can_be_restarted(spark, base, monkeypatch):
    out, sync_all = tempfile.mkdtemp(prefix="catch-up-"), sync_run.sync_all

    def crash(*args, **kwargs):
        raise RuntimeError("crashed")
    monkeypatch.setattr(sync_run, "sync_all", crash)
    with pytest.raises(RuntimeError, match="crashed"):
        sync_run.catch_up(spark, base, out)
    posted = committed_tables(spark, f"{out}/post")
    monkeypatch.setattr(sync_run, "sync_all", sync_all)
    tables = sync_run.catch_up(spark, base, out)
    assert committed_tables(spark, f"{out}/post") == posted and sync_run.catch_up(spark, base, out) == tables
    given, ledger = Tables(spark, base).table("work_ledger"), Tables(spark, base, tables).table("work_ledger")
    repeats = [df.groupBy("source_entry_id").count().where("source_entry_id is not null and count > 1") for df in (given, ledger)]
    assert repeats[1].join(repeats[0], "source_entry_id", "left_anti").count() == 0
    assert ledger.count() == ledger.select("id").distinct().count()
    first_rows = spark.read.parquet(f"{posted}/_new_rows.parquet")
    kept = ledger.join(first_rows.select("id"), "id", "left_semi")
    assert kept.count() > 0 and kept.exceptAll(first_rows).count() == 0


def test_a_change_set_turns_the_given_tables_into_the_snapshots(spark, base):
    run, _ = sync_run.sync_all(spark, base)
    for name in sync_run.CHANGING_TABLES:
        before, after = Tables(spark, base).table(name), spark.read.parquet(run.path(name))
        changes = sync_run.table_changes(before, after)
        applied = (before.join(changes.select("id"), "id", "left_anti")
                   .unionByName(changes.where("action <> 'delete'").select(*before.columns)))
        assert spark_rows(applied) == spark_rows(after), name
    staged = tempfile.mkdtemp(prefix="staged-")
    listed = sync_run.stage_changes(spark, base, {"work_orders": {"staging": f"{staged}/orders"}})
    assert spark.read.parquet(f"{staged}/orders").count() == listed.where("target = 'work_orders'").count() > 0
    assert sync_run.stage_changes(spark, base, state=run.tables).isEmpty()


def test_history_of_runs(spark, base):
    folder = f"{data_root()}/sf0.01"
    con = duck(folder)
    con.execute(f"CREATE VIEW sync_runs AS SELECT * FROM read_parquet('{folder}/sync_runs.parquet')")
    history = history_jobs.sync_run_history(spark, folder)
    assert spark_rows(history) == duck_rows(con, history_jobs.SYNC_RUN_HISTORY_SQL, history.columns)
    runs = tempfile.mkdtemp(prefix="runs-")
    _, counts = sync_run.sync_all(spark, base, f"{runs}/a")
    read_back = history_jobs.stage_history(history_jobs.committed_runs(spark, runs))
    assert {r["stage"]: r["rows"] for r in read_back.collect()} == counts


def test_the_streamed_sync_equals_the_batch_run(spark, base):
    landings, out = tempfile.mkdtemp(prefix="landings-"), tempfile.mkdtemp(prefix="sync-stream-")
    for i in (1, 0):
        # The later pages come first.
        for table in schemas.PAGE_TABLES.values():
            pages = spark.read.parquet(table_path(base, table)).where((F.col("page_offset") >= 500) == F.lit(i == 1))
            pages.coalesce(1).write.mode("append").parquet(table_path(landings, table))
        tables = run_sync_stream(spark, landings, base, out)
    run, counts = sync_run.sync_all(spark, base)
    assert {r["stage"]: r["rows"] for r in spark.read.parquet(f"{tables}/stage_counts.parquet").collect()} == counts
    for name in sync_run.STATE_TABLES:
        streamed, batch = spark.read.parquet(f"{tables}/{name}.parquet"), spark.read.parquet(run.path(name))
        assert spark_rows(streamed) == spark_rows(batch), name
    assert run_sync_stream(spark, landings, base, out) == tables
