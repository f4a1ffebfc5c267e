"""Laws of the sync: reruns change nothing, streams equal batches, keys stay unique."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapsync.operators import ledger as L
from snapsync.operators import merge as M
from snapsync.plans import ledger_jobs as ledger
from snapsync.plans import planning_jobs as planning
from snapsync.plans import sync
from snapsync.plans.inputs import Tables
from snapsync.plans.sync_run import sync_all
from snapsync.streaming.entry_stream import stream_entry_pages_to_mirror
from tests.conftest import data_root, spark_rows


def test_second_sync_run_changes_nothing(spark):
    base = f"{data_root()}/sf0.01"
    first, counts = sync_all(spark, base)
    assert first.is_committed()
    assert counts["entry_feed_complete"] in (0, 1)
    assert counts["entries_new"] == sync.new_time_entries(spark, base).count()
    assert counts["entries_changed"] == sync.changed_time_entries(spark, base).count()
    assert counts["users_changed"] == sync.changed_users(spark, base).count()
    assert counts["issues_new"] == sync.new_issues(spark, base).count()
    rejected = spark.read.parquet(first.path("rejects_time_entries"))
    assert counts["entries_rejected"] == rejected.where("reason = 'bad_value'").select("raw_id").distinct().count()
    upserted = sync.time_entries_upserted(spark, base)
    final = spark.read.parquet(first.path("mirror_entries"))
    flips = final.alias("a").join(upserted.alias("b"), "id")
    assert counts["entries_retracted"] == flips.where("a.retracted and not b.retracted").count()
    assert counts["entries_posted"] == flips.where("a.posted and not b.posted").count()
    assert counts["entries_deleted"] == flips.where("a.deleted and not b.deleted").count()
    second, again = sync_all(spark, base, state=first.tables)
    for stage in ["users_linked", "entries_deleted", "entries_posted", "entries_retracted", "ledger_added",
                  "ledger_removed", "orders_replanned", "users_new", "issues_new", "entries_new",
                  "users_changed", "issues_changed", "entries_changed"]:
        assert again[stage] == 0, stage
    for name in ["mirror_users", "mirror_issues", "mirror_entries", "work_ledger", "work_orders"]:
        a = spark.read.parquet(first.path(name))
        b = spark.read.parquet(second.path(name))
        assert a.count() == b.count() == a.select("id").distinct().count(), name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_upsert_twice_is_upsert_once(spark):
    base = f"{data_root()}/odd"
    t = Tables(spark, base)
    feed = sync.typed_feed(t.records("time_entries"), sync.ENTRIES)
    once = M.upsert(t.table("mirror_entries"), feed, sync.ENTRIES.feed_cols, sync.ENTRIES.defaults)
    twice = M.upsert(once, feed, sync.ENTRIES.feed_cols, sync.ENTRIES.defaults)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == once.select("id").distinct().count()


def test_stream_mirror_equals_batch_upsert(spark):
    base = f"{data_root()}/odd"
    assert spark_rows(stream_entry_pages_to_mirror(spark, base)) == spark_rows(sync.time_entries_upserted(spark, base))


def test_posting_is_exactly_once(spark):
    base = f"{data_root()}/sf0.01"
    t = Tables(spark, base)
    rows = ledger.new_ledger_rows(spark, base)
    existing_ids = t.table("work_ledger").select("id").union(t.table("mirror_entries").select("ledger_id"))
    assert rows.count() == rows.select("id").distinct().count()
    assert rows.join(existing_ids, "id", "left_semi").count() == 0
    after = t.table("work_ledger").unionByName(rows)
    enriched = L.enrich_entries(t.table("mirror_entries"), t.table("mirror_users"), t.table("staff"),
                                t.table("mirror_issues"))
    assert L.new_ledger_rows(enriched, after, 10 ** 12).count() == 0
    marked = L.mark_posted(t.table("mirror_entries"), after)
    postable = enriched.select("id")
    assert marked.join(postable, "id", "left_semi").where(~F.col("posted")).count() == 0


def test_replanning_twice_adds_no_note(spark):
    from snapsync.operators import planning as PL
    base = f"{data_root()}/sf0.01"
    t = Tables(spark, base)
    replanned = planning.work_orders_replanned(spark, base)
    drift = PL.plan_drift(replanned, PL.planned_hours_rollup(t.table("mirror_issues")))
    assert drift.count() == 0


def test_jobs_equal_their_queries(spark):
    base = f"{data_root()}/sf0.1"
    job = sync.mark_vanished_entries_deleted(spark, base)
    query = sync.time_entries_soft_deleted(spark, base).select("id", "deleted", "posted", "ledger_id", "retracted")
    assert spark_rows(job) == spark_rows(query)
    users = sync.sync_users(spark, base)
    linked = M.upsert(Tables(spark, base).table("mirror_users"), sync.typed_feed(
        Tables(spark, base).records("users"), sync.USERS), sync.USERS.feed_cols, sync.USERS.defaults)
    from snapsync.operators import identity as ID
    assert spark_rows(users) == spark_rows(ID.link_identities(linked, Tables(spark, base).table("staff")))


def test_results_do_not_depend_on_partition_count(spark):
    base = f"{data_root()}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ["3", "17"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((spark_rows(sync.time_entries_upserted(spark, base)),
                            spark_rows(sync.sync_change_counts(spark, base)),
                            spark_rows(ledger.new_ledger_rows(spark, base))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_page_size(spark):
    """Re-page the entry records 37 to a page, keeping their order: same feed, still complete."""
    import datetime as dt
    import xml.etree.ElementTree as ET

    from snapsync import schemas
    from snapsync.operators import feeds as FD
    from snapsync.sources import pages as P
    from tests import brute

    base = f"{data_root()}/sf0.01"
    ordered = []
    for offset, total, fetched, body in sorted(brute.landings(base, "time_entries"), key=lambda r: (r[0], r[2])):
        try:
            root = ET.fromstring(body.encode("utf-8"))
        except ET.ParseError:
            continue
        ordered += [ET.tostring(r, encoding="unicode") for r in root]
    size, stamp = 37, dt.datetime(2024, 7, 1, 3, 0, 0)
    pages = [(i, total, stamp, f'<time_entries total_count="{total}">{"".join(ordered[i:i + size])}</time_entries>')
             for i in range(0, len(ordered), size)]
    landings = spark.createDataFrame(pages, schemas.PAGES)
    repaged = FD.typed_entry_feed(P.page_records(landings, P.ENTRIES))
    original = FD.typed_entry_feed(Tables(spark, base).records("time_entries"))
    assert spark_rows(repaged) == spark_rows(original)
    parsed = P.parse_landings(landings, P.ENTRIES)
    row = FD.feed_completeness({"time_entries": parsed}, {"time_entries": landings}, page_size=size).first()
    assert row["expected_pages"] == -(-row["total_count"] // size) == row["landed_pages"]


def test_incomplete_entry_feed_deletes_and_posts_nothing(spark):
    import tempfile

    from pyspark.sql import functions as F

    base = f"{data_root()}/sf0.01"
    short = tempfile.mkdtemp(prefix="short-feed-")
    # Test input: the same landings with every landing of one entry page removed.
    for name in ["user_pages", "issue_pages"]:
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{short}/{name}.parquet")
    (spark.read.parquet(f"{base}/entry_pages.parquet").where(F.col("page_offset") != 300)
     .write.parquet(f"{short}/entry_pages.parquet"))
    run, counts = sync_all(spark, short, state=base)
    assert counts["entry_feed_complete"] == 0
    assert counts["entries_deleted"] == counts["entries_posted"] == counts["ledger_added"] == 0
    assert run.is_committed()


def test_failed_run_leaves_no_committed_result(spark):
    import os
    import tempfile

    import pytest

    from snapsync.sources.sinks import RunFolder

    base = f"{data_root()}/sf0.01"
    state = tempfile.mkdtemp(prefix="broken-state-")
    # Test input: a state folder whose work-order table is missing, so the last stage fails.
    for name in ["mirror_users", "mirror_issues", "mirror_entries", "staff", "work_ledger"]:
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{state}/{name}.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="failed-run-"), "run")
    with pytest.raises(Exception):
        sync_all(spark, base, out=out, state=state)
    assert not RunFolder(spark, out).is_committed()
