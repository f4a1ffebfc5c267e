"""Inputs that once gave incomplete or repeated results; pages and tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from snapsync.operators import planning, reports
from snapsync.plans import feed_reports, sync
from snapsync.plans.history_jobs import committed_runs
from snapsync.plans.inputs import Tables
from snapsync.plans.ledger_jobs import post_entries
from snapsync.sources import pages as P
from snapsync.sources.sinks import RunFolder
from snapsync.sources.tables import table_path
from snapsync.sources.tracker_pages import fetch_pages
from snapsync.streaming.completeness_stream import run_completeness_stream
from snapsync.streaming.entry_stream import run_entry_stream
from snapsync.streaming.sync_stream import run_sync_stream
from tests.conftest import data_root, spark_rows


def parsed_ids(spark, body):
    rows = spark.createDataFrame([(0, 1, dt.datetime(2024, 1, 1), body)],
                                 "page_offset bigint, total_count bigint, fetched_at timestamp, body string")
    return [r["id"] for r in P.page_records(rows, P.USERS).collect()]


@pytest.mark.parametrize("body, ids", [
    ('<users total_count=""><user><id>1</id></user></users>', ["1"]),
    ('<users total_count="1,000"><user><id>1</id></user></users>\n<!-- end -->\n', ["1"]),
    ('<users><user><id>1</id></user></users><oops', []),
    ('<users><user><id>1</id></user></users> tail', []),
    ('<users total_count="0"/>', []),
])
def test_only_well_formed_pages_count(spark, body, ids):
    assert parsed_ids(spark, body) == ids


def test_a_number_followed_by_a_line_feed_is_no_number(spark):
    from snapsync.functions import parse_key
    df = spark.createDataFrame([("12",), ("12\n",)], "raw string")
    assert [r[0] for r in df.select(parse_key(df.raw)).collect()] == [12, None]


def served(*pages: str) -> str:
    folder = tempfile.mkdtemp(prefix="served-")
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"{100 * i}.xml"), "w", encoding="utf-8") as file:
            file.write(page)
    return f"file://{folder}/{{offset}}.xml"


def test_the_total_is_read_from_the_root_of_each_page(spark):
    url = served(f"<!-- {'long ' * 2000}--><users total_count='250'/>", '<users total_count="251"/>', "<users tot")
    rows = fetch_pages(spark, url).orderBy("page_offset").collect()
    assert [(r["page_offset"], r["total_count"]) for r in rows] == [(0, 250), (100, 251), (200, 250)]


def test_a_first_page_without_a_total_fails(spark):
    with pytest.raises(Exception, match="reports no total_count"):
        fetch_pages(spark, served("<users/>")).collect()


def test_streams_read_tables_stored_as_folders(spark):
    base, copy = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="folders-")
    tables = {"users": "user_pages", "issues": "issue_pages", "time_entries": "entry_pages"}
    for table in tables.values():
        spark.read.parquet(table_path(base, table)).repartition(3).write.parquet(table_path(copy, table))
    mirror = table_path(base, "mirror_entries")
    for folder in (base, copy):
        out = tempfile.mkdtemp(prefix="stream-")
        assert spark_rows(run_entry_stream(spark, table_path(folder, "entry_pages"), mirror, f"{out}/entries")) \
            == spark_rows(sync.time_entries_upserted(spark, base))
        paths = {feed: table_path(folder, table) for feed, table in tables.items()}
        assert spark_rows(run_completeness_stream(spark, paths, f"{out}/feeds")) \
            == spark_rows(feed_reports.feed_completeness(spark, base))


def test_history_and_sync_stream_before_anything_has_run(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    assert committed_runs(spark, empty).count() == 0
    for table in ("user_pages", "issue_pages", "entry_pages"):
        os.makedirs(f"{empty}/{table}.parquet")
    assert run_sync_stream(spark, empty, "the base", f"{empty}/out") == "the base"


def test_posting_again_appends_nothing_and_restarts_are_safe(spark, monkeypatch):
    base, out = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="post-")
    write = RunFolder.write
    for table in ("work_ledger_appended", "mirror_entries"):
        def crash(self, name, *args, table=table):
            written = write(self, name, *args)
            if name == table:
                raise RuntimeError("crashed")
            return written
        monkeypatch.setattr(RunFolder, "write", crash)
        with pytest.raises(RuntimeError, match="crashed"):
            post_entries(spark, base, out)
    monkeypatch.undo()
    first = post_entries(spark, base, out)
    second = post_entries(spark, base, state=first.tables)
    assert spark.read.parquet(first.path("_new_rows")).count() > 0
    assert spark.read.parquet(second.path("_new_rows")).count() == 0
    ledgers = [Tables(spark, base, run.tables).table("work_ledger") for run in (first, second)]
    assert spark_rows(ledgers[0]) == spark_rows(ledgers[1])
    assert ledgers[1].count() == ledgers[1].select("id").distinct().count()


def test_an_uncommitted_run_is_no_state(spark):
    run = RunFolder(spark, tempfile.mkdtemp(prefix="run-"))
    with pytest.raises(ValueError, match="not committed"):
        Tables(spark, f"{data_root()}/sf0.001", run.tables)


def test_reports_without_variance_or_hours(spark):
    issues = spark.createDataFrame([(1, 1, 2.0), (2, 2, 4.0)], "id bigint, work_order_id bigint, story_points double")
    ledger = spark.createDataFrame([(1, 8.0), (2, 8.0)], "work_order_id bigint, hours double")
    row = planning.hours_per_point_fit(issues, ledger).first()
    assert (row["k"], row["n"], row["r2"]) == (2.4, 2, None)
    entries = spark.createDataFrame([(1, "a", 0.0, False)], "activity_id bigint, activity_name string, hours double, deleted boolean")
    assert reports.activity_hours_share(entries).first()["share"] is None
