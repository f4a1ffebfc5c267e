"""Entry history, rebuilt mirrors and resumed fetches against plain Python; served pages are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.plans import ledger_jobs as ledger
from snapsync.plans.entry_history import entry_history, extend_history
from snapsync.plans.repair_jobs import LEDGER_SOURCES_SQL, rebuild
from snapsync.sources import pages as P
from snapsync.sources.tracker_pages import PageLandings
from tests import brute
from tests.conftest import data_root, duck, norm_rows, spark_rows

ENTRY = "id, issue_id, user_id, user_name, activity_id, activity_name, hours, comments, spent_on, created_on, updated_on"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_keeps_every_version_once(spark, folder):
    base, out = f"{data_root()}/{folder}", tempfile.mkdtemp(prefix="history-")
    got = spark_rows(extend_history(spark, base, out))
    feed, run = brute.typed_entries(base), max(r[2] for r in brute.landings(base, "time_entries"))
    present = {brute.key_of(d["id"]) for *_m, d in brute.slots(base, "time_entries")}
    complete = brute.completeness(base, "time_entries")[-1]
    con = duck(base)
    con.execute("SET TimeZone='UTC'")
    utc = ENTRY.replace("created_on, updated_on", "timezone('UTC', created_on), timezone('UTC', updated_on)")
    mirror = {r[0]: r for r in con.execute(f"SELECT {utc} FROM mirror_entries WHERE NOT deleted").fetchall()}
    want = []
    for i in mirror.keys() | feed.keys():
        old, new = mirror.get(i), feed.get(i)
        ends = old and (new != old if new else complete and i not in present)
        want += [(*old, 1, None, run if ends else None)] if old else []
        want += [(*new, 2 if old else 1, run, None)] if new and (ends or not old) else []
    assert got == norm_rows(want)
    # The same feed once more changes nothing.
    assert spark_rows(extend_history(spark, base, out)) == got
    history = entry_history(spark, out)
    assert history.scan(history.parts(history.last_step())[-1:]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_mirrors_know_what_was_posted(spark, folder):
    base = f"{data_root()}/{folder}"
    run = rebuild(spark, base)
    con, feed = duck(base), brute.typed_entries(base)
    entries = pd.DataFrame([(*r, False, False, 0, False) for r in feed.values()], columns=schemas.ENTRIES.fieldNames(), dtype=object)
    issues = pd.DataFrame(brute.typed_issues(base).values(), columns=schemas.ISSUES.fieldNames(), dtype=object)
    for name, table, types in (("mirror_entries", entries, {"id": "BIGINT", "issue_id": "BIGINT", "ledger_id": "BIGINT", "hours": "DECIMAL(18,4)",
                                                            "comments": "VARCHAR", "spent_on": "DATE", "deleted": "BOOLEAN", "posted": "BOOLEAN"}),
                               ("mirror_issues", issues, {"id": "BIGINT", "work_order_id": "BIGINT"})):
        con.register("given", table[list(types)])
        columns = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in types.items())
        con.execute(f"DROP VIEW {name}")
        con.execute(f"CREATE TABLE {name} AS SELECT {columns} FROM given")
        con.unregister("given")
    posted = dict(con.execute(f"""SELECT source_entry_id, min(id) FROM (
        SELECT id, source_entry_id FROM work_ledger WHERE source_entry_id IS NOT NULL
        UNION ALL SELECT id, source_entry_id FROM ({LEDGER_SOURCES_SQL}) WHERE source_entry_id IS NOT NULL) GROUP BY 1""").fetchall())
    want = [(*r, False, i in posted, posted.get(i, 0), False) for i, r in feed.items()]
    got = spark.read.parquet(run.path("mirror_entries"))
    assert spark_rows(got) == norm_rows(want)
    assert got.where("posted").groupBy("ledger_id").count().where("count > 1").count() == 0
    # Posting from the rebuilt state adds no row for an entry that was posted.
    added = spark.read.parquet(ledger.post_entries(spark, base, state=run.tables).path("_new_rows"))
    assert added.join(got.where("posted").select(F.col("id").alias("source_entry_id")), "source_entry_id", "left_semi").count() == 0
    given = con.execute("SELECT count(*), count(*) FILTER (WHERE source_entry_id IS NOT NULL) FROM work_ledger").fetchone()
    assert spark.read.parquet(run.path("work_ledger")).count() == given[0]
    assert {r[0] for r in spark.read.parquet(run.path("ledger_orphans")).select("source_entry_id").collect()} == \
        {r[0] for r in con.execute("SELECT source_entry_id FROM work_ledger WHERE source_entry_id IS NOT NULL").fetchall()} - set(feed)


def page(first: int, total: int = 450) -> str:
    return f"<users total_count='{total}'>{''.join(f'<user><id>{first + i}</id></user>' for i in range(100))}</users>"


def test_a_failing_page_keeps_no_other_from_landing(spark):
    served, folder = tempfile.mkdtemp(prefix="served-"), tempfile.mkdtemp(prefix="landed-")

    def serve(offset: int, text: str) -> None:
        with open(os.path.join(served, f"{offset}.xml"), "w", encoding="utf-8") as file:
            file.write(text)

    for offset in (0, 200, 400):
        serve(offset, page(offset))
    serve(300, page(300)[:-9])
    landings = PageLandings(spark, folder, f"file://{served}/{{offset}}.xml")
    missing = {r["page_offset"]: r["problem"] for r in landings.fetch().collect()}
    assert set(missing) == {100, 300} and "URLError" in missing[100] and "ParseError" in missing[300]
    before = spark_rows(landings.landed())
    serve(100, page(100))
    serve(200, page(900))
    # Another session goes on where the first one stopped.
    again = PageLandings(spark, folder, f"file://{served}/{{offset}}.xml")
    assert [r["page_offset"] for r in again.fetch().collect()] == [300]
    after = spark_rows(again.landed())
    assert [r for r in after if r in before] == before and len(after) == 4
    serve(300, page(300))
    assert again.fetch().count() == 0
    ids = P.page_records(again.landed(), P.USERS).select("id")
    assert ids.count() == ids.distinct().count() == 500


def test_a_feed_without_a_first_page_can_not_be_sized(spark):
    landings = PageLandings(spark, tempfile.mkdtemp(prefix="landed-"), f"file://{tempfile.mkdtemp()}/{{offset}}.xml")
    with pytest.raises(OSError):
        landings.fetch()
