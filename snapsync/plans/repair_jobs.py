"""Jobs that bring a ledger and the mirrors back in line with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import feeds as FD
from snapsync.operators import identity as ID
from snapsync.operators import ledger as L
from snapsync.operators import ledger_repair as R
from snapsync.operators import merge as M
from snapsync.plans.inputs import Tables
from snapsync.plans.sync import ENTITIES, land_feed
from snapsync.schemas import STATE_TABLES
from snapsync.session import fresh_folder
from snapsync.sources.sinks import RunFolder


def _backfilled(run: RunFolder, t: Tables) -> tuple[DataFrame, DataFrame]:
    """Found sources, and the ledger with them; the sources are kept in the run folder."""
    ledger = t.table("work_ledger")
    found = run.write("ledger_sources", R.ledger_sources(ledger, t.table("mirror_entries"), t.table("mirror_issues")))
    return found, R.with_sources(ledger, found)


def backfill_ledger_sources(spark: SparkSession, base: str, out: str | None = None,
                            state: str | None = None) -> DataFrame:
    """Write the ledger with missing source entries filled in, and report what was found.

    Posting from the written state recognises those entries as posted.
    """
    t = Tables(spark, base, state)
    run = RunFolder(spark, out or fresh_folder(spark, "backfill"))
    found, ledger = _backfilled(run, t)
    run.write("work_ledger", ledger)
    run.commit({"tables": ["work_ledger"]})
    return found


def repair_postings(spark: SparkSession, base: str, out: str | None = None, state: str | None = None) -> RunFolder:
    """Leave one ledger row per posted entry and none per retracted one.

    Writes the repaired ledger, the entry mirror that agrees with it, and the
    removed rows; all of them count once the run is committed.  Entries whose
    ledger row was removed by hand keep their flags, so they aren't posted again.
    """
    t = Tables(spark, base, state)
    run = RunFolder(spark, out or fresh_folder(spark, "repair"))
    entries = t.table("mirror_entries")
    full = run.write("_ledger_with_sources", _backfilled(run, t)[1])
    surplus = run.write("_surplus", R.surplus_rows(full, entries))
    run.write("work_ledger_removed", full.join(surplus, "id", "left_semi"))
    ledger = run.write("work_ledger", full.join(surplus, "id", "left_anti"))
    run.write("mirror_entries", R.entries_as_in_ledger(entries, ledger))
    run.commit({"tables": ["work_ledger", "mirror_entries"]})
    return run


def repair_ledger_postings(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after a repair."""
    return Tables(spark, base, repair_postings(spark, base).tables).table("work_ledger")


def rebuild(spark: SparkSession, base: str, out: str | None = None) -> RunFolder:
    """New mirrors from the feeds, staff and the ledger alone, after the old ones were lost.

    Entries that the ledger holds are recognised, by their source or else by
    what was posted, and marked as posted; so posting from the written state
    books nothing twice.  What only the old mirrors knew is gone: an entry that
    they had deleted lives again if the feed shows it.  ``ledger_orphans`` lists
    the ledger rows whose entry the feed lacks.  All tables count once the run
    is committed.
    """
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "rebuild"))
    mirrors = {}
    for e in ENTITIES:
        _, versions = land_feed(run, t, e.feed)
        nothing = spark.createDataFrame([], STATE_TABLES[e.mirror])
        mirrors[e.name] = M.upsert(nothing, FD.feed_of_versions(versions, e.feed), e.feed_cols, e.defaults)
    run.write("mirror_users", ID.link_identities(mirrors["users"], t.table("staff")))
    issues = run.write("mirror_issues", mirrors["issues"])
    entries = run.write("_entries_unposted", mirrors["time_entries"])
    found = run.write("ledger_sources", R.ledger_sources(t.table("work_ledger"), entries, issues))
    ledger = run.write("work_ledger", R.with_sources(t.table("work_ledger"), found))
    run.write("mirror_entries", L.mark_posted(entries, ledger))
    sourced = ledger.where(F.col("source_entry_id").isNotNull())
    run.write("ledger_orphans", sourced.join(entries.select(F.col("id").alias("source_entry_id")), "source_entry_id", "left_anti")
              .select(*ledger.columns))
    run.commit({"tables": ["mirror_users", "mirror_issues", "mirror_entries", "work_ledger"]})
    return run


def rebuild_mirrors(spark: SparkSession, base: str) -> DataFrame:
    """The entry mirror after a rebuild."""
    return Tables(spark, base, rebuild(spark, base).tables).table("mirror_entries")


# Independent SQL (DuckDB) stating what a backfill finds.
LEDGER_SOURCES_SQL = """
WITH u AS (SELECT * FROM work_ledger WHERE source_entry_id IS NULL),
named AS (SELECT u.id, min(e.id) AS entry_id FROM u JOIN mirror_entries e ON e.ledger_id = u.id AND e.ledger_id <> 0
          GROUP BY u.id),
r AS (SELECT id, work_order_id, work_date, hours, notes,
             row_number() OVER (PARTITION BY work_order_id, work_date, hours, notes ORDER BY id) AS n
      FROM u WHERE id NOT IN (SELECT id FROM named)),
e AS (SELECT m.id, i.work_order_id, m.spent_on, m.hours, m.comments || ' Imported from tracker.' AS notes,
             row_number() OVER (PARTITION BY i.work_order_id, m.spent_on, m.hours, m.comments ORDER BY m.id) AS n
      FROM mirror_entries m JOIN mirror_issues i ON i.id = m.issue_id
      WHERE NOT m.deleted AND NOT m.posted
        AND NOT EXISTS (SELECT 1 FROM work_ledger l WHERE l.source_entry_id = m.id)
        AND NOT EXISTS (SELECT 1 FROM named WHERE named.entry_id = m.id)),
c AS (SELECT r.id, e.id AS entry_id FROM r JOIN e ON r.work_order_id = e.work_order_id AND r.work_date = e.spent_on
      AND r.hours = e.hours AND r.notes = e.notes AND r.n = e.n)
SELECT u.id, coalesce(named.entry_id, c.entry_id) AS source_entry_id,
       CASE WHEN named.id IS NOT NULL THEN 'named' WHEN c.id IS NOT NULL THEN 'content' ELSE 'none' END AS match
FROM u LEFT JOIN named ON named.id = u.id LEFT JOIN c ON c.id = u.id
"""
