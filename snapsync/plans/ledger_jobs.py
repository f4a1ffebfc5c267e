"""Posting to and retracting from the work ledger, and ledger audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from snapsync.operators import feeds as FD
from snapsync.operators import ledger as L
from snapsync.plans.inputs import Tables
from snapsync.session import fresh_folder
from snapsync.sources.sinks import RunFolder, keyed_change_sink

log = logging.getLogger(__name__)


def pending_entries(spark: SparkSession, base: str) -> DataFrame:
    """Entries still to post: neither deleted nor posted."""
    t = Tables(spark, base)
    return L.pending_entries(t.table("mirror_entries")).select(
        "id", "issue_id", "user_id", "hours", "spent_on", "ledger_id")


def _enriched(t: Tables) -> DataFrame:
    return L.enrich_entries(t.table("mirror_entries"), t.table("mirror_users"), t.table("staff"),
                            t.table("mirror_issues"))


def enriched_pending_entries(spark: SparkSession, base: str) -> DataFrame:
    """Pending entries with a mirrored issue, their work order and author's ledger name."""
    return _enriched(Tables(spark, base))


def _new_rows(t: Tables) -> DataFrame:
    ledger, entries = t.table("work_ledger"), t.table("mirror_entries")
    return L.new_ledger_rows(_enriched(t), ledger, L.next_ledger_base(ledger, entries), rows=entries.count())


def new_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows to append, never for an entry the ledger already holds."""
    return _new_rows(Tables(spark, base))


def time_entries_marked_posted(spark: SparkSession, base: str) -> DataFrame:
    """The entry mirror with posted flags and ledger keys taken from the ledger after posting."""
    t = Tables(spark, base)
    ledger = t.table("work_ledger").unionByName(_new_rows(t))
    return L.mark_posted(t.table("mirror_entries"), ledger)


def retraction_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Deleted, posted, not yet retracted entries with a mirrored issue."""
    t = Tables(spark, base)
    return L.retraction_candidates(t.table("mirror_entries"), t.table("mirror_issues"))


def _retracted(t: Tables):
    entries = t.table("mirror_entries")
    cand = L.retraction_candidates(entries, t.table("mirror_issues"))
    return L.retract(entries, t.table("work_ledger"), cand)


def ledger_after_retraction(spark: SparkSession, base: str) -> DataFrame:
    """The ledger without the rows of retraction candidates."""
    return _retracted(Tables(spark, base))[0]


def time_entries_after_retraction(spark: SparkSession, base: str) -> DataFrame:
    """The entry mirror with retracted set on every retraction candidate."""
    return _retracted(Tables(spark, base))[1]


def unpostable_entries(spark: SparkSession, base: str) -> DataFrame:
    """Pending entries whose issue is not mirrored, with the reason."""
    t = Tables(spark, base)
    return L.unpostable_entries(t.table("mirror_entries"), t.table("mirror_issues"))


def duplicate_ledger_postings(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows booking the same entry more than once; the smallest id is kept."""
    return L.duplicate_ledger_postings(Tables(spark, base).table("work_ledger"))


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Posted entries against the ledger: missing, unflagged, doubled, differing hours."""
    t = Tables(spark, base)
    return L.ledger_reconciliation(t.table("mirror_entries"), t.table("work_ledger"))


def ledger_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows with a missing or unknown work order, or an unknown source entry."""
    t = Tables(spark, base)
    return L.ledger_reference_check(t.table("work_ledger"), t.table("work_orders"), t.table("mirror_entries"))


def posted_entry_drift(spark: SparkSession, base: str) -> DataFrame:
    """Posted entries edited in the tracker after posting, against their ledger rows."""
    t = Tables(spark, base)
    feed = FD.typed_entry_feed(t.records("time_entries"))
    return L.posted_entry_drift(feed, t.table("mirror_entries"), t.table("work_ledger"))


def ledger_change_set(spark: SparkSession, base: str, staging: str | None = None, table: str | None = None,
                      jdbc_options: dict | None = None) -> DataFrame:
    """Posting and retraction as one keyed change set, written to a staging table.

    The target database merges the staging table itself; Spark never
    rewrites the ledger in full.  ``staging`` is a folder, or a ``jdbc:`` URL
    with ``table`` naming the staging table.  Returns the change set as written.
    """
    t = Tables(spark, base)
    entries = t.table("mirror_entries")
    cand = L.retraction_candidates(entries, t.table("mirror_issues"))
    changes = L.ledger_change_set(_new_rows(t), cand, t.table("work_ledger"))
    target = staging or fresh_folder(spark, "ledger_change_set")
    keyed_change_sink(changes, target, table=table, jdbc_options=jdbc_options)
    if target.startswith("jdbc:"):
        return changes
    return spark.read.schema(changes.schema).parquet(target)


def post_entries(spark: SparkSession, base: str, out: str | None = None, state: str | None = None) -> RunFolder:
    """Post pending entries exactly once and write the ledger keys back.

    New rows are those the ledger lacks by ``source_entry_id``; the entry flags
    are then derived from the ledger with them.  The ledger in ``base`` is never
    rewritten: a run keeps all rows appended since in one table of its own.
    Pass the ``tables`` folder of the last committed run as ``state``, and a
    later run appends only what is new.  An attempt that crashed leaves nothing
    that counts, so it can be started again under the same ``out``; a run that
    was committed there is refused.
    """
    t = Tables(spark, base, state)
    run = RunFolder(spark, out or fresh_folder(spark, "post_entries"))
    if run.is_committed():
        raise ValueError(f"{run.root} holds a committed run; pass it as state to post what came since")
    new = run.write("_new_rows", _new_rows(t))
    run.write("work_ledger_appended", t.appended().unionByName(new))
    run.write("mirror_entries", L.mark_posted(t.table("mirror_entries"), t.table("work_ledger").unionByName(new)))
    run.commit({"tables": ["work_ledger_appended", "mirror_entries"]})
    return run


def post_entries_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after a posting run: the untouched old rows plus the appended ones."""
    return Tables(spark, base, post_entries(spark, base).tables).table("work_ledger")


def retract_deleted_entries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remove ledger rows of deleted, posted entries and flag those entries retracted.

    Both snapshots come from one candidate set and are committed together:
    the run folder is marked committed only after both are written.
    """
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "retract"))
    ledger_after, entries_after = _retracted(t)
    result = run.write("work_ledger", ledger_after)
    run.write("mirror_entries", entries_after)
    run.commit({"tables": ["work_ledger", "mirror_entries"]})
    return result


# Independent SQL (DuckDB, over views named like the tables), used
# as independent statements of what the queries above return.

PENDING_ENTRIES_SQL = """
SELECT id, issue_id, user_id, hours, spent_on, ledger_id
FROM mirror_entries WHERE NOT deleted AND NOT posted
"""

ENRICHED_PENDING_ENTRIES_SQL = """
SELECT e.id, i.work_order_id, e.spent_on AS work_date, e.hours, s.user_name AS who, e.comments
FROM mirror_entries e
JOIN mirror_issues i ON e.issue_id = i.id
LEFT JOIN mirror_users u ON u.id = e.user_id AND u.employee_id <> 0
LEFT JOIN staff s ON s.id = u.employee_id
WHERE NOT e.deleted AND NOT e.posted
"""

RETRACTION_CANDIDATES_SQL = """
SELECT id, ledger_id FROM mirror_entries e
WHERE deleted AND NOT retracted AND ledger_id > 0
  AND EXISTS (SELECT 1 FROM mirror_issues i WHERE i.id = e.issue_id)
"""

LEDGER_AFTER_RETRACTION_SQL = f"""
SELECT * FROM work_ledger l
WHERE NOT EXISTS (SELECT 1 FROM ({RETRACTION_CANDIDATES_SQL}) c WHERE c.ledger_id = l.id)
"""

TIME_ENTRIES_AFTER_RETRACTION_SQL = f"""
SELECT e.id, e.issue_id, e.user_id, e.user_name, e.activity_id, e.activity_name, e.hours, e.comments,
       e.spent_on, e.created_on, e.updated_on, e.deleted, e.posted, e.ledger_id,
       e.retracted OR c.id IS NOT NULL AS retracted
FROM mirror_entries e LEFT JOIN ({RETRACTION_CANDIDATES_SQL}) c ON c.id = e.id
"""

UNPOSTABLE_ENTRIES_SQL = """
SELECT id, issue_id, CASE WHEN issue_id = 0 THEN 'no_issue' ELSE 'issue_not_mirrored' END AS reason,
       hours, spent_on
FROM mirror_entries e
WHERE NOT deleted AND NOT posted AND NOT EXISTS (SELECT 1 FROM mirror_issues i WHERE i.id = e.issue_id)
"""

DUPLICATE_LEDGER_POSTINGS_SQL = """
WITH d AS (
  SELECT source_entry_id, count(*) AS copies, min(id) AS keep_id FROM work_ledger
  WHERE source_entry_id IS NOT NULL GROUP BY source_entry_id HAVING count(*) >= 2)
SELECT l.id, l.source_entry_id, d.copies, l.id = d.keep_id AS keep
FROM work_ledger l JOIN d ON d.source_entry_id = l.source_entry_id
"""

LEDGER_RECONCILIATION_SQL = """
WITH per AS (SELECT source_entry_id AS entry_id, count(*) AS ledger_rows FROM work_ledger
             WHERE source_entry_id IS NOT NULL GROUP BY source_entry_id),
found AS (
  SELECT e.id AS entry_id, 'missing_row' AS issue FROM mirror_entries e
  WHERE e.posted AND NOT e.retracted AND e.ledger_id > 0 AND NOT EXISTS (SELECT 1 FROM work_ledger l WHERE l.id = e.ledger_id)
  UNION
  SELECT p.entry_id, 'unflagged_row' FROM per p LEFT JOIN mirror_entries e ON e.id = p.entry_id
  WHERE e.id IS NULL OR NOT e.posted
  UNION
  SELECT entry_id, 'double_posting' FROM per WHERE ledger_rows >= 2
  UNION
  SELECT e.id, 'hours_differ' FROM mirror_entries e JOIN work_ledger l ON l.id = e.ledger_id
  WHERE e.ledger_id > 0 AND e.hours IS DISTINCT FROM l.hours)
SELECT f.entry_id, f.issue, coalesce(p.ledger_rows, 0) AS ledger_rows
FROM found f LEFT JOIN per p ON p.entry_id = f.entry_id
"""

LEDGER_REFERENCE_CHECK_SQL = """
SELECT id, 'no_work_order' AS problem, work_order_id AS value FROM work_ledger
WHERE work_order_id IS NULL OR work_order_id = 0
UNION ALL
SELECT id, 'unknown_work_order', work_order_id FROM work_ledger l
WHERE work_order_id <> 0 AND NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.id = l.work_order_id)
UNION ALL
SELECT id, 'unknown_entry', source_entry_id FROM work_ledger l
WHERE source_entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mirror_entries e WHERE e.id = l.source_entry_id)
"""
