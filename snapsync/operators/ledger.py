"""Posting time entries to the work ledger and retracting deleted ones.

Exactly-once posting rests on ``source_entry_id``: a ledger row names the
entry it was posted from, so an entry already in the ledger is never posted
again, and an entry whose flag was lost after a crash is repaired from the
ledger instead of being re-posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.operators.joins import hot_keys_by_column, in_parts, split_hot_join

IMPORT_SUFFIX = " Imported from tracker."


def pending_entries(entries: DataFrame) -> DataFrame:
    """Entries still to post: neither deleted nor posted."""
    return entries.where(~F.col("deleted") & ~F.col("posted"))


def enrich_entries(entries: DataFrame, users: DataFrame, staff: DataFrame, issues: DataFrame) -> DataFrame:
    """Pending entries with a mirrored issue, its work order and the author's ledger name.

    The author name comes from the staff row linked to the tracker user;
    unknown or unlinked users give NULL.  Dismissal is not checked.  The hot
    catch-all issue and the busiest accounts are joined against a broadcast
    of their few dimension rows (``split_hot_join``), so no task receives all
    of a hot key's entries.
    """
    names = (users.where(F.col("employee_id") != 0).select(F.col("id").alias("user_id"), "employee_id")
             .join(staff.select(F.col("id").alias("employee_id"), F.col("user_name").alias("who")),
                   "employee_id"))
    iss = issues.select(F.col("id").alias("issue_id"), "work_order_id")
    pending = pending_entries(entries)
    hot = hot_keys_by_column(pending, ["issue_id", "user_id"])
    rows = pending.count()
    with_issue = split_hot_join(pending, iss, "issue_id", "inner", hot=hot["issue_id"], rows=rows)
    return (split_hot_join(with_issue, names, "user_id", "left", hot=hot["user_id"], rows=rows)
            .select("id", "work_order_id", F.col("spent_on").alias("work_date"), "hours", "who", "comments"))


def next_ledger_base(ledger: DataFrame, entries: DataFrame) -> int:
    """Largest key in use by the ledger or remembered by an entry (0 if none).

    New ledger keys are ``base + 1 + entry id``: unique, repeatable and needing no
    global sort.  Only this one number reaches the driver.
    """
    a = ledger.agg(F.max("id").alias("m"))
    b = entries.agg(F.max("ledger_id").alias("m"))
    row = a.unionByName(b).agg(F.coalesce(F.max("m"), F.lit(0)).alias("m")).first()
    return max(int(row["m"]), 0)


def new_ledger_rows(enriched: DataFrame, ledger: DataFrame, base_id: int,
                    suffix: str = IMPORT_SUFFIX, rows: int = 0) -> DataFrame:
    """One ledger row per enriched entry the ledger does not already hold.

    ``rows`` is about how many entries there are, if known; with many entries
    or ledger rows, both are compared in parts of bounded size.
    """
    rows = max(rows, ledger.count())
    held = ledger.where(F.col("source_entry_id").isNotNull()).select(F.col("source_entry_id").alias("id"))
    # An anti join would be moved below the enrichment, past the parts and into each of its branches.
    held = in_parts(held, rows, "id").distinct().withColumn("__held", F.lit(True))
    return (in_parts(enriched, rows, "id").join(held, "id", "left").where(F.col("__held").isNull())
            .select((F.lit(base_id + 1).cast("bigint") + F.col("id")).alias("id"), "work_order_id", "work_date",
                    "hours", "who", F.concat(F.col("comments"), F.lit(suffix)).alias("notes"),
                    F.col("id").alias("source_entry_id")))


def mark_posted(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set ``posted`` and the smallest ledger key on pending entries the ledger holds."""
    first = (ledger.where(F.col("source_entry_id").isNotNull())
             .groupBy(F.col("source_entry_id").alias("id")).agg(F.min("id").alias("__lid")))
    hit = ~F.col("deleted") & ~F.col("posted") & F.col("__lid").isNotNull()
    cols = []
    for c in entries.columns:
        if c == "posted":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "ledger_id":
            cols.append(F.when(hit, F.col("__lid")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return entries.join(first, "id", "left").select(*cols)


def retraction_candidates(entries: DataFrame, issues: DataFrame) -> DataFrame:
    """Deleted, posted, not yet retracted entries with a mirrored issue."""
    doomed = entries.where(F.col("deleted") & ~F.col("retracted") & (F.col("ledger_id") > 0))
    return (split_hot_join(doomed, issues.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
            .select("id", "ledger_id"))


def retract(entries: DataFrame, ledger: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger without the candidates' rows, and entries with ``retracted`` set.

    Both outputs derive from the one candidate set, so a retracted flag is set
    exactly where a ledger row was (or would have been) removed.
    """
    ledger_after = ledger.join(candidates.select(F.col("ledger_id").alias("id")), "id", "left_anti")
    hit = candidates.select("id", F.lit(True).alias("__hit"))
    entries_after = entries.join(hit, "id", "left").select(*[
        F.when(F.col("__hit"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == "retracted" else F.col(c)
        for c in entries.columns])
    return ledger_after, entries_after


def unpostable_entries(entries: DataFrame, issues: DataFrame) -> DataFrame:
    """Pending entries whose issue is not mirrored, with the reason."""
    return (split_hot_join(pending_entries(entries), issues.select(F.col("id").alias("issue_id")), "issue_id",
                           "left_anti")
            .select("id", "issue_id", F.when(F.col("issue_id") == 0, F.lit("no_issue"))
                    .otherwise(F.lit("issue_not_mirrored")).alias("reason"), "hours", "spent_on"))


def duplicate_ledger_postings(ledger: DataFrame) -> DataFrame:
    """Ledger rows sharing a source entry with another row; the smallest id is kept."""
    per = (ledger.where(F.col("source_entry_id").isNotNull())
           .groupBy("source_entry_id").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("__keep"))
           .where(F.col("copies") >= 2))
    return (ledger.join(per, "source_entry_id")
            .select("id", "source_entry_id", "copies", (F.col("id") == F.col("__keep")).alias("keep")))


def ledger_reconciliation(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Posted entries versus the ledger: one row per entry and issue found.

    The row that an entry remembers as its own counts even without a source
    entry, as older postings have none.
    """
    tracked = ledger.where(F.col("source_entry_id").isNotNull())
    per_source = tracked.groupBy(F.col("source_entry_id").alias("entry_id")).agg(
        F.count(F.lit(1)).alias("ledger_rows"))
    by_id = ledger.select(F.col("id").alias("ledger_id"), F.col("hours").alias("ledger_hours"))
    e = entries.select(F.col("id").alias("entry_id"), "posted", "retracted", "ledger_id", "hours")
    exists = by_id.select("ledger_id", F.lit(True).alias("__exists"))
    missing = (e.where(F.col("posted") & ~F.col("retracted") & (F.col("ledger_id") > 0))
               .join(exists, "ledger_id", "left").where(F.col("__exists").isNull())
               .select("entry_id", F.lit("missing_row").alias("issue")))
    differ = (e.where(F.col("ledger_id") > 0).join(by_id, "ledger_id", "inner")
              .where(~F.col("hours").eqNullSafe(F.col("ledger_hours")))
              .select("entry_id", F.lit("hours_differ").alias("issue")))
    unflagged = (per_source.join(e.select("entry_id", "posted"), "entry_id", "left")
                 .where(F.col("posted").isNull() | ~F.col("posted"))
                 .select("entry_id", F.lit("unflagged_row").alias("issue")))
    double = per_source.where(F.col("ledger_rows") >= 2).select("entry_id", F.lit("double_posting").alias("issue"))
    issues = missing.unionByName(differ).unionByName(unflagged).unionByName(double).distinct()
    return (issues.join(per_source, "entry_id", "left")
            .select("entry_id", "issue", F.coalesce("ledger_rows", F.lit(0).cast("bigint")).alias("ledger_rows")))


def ledger_reference_check(ledger: DataFrame, work_orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Ledger rows with a missing or unknown work order, or an unknown source entry."""
    no_wo = (ledger.where(F.col("work_order_id").isNull() | (F.col("work_order_id") == 0))
             .select("id", F.lit("no_work_order").alias("problem"), F.col("work_order_id").alias("value")))
    unknown_wo = (split_hot_join(ledger.where(F.col("work_order_id") != 0),
                                 work_orders.select(F.col("id").alias("work_order_id")), "work_order_id", "left_anti")
                  .select("id", F.lit("unknown_work_order").alias("problem"), F.col("work_order_id").alias("value")))
    unknown_entry = (ledger.where(F.col("source_entry_id").isNotNull())
                     .join(entries.select(F.col("id").alias("source_entry_id")), "source_entry_id", "left_anti")
                     .select("id", F.lit("unknown_entry").alias("problem"), F.col("source_entry_id").alias("value")))
    return no_wo.unionByName(unknown_wo).unionByName(unknown_entry)


def ledger_change_set(new_rows: DataFrame, candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows to insert and keys to delete, for a ledger kept in an external database."""
    inserts = new_rows.select(F.lit("insert").alias("action"), *[F.col(c) for c in schemas.LEDGER.fieldNames()])
    doomed = ledger.select("id").join(candidates.select(F.col("ledger_id").alias("id")), "id", "left_semi")
    deletes = doomed.select(F.lit("delete").alias("action"), "id", *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LEDGER.fields if f.name != "id"])
    return inserts.unionByName(deletes)


def posted_entry_drift(feed: DataFrame, entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Posted entries whose current feed version no longer matches their ledger row.

    Posting copies an entry once; later edits in the tracker are not carried
    to the ledger.  This lists posted, live entries whose feed hours or date
    now differ (null-safely) from the ledger row they were posted as, so the
    ledger can be corrected by hand.
    """
    live = entries.where(F.col("posted") & ~F.col("retracted") & ~F.col("deleted") & (F.col("ledger_id") > 0))
    rows = ledger.select(F.col("id").alias("ledger_id"), F.col("hours").alias("ledger_hours"),
                         F.col("work_date").alias("ledger_date"))
    f = feed.select("id", F.col("hours").alias("feed_hours"), F.col("spent_on").alias("feed_date"))
    changed = F.array_compact(F.array(
        F.when(~F.col("feed_hours").eqNullSafe(F.col("ledger_hours")), F.lit("hours")),
        F.when(~F.col("feed_date").eqNullSafe(F.col("ledger_date")), F.lit("work_date"))))
    return (live.select("id", "ledger_id").join(f, "id").join(rows, "ledger_id")
            .select("id", "ledger_id", changed.alias("changed"), "ledger_hours", "feed_hours", "ledger_date",
                    "feed_date")
            .where(F.size("changed") > 0))
