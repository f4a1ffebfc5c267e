"""Feed-to-mirror sync: comparisons, upserts, soft delete and the sync jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.operators import feeds as FD
from snapsync.operators import merge as M
from snapsync.operators import identity as ID
from snapsync.plans.inputs import Tables
from snapsync.sources import pages as P
from snapsync.session import fresh_folder, materialize
from snapsync.sources.sinks import RunFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Entity:
    name: str
    feed: str
    mirror: str
    feed_cols: list
    defaults: dict


USERS = Entity("users", "users", "mirror_users", schemas.USER_FEED_COLUMNS, schemas.USER_STATE_DEFAULTS)
ISSUES = Entity("issues", "issues", "mirror_issues", schemas.ISSUE_FEED_COLUMNS, schemas.ISSUE_STATE_DEFAULTS)
ENTRIES = Entity("time_entries", "time_entries", "mirror_entries", schemas.ENTRY_FEED_COLUMNS,
                 schemas.ENTRY_STATE_DEFAULTS)
ENTITIES = [USERS, ISSUES, ENTRIES]

TYPED_FEED = {"users": FD.typed_user_feed, "issues": FD.typed_issue_feed, "time_entries": FD.typed_entry_feed}


def typed_feed(records: DataFrame, entity: Entity) -> DataFrame:
    """The entity's typed feed from its record slots."""
    return TYPED_FEED[entity.name](records)


def present_entries(t: Tables) -> tuple[DataFrame, bool]:
    """Ids that the entry feed still holds, and whether the feed is complete.

    Only a complete feed may delete what it lacks: every expected page landed
    intact and enough ids came.  Both answers come from one parse, whose page
    offsets and ids are kept in the work folder.
    """
    facts = materialize(FD.feed_facts({"time_entries": t.parsed("time_entries")}), "feed_facts")
    complete = _logged(FD.completeness_of_facts(facts, {"time_entries": t.landings("time_entries")}))
    return facts.where(F.col("kind") == "i").select(F.col("value").alias("id")), complete


def _logged(completeness: DataFrame) -> bool:
    """The verdict on one feed; a few numbers reach the driver and the log."""
    row = completeness.first()
    log.info("%s feed: total=%s expected=%s landed=%s ids=%s complete=%s", row["feed"], row["total_count"],
             row["expected_pages"], row["landed_pages"], row["distinct_ids"], row["complete"])
    return bool(row["complete"])


# Comparisons of the current feed with the given mirror.

def _new(spark, base, e: Entity) -> DataFrame:
    t = Tables(spark, base)
    return M.new_rows(typed_feed(t.records(e.feed), e), t.table(e.mirror))


def _changed(spark, base, e: Entity) -> DataFrame:
    t = Tables(spark, base)
    return M.changed_rows(typed_feed(t.records(e.feed), e), t.table(e.mirror), e.feed_cols)


def _upserted(spark, base, e: Entity) -> DataFrame:
    t = Tables(spark, base)
    return M.upsert(t.table(e.mirror), typed_feed(t.records(e.feed), e), e.feed_cols, e.defaults)


def new_users(spark: SparkSession, base: str) -> DataFrame:
    """Feed users the mirror has never seen."""
    return _new(spark, base, USERS)


def changed_users(spark: SparkSession, base: str) -> DataFrame:
    """Mirrored users whose login, names or mail changed, with the changed column names."""
    return _changed(spark, base, USERS)


def new_issues(spark: SparkSession, base: str) -> DataFrame:
    """In-scope feed issues the mirror lacks."""
    return _new(spark, base, ISSUES)


def changed_issues(spark: SparkSession, base: str) -> DataFrame:
    """Mirrored issues whose work order or story points changed."""
    return _changed(spark, base, ISSUES)


def new_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Feed entries whose id the mirror has never seen."""
    return _new(spark, base, ENTRIES)


def changed_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Mirrored entries whose feed version differs, with the changed column names."""
    return _changed(spark, base, ENTRIES)


def users_upserted(spark: SparkSession, base: str) -> DataFrame:
    """The user mirror after applying the feed, links kept."""
    return _upserted(spark, base, USERS)


def issues_upserted(spark: SparkSession, base: str) -> DataFrame:
    """The issue mirror after applying the in-scope feed; issues are never removed."""
    return _upserted(spark, base, ISSUES)


def time_entries_upserted(spark: SparkSession, base: str) -> DataFrame:
    """The entry mirror after applying the feed, local flags kept."""
    return _upserted(spark, base, ENTRIES)


def vanished_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Live mirrored entries absent from a complete feed: the ones to mark deleted."""
    t = Tables(spark, base)
    present, complete = present_entries(t)
    return M.vanished_rows(t.table("mirror_entries"), present).where(F.lit(complete)).select("id", "posted", "ledger_id")


def returning_deleted_entries(spark: SparkSession, base: str) -> DataFrame:
    """Deleted entries present in the feed again; they stay deleted."""
    t = Tables(spark, base)
    present = FD.present_ids(t.records("time_entries"))
    return (t.table("mirror_entries").where(F.col("deleted")).join(present, "id", "left_semi")
            .select("id", "posted", "retracted", "ledger_id"))


def soft_delete_entries(mirror: DataFrame, present: DataFrame, complete: bool) -> DataFrame:
    """Mark entries absent from a complete feed as deleted; an incomplete feed deletes nothing."""
    if not complete:
        return mirror
    return M.soft_delete(mirror, present)


def time_entries_soft_deleted(spark: SparkSession, base: str) -> DataFrame:
    """The entry mirror with vanished entries marked deleted (only for a complete feed)."""
    t = Tables(spark, base)
    return soft_delete_entries(t.table("mirror_entries"), *present_entries(t))


def _classified(t: Tables, e: Entity) -> DataFrame:
    """Per id of the feed's last versions or the mirror: one class label.

    One parse, one full outer join with the mirror and no further passes:
    'new', 'changed', 'unchanged', 'rejected' (last version rejected) for feed
    ids; 'absent' for mirror ids the feed no longer holds.
    """
    v = FD.typed_versions(t.records(e.feed), e.name)
    v = v.select("id", "in_scope", "reject_field", *[F.col(c).alias(f"__f_{c}") for c in e.feed_cols],
                 F.lit(True).alias("__in_feed"))
    m = t.table(e.mirror).select("id", *e.feed_cols, F.lit(True).alias("__in_mirror"))
    j = v.join(m, "id", "full_outer")
    same = F.lit(True)
    for c in e.feed_cols:
        same = same & F.col(f"__f_{c}").eqNullSafe(F.col(c))
    fed = F.col("__in_feed") & F.col("in_scope")
    cls = (F.when(fed & F.col("reject_field").isNotNull(), F.lit("rejected"))
           .when(fed & F.col("__in_mirror").isNull(), F.lit("new"))
           .when(fed & ~same, F.lit("changed"))
           .when(fed, F.lit("unchanged"))
           .otherwise(F.lit("absent")))
    return j.select("id", cls.alias("class"), F.coalesce("__in_mirror", F.lit(False)).alias("in_mirror"))


def _n(cls: str):
    return F.count_if(F.col("class") == cls)


def sync_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per entity: feed rows, rejected, new, changed, unchanged, absent and mirror rows."""
    t = Tables(spark, base)
    out = None
    for e in ENTITIES:
        c = _classified(t, e)
        g = c.agg(
            (_n("new") + _n("changed") + _n("unchanged")).alias("feed_rows"), _n("rejected").alias("rejected"),
            _n("new").alias("new_rows"), _n("changed").alias("changed_rows"),
            _n("unchanged").alias("unchanged_rows"),
            F.count_if((F.col("class") == "absent") & F.col("in_mirror")).alias("absent_rows"),
            F.count_if("in_mirror").alias("mirror_rows"),
        ).withColumn("entity", F.lit(e.name))
        out = g if out is None else out.unionByName(g)
    return out.select("entity", "feed_rows", "rejected", "new_rows", "changed_rows", "unchanged_rows",
                      "absent_rows", "mirror_rows")


def changed_column_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each column changes among changed rows, per entity.

    One aggregation per entity counts, for every feed column, the changed
    rows naming it, together with the number of changed rows; the single
    result row is then unpivoted.  Each feed is parsed once.
    """
    t = Tables(spark, base)
    out = None
    for e in ENTITIES:
        ch = M.changed_rows(typed_feed(t.records(e.feed), e), t.table(e.mirror), e.feed_cols)
        agg = ch.agg(F.count(F.lit(1)).alias("__total"), *[
            F.count_if(F.array_contains("changed_columns", c)).alias(c) for c in e.feed_cols])
        per = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows"))
                                  for c in e.feed_cols]))
        g = (agg.select("__total", per.alias("x"))
             .select(F.lit(e.name).alias("entity"), F.col("x")["column_name"].alias("column_name"),
                     F.col("x")["rows"].alias("rows"), (F.col("x")["rows"] / F.col("__total")).alias("share"))
             .where(F.col("rows") > 0))
        out = g if out is None else out.unionByName(g)
    return out


# Jobs that write new snapshots.

def land_feed(run: RunFolder, t: Tables, feed: str) -> tuple[DataFrame, DataFrame]:
    """Parse one feed once; keep a landing summary, typed versions and rejects in the run folder.

    The parsed pages are persisted only while the two outputs are derived
    from them (a lost block is re-parsed from the landings); the full parsed
    bodies are never written to shared storage.  Returns the landing summary
    and the versions (``slot_groups``).  Landing, malformed-landing and
    rejected-version counts are observed during the writes (``run.metrics``).
    """
    parsed = t.parsed(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = P.records_of_parsed(parsed, P.SPECS[feed])
        bad = F.col("id").isNotNull() & F.col("in_scope") & F.col("reject_field").isNotNull()
        versions = run.write(f"versions_{feed}", FD.slot_groups(records, feed), {"rejected": F.count_if(bad)})
        summary = run.write(f"landings_{feed}", FD.landing_summary(parsed), {
            "landings": F.count(F.lit(1)), "malformed": F.count_if(~F.col("well_formed"))})
    finally:
        parsed.unpersist()
    run.write(f"rejects_{feed}", FD.rejects_of_groups(versions, feed))
    return summary, versions


def feed_is_complete(summary: DataFrame, versions: DataFrame, feed: str) -> bool:
    """Whether a landed feed shows every record, so that what it lacks is gone."""
    return _logged(FD.completeness_of({feed: summary}, {feed: versions}))


def synced_entries(mirror: DataFrame, versions: DataFrame, complete: bool) -> DataFrame:
    """The entry mirror after upsert and soft delete, from one join with the feed's last versions.

    Rejected versions give no values, but their entries are still present.
    Has the markers ``__new`` and ``__changed``, and ``__gone`` if the feed is
    complete; otherwise nothing is deleted.
    """
    return M.upsert(mirror, versions.where(F.col("id").isNotNull()), ENTRIES.feed_cols, ENTRIES.defaults, markers=True,
                    usable=F.col("in_scope") & F.col("reject_field").isNull(), gone_flag="deleted" if complete else None)


def _present(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("id").isNotNull()).select("id")


def sync_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Users feed to mirror: parse, type, last version, upsert, then link to staff."""
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "sync_users"))
    _, versions = land_feed(run, t, "users")
    feed = FD.feed_of_versions(versions, "users")
    up = M.upsert(t.table("mirror_users"), feed, USERS.feed_cols, USERS.defaults)
    result = run.write("mirror_users", ID.link_identities(up, t.table("staff")))
    run.commit({"tables": ["mirror_users"], "landings": run.metrics["landings_users"]})
    return result


def sync_issues(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Issues feed to mirror: parse, pivot custom fields, keep in-scope last versions, upsert."""
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "sync_issues"))
    _, versions = land_feed(run, t, "issues")
    feed = FD.feed_of_versions(versions, "issues")
    result = run.write("mirror_issues", M.upsert(t.table("mirror_issues"), feed, ISSUES.feed_cols, ISSUES.defaults))
    run.commit({"tables": ["mirror_issues"], "landings": run.metrics["landings_issues"],
                "rejected": run.metrics["versions_issues"]["rejected"]})
    return result


def sync_time_entries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Entry feed to mirror, then soft delete of vanished entries when the feed is complete."""
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "sync_time_entries"))
    summary, versions = land_feed(run, t, "time_entries")
    complete = feed_is_complete(summary, versions, "time_entries")
    result = run.write("mirror_entries", synced_entries(t.table("mirror_entries"), versions, complete))
    run.commit({"tables": ["mirror_entries"], "entry_feed_complete": complete,
                "landings": run.metrics["landings_time_entries"],
                "rejected": run.metrics["versions_time_entries"]["rejected"]})
    return result


def mark_vanished_entries_deleted(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Soft-delete job on the given entry mirror, gated on feed completeness (decision logged)."""
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "mark_vanished"))
    summary, versions = land_feed(run, t, "time_entries")
    complete = feed_is_complete(summary, versions, "time_entries")
    result = run.write("mirror_entries", soft_delete_entries(t.table("mirror_entries"), _present(versions),
                                                             complete))
    run.commit({"tables": ["mirror_entries"], "entry_feed_complete": complete})
    return result.select("id", "deleted", "posted", "ledger_id", "retracted")
