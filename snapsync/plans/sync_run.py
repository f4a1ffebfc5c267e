"""The whole sync run: feeds to mirrors, linking, soft delete, posting,
retraction and re-planning, in that order, with per-stage counts.

Each feed is parsed once and its slots kept as a table of the run; every
intermediate state that later stages read twice is written to the run folder
and read back, which cuts the lineage (a lost executor recomputes from the
written table, not from the XML) and lets Spark plan each stage from real
sizes.  All six state tables are written as new snapshots into a fresh run
folder; inputs are never overwritten.  The folder is marked committed only
after every table is written, so a failed run leaves no result behind.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import feeds as FD
from snapsync.operators import identity as ID
from snapsync.operators import ledger as L
from snapsync.operators import merge as M
from snapsync.operators import planning as PL
from snapsync.plans.inputs import Tables
from snapsync.plans.ledger_jobs import post_entries
from snapsync.plans.planning_jobs import DEFAULT_AS_OF
from snapsync.plans.sync import ISSUES, USERS, Entity, land_feed, synced_entries
from snapsync.session import fresh_folder, materialize
from snapsync.sources.sinks import RunFolder, committed_tables, keyed_change_sink

log = logging.getLogger(__name__)

STAGES = ["users_new", "users_changed", "issues_new", "issues_changed", "entries_new", "entries_changed",
          "entries_rejected", "entry_feed_complete", "users_linked", "entries_deleted", "entries_posted",
          "entries_retracted", "ledger_added", "ledger_removed", "orders_replanned"]
STATE_TABLES = ["mirror_users", "mirror_issues", "mirror_entries", "staff", "work_ledger", "work_orders"]
CHANGING_TABLES = [name for name in STATE_TABLES if name != "staff"]


def _count(c=None):
    return F.count(F.lit(1)) if c is None else F.count_if(c)


def sync_all(spark: SparkSession, base: str, out: str | None = None, as_of: dt.date = DEFAULT_AS_OF,
             hours_per_point: int = PL.HOURS_PER_POINT, state: str | None = None) -> tuple[RunFolder, dict]:
    """Run every stage over the landings under ``base`` and the state tables under ``state``.

    ``state`` defaults to ``base``; pass a previous run's ``tables`` folder to
    continue from it.  Returns the run folder and the stage counts.
    """
    t = Tables(spark, base, state)
    run = RunFolder(spark, out or fresh_folder(spark, "sync_all"))
    pages, versions = {}, {}
    for f in t.feeds:
        pages[f], versions[f] = land_feed(run, t, f)
    return run, apply_feeds(run, t, pages, versions, as_of, hours_per_point)


def apply_feeds(run: RunFolder, t: Tables, pages: dict[str, DataFrame], versions: dict[str, DataFrame],
                as_of: dt.date = DEFAULT_AS_OF, hours_per_point: int = PL.HOURS_PER_POINT) -> dict[str, int]:
    """Bring the state tables up to date with landed feeds, write them and commit the run.

    ``pages`` and ``versions`` are each feed's landing summary and typed last
    versions, as ``land_feed`` keeps them in the run folder.  Returns the
    stage counts, which are taken while the snapshots are written.  The entry
    mirror is written twice: once with the feed's values and deletions, and
    once with what posting and retraction set.
    """
    counts: dict[str, int] = {}
    rejected = run.metrics["versions_time_entries"]["rejected"]
    completeness = run.write("feed_completeness", FD.completeness_of(pages, versions))
    complete = bool(completeness.where(F.col("feed") == "time_entries").first()["complete"])
    counts.update(entries_rejected=rejected, entry_feed_complete=int(complete))

    changes = {"new": _count(F.col("__new")), "changed": _count(F.col("__changed"))}

    def upserted(e: Entity) -> DataFrame:
        feed = FD.feed_of_versions(versions[e.feed], e.feed)
        return M.upsert(t.table(e.mirror), feed, e.feed_cols, e.defaults, markers=True)

    unlinked = upserted(USERS).withColumn("__open", F.col("employee_id") == 0)
    staff = run.write("staff", t.table("staff"))
    users = run.write("mirror_users", ID.link_identities(unlinked, staff),
                      changes | {"linked": _count(F.col("__open") & (F.col("employee_id") != 0))})
    issues = run.write("mirror_issues", upserted(ISSUES), changes)
    flags = {"posted": _count(F.col("posted")), "retracted": _count(F.col("retracted"))}
    entries = run.write("_entries_synced", synced_entries(t.table("mirror_entries"), versions["time_entries"], complete),
                        changes | flags | ({"deleted": _count(F.col("__gone"))} if complete else {}))
    for prefix, name in (("users", "mirror_users"), ("issues", "mirror_issues"), ("entries", "_entries_synced")):
        counts[f"{prefix}_new"], counts[f"{prefix}_changed"] = run.metrics[name]["new"], run.metrics[name]["changed"]
    before = run.metrics["_entries_synced"]
    counts.update(users_linked=run.metrics["mirror_users"]["linked"], entries_deleted=before.get("deleted", 0))

    ledger = t.table("work_ledger")
    ledger_rows, counts["ledger_added"] = ledger.count(), 0
    # Posting concerns live entries and retraction deleted ones, so both can start from the same table.
    doomed = run.write("_retracted", L.retraction_candidates(entries, issues))
    final = entries
    if complete:
        enriched = L.enrich_entries(entries, users, staff, issues)
        new = L.new_ledger_rows(enriched, ledger, L.next_ledger_base(ledger, entries), rows=entries.count())
        added = run.write("_ledger_added", new, {"rows": _count()})
        counts["ledger_added"] = run.metrics["_ledger_added"]["rows"]
        ledger = ledger.unionByName(added)
        final = L.mark_posted(entries, ledger)
    else:
        log.warning("time-entry feed incomplete: soft delete and posting skipped")

    ledger_after, entries_after = L.retract(final, ledger, doomed)
    run.write("work_ledger", ledger_after, {"rows": _count()})
    run.write("mirror_entries", entries_after, flags)
    # These flags are only ever set, never cleared.
    for flag in flags:
        counts[f"entries_{flag}"] = run.metrics["mirror_entries"][flag] - before[flag]
    counts["ledger_removed"] = ledger_rows + counts["ledger_added"] - run.metrics["work_ledger"]["rows"]

    drift = run.write("_plan_drift", PL.plan_drift(t.table("work_orders"),
                                                   PL.planned_hours_rollup(issues, hours_per_point)),
                      {"rows": _count()})
    run.write("work_orders", PL.apply_planned_hours(t.table("work_orders"), drift, as_of))
    counts["orders_replanned"] = run.metrics["_plan_drift"]["rows"]

    stage_rows = [(s, int(counts[s])) for s in STAGES]
    stages = F.array(*[F.struct(F.lit(k).alias("stage"), F.lit(v).cast("bigint").alias("rows")) for k, v in stage_rows])
    run.write("stage_counts", run.spark.range(1).select(F.inline(stages)))
    run.commit({"tables": STATE_TABLES, "counts": [{"stage": s, "rows": n} for s, n in stage_rows],
                "landings": {f: run.metrics[f"landings_{f}"] for f in t.feeds}})
    return counts


def catch_up(spark: SparkSession, base: str, out: str | None = None) -> str:
    """Post the backlog of the given tables, then sync from what that committed.

    Returns the ``tables`` folder of the sync.  After a crash, start it again
    with the same ``out``: a step that was committed there is not repeated.
    """
    out = (out or fresh_folder(spark, "catch_up")).rstrip("/")
    posted = committed_tables(spark, f"{out}/post") or post_entries(spark, base, f"{out}/post").tables
    return committed_tables(spark, f"{out}/sync") or sync_all(spark, base, f"{out}/sync", state=posted)[0].tables


def catch_up_sync(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after posting a backlog and syncing fully."""
    return Tables(spark, base, catch_up(spark, base)).table("work_ledger")


def table_changes(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """``(action, changed_columns, key, new values)`` of each row that differs between two snapshots.

    A deleted row has its key and NULL values.
    """
    values = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*values).alias("old"))
    new = after.select(key, F.struct(*values).alias("new"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    action = F.when(F.col("old").isNull(), F.lit("insert")).when(F.col("new").isNull(), F.lit("delete")).otherwise(F.lit("update"))
    return (old.join(new, key, "full_outer")
            .select(action.alias("action"), F.when(action == "update", changed).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"), key, *[F.col(f"new.{c}").alias(c) for c in values])
            .where((F.col("action") != "update") | (F.size("changed_columns") > 0)))


def stage_changes(spark: SparkSession, base: str, targets: dict[str, dict] | None = None,
                  state: str | None = None) -> DataFrame:
    """Sync fully, and stage what that changes in each table for a database to merge.

    ``targets`` gives, by table name, where to stage its changes: the arguments
    of ``keyed_change_sink`` (``staging``, and ``table`` and ``jdbc_options`` for
    a database).  Tables left out are staged in the run folder; a table without
    changes is not staged.  Returns ``(target, action, row_id, changed_columns)``.
    """
    t, (run, _) = Tables(spark, base, state), sync_all(spark, base, state=state)
    listed = []
    for name in CHANGING_TABLES:
        changes = materialize(table_changes(t.table(name), spark.read.parquet(run.path(name))), "changes")
        if not changes.isEmpty():
            target = (targets or {}).get(name) or {"staging": f"{run.root}/changes/{name}"}
            # Databases have no arrays in common, so the names travel as one text.
            keyed_change_sink(changes.withColumn("changed_columns", F.array_join("changed_columns", ",")), **target)
        inserted_row = (F.col("action") == "insert") & F.lit(name == "work_ledger")
        source = F.col("source_entry_id") if name == "work_ledger" else F.col("id")
        listed.append(changes.select(F.lit(name).alias("target"), "action",
                                     F.when(inserted_row, source).otherwise(F.col("id")).alias("row_id"), "changed_columns"))
    return reduce(DataFrame.unionByName, listed)


def sync_change_set(spark: SparkSession, base: str) -> DataFrame:
    """Every row that a full sync inserts, updates or deletes, by table."""
    return stage_changes(spark, base)


def sync_all_run(spark: SparkSession, base: str) -> DataFrame:
    """One full sync run; returns its per-stage counts (the snapshots are in the run folder)."""
    run, _ = sync_all(spark, base)
    return spark.read.parquet(run.path("stage_counts"))
