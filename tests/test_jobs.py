"""Jobs that write snapshots return what their queries state, and vanish/return checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapsync.plans import identity_jobs as identity
from snapsync.plans import ledger_jobs as ledger
from snapsync.plans import planning_jobs as planning
from snapsync.plans import sync
from tests import brute
from tests.conftest import data_root, duck, duck_rows, norm_rows, spark_rows


def _present(base):
    return {k for k in (brute.key_of(d["id"]) for *_m, d in brute.slots(base, "time_entries")) if k is not None}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_vanished_and_returning_entries(spark, folder):
    base = f"{data_root()}/{folder}"
    present = _present(base)
    complete = brute.completeness(base, "time_entries")[-1]
    con = duck(base)
    mirror = con.execute("SELECT id, deleted, posted, retracted, ledger_id FROM mirror_entries").fetchall()
    vanished = [(i, p, lid) for i, d, p, r, lid in mirror if complete and present and not d and i not in present]
    returning = [(i, p, r, lid) for i, d, p, r, lid in mirror if d and i in present]
    assert spark_rows(sync.vanished_time_entries(spark, base)) == norm_rows(vanished)
    assert spark_rows(sync.returning_deleted_entries(spark, base)) == norm_rows(returning)
    deleted = {r[0] for r in vanished}
    soft = spark_rows(sync.time_entries_soft_deleted(spark, base).select("id", "deleted"))
    assert soft == norm_rows([(i, d or i in deleted) for i, d, *_ in mirror])


def test_post_job_appends_new_rows_and_flags_them(spark):
    base = f"{data_root()}/sf0.01"
    after = ledger.post_entries_to_ledger(spark, base)
    old = spark.read.parquet(f"{base}/work_ledger.parquet")
    added = after.join(old.select("id"), "id", "left_anti")
    want = ledger.new_ledger_rows(spark, base)
    assert spark_rows(added.drop("id")) == spark_rows(want.drop("id"))
    assert spark_rows(after.join(added.select("id"), "id", "left_anti")) == spark_rows(old)


def test_retract_job_equals_query(spark):
    base = f"{data_root()}/sf0.01"
    assert spark_rows(ledger.retract_deleted_entries(spark, base)) == spark_rows(
        ledger.ledger_after_retraction(spark, base))


def test_change_set_applied_gives_ledger_after_both_passes(spark):
    base = f"{data_root()}/sf0.01"
    changes = ledger.ledger_change_set(spark, base)
    old = spark.read.parquet(f"{base}/work_ledger.parquet")
    deletes = changes.where(F.col("action") == "delete").select("id")
    inserts = changes.where(F.col("action") == "insert").drop("action")
    assert inserts.join(deletes, "id", "inner").count() == 0
    applied = old.join(deletes, "id", "left_anti").unionByName(inserts)
    want = ledger.ledger_after_retraction(spark, base).unionByName(ledger.new_ledger_rows(spark, base))
    assert spark_rows(applied.drop("id")) == spark_rows(want.drop("id"))


def test_link_job_reports_links_made(spark):
    base = f"{data_root()}/odd"
    got = spark_rows(identity.link_users_to_staff(spark, base))
    want = duck_rows(duck(base), f"""
        SELECT l.id AS user_id, l.mail, l.employee_id FROM ({identity.USERS_LINKED_SQL}) l
        JOIN mirror_users u ON u.id = l.id WHERE l.employee_id <> u.employee_id""",
                     ["user_id", "mail", "employee_id"])
    assert got == want


def test_update_planned_hours_job_equals_query(spark):
    base = f"{data_root()}/sf0.01"
    got = spark_rows(planning.update_planned_hours(spark, base))
    assert got == duck_rows(duck(base), planning.WORK_ORDERS_REPLANNED_SQL, ["id", "planned_hours", "progress"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sync_jobs_write_what_the_upserts_state(spark, folder):
    base = f"{data_root()}/{folder}"
    assert spark_rows(sync.sync_issues(spark, base)) == spark_rows(sync.issues_upserted(spark, base))
    synced, upserted = sync.sync_time_entries(spark, base), sync.time_entries_upserted(spark, base)
    assert spark_rows(synced.drop("deleted")) == spark_rows(upserted.drop("deleted"))
    present, complete = _present(base), brute.completeness(base, "time_entries")[-1]
    want = [(r["id"], r["deleted"] or bool(complete and r["id"] not in present)) for r in upserted.collect()]
    assert spark_rows(synced.select("id", "deleted")) == norm_rows(want)
