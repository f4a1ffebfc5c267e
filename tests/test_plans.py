"""Physical plans stay JVM-side: no Python UDFs, no cartesian products, no
nested-loop joins, no row windows (last versions use grouped ``max_by``), and
scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from snapsync.plans import feed_reports as feeds
from snapsync.plans import identity_jobs as identity
from snapsync.plans import ledger_jobs as ledger
from snapsync.plans import planning_jobs as planning
from snapsync.plans import report_jobs as reports
from snapsync.plans import sync
from tests.conftest import data_root

QUERIES = {
    "typed_time_entry_feed": feeds.typed_time_entry_feed, "typed_issue_feed": feeds.typed_issue_feed,
    "feed_rejects": feeds.feed_rejects, "feed_completeness": feeds.feed_completeness,
    "page_landing_status": feeds.page_landing_status, "repeated_feed_keys": feeds.repeated_feed_keys,
    "changed_time_entries": sync.changed_time_entries, "time_entries_upserted": sync.time_entries_upserted,
    "time_entries_soft_deleted": sync.time_entries_soft_deleted, "sync_change_counts": sync.sync_change_counts,
    "enriched_pending_entries": ledger.enriched_pending_entries, "new_ledger_rows": ledger.new_ledger_rows,
    "time_entries_marked_posted": ledger.time_entries_marked_posted,
    "ledger_reconciliation": ledger.ledger_reconciliation, "ledger_after_retraction": ledger.ledger_after_retraction,
    "users_linked": identity.users_linked, "shared_email_conflicts": identity.shared_email_conflicts,
    "plan_drift": planning.plan_drift, "work_orders_replanned": planning.work_orders_replanned,
    "hours_per_point_fit": planning.hours_per_point_fit, "activity_hours_share": reports.activity_hours_share,
    "entry_hours_anomalies": reports.entry_hours_anomalies, "weekly_hours_per_user": reports.weekly_hours_per_user,
    "unlinked_user_hours": reports.unlinked_user_hours, "orphan_entry_references": reports.orphan_entry_references,
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_jvm_side(spark, name):
    text = plan_text(QUERIES[name](spark, f"{data_root()}/sf0.01"))
    for bad in FORBIDDEN:
        assert bad not in text, bad
    assert not re.search(r"\bWindow \(", text), "window over rows"


def test_scans_read_only_needed_columns(spark):
    text = plan_text(planning.plan_drift(spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<work_order_id:bigint,story_points:decimal(18,4)>" in text
    text = plan_text(reports.weekly_hours_per_user(spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<user_id:bigint,hours:decimal(18,4),spent_on:date,deleted:boolean>" in text
    assert "PushedFilters: [IsNotNull(deleted), Not(EqualTo(deleted,true)), IsNotNull(spent_on)]" in text
