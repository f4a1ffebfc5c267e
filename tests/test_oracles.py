"""Queries over the state tables compared with independent SQL run in DuckDB."""

from __future__ import annotations

import pytest

from snapsync.plans import identity_jobs as identity
from snapsync.plans import ledger_jobs as ledger
from snapsync.plans import planning_jobs as planning
from snapsync.plans import report_jobs as reports
from tests.conftest import duck, duck_rows, spark_rows

CASES = {
    "pending_entries": (ledger.pending_entries, ledger.PENDING_ENTRIES_SQL),
    "enriched_pending_entries": (ledger.enriched_pending_entries, ledger.ENRICHED_PENDING_ENTRIES_SQL),
    "retraction_candidates": (ledger.retraction_candidates, ledger.RETRACTION_CANDIDATES_SQL),
    "ledger_after_retraction": (ledger.ledger_after_retraction, ledger.LEDGER_AFTER_RETRACTION_SQL),
    "time_entries_after_retraction": (ledger.time_entries_after_retraction,
                                      ledger.TIME_ENTRIES_AFTER_RETRACTION_SQL),
    "unpostable_entries": (ledger.unpostable_entries, ledger.UNPOSTABLE_ENTRIES_SQL),
    "duplicate_ledger_postings": (ledger.duplicate_ledger_postings, ledger.DUPLICATE_LEDGER_POSTINGS_SQL),
    "ledger_reconciliation": (ledger.ledger_reconciliation, ledger.LEDGER_RECONCILIATION_SQL),
    "ledger_reference_check": (ledger.ledger_reference_check, ledger.LEDGER_REFERENCE_CHECK_SQL),
    "link_candidates": (identity.link_candidates, identity.LINK_CANDIDATES_SQL),
    "users_linked": (identity.users_linked, identity.USERS_LINKED_SQL),
    "unmatched_staff": (identity.unmatched_staff, identity.UNMATCHED_STAFF_SQL),
    "shared_email_conflicts": (identity.shared_email_conflicts, identity.SHARED_EMAIL_CONFLICTS_SQL),
    "planned_hours_rollup": (planning.planned_hours_rollup, planning.PLANNED_HOURS_ROLLUP_SQL),
    "plan_drift": (planning.plan_drift, planning.PLAN_DRIFT_SQL),
    "plan_audit_notes": (planning.plan_audit_notes, planning.PLAN_AUDIT_NOTES_SQL),
    "work_orders_replanned": (planning.work_orders_replanned, planning.WORK_ORDERS_REPLANNED_SQL),
    "plan_vs_booked_hours": (planning.plan_vs_booked_hours, planning.PLAN_VS_BOOKED_HOURS_SQL),
    "hours_per_point_fit": (planning.hours_per_point_fit, planning.HOURS_PER_POINT_FIT_SQL),
    "activity_hours_share": (reports.activity_hours_share, reports.ACTIVITY_HOURS_SHARE_SQL),
    "ledger_hours_by_work_order_month": (reports.ledger_hours_by_work_order_month,
                                         reports.LEDGER_HOURS_BY_WORK_ORDER_MONTH_SQL),
    "weekly_hours_per_user": (reports.weekly_hours_per_user, reports.WEEKLY_HOURS_PER_USER_SQL),
    "late_logged_entries": (reports.late_logged_entries, reports.LATE_LOGGED_ENTRIES_SQL),
    "top_issues_by_hours": (reports.top_issues_by_hours, reports.TOP_ISSUES_BY_HOURS_SQL),
    "unlinked_user_hours": (reports.unlinked_user_hours, reports.UNLINKED_USER_HOURS_SQL),
    "timesheet_gaps": (reports.timesheet_gaps, reports.TIMESHEET_GAPS_SQL),
    "orphan_entry_references": (reports.orphan_entry_references, reports.ORPHAN_ENTRY_REFERENCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = spark_rows(df)
    want = duck_rows(duck(base), sql, df.columns)
    assert len(got) == len(want)
    assert got == want
