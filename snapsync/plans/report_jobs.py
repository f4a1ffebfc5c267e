"""Timesheet, ledger and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync.operators import reports as R
from snapsync.plans.inputs import Tables


def activity_hours_share(spark: SparkSession, base: str) -> DataFrame:
    """Hours, entries and share of all hours per activity."""
    return R.activity_hours_share(Tables(spark, base).table("mirror_entries"))


def approx_authors_per_work_order(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors and exact row count per work order."""
    return R.approx_authors_per_work_order(Tables(spark, base).table("work_ledger"))


def entry_hours_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of entry hours per activity."""
    return R.entry_hours_quantiles(Tables(spark, base).table("mirror_entries"))


def entry_hours_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Entries whose hours are unusual for their author and activity."""
    return R.entry_hours_anomalies(Tables(spark, base).table("mirror_entries"))


def ledger_hours_by_work_order_month(spark: SparkSession, base: str) -> DataFrame:
    """Booked hours, rows and tracker rows per work order and month."""
    return R.ledger_hours_by_work_order_month(Tables(spark, base).table("work_ledger"))


def weekly_hours_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Hours and entries per tracker user per ISO week."""
    return R.weekly_hours_per_user(Tables(spark, base).table("mirror_entries"))


def late_logged_entries(spark: SparkSession, base: str) -> DataFrame:
    """Entries logged more than seven days after the day they record."""
    return R.late_logged_entries(Tables(spark, base).table("mirror_entries"))


def top_issues_by_hours(spark: SparkSession, base: str) -> DataFrame:
    """The ten issues with the most logged hours."""
    return R.top_issues_by_hours(Tables(spark, base).table("mirror_entries"))


def unlinked_user_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours of users with no staff link, which reach the ledger without a name."""
    t = Tables(spark, base)
    return R.unlinked_user_hours(t.table("mirror_entries"), t.table("mirror_users"))


def orphan_entry_references(spark: SparkSession, base: str) -> DataFrame:
    """Entries referencing users or issues the mirrors do not hold."""
    t = Tables(spark, base)
    return R.orphan_entry_references(t.table("mirror_entries"), t.table("mirror_users"), t.table("mirror_issues"))


def timesheet_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of weeks in which an active employee logged nothing."""
    t = Tables(spark, base)
    return R.timesheet_gaps(t.table("staff"), t.table("mirror_users"), t.table("mirror_entries"))


# Independent SQL (DuckDB) stating what the reports above return.

ACTIVITY_HOURS_SHARE_SQL = """
WITH g AS (SELECT activity_id, min(activity_name) AS activity_name, CAST(sum(hours) AS DECIMAL(28,4)) AS hours,
                  count(*) AS entries
           FROM mirror_entries WHERE NOT deleted AND hours IS NOT NULL GROUP BY activity_id)
SELECT activity_id, activity_name, hours, entries,
       CAST(hours AS DOUBLE) / (SELECT CAST(sum(hours) AS DOUBLE) FROM g) AS share
FROM g
"""

LEDGER_HOURS_BY_WORK_ORDER_MONTH_SQL = """
SELECT work_order_id, CAST(date_trunc('month', work_date) AS DATE) AS month,
       CAST(sum(hours) AS DECIMAL(28,4)) AS hours, count(*) AS rows, count(source_entry_id) AS from_tracker
FROM work_ledger GROUP BY 1, 2
"""

WEEKLY_HOURS_PER_USER_SQL = """
SELECT user_id, CAST(date_trunc('week', spent_on) AS DATE) AS week_start,
       CAST(coalesce(sum(hours), 0) AS DECIMAL(28,4)) AS hours, count(*) AS entries
FROM mirror_entries WHERE NOT deleted AND spent_on IS NOT NULL GROUP BY 1, 2
"""

LATE_LOGGED_ENTRIES_SQL = """
SELECT id, user_id, spent_on, created_on,
       CAST(CAST(timezone('UTC', created_on) AS DATE) - spent_on AS INTEGER) AS lag_days
FROM mirror_entries
WHERE NOT deleted AND spent_on IS NOT NULL AND created_on IS NOT NULL
  AND CAST(timezone('UTC', created_on) AS DATE) - spent_on > 7
"""

TOP_ISSUES_BY_HOURS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hours DESC, issue_id) AS INTEGER) AS rank, issue_id, hours, entries
FROM (SELECT issue_id, CAST(sum(hours) AS DECIMAL(28,4)) AS hours, count(*) AS entries FROM mirror_entries
      WHERE NOT deleted AND issue_id <> 0 AND hours IS NOT NULL GROUP BY issue_id) g
QUALIFY rank <= 10
"""

UNLINKED_USER_HOURS_SQL = """
SELECT e.user_id, bool_or(u.id IS NOT NULL) AS known, count(*) AS entries,
       CAST(sum(e.hours) AS DECIMAL(28,4)) AS hours,
       CAST(coalesce(sum(e.hours) FILTER (WHERE e.posted), 0) AS DECIMAL(28,4)) AS posted_hours
FROM mirror_entries e LEFT JOIN mirror_users u ON u.id = e.user_id
WHERE NOT e.deleted AND (u.id IS NULL OR u.employee_id = 0)
GROUP BY e.user_id
"""

ORPHAN_ENTRY_REFERENCES_SQL = """
SELECT id, 'unknown_user' AS problem, user_id AS ref_id, deleted FROM mirror_entries e
WHERE NOT EXISTS (SELECT 1 FROM mirror_users u WHERE u.id = e.user_id)
UNION ALL
SELECT id, 'unknown_issue', issue_id, deleted FROM mirror_entries e
WHERE issue_id <> 0 AND NOT EXISTS (SELECT 1 FROM mirror_issues i WHERE i.id = e.issue_id)
"""

TIMESHEET_GAPS_SQL = """
WITH live AS (SELECT user_id, CAST(date_trunc('week', spent_on) AS DATE) AS week FROM mirror_entries
              WHERE NOT deleted AND spent_on IS NOT NULL),
emp AS (SELECT id, user_name FROM staff WHERE NOT dismissed AND id <> 0 AND id IN (SELECT employee_id FROM mirror_users)),
w AS (SELECT DISTINCT u.employee_id AS id, live.week FROM live JOIN mirror_users u ON u.id = live.user_id),
missing AS (SELECT e.id, CAST(g.week AS DATE) AS week
            FROM (SELECT id, min(week) AS first FROM w GROUP BY id) e,
                 generate_series(CAST(e.first AS TIMESTAMP), CAST((SELECT max(week) FROM live) AS TIMESTAMP), INTERVAL 7 DAY) g(week)
            WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = e.id AND w.week = CAST(g.week AS DATE))),
runs AS (SELECT id, week, week - CAST(7 * row_number() OVER (PARTITION BY id ORDER BY week) AS INTEGER) AS run FROM missing)
SELECT emp.id AS employee_id, emp.user_name, min(week) AS gap_start, count(*) AS weeks
FROM emp JOIN runs USING (id) GROUP BY emp.id, emp.user_name, run
UNION ALL
SELECT id, user_name, NULL, NULL FROM emp WHERE id NOT IN (SELECT id FROM w)
"""
