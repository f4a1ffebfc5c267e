"""Re-planning work orders from story points, and plan reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from snapsync.operators import planning as PL
from snapsync.plans.inputs import Tables
from snapsync.session import fresh_folder
from snapsync.sources.sinks import RunFolder

log = logging.getLogger(__name__)

# Date the audit notes carry for the bundled tables (the feeds were fetched then).
DEFAULT_AS_OF = dt.date(2024, 7, 1)


def _drift(t: Tables) -> DataFrame:
    return PL.plan_drift(t.table("work_orders"), PL.planned_hours_rollup(t.table("mirror_issues")))


def planned_hours_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Story points times eight hours, per work order, over all mirrored issues."""
    return PL.planned_hours_rollup(Tables(spark, base).table("mirror_issues"))


def plan_drift(spark: SparkSession, base: str) -> DataFrame:
    """Work orders whose plan differs from the rounded rolled-up hours."""
    return _drift(Tables(spark, base))


def plan_audit_notes(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The new progress text of each drifted work order, dated note first."""
    t = Tables(spark, base)
    return PL.plan_audit_notes(_drift(t), t.table("work_orders"), as_of)


def work_orders_replanned(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Work orders with new plan and audit note where drifted, others unchanged."""
    t = Tables(spark, base)
    return PL.apply_planned_hours(t.table("work_orders"), _drift(t), as_of)


def update_planned_hours(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                         out: str | None = None) -> DataFrame:
    """Write the re-planned work orders snapshot and report how many changed."""
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "update_planned_hours"))
    drift = run.write("plan_drift", _drift(t))
    replanned = drift.count()
    result = run.write("work_orders", PL.apply_planned_hours(t.table("work_orders"), drift, as_of))
    run.commit({"tables": ["work_orders"], "orders_replanned": replanned})
    log.info("re-planned %d work orders", replanned)
    return result


def plan_vs_booked_hours(spark: SparkSession, base: str) -> DataFrame:
    """Stored plan, plan implied by points, and booked hours per work order."""
    t = Tables(spark, base)
    return PL.plan_vs_booked_hours(t.table("work_orders"), PL.planned_hours_rollup(t.table("mirror_issues")),
                                   t.table("work_ledger"))


def hours_per_point_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares hours per story point over work orders, to check the fixed factor."""
    t = Tables(spark, base)
    return PL.hours_per_point_fit(t.table("mirror_issues"), t.table("work_ledger"))


# Independent SQL (DuckDB) for the planning queries, with as_of 2024-07-01 and
# eight hours per point.

PLANNED_HOURS_ROLLUP_SQL = """
SELECT work_order_id, CAST(sum(story_points) * 8 AS DECIMAL(38,4)) AS hours
FROM mirror_issues GROUP BY work_order_id
"""

PLAN_DRIFT_SQL = f"""
SELECT w.id AS work_order_id, coalesce(w.planned_hours, 0) AS old_hours,
       CAST(round_even(r.hours, 0) AS BIGINT) AS new_hours
FROM work_orders w JOIN ({PLANNED_HOURS_ROLLUP_SQL}) r ON w.id = r.work_order_id
WHERE r.hours > 0 AND round_even(r.hours, 0) <> coalesce(w.planned_hours, 0)
"""

PLAN_AUDIT_NOTES_SQL = f"""
SELECT d.work_order_id,
       strftime(DATE '2024-07-01', '%d.%m.%Y') || ' Planned hours updated. Was ' || CAST(d.old_hours AS VARCHAR)
       || ' now ' || CAST(d.new_hours AS VARCHAR) || chr(10) || chr(13) || coalesce(w.progress, '') AS note
FROM ({PLAN_DRIFT_SQL}) d JOIN work_orders w ON w.id = d.work_order_id
"""

WORK_ORDERS_REPLANNED_SQL = f"""
SELECT w.id, CASE WHEN n.work_order_id IS NULL THEN w.planned_hours ELSE d.new_hours END AS planned_hours,
       CASE WHEN n.work_order_id IS NULL THEN w.progress ELSE n.note END AS progress
FROM work_orders w
LEFT JOIN ({PLAN_DRIFT_SQL}) d ON d.work_order_id = w.id
LEFT JOIN ({PLAN_AUDIT_NOTES_SQL}) n ON n.work_order_id = w.id
"""

PLAN_VS_BOOKED_HOURS_SQL = f"""
SELECT w.id, w.planned_hours, CAST(coalesce(r.hours, 0) AS DECIMAL(38,4)) AS point_hours,
       CAST(coalesce(b.booked, 0) AS DECIMAL(28,4)) AS booked_hours,
       CASE WHEN w.planned_hours IS NULL OR w.planned_hours = 0 THEN NULL
            ELSE CAST(coalesce(b.booked, 0) AS DOUBLE) / w.planned_hours END AS burn
FROM work_orders w
LEFT JOIN ({PLANNED_HOURS_ROLLUP_SQL}) r ON r.work_order_id = w.id
LEFT JOIN (SELECT work_order_id, sum(hours) AS booked FROM work_ledger GROUP BY work_order_id) b
  ON b.work_order_id = w.id
"""

HOURS_PER_POINT_FIT_SQL = """
WITH p AS (SELECT work_order_id, CAST(sum(story_points) AS DOUBLE) AS p FROM mirror_issues
           WHERE work_order_id <> 0 GROUP BY work_order_id),
b AS (SELECT work_order_id, CAST(sum(hours) AS DOUBLE) AS b FROM work_ledger
      WHERE work_order_id <> 0 GROUP BY work_order_id),
x AS (SELECT p, b FROM p JOIN b ON p.work_order_id = b.work_order_id WHERE p > 0 AND b > 0),
k AS (SELECT sum(p * b) / sum(p * p) AS k, count(*) AS n, avg(b) AS mb FROM x)
SELECT k.k, k.n,
       CASE WHEN k.n >= 2 THEN 1 - (SELECT sum((b - k.k * p) * (b - k.k * p)) FROM x)
                                 / (SELECT sum((b - k.mb) * (b - k.mb)) FROM x) END AS r2
FROM k
"""
