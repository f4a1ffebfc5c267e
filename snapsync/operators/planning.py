"""Story points to planned hours per work order, with an audit trail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.functions import audit_note

HOURS_PER_POINT = 8


def planned_hours_rollup(issues: DataFrame, hours_per_point: int = HOURS_PER_POINT) -> DataFrame:
    """Exact story-point sum times the hours per point, per work order (0 included)."""
    return issues.groupBy("work_order_id").agg(
        (F.sum("story_points") * F.lit(hours_per_point)).cast("decimal(38,4)").alias("hours"))


def plan_drift(work_orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Work orders whose plan differs from the rounded (half to even) rolled-up hours.

    A total of 0 never resets a plan; a NULL plan counts as 0.  Comparing and
    storing the same rounded value means a second run finds nothing.
    """
    new = F.bround(F.col("hours"), 0).cast("bigint")
    old = F.coalesce(F.col("planned_hours"), F.lit(0).cast("bigint"))
    return (rollup.join(work_orders, rollup["work_order_id"] == work_orders["id"])
            .where((F.col("hours") > 0) & (new != old))
            .select(F.col("id").alias("work_order_id"), old.alias("old_hours"), new.alias("new_hours")))


def plan_audit_notes(drift: DataFrame, work_orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """New progress text of each drifted order: dated line, then the previous text."""
    prev = work_orders.select(F.col("id").alias("work_order_id"), "progress")
    return (drift.join(prev, "work_order_id", "left")
            .select("work_order_id", audit_note(as_of, F.col("old_hours"), F.col("new_hours"),
                                                F.col("progress")).alias("note")))


def apply_planned_hours(work_orders: DataFrame, drift: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Work orders with the new plan and audit note on drifted orders, others unchanged."""
    d = drift.select("work_order_id", "old_hours", "new_hours").withColumnRenamed("work_order_id", "id")
    note = audit_note(as_of, F.col("old_hours"), F.col("new_hours"), F.col("progress"))
    hit = F.col("new_hours").isNotNull()
    return (work_orders.join(d, "id", "left")
            .select("id", F.when(hit, F.col("new_hours")).otherwise(F.col("planned_hours")).alias("planned_hours"),
                    F.when(hit, note).otherwise(F.col("progress")).alias("progress")))


def plan_vs_booked_hours(work_orders: DataFrame, rollup: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored plan, the plan implied by points, and hours booked, per work order."""
    booked = ledger.groupBy("work_order_id").agg(F.sum("hours").alias("booked_hours"))
    r = rollup.select(F.col("work_order_id").alias("id"), F.col("hours").alias("point_hours"))
    b = booked.select(F.col("work_order_id").alias("id"), "booked_hours")
    zero38 = F.lit(0).cast("decimal(38,4)")
    zero28 = F.lit(0).cast("decimal(28,4)")
    ph = F.col("planned_hours")
    return (work_orders.join(r, "id", "left").join(b, "id", "left")
            .select("id", "planned_hours",
                    F.coalesce("point_hours", zero38).cast("decimal(38,4)").alias("point_hours"),
                    F.coalesce("booked_hours", zero28).cast("decimal(28,4)").alias("booked_hours"))
            .withColumn("burn", F.when(ph.isNotNull() & (ph != 0),
                                       F.col("booked_hours").cast("double") / ph.cast("double"))))


def hours_per_point_fit(issues: DataFrame, ledger: DataFrame) -> DataFrame:
    """Least-squares line through the origin, booked = k * points, over work orders.

    The deviations are summed in a second pass over the per-order rows, since
    the difference of large sums would lose them.  Equal bookings have no
    variance to explain, so ``r2`` is NULL then.
    """
    pts = (issues.where(F.col("work_order_id") != 0).groupBy("work_order_id")
           .agg(F.sum("story_points").cast("double").alias("p")))
    bkd = (ledger.where(F.col("work_order_id") != 0).groupBy("work_order_id")
           .agg(F.sum("hours").cast("double").alias("b")))
    rows = pts.join(bkd, "work_order_id").where((F.col("p") > 0) & (F.col("b") > 0))
    k = rows.select(F.sum(F.col("p") * F.col("b")) / F.sum(F.col("p") * F.col("p"))).scalar()
    missed, spread = F.col("b") - k * F.col("p"), F.col("b") - rows.select(F.avg("b")).scalar()
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(missed * missed).alias("res"), F.sum(spread * spread).alias("tot"))
    return s.select(k.alias("k"), "n", F.when(F.col("n") >= 2, 1 - F.try_divide("res", "tot")).alias("r2"))
