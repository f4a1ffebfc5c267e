"""Analytics and validation reports over the mirrors and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.operators.joins import hot_keys, split_hot_join

DEC28 = "decimal(28,4)"


def _live(entries: DataFrame) -> DataFrame:
    return entries.where(~F.col("deleted"))


def activity_hours_share(entries: DataFrame) -> DataFrame:
    """Exact hours and entry count per activity, and its share of all hours.

    The grand total is a scalar subquery over the per-activity rows (one row
    per activity), so no row-level data crosses a single task.
    """
    per = (_live(entries).where(F.col("hours").isNotNull()).groupBy("activity_id")
           .agg(F.min("activity_name").alias("activity_name"), F.sum("hours").cast(DEC28).alias("hours"),
                F.count(F.lit(1)).alias("entries")))
    total = per.select(F.sum("hours").cast("double")).scalar()
    return per.select("activity_id", "activity_name", "hours", "entries",
                      F.try_divide(F.col("hours").cast("double"), total).alias("share"))


def approx_authors_per_work_order(ledger: DataFrame) -> DataFrame:
    """Distinct authors per work order, counted over 64-bit hashes of the names.

    A HyperLogLog sketch collides too often on small groups (a dozen names)
    to stay within a few percent everywhere, so the estimate counts distinct
    name hashes instead: Spark deduplicates (work order, hash) pairs map-side
    and shuffles them by the pair, so even the overhead order with a third of
    all rows spreads over many tasks.  Only hash collisions (about 2^-64 per
    pair) make it inexact.  Exact row counts come along.
    """
    name_hash = F.when(F.col("who").isNotNull(), F.xxhash64("who"))
    return ledger.groupBy("work_order_id").agg(
        F.count_distinct(name_hash).cast("double").alias("authors_estimate"),
        F.count(F.lit(1)).alias("rows"))


def entry_hours_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of entry hours per activity (mergeable sketches)."""
    q = F.percentile_approx(F.col("hours").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (_live(entries).where(F.col("hours").isNotNull()).groupBy("activity_id")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("activity_id", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def entry_hours_anomalies(entries: DataFrame, threshold: float = 3.5, min_entries: int = 8,
                          accuracy: int = 10000) -> DataFrame:
    """Entries whose hours sit far from their author's usual hours for the activity.

    Robust z-score per (user, activity): distance from the group median in
    units of 1.4826 x median absolute deviation (falling back to 1.2533 x mean
    absolute deviation when the MAD is 0).  Medians come from mergeable
    percentile sketches, so a service account with millions of entries is
    reduced map-side like any other group, and its entries join a broadcast
    of their few group rows.
    """
    group = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("activity_id").cast("string"))
    live = (_live(entries).where(F.col("hours").isNotNull())
            .withColumn("h", F.col("hours").cast("double")).withColumn("grp", group))
    hot = hot_keys(live, "grp")
    med = live.groupBy("grp").agg(F.percentile_approx("h", 0.5, accuracy).alias("median_hours"),
                                  F.count(F.lit(1)).alias("group_entries"))
    dev = split_hot_join(live, med, "grp", hot=hot).withColumn("dev", F.abs(F.col("h") - F.col("median_hours")))
    spread = dev.groupBy("grp").agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad"),
                                    F.avg("dev").alias("mean_dev"))
    scale = F.when(F.col("mad") > 0, 1.4826 * F.col("mad")).when(F.col("mean_dev") > 0, 1.2533 * F.col("mean_dev"))
    scored = split_hot_join(dev, spread, "grp", hot=hot).withColumn("scale", scale).withColumn("score", F.col("dev") / F.col("scale"))
    return (scored.where((F.col("group_entries") >= min_entries) & (F.col("score") > threshold))
            .select("id", "user_id", "activity_id", "hours", "spent_on", "median_hours", "scale", "score",
                    "group_entries"))


def ledger_hours_by_work_order_month(ledger: DataFrame) -> DataFrame:
    """Exact booked hours, rows and tracker-posted rows per work order and month."""
    return (ledger.groupBy("work_order_id", F.trunc("work_date", "month").alias("month"))
            .agg(F.sum("hours").cast(DEC28).alias("hours"), F.count(F.lit(1)).alias("rows"),
                 F.count("source_entry_id").alias("from_tracker")))


def weekly_hours_per_user(entries: DataFrame) -> DataFrame:
    """Hours per tracker user per ISO week (Monday start)."""
    return (_live(entries).where(F.col("spent_on").isNotNull())
            .groupBy("user_id", F.date_trunc("week", "spent_on").cast("date").alias("week_start"))
            .agg(F.coalesce(F.sum("hours"), F.lit(0)).cast(DEC28).alias("hours"),
                 F.count(F.lit(1)).alias("entries")))


def late_logged_entries(entries: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Live entries created more than ``max_lag_days`` after the day they record."""
    lag = F.datediff(F.to_date(F.col("created_on")), F.col("spent_on"))
    return (_live(entries).where(F.col("spent_on").isNotNull() & F.col("created_on").isNotNull())
            .withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > max_lag_days)
            .select("id", "user_id", "spent_on", "created_on", "lag_days"))


def top_issues_by_hours(entries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` issues with the most logged hours (a top-k report).

    Per-issue sums are partial-aggregated map-side, then a window ranks only
    the per-issue totals.
    """
    per = (_live(entries).where((F.col("issue_id") != 0) & F.col("hours").isNotNull())
           .groupBy("issue_id").agg(F.sum("hours").cast(DEC28).alias("hours"),
                                    F.count(F.lit(1)).alias("entries")))
    top = per.orderBy(F.desc("hours"), F.asc("issue_id")).limit(n)
    w = Window.orderBy(F.desc("hours"), F.asc("issue_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "issue_id", "hours", "entries")


def unlinked_user_hours(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Hours of live entries whose author is unknown or not linked to staff."""
    u = users.select(F.col("id").alias("user_id"), "employee_id", F.lit(True).alias("known"))
    rows = (split_hot_join(_live(entries), u, "user_id", "left")
            .where(F.col("known").isNull() | (F.col("employee_id") == 0)))
    return rows.groupBy("user_id").agg(
        F.coalesce(F.first("known"), F.lit(False)).alias("known"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours").cast(DEC28).alias("hours"),
        F.coalesce(F.sum(F.when(F.col("posted"), F.col("hours"))), F.lit(0)).cast(DEC28).alias("posted_hours"))


def orphan_entry_references(entries: DataFrame, users: DataFrame, issues: DataFrame) -> DataFrame:
    """Entries referencing users or issues the mirrors do not hold (issue 0 means none)."""
    bad_user = (split_hot_join(entries, users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
                .select("id", F.lit("unknown_user").alias("problem"), F.col("user_id").alias("ref_id"), "deleted"))
    bad_issue = (split_hot_join(entries.where(F.col("issue_id") != 0), issues.select(F.col("id").alias("issue_id")),
                                "issue_id", "left_anti")
                 .select("id", F.lit("unknown_issue").alias("problem"), F.col("issue_id").alias("ref_id"), "deleted"))
    return bad_user.unionByName(bad_issue)


def timesheet_gaps(staff: DataFrame, users: DataFrame, entries: DataFrame) -> DataFrame:
    """Runs of weeks in which an active employee logged nothing.

    An employee's weeks run from the first with an entry, by any of their
    accounts, to the last in which anyone logged time.  Employees who never
    logged anything get one row without a start.  Entries are reduced to one row
    per account and week before they are joined, so busy accounts don't matter.
    """
    week = F.date_trunc("week", "spent_on").cast("date")
    logged = _live(entries).where(F.col("spent_on").isNotNull()).select("user_id", week.alias("week")).distinct()
    accounts = users.where(F.col("employee_id") != 0).select(F.col("id").alias("user_id"), "employee_id")
    employees = (staff.where(~F.col("dismissed")).select(F.col("id").alias("employee_id"), "user_name")
                 .join(accounts.select("employee_id"), "employee_id", "left_semi"))
    weeks = accounts.join(logged, "user_id").select("employee_id", "week").distinct()
    end = logged.agg(F.date_add(F.max("week"), 7).alias("end"))
    following = F.lead("week").over(Window.partitionBy("employee_id").orderBy("week"))
    gaps = (weeks.withColumn("next", following).join(F.broadcast(end))
            .select("employee_id", F.date_add("week", 7).alias("gap_start"),
                    (F.datediff(F.coalesce("next", "end"), "week") / 7 - 1).cast("bigint").alias("weeks")))
    never = employees.join(weeks, "employee_id", "left_anti").select(
        "employee_id", "user_name", F.lit(None).cast("date").alias("gap_start"), F.lit(None).cast("bigint").alias("weeks"))
    return (employees.join(gaps.where("weeks > 0"), "employee_id")
            .select("employee_id", "user_name", "gap_start", "weeks").unionByName(never))
