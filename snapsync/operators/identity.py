"""Linking tracker accounts to staff by e-mail, and identity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.functions import normal_mail


def _active_by_mail(staff: DataFrame) -> DataFrame:
    return (staff.where(~F.col("dismissed"))
            .select(normal_mail(F.col("email")).alias("nmail"), "id")
            .where(F.col("nmail").isNotNull())
            .groupBy("nmail").agg(F.max("id").alias("staff_id")))


def link_candidates(staff: DataFrame, users: DataFrame) -> DataFrame:
    """Active staff whose normal e-mail belongs to an unlinked tracker user."""
    unlinked = (users.where(F.col("employee_id") == 0)
                .select(normal_mail(F.col("mail")).alias("match_mail"))
                .where(F.col("match_mail").isNotNull()))
    return (staff.where(~F.col("dismissed"))
            .select("id", "email", normal_mail(F.col("email")).alias("match_mail"))
            .where(F.col("match_mail").isNotNull())
            .join(unlinked, "match_mail", "left_semi")
            .select("id", "email", "match_mail"))


def link_identities(users: DataFrame, staff: DataFrame) -> DataFrame:
    """Store the highest matching active staff id on every unlinked user.

    Links are never changed once set.  The staff side is reduced to one row
    per address before the join, so the join is many-to-one.  Users that are
    linked or have no address join on their own id under a mark that no
    address has, so they don't meet in one task.
    """
    address = normal_mail(F.col("mail"))
    open_mail = F.when((F.col("employee_id") == 0) & address.isNotNull(), address)
    j = (users.withColumn("nmail", F.coalesce(open_mail, F.concat(F.lit(" "), F.col("id").cast("string"))))
         .join(_active_by_mail(staff), "nmail", "left"))
    return j.select(*[F.coalesce("staff_id", c).alias(c) if c == "employee_id" else F.col(c) for c in users.columns])


def links_made(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users whose employee link changes between two user snapshots."""
    b = before.select("id", F.col("employee_id").alias("__old"))
    return (after.join(b, "id", "left")
            .where(~F.col("employee_id").eqNullSafe(F.coalesce("__old", F.lit(0).cast("bigint"))))
            .select(F.col("id").alias("user_id"), "mail", "employee_id"))


def unmatched_staff(staff: DataFrame, users: DataFrame) -> DataFrame:
    """Active staff no tracker account links to, by e-mail or existing link."""
    # Most users may be unlinked (0), and many may share an address: each value is needed once.
    linked = users.where(F.col("employee_id") != 0).select(F.col("employee_id").alias("id")).distinct()
    mails = users.select(normal_mail(F.col("mail")).alias("nmail")).where(F.col("nmail").isNotNull()).distinct()
    s = (staff.where(~F.col("dismissed")).join(linked, "id", "left_anti")
         .withColumn("nmail", normal_mail(F.col("email"))))
    return (s.join(mails, "nmail", "left_anti")
            .select("id", "email", F.when(F.col("nmail").isNull(), F.lit("no_email"))
                    .otherwise(F.lit("no_account")).alias("reason")))


def shared_email_conflicts(staff: DataFrame, users: DataFrame) -> DataFrame:
    """Addresses held by two or more staff rows or two or more tracker users."""
    s = (staff.select(normal_mail(F.col("email")).alias("mail"), "id", "dismissed")
         .where(F.col("mail").isNotNull())
         .groupBy("mail").agg(F.array_sort(F.collect_list("id")).alias("staff_ids"),
                              F.count_if(~F.col("dismissed")).alias("active_staff"),
                              F.max(F.when(~F.col("dismissed"), F.col("id"))).alias("linked_to")))
    u = (users.select(normal_mail(F.col("mail")).alias("mail"), "id").where(F.col("mail").isNotNull())
         .groupBy("mail").agg(F.array_sort(F.collect_list("id")).alias("user_ids")))
    empty = F.array().cast("array<bigint>")
    return (s.join(u, "mail", "full_outer")
            .select("mail", F.coalesce("staff_ids", empty).alias("staff_ids"),
                    F.coalesce("active_staff", F.lit(0).cast("bigint")).alias("active_staff"),
                    F.coalesce("user_ids", empty).alias("user_ids"), "linked_to")
            .where((F.size("staff_ids") >= 2) | (F.size("user_ids") >= 2)))
