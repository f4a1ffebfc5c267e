"""Linking tracker accounts to staff, and identity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync.operators import graph as G
from snapsync.operators import identity as ID
from snapsync.plans.inputs import Tables
from snapsync.session import fresh_folder
from snapsync.sources.sinks import RunFolder


def link_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Active staff whose address belongs to a tracker user not yet linked."""
    t = Tables(spark, base)
    return ID.link_candidates(t.table("staff"), t.table("mirror_users"))


def users_linked(spark: SparkSession, base: str) -> DataFrame:
    """The user mirror with unlinked users linked to the highest matching active staff id."""
    t = Tables(spark, base)
    return ID.link_identities(t.table("mirror_users"), t.table("staff"))


def link_users_to_staff(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the linked user mirror and report the links made."""
    t = Tables(spark, base)
    run = RunFolder(spark, out or fresh_folder(spark, "link_users"))
    users = t.table("mirror_users")
    linked = run.write("mirror_users", ID.link_identities(users, t.table("staff")))
    run.commit({"tables": ["mirror_users"]})
    return ID.links_made(users, linked)


def unmatched_staff(spark: SparkSession, base: str) -> DataFrame:
    """Active staff no tracker account links to, with 'no_email' or 'no_account'."""
    t = Tables(spark, base)
    return ID.unmatched_staff(t.table("staff"), t.table("mirror_users"))


def shared_email_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Addresses shared by several staff rows or users, where linking is ambiguous."""
    t = Tables(spark, base)
    return ID.shared_email_conflicts(t.table("staff"), t.table("mirror_users"))


def identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and staff rows grouped as connected components of addresses and links."""
    t = Tables(spark, base)
    return G.identity_clusters(spark, t.table("mirror_users"), t.table("staff"))


# Independent SQL (DuckDB) stating what the queries above return; the normal
# form of an address is the trimmed, lower-cased text.

LINK_CANDIDATES_SQL = r"""
WITH um AS (SELECT DISTINCT lower(regexp_replace(mail, '^\s+|\s+$', '', 'g')) AS m
            FROM mirror_users WHERE employee_id = 0)
SELECT id, email, match_mail FROM (
  SELECT id, email, dismissed, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS match_mail FROM staff) s
WHERE NOT dismissed AND match_mail <> '' AND match_mail IN (SELECT m FROM um)
"""

USERS_LINKED_SQL = r"""
WITH a AS (
  SELECT nm, max(id) AS sid FROM (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS nm, id FROM staff WHERE NOT dismissed) x
  WHERE nm <> '' GROUP BY nm)
SELECT u.id, u.login, u.firstname, u.lastname, u.mail,
       CASE WHEN u.employee_id = 0 AND a.sid IS NOT NULL THEN a.sid ELSE u.employee_id END AS employee_id
FROM mirror_users u LEFT JOIN a ON a.nm = lower(regexp_replace(u.mail, '^\s+|\s+$', '', 'g'))
"""

UNMATCHED_STAFF_SQL = r"""
SELECT s.id, s.email, CASE WHEN s.nm IS NULL OR s.nm = '' THEN 'no_email' ELSE 'no_account' END AS reason
FROM (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS nm FROM staff) s
WHERE NOT s.dismissed
  AND NOT EXISTS (SELECT 1 FROM mirror_users u WHERE u.employee_id = s.id)
  AND (s.nm IS NULL OR s.nm = '' OR NOT EXISTS (
       SELECT 1 FROM mirror_users u WHERE lower(regexp_replace(u.mail, '^\s+|\s+$', '', 'g')) = s.nm))
"""

SHARED_EMAIL_CONFLICTS_SQL = r"""
WITH sn AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS nm, id, dismissed FROM staff),
un AS (SELECT lower(regexp_replace(mail, '^\s+|\s+$', '', 'g')) AS nm, id FROM mirror_users),
s AS (SELECT nm AS mail, list_sort(list(id)) AS staff_ids, count(*) FILTER (WHERE NOT dismissed) AS active_staff,
             max(id) FILTER (WHERE NOT dismissed) AS linked_to
      FROM sn WHERE nm IS NOT NULL AND nm <> '' GROUP BY nm),
u AS (SELECT nm AS mail, list_sort(list(id)) AS user_ids FROM un WHERE nm IS NOT NULL AND nm <> '' GROUP BY nm)
SELECT coalesce(s.mail, u.mail) AS mail, coalesce(s.staff_ids, []::BIGINT[]) AS staff_ids,
       coalesce(s.active_staff, 0) AS active_staff, coalesce(u.user_ids, []::BIGINT[]) AS user_ids, s.linked_to
FROM s FULL JOIN u ON s.mail = u.mail
WHERE len(coalesce(s.staff_ids, []::BIGINT[])) >= 2 OR len(coalesce(u.user_ids, []::BIGINT[])) >= 2
"""
