"""Declared schemas of the state tables, page landings and raw XML records."""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_SIZE = 100

PAGES = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("mail", T.StringType()),
    T.StructField("employee_id", T.LongType()),
])

ISSUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("work_order_id", T.LongType()),
    T.StructField("story_points", T.DecimalType(18, 4)),
])

ENTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("issue_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("activity_name", T.StringType()),
    T.StructField("hours", T.DecimalType(18, 4)),
    T.StructField("comments", T.StringType()),
    T.StructField("spent_on", T.DateType()),
    T.StructField("created_on", T.TimestampType()),
    T.StructField("updated_on", T.TimestampType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("posted", T.BooleanType()),
    T.StructField("ledger_id", T.LongType()),
    T.StructField("retracted", T.BooleanType()),
])

STAFF = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("dismissed", T.BooleanType()),
])

LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("work_order_id", T.LongType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("hours", T.DecimalType(18, 4)),
    T.StructField("who", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("source_entry_id", T.LongType()),
])

WORK_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("planned_hours", T.LongType()),
    T.StructField("progress", T.StringType()),
])

# Columns a feed delivers; the rest of a mirror row is locally owned state.
USER_FEED_COLUMNS = ["login", "firstname", "lastname", "mail"]
ISSUE_FEED_COLUMNS = ["work_order_id", "story_points"]
ENTRY_FEED_COLUMNS = [
    "issue_id", "user_id", "user_name", "activity_id", "activity_name",
    "hours", "comments", "spent_on", "created_on", "updated_on",
]
USER_STATE_DEFAULTS = {"employee_id": 0}
ISSUE_STATE_DEFAULTS: dict = {}
ENTRY_STATE_DEFAULTS = {"deleted": False, "posted": False, "ledger_id": 0, "retracted": False}

STATE_TABLES = {
    "mirror_users": USERS,
    "mirror_issues": ISSUES,
    "mirror_entries": ENTRIES,
    "staff": STAFF,
    "work_ledger": LEDGER,
    "work_orders": WORK_ORDERS,
}
PAGE_TABLES = {"users": "user_pages", "issues": "issue_pages", "time_entries": "entry_pages"}
