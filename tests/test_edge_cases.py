"""Hand-made landings and tables covering the decisions at the edges.

All page bodies, names and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.operators import feeds as FD
from snapsync.operators import identity as ID
from snapsync.operators import ledger as L
from snapsync.operators import merge as M
from snapsync.operators import planning as PL
from snapsync.sources import pages as P

T0 = dt.datetime(2024, 7, 1, 2, 0, 0)


def landings(spark, rows):
    return spark.createDataFrame(rows, schemas.PAGES)


def entry(i, hours="1.5", issue='<issue id="11"/>', comments="ok", extra=""):
    return (f"<time_entry><id>{i}</id>{issue}<user id=\"7\" name=\"Sam O'Neil\"/>"
            f"<activity id=\"2\" name=\"Review\"/><hours>{hours}</hours><comments>{comments}</comments>"
            f"<spent_on>2024-01-15</spent_on><created_on>2024-01-15T09:00:00Z</created_on>"
            f"<updated_on>2024-01-15T09:30:00Z</updated_on>{extra}</time_entry>")


def page(records, total):
    return f'<?xml version="1.0"?>\n<time_entries total_count="{total}">{"".join(records)}</time_entries>'


def test_text_kept_exactly_and_refs_default(spark):
    body = page([entry(1, comments="  Проверка &amp; fix\t"), entry(2, issue="", comments=""),
                 "<time_entry><id>3</id><comments/></time_entry>"], 3)
    recs = P.page_records(landings(spark, [(0, 3, T0, body)]), P.ENTRIES)
    typed = {r["id"]: r for r in FD.typed_entry_feed(recs).collect()}
    assert typed[1]["comments"] == "  Проверка & fix\t"
    assert typed[1]["user_name"] == "Sam O'Neil"
    assert typed[2]["issue_id"] == 0 and typed[2]["comments"] == ""
    assert typed[3]["user_id"] == 0 and typed[3]["hours"] is None and typed[3]["comments"] == ""


def test_a_reference_id_may_be_negative(spark):
    body = page([entry(1, issue='<issue id="-5"/>'), entry(2, issue='<issue id="5-"/>')], 2)
    typed = FD.typed_entry_feed(P.page_records(landings(spark, [(0, 2, T0, body)]), P.ENTRIES)).collect()
    assert [(r["id"], r["issue_id"]) for r in typed] == [(1, -5)]


def test_bad_hours_rejected_and_last_version_wins(spark):
    early = page([entry(5, hours="1"), entry(6, hours="2.50")], 2)
    late = page([entry(5, hours="abc"), entry(6, hours="3")], 2)
    rows = [(0, 2, T0, early), (0, 2, T0 + dt.timedelta(minutes=5), late)]
    recs = P.page_records(landings(spark, rows), P.ENTRIES)
    typed = {r["id"]: r for r in FD.typed_entry_feed(recs).collect()}
    assert 5 not in typed and typed[6]["hours"] == Decimal("3.0000")
    rej = FD.rejected_versions(FD.typed_entry_versions(recs), "time_entries").collect()
    assert [(r["raw_id"], r["field"]) for r in rej] == [("5", "hours")]


def test_malformed_landing_skipped_and_completeness(spark):
    good = page([entry(i) for i in range(1, 101)], 101)
    second = page([entry(101)], 101)
    truncated = second[:60]
    ls = landings(spark, [(0, 101, T0, good), (100, 101, T0, truncated)])
    parsed = P.parse_landings(ls, P.ENTRIES)
    row = FD.feed_completeness({"time_entries": parsed}, {"time_entries": ls}).first()
    assert (row["expected_pages"], row["landed_pages"], row["distinct_ids"], row["complete"]) == (2, 1, 100, False)
    ls2 = ls.unionByName(landings(spark, [(100, 101, T0 + dt.timedelta(minutes=1), second)]))
    row2 = FD.feed_completeness({"time_entries": P.parse_landings(ls2, P.ENTRIES)}, {"time_entries": ls2}).first()
    assert row2["complete"] is True


def test_page_counts_at_boundaries(spark):
    totals = spark.createDataFrame([(0,), (1,), (100,), (101,)], "total bigint")
    assert [r[0] for r in totals.select(FD.expected_pages(totals.total)).collect()] == [1, 1, 1, 2]


def test_issue_scope_and_points(spark):
    def issue(i, fields):
        cf = "".join(f'<custom_field id="{k}" name="x"><value>{v}</value></custom_field>' if v is not None
                     else f'<custom_field id="{k}" name="x"><value/></custom_field>' for k, v in fields)
        return f"<issue><id>{i}</id><custom_fields>{cf}</custom_fields></issue>"
    body = ("<issues total_count=\"6\">" + issue(1, [("9", None), ("5", "10")]) + issue(2, [("5", "WO-12")])
            + issue(3, [("5", "-1")]) + issue(4, [("5", "4"), ("5", "9"), ("9", "?")])
            + issue(5, [("9", "0.3125"), ("5", "0")]) + issue(6, [("9", "2")]) + "</issues>")
    recs = P.page_records(landings(spark, [(0, 6, T0, body)]), P.ISSUES)
    typed = {r["id"]: (r["work_order_id"], r["story_points"]) for r in FD.typed_issue_feed(recs).collect()}
    assert typed == {1: (10, Decimal("0.0000")), 5: (0, Decimal("0.3125"))}
    rej = FD.rejected_versions(FD.typed_issue_versions(recs), "issues").collect()
    assert [(r["raw_id"], r["field"]) for r in rej] == [("4", "story_points")]


def test_upsert_keeps_state_and_feed_null_overwrites(spark):
    mirror = spark.createDataFrame([(1, 11, 7, "a", 2, "r", Decimal("1"), "c", dt.date(2024, 1, 1), T0, T0,
                                     False, True, 42, False)], schemas.ENTRIES)
    feed = spark.createDataFrame([(1, 11, 7, "a", 2, "r", None, "c2", dt.date(2024, 1, 1), T0, T0),
                                  (2, 0, 7, "", 2, "r", Decimal("2"), "", None, None, None)],
                                 "id bigint, issue_id bigint, user_id bigint, user_name string, activity_id bigint,"
                                 " activity_name string, hours decimal(18,4), comments string, spent_on date,"
                                 " created_on timestamp, updated_on timestamp")
    up = {r["id"]: r for r in M.upsert(mirror, feed, schemas.ENTRY_FEED_COLUMNS,
                                       schemas.ENTRY_STATE_DEFAULTS).collect()}
    assert up[1]["hours"] is None and up[1]["posted"] is True and up[1]["ledger_id"] == 42
    assert (up[2]["deleted"], up[2]["posted"], up[2]["ledger_id"], up[2]["retracted"]) == (False, False, 0, False)
    changed = M.changed_rows(feed, mirror, schemas.ENTRY_FEED_COLUMNS).collect()
    assert changed[0]["changed_columns"] == ["hours", "comments"]


def test_soft_delete_is_permanent(spark):
    m = spark.createDataFrame([(1, True), (2, False), (3, False)], "id bigint, deleted boolean")
    present = spark.createDataFrame([(1,), (3,)], "id bigint")
    got = {r["id"]: r["deleted"] for r in M.soft_delete(m, present).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_shared_email_links_highest_active(spark):
    users = spark.createDataFrame([(1, "l", "f", "l", " Shared@Example.org ", 0), (2, "l", "f", "l", "", 0),
                                   (3, "l", "f", "l", "shared@example.org", 99)], schemas.USERS)
    staff = spark.createDataFrame([(5, "shared@example.org", "five", False), (8, "SHARED@example.org", "eight", False),
                                   (9, "shared@example.org", "nine", True)], schemas.STAFF)
    linked = {r["id"]: r["employee_id"] for r in ID.link_identities(users, staff).collect()}
    assert linked == {1: 8, 2: 0, 3: 99}


def test_retry_repairs_flag_without_new_row(spark):
    entries = spark.createDataFrame([(21, 11, 7, "u", 2, "r", Decimal("1"), "c", dt.date(2024, 1, 1), T0, T0,
                                      False, False, 0, False)], schemas.ENTRIES)
    ledger = spark.createDataFrame([(500, 1, dt.date(2024, 1, 1), Decimal("1"), "who", "c x", 21)], schemas.LEDGER)
    issues = spark.createDataFrame([(11, 1, Decimal("1"))], schemas.ISSUES)
    users = spark.createDataFrame([(7, "l", "f", "l", "m", 0)], schemas.USERS)
    staff = spark.createDataFrame([], schemas.STAFF)
    enriched = L.enrich_entries(entries, users, staff, issues)
    assert enriched.first()["who"] is None
    assert L.new_ledger_rows(enriched, ledger, 1000).count() == 0
    r = L.mark_posted(entries, ledger).first()
    assert r["posted"] is True and r["ledger_id"] == 500


def test_rounding_ties_and_zero_total(spark):
    issues = spark.createDataFrame([(1, 1, Decimal("0.3125")), (2, 2, Decimal("0.4375")), (3, 3, Decimal("0"))],
                                   schemas.ISSUES)
    orders = spark.createDataFrame([(1, None, None), (2, 3, "old"), (3, 16, "x")], schemas.WORK_ORDERS)
    drift = PL.plan_drift(orders, PL.planned_hours_rollup(issues))
    assert {(r[0], r[1], r[2]) for r in drift.collect()} == {(1, 0, 2), (2, 3, 4)}
    after = {r["id"]: r for r in PL.apply_planned_hours(orders, drift, "2024-02-01").collect()}
    assert after[1]["progress"] == "01.02.2024 Planned hours updated. Was 0 now 2\n\r"
    assert after[2]["progress"].endswith("\n\rold") and after[3]["planned_hours"] == 16
    assert PL.plan_drift(PL.apply_planned_hours(orders, drift, "2024-02-01"),
                         PL.planned_hours_rollup(issues)).count() == 0


def test_unusual_hours_are_flagged(spark):
    from snapsync.operators.reports import entry_hours_anomalies
    rows = [(i, 11, 7, "u", 2, "r", Decimal("1.0") + Decimal(i % 3) / 4, "c", dt.date(2024, 1, 1), T0, T0,
             False, False, 0, False) for i in range(1, 21)]
    rows.append((99, 11, 7, "u", 2, "r", Decimal("12"), "c", dt.date(2024, 1, 2), T0, T0, False, False, 0, False))
    rows.append((98, 11, 8, "v", 2, "r", Decimal("12"), "c", dt.date(2024, 1, 2), T0, T0, False, False, 0, False))
    entries = spark.createDataFrame(rows, schemas.ENTRIES)
    flagged = {r["id"] for r in entry_hours_anomalies(entries).collect()}
    assert flagged == {99}


def test_an_older_ledger_row_without_a_source_belongs_to_the_entry_that_names_it(spark):
    def posted(i, ledger_id, hours):
        return (i, 11, 7, "u", 2, "r", hours, "c", dt.date(2024, 1, 1), T0, T0, False, True, ledger_id, False)
    entries = spark.createDataFrame([posted(1, 500, Decimal("1")), posted(2, 501, None), posted(3, 502, Decimal("1"))], schemas.ENTRIES)
    ledger = spark.createDataFrame([(i, 1, dt.date(2024, 1, 1), Decimal("1"), "who", "c", None) for i in (500, 501, 900)],
                                   schemas.LEDGER)
    found = {tuple(r) for r in L.ledger_reconciliation(entries, ledger).collect()}
    assert found == {(2, "hours_differ", 0), (3, "missing_row", 0)}
