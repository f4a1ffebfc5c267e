"""Page flattening, typing and completeness checked against a plain-Python parse."""

from __future__ import annotations

import pytest

from snapsync.plans import feed_reports as feeds
from snapsync.plans import sync
from tests import brute
from tests.conftest import data_root, norm_rows, spark_rows

FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_entry_page_records_count(spark, folder):
    base = f"{data_root()}/{folder}"
    assert feeds.entry_page_records(spark, base).count() == len(brute.slots(base, "time_entries"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_issue_page_records_match(spark, folder):
    base = f"{data_root()}/{folder}"
    want = norm_rows([(o, f, p, d["id"], d["work_order_raw"], d["story_points_raw"])
                      for o, f, p, d in brute.slots(base, "issues")])
    got = spark_rows(feeds.issue_page_records(spark, base))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_time_entry_feed_matches(spark, folder):
    base = f"{data_root()}/{folder}"
    got = spark_rows(feeds.typed_time_entry_feed(spark, base))
    assert got == norm_rows(brute.typed_entries(base).values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_issue_feed_matches(spark, folder):
    base = f"{data_root()}/{folder}"
    assert spark_rows(feeds.typed_issue_feed(spark, base)) == norm_rows(brute.typed_issues(base).values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_user_feed_matches(spark, folder):
    base = f"{data_root()}/{folder}"
    assert spark_rows(feeds.typed_user_feed(spark, base)) == norm_rows(brute.typed_users(base).values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_completeness_matches(spark, folder):
    base = f"{data_root()}/{folder}"
    want = norm_rows([brute.completeness(base, f) for f in ["users", "issues", "time_entries"]])
    assert spark_rows(feeds.feed_completeness(spark, base)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_completeness_equals_batch(spark, folder):
    from snapsync.streaming.completeness_stream import stream_feed_completeness
    base = f"{data_root()}/{folder}"
    assert spark_rows(stream_feed_completeness(spark, base)) == spark_rows(feeds.feed_completeness(spark, base))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_and_changed_entries_partition_the_feed(spark, folder):
    base = f"{data_root()}/{folder}"
    counts = {r["entity"]: r for r in sync.sync_change_counts(spark, base).collect()}
    e = counts["time_entries"]
    assert e["new_rows"] == sync.new_time_entries(spark, base).count()
    assert e["changed_rows"] == sync.changed_time_entries(spark, base).count()
    assert e["feed_rows"] == feeds.typed_time_entry_feed(spark, base).count()


def test_rejects_name_first_bad_field(spark):
    base = f"{data_root()}/sf0.01"
    rej = feeds.feed_rejects(spark, base)
    bad = {r["raw_id"]: r["field"] for r in rej.where("reason = 'bad_value' and feed = 'time_entries'").collect()}
    assert bad and set(bad.values()) <= {"hours"} | {"issue_id", "user_id", "activity_id", "spent_on",
                                                     "created_on", "updated_on"}
    typed_ids = {r["id"] for r in feeds.typed_time_entry_feed(spark, base).select("id").collect()}
    assert not ({int(k) for k in bad} & typed_ids)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_feed_rejects_match(spark, folder):
    base = f"{data_root()}/{folder}"
    want = norm_rows([r for f in ["users", "issues", "time_entries"] for r in brute.rejects(base, f)])
    assert spark_rows(feeds.feed_rejects(spark, base)) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_repeated_feed_keys_match(spark, folder):
    base = f"{data_root()}/{folder}"
    want = norm_rows([r for f in ["users", "issues", "time_entries"] for r in brute.repeated_keys(base, f)])
    assert spark_rows(feeds.repeated_feed_keys(spark, base)) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_page_landing_status_match(spark, folder):
    base = f"{data_root()}/{folder}"
    want = norm_rows([r for f in ["users", "issues", "time_entries"] for r in brute.landing_status(base, f)])
    assert spark_rows(feeds.page_landing_status(spark, base)) == want


@pytest.mark.parametrize("folder", ["odd"])
def test_entry_and_user_records_match(spark, folder):
    base = f"{data_root()}/{folder}"
    cols = ["id", "issue_id", "user_id", "user_name", "activity_id", "activity_name", "hours", "comments",
            "spent_on", "created_on", "updated_on"]
    want = norm_rows([(o, f, p, *[d[c] for c in cols]) for o, f, p, d in brute.slots(base, "time_entries")])
    assert spark_rows(feeds.entry_page_records(spark, base)) == want
    ucols = ["id", "login", "firstname", "lastname", "mail"]
    want = norm_rows([(o, f, p, *[d[c] for c in ucols]) for o, f, p, d in brute.slots(base, "users")])
    assert spark_rows(feeds.user_page_records(spark, base)) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_posted_entry_drift_matches(spark, folder):
    from snapsync.plans import ledger_jobs as ledger
    from tests.conftest import duck
    base = f"{data_root()}/{folder}"
    feed = brute.typed_entries(base)
    con = duck(base)
    ledger_rows = {i: (h, d) for i, h, d in con.execute("SELECT id, hours, work_date FROM work_ledger").fetchall()}
    want = []
    for i, lid in con.execute("SELECT id, ledger_id FROM mirror_entries WHERE posted AND NOT retracted "
                              "AND NOT deleted AND ledger_id > 0").fetchall():
        if i not in feed or lid not in ledger_rows:
            continue
        fh, fd = feed[i][6], feed[i][8]
        lh, ld = ledger_rows[lid]
        changed = [n for n, a, b in [("hours", fh, lh), ("work_date", fd, ld)] if a != b]
        if changed:
            want.append((i, lid, changed, lh, fh, ld, fd))
    assert spark_rows(ledger.posted_entry_drift(spark, base)) == norm_rows(want)


ENTITY_COLUMNS = {
    "users": ("mirror_users", ["login", "firstname", "lastname", "mail"], brute.typed_users),
    "issues": ("mirror_issues", ["work_order_id", "story_points"], brute.typed_issues),
    "time_entries": ("mirror_entries", ["issue_id", "user_id", "user_name", "activity_id", "activity_name", "hours",
                                        "comments", "spent_on", "created_on", "updated_on"], brute.typed_entries),
}


def _mirror(base, table, cols):
    from tests.conftest import duck
    con = duck(base)
    sel = ", ".join(["id"] + [f"timezone('UTC', {c})" if c in ("created_on", "updated_on") else c for c in cols])
    return {r[0]: r for r in con.execute(f"SELECT {sel} FROM {table}").fetchall()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("entity", sorted(ENTITY_COLUMNS))
def test_new_and_changed_match(spark, folder, entity):
    base = f"{data_root()}/{folder}"
    table, cols, typed = ENTITY_COLUMNS[entity]
    feed = typed(base)
    mirror = _mirror(base, table, cols)
    new = [row for k, row in feed.items() if k not in mirror]
    changed = []
    for k, row in feed.items():
        if k in mirror:
            diff = [c for i, c in enumerate(cols) if row[i + 1] != mirror[k][i + 1]]
            if diff:
                changed.append((k, diff, *row[1:]))
    fn_new = {"users": sync.new_users, "issues": sync.new_issues, "time_entries": sync.new_time_entries}[entity]
    fn_changed = {"users": sync.changed_users, "issues": sync.changed_issues,
                  "time_entries": sync.changed_time_entries}[entity]
    assert spark_rows(fn_new(spark, base)) == norm_rows(new)
    assert spark_rows(fn_changed(spark, base)) == norm_rows(changed)


@pytest.mark.parametrize("folder", ["odd"])
def test_changed_column_counts_agree_with_changed_rows(spark, folder):
    base = f"{data_root()}/{folder}"
    from collections import Counter
    got = {(r["entity"], r["column_name"]): (r["rows"], r["share"])
           for r in sync.changed_column_counts(spark, base).collect()}
    want = {}
    for entity, fn in [("users", sync.changed_users), ("issues", sync.changed_issues),
                       ("time_entries", sync.changed_time_entries)]:
        rows = fn(spark, base).select("changed_columns").collect()
        counts = Counter(c for r in rows for c in r["changed_columns"])
        for c, n in counts.items():
            want[(entity, c)] = (n, n / len(rows))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("entity", sorted(ENTITY_COLUMNS))
def test_upserted_match(spark, folder, entity):
    base = f"{data_root()}/{folder}"
    table, cols, typed = ENTITY_COLUMNS[entity]
    state = {"users": ["employee_id"], "issues": [], "time_entries": ["deleted", "posted", "ledger_id", "retracted"]}
    defaults = {"employee_id": 0, "deleted": False, "posted": False, "ledger_id": 0, "retracted": False}
    feed = typed(base)
    mirror = _mirror(base, table, cols + state[entity])
    out = []
    for k in set(feed) | set(mirror):
        if k in feed:
            kept = mirror[k][len(cols) + 1:] if k in mirror else tuple(defaults[c] for c in state[entity])
            out.append((*feed[k], *kept))
        else:
            out.append(mirror[k])
    fn = {"users": sync.users_upserted, "issues": sync.issues_upserted,
          "time_entries": sync.time_entries_upserted}[entity]
    assert spark_rows(fn(spark, base)) == norm_rows(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_completeness_from_versions_equals_from_pages(spark, folder):
    from snapsync.operators import feeds as FD
    from snapsync.plans.inputs import Tables
    base = f"{data_root()}/{folder}"
    t = Tables(spark, base)
    summaries = {f: FD.landing_summary(t.parsed(f)) for f in t.feeds}
    versions = {f: FD.slot_groups(t.records(f), f) for f in t.feeds}
    assert spark_rows(FD.completeness_of(summaries, versions)) == spark_rows(feeds.feed_completeness(spark, base))
