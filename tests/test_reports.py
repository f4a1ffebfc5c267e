"""Graph and approximate reports checked against exact plain-Python results."""

from __future__ import annotations

import bisect
import collections

from snapsync.plans import identity_jobs as identity
from snapsync.plans import report_jobs as reports
from tests.conftest import data_root, duck


def _norm(m):
    if m is None:
        return None
    m = m.strip(" \t\n\r\f\v").lower()
    return m or None


def test_identity_clusters_match_union_find(spark):
    base = f"{data_root()}/odd"
    con = duck(base)
    users = con.execute("SELECT id, mail, employee_id FROM mirror_users").fetchall()
    staff = con.execute("SELECT id, email FROM staff").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    staff_ids = {s for s, _ in staff}
    both = {_norm(m) for _, m, _ in users} & {_norm(m) for _, m in staff}
    for uid, mail, emp in users:
        find(("user", uid))
        if _norm(mail) and _norm(mail) in both:
            union(("user", uid), ("mail", _norm(mail)))
        if emp and emp in staff_ids:
            union(("user", uid), ("staff", emp))
    for sid, mail in staff:
        find(("staff", sid))
        if _norm(mail) and _norm(mail) in both:
            union(("staff", sid), ("mail", _norm(mail)))
    comps = collections.defaultdict(list)
    for node in list(parent):
        if node[0] != "mail":
            comps[find(node)].append(node)
    want = {}
    for members in comps.values():
        us = sorted(i for k, i in members if k == "user")
        key = f"u{us[0]}" if us else f"s{min(i for k, i in members)}"
        for k, i in members:
            want[(k, i)] = (key, len(members))
    got = {(r["kind"], r["id"]): (r["cluster_key"], r["size"])
           for r in identity.identity_clusters(spark, base).collect()}
    assert got == want


def test_authors_estimate_within_five_percent(spark):
    base = f"{data_root()}/sf0.01"
    exact = dict(duck(base).execute("SELECT work_order_id, count(DISTINCT who) FROM work_ledger GROUP BY 1").fetchall())
    for r in reports.approx_authors_per_work_order(spark, base).collect():
        e = exact[r["work_order_id"]]
        assert (r["authors_estimate"] == 0) if e == 0 else abs(r["authors_estimate"] - e) <= 0.05 * e


def test_quantiles_have_rank_within_one_percent(spark):
    base = f"{data_root()}/sf0.01"
    rows = duck(base).execute("SELECT activity_id, CAST(hours AS DOUBLE) FROM mirror_entries "
                              "WHERE NOT deleted AND hours IS NOT NULL").fetchall()
    groups = collections.defaultdict(list)
    for a, h in rows:
        groups[a].append(h)
    for r in reports.entry_hours_quantiles(spark, base).collect():
        vals = sorted(groups[r["activity_id"]])
        assert r["entries"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            frac = bisect.bisect_right(vals, r[col]) / len(vals)
            assert r[col] in vals and abs(frac - q) <= 0.01 or frac >= q and bisect.bisect_left(vals, r[col]) / len(vals) < q


def test_feed_key_estimate_within_two_percent(spark):
    from snapsync.plans import feed_reports as feeds
    for folder in ["sf0.01", "sf0.1"]:
        base = f"{data_root()}/{folder}"
        exact = {r["feed"]: (r["distinct_ids"], r["total_count"]) for r in feeds.feed_completeness(spark, base).collect()}
        for r in feeds.approx_feed_key_count(spark, base).collect():
            ids, total = exact[r["feed"]]
            assert abs(r["ids_estimate"] - ids) <= 0.02 * ids
            assert r["total_count"] == total
