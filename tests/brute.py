"""Plain-Python restatement of page flattening and feed typing, for checks.

It reads the landing tables with DuckDB and parses every body with the
standard-library XML parser, one record at a time: slow, but independent of
the Spark implementation it checks.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import duckdb

DIGITS = re.compile(r"^[0-9]+")
INTEGER = re.compile(r"^-?[0-9]+")
DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")
INSTANT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")
TAGS = {"users": ("user_pages", "user"), "issues": ("issue_pages", "issue"),
        "time_entries": ("entry_pages", "time_entry")}


def landings(folder: str, feed: str):
    table = TAGS[feed][0]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"SELECT page_offset, total_count, timezone('UTC', fetched_at), body "
                       f"FROM read_parquet('{folder}/{table}.parquet')").fetchall()
    return rows


def _text(rec, name):
    e = rec.find(name)
    return None if e is None else (e.text or "")


def _attr(rec, name, attr):
    e = rec.find(name)
    return None if e is None else e.get(attr)


def slots(folder: str, feed: str):
    """(page_offset, fetched_at, position, record dict) for every well-formed slot."""
    out = []
    for offset, _total, fetched, body in landings(folder, feed):
        try:
            root = ET.fromstring(body.encode("utf-8"))
        except ET.ParseError:
            continue
        recs = [r for r in root if r.tag == TAGS[feed][1]]
        for pos, r in enumerate(recs):
            if feed == "users":
                d = {c: _text(r, c) for c in ["id", "login", "firstname", "lastname", "mail"]}
            elif feed == "issues":
                d = {"id": _text(r, "id"), "work_order_raw": None, "story_points_raw": None}
                cf = r.find("custom_fields")
                for f in (list(cf) if cf is not None else []):
                    key = {"5": "work_order_raw", "9": "story_points_raw"}.get(f.get("id"))
                    if key and d[key] is None and f.find("value") is not None:
                        d[key] = f.find("value").text or ""
            else:
                d = {"id": _text(r, "id"), "issue_id": _attr(r, "issue", "id"), "user_id": _attr(r, "user", "id"),
                     "user_name": _attr(r, "user", "name"), "activity_id": _attr(r, "activity", "id"),
                     "activity_name": _attr(r, "activity", "name")}
                for c in ["hours", "comments", "spent_on", "created_on", "updated_on"]:
                    d[c] = _text(r, c)
            out.append((offset, fetched, pos, d))
    return out


def key_of(text):
    if text is None or not DIGITS.fullmatch(text):
        return None
    v = int(text)
    return v if v < 2 ** 63 else None


def latest(slot_rows):
    best = {}
    for offset, fetched, pos, d in slot_rows:
        k = key_of(d["id"])
        if k is None:
            continue
        order = (offset, fetched, pos)
        if k not in best or order > best[k][0]:
            best[k] = (order, d)
    return best


class Reject(Exception):
    pass


def _ref(v):
    if v is None or v == "":
        return 0
    if not INTEGER.fullmatch(v):
        raise Reject
    return int(v)


def _dec(v, missing=None):
    if v is None or v == "":
        return missing
    if not DEC.fullmatch(v):
        raise Reject
    return Decimal(v).quantize(Decimal("0.0001"))


def _date(v):
    if v is None or v == "":
        return None
    if not DATE.fullmatch(v):
        raise Reject
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        raise Reject


def _instant(v):
    if v is None or v == "":
        return None
    if not INSTANT.fullmatch(v):
        raise Reject
    return dt.datetime.fromisoformat(v[:-1])


def typed_entries(folder: str):
    out = {}
    for k, (_o, d) in latest(slots(folder, "time_entries")).items():
        try:
            out[k] = (k, _ref(d["issue_id"]), _ref(d["user_id"]), d["user_name"] or "", _ref(d["activity_id"]),
                      d["activity_name"] or "", _dec(d["hours"]), d["comments"] or "", _date(d["spent_on"]),
                      _instant(d["created_on"]), _instant(d["updated_on"]))
        except Reject:
            continue
    return out


def typed_issues(folder: str):
    out = {}
    for k, (_o, d) in latest(slots(folder, "issues")).items():
        wo = key_of(d["work_order_raw"])
        if wo is None:
            continue
        try:
            out[k] = (k, wo, _dec(d["story_points_raw"], Decimal("0.0000")))
        except Reject:
            continue
    return out


def typed_users(folder: str):
    return {k: (k, *[d[c] or "" for c in ["login", "firstname", "lastname", "mail"]])
            for k, (_o, d) in latest(slots(folder, "users")).items()}


def completeness(folder: str, feed: str):
    rows = landings(folder, feed)
    total = max([r[1] for r in rows], default=0)
    pages = max(1, math.ceil(total / 100))
    good = set()
    for offset, _t, _f, body in rows:
        try:
            ET.fromstring(body.encode("utf-8"))
        except ET.ParseError:
            continue
        if offset % 100 == 0 and 0 <= offset < pages * 100:
            good.add(offset)
    ids = {key_of(d["id"]) for *_m, d in slots(folder, feed)} - {None}
    complete = len(good) == pages and len(ids) >= total and total > 0
    return (feed, total, pages, len(good), len(ids), complete)


def rejects(folder: str, feed: str):
    """(feed, page_offset, fetched_at, position, raw_id, reason, field) rows."""
    rows = []
    all_slots = slots(folder, feed)
    for offset, fetched, pos, d in all_slots:
        if key_of(d["id"]) is None:
            rows.append((feed, offset, fetched, pos, d["id"], "no_key", ""))
    for k, ((offset, fetched, pos), d) in latest(all_slots).items():
        field = None
        if feed == "time_entries":
            for name, fn in [("issue_id", _ref), ("user_id", _ref), ("user_name", None), ("activity_id", _ref),
                             ("activity_name", None), ("hours", _dec), ("comments", None), ("spent_on", _date),
                             ("created_on", _instant), ("updated_on", _instant)]:
                try:
                    if fn is not None:
                        fn(d[name])
                except Reject:
                    field = name
                    break
        elif feed == "issues" and key_of(d["work_order_raw"]) is not None:
            try:
                _dec(d["story_points_raw"])
            except Reject:
                field = "story_points"
        if field:
            rows.append((feed, offset, fetched, pos, d["id"], "bad_value", field))
    return rows


def repeated_keys(folder: str, feed: str):
    by_key = {}
    for offset, fetched, pos, d in slots(folder, feed):
        k = key_of(d["id"])
        if k is not None:
            by_key.setdefault(k, []).append(((offset, fetched, pos), tuple(sorted(d.items()))))
    out = []
    for k, items in by_key.items():
        if len(items) >= 2:
            out.append((feed, k, len(items), len({c for _o, c in items}), max(items)[0][0]))
    return out


def landing_status(folder: str, feed: str):
    rows = landings(folder, feed)
    total = max([r[1] for r in rows], default=0)
    expected = {p * 100 for p in range(max(1, math.ceil(total / 100)))}
    stats = {}
    for offset, _t, fetched, body in rows:
        n, g, best = stats.get(offset, (0, 0, None))
        try:
            root = ET.fromstring(body.encode("utf-8"))
            recs = len([r for r in root if r.tag == TAGS[feed][1]])
            g += 1
            if best is None or fetched > best[0]:
                best = (fetched, recs)
        except ET.ParseError:
            pass
        stats[offset] = (n + 1, g, best)
    out = []
    for offset in expected | set(stats):
        n, g, best = stats.get(offset, (0, 0, None))
        out.append((feed, offset, offset in expected, n, g, best[1] if best else 0))
    return out
