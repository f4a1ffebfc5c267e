"""From record slots to typed feed snapshots, rejects and completeness.

A slot is one record of one landed page.  Slots are ordered by
``(page_offset, fetched_at, position)``; for every integer key the last slot
is the version of the record.  The choice is made with ``max_by`` in a
grouped aggregation, so each executor keeps only its best candidate per key
before the shuffle (a hot key never piles up in one task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.functions import (parse_date, parse_decimal, parse_instant, parse_int, parse_key,
                                text_or_empty)
from snapsync.sources.pages import SLOT_META

def slot_order() -> Column:
    """The order of record slots: page offset, fetch time, position in the page."""
    return F.struct(*[F.col(c) for c in SLOT_META])


def latest_per_key(slots: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` tuple."""
    order = order or SLOT_META
    rest = [c for c in slots.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return slots.groupBy(key).agg(best.alias("__v")).select(key, *[F.col("__v")[c].alias(c) for c in rest])


def keyed_slots(records: DataFrame) -> DataFrame:
    """Record slots with their integer ``key``; keyless slots are dropped."""
    return records.withColumn("key", parse_key(F.col("id"))).where(F.col("key").isNotNull())


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in checks], F.lit(None).cast("string"))


# Typing rules per feed: (output column, parser, raw column).
ENTRY_TYPING = [
    ("issue_id", parse_int, "issue_id"),
    ("user_id", parse_int, "user_id"),
    ("user_name", text_or_empty, "user_name"),
    ("activity_id", parse_int, "activity_id"),
    ("activity_name", text_or_empty, "activity_name"),
    ("hours", parse_decimal, "hours"),
    ("comments", text_or_empty, "comments"),
    ("spent_on", parse_date, "spent_on"),
    ("created_on", parse_instant, "created_on"),
    ("updated_on", parse_instant, "updated_on"),
]
USER_TYPING = [(c, text_or_empty, c) for c in schemas.USER_FEED_COLUMNS]


def _typed(latest: DataFrame, typing, keep: list[str]) -> DataFrame:
    values, checks = [], []
    for name, parser, raw in typing:
        value, ok = parser(F.col(raw))
        values.append(value.alias(name))
        checks.append((name, ok))
    return latest.select(F.col("key").alias("id"), *values, F.lit(True).alias("in_scope"),
                         _first_failure(checks).alias("reject_field"), F.col("id").alias("raw_id"), *SLOT_META,
                         *keep)


def _typed_issues(latest: DataFrame, keep: list[str]) -> DataFrame:
    work_order = parse_key(F.col("work_order_raw"))
    points, points_ok = parse_decimal(F.col("story_points_raw"), missing_as=0)
    return latest.select(
        F.col("key").alias("id"), work_order.alias("work_order_id"), points.alias("story_points"),
        work_order.isNotNull().alias("in_scope"),
        F.when(work_order.isNotNull() & ~points_ok, F.lit("story_points")).alias("reject_field"),
        F.col("id").alias("raw_id"), *SLOT_META, *keep)


def type_versions(latest: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Type the chosen version of each key.

    Output: ``id`` and the typed feed columns, ``in_scope`` (issues only can
    be out of the work-order scope, which is not a rejection),
    ``reject_field`` (the first column that fails to parse, NULL when the
    version types), ``raw_id``, the slot position and any ``keep`` columns.
    Blank story points count as 0; reference ids default to 0; text
    defaults to ''.
    """
    keep = keep or []
    if feed == "issues":
        return _typed_issues(latest, keep)
    return _typed(latest, ENTRY_TYPING if feed == "time_entries" else USER_TYPING, keep)


def typed_versions(records: DataFrame, feed: str) -> DataFrame:
    """Last version per integer id, typed (see ``type_versions``)."""
    return type_versions(latest_per_key(keyed_slots(records), "key"), feed)


def typed_entry_versions(records: DataFrame) -> DataFrame:
    """Last version per entry id, typed (see ``type_versions``)."""
    return typed_versions(records, "time_entries")


def typed_user_versions(records: DataFrame) -> DataFrame:
    """Last version per user id, typed (see ``type_versions``)."""
    return typed_versions(records, "users")


def typed_issue_versions(records: DataFrame) -> DataFrame:
    """Last version per issue id with its work-order scope (see ``type_versions``)."""
    return typed_versions(records, "issues")


def feed_of_versions(versions: DataFrame, feed: str) -> DataFrame:
    """The typed feed: in-scope, non-rejected versions with an id."""
    cols = {"users": schemas.USER_FEED_COLUMNS, "issues": schemas.ISSUE_FEED_COLUMNS,
            "time_entries": schemas.ENTRY_FEED_COLUMNS}[feed]
    return (versions.where(F.col("id").isNotNull() & F.col("in_scope") & F.col("reject_field").isNull())
            .select("id", *cols))


def typed_entry_feed(records: DataFrame) -> DataFrame:
    """Typed time-entry feed: one row per id whose last version types."""
    return feed_of_versions(typed_entry_versions(records), "time_entries")


def typed_user_feed(records: DataFrame) -> DataFrame:
    """Typed user feed: one row per id, last version wins."""
    return feed_of_versions(typed_user_versions(records), "users")


def typed_issue_feed(records: DataFrame) -> DataFrame:
    """Typed in-scope issue feed: one row per id whose last version types."""
    return feed_of_versions(typed_issue_versions(records), "issues")


def slot_groups(records: DataFrame, feed: str) -> DataFrame:
    """Typed versions plus keyless slots, from one aggregation over the slots.

    Keyed slots group by their integer id (last version wins); a keyless slot
    groups by its own position, and ``copies`` counts identical keyless slots
    from repeated landings.  Rejects and the typed feed can both be read off
    this one result, so the pages are parsed once.
    """
    key = parse_key(F.col("id"))
    keyless = key.isNull()
    group = F.struct(key.alias("k"), *[F.when(keyless, F.col(c)).alias(c) for c in SLOT_META])
    rest = records.columns
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), slot_order())
    g = (records.groupBy(group.alias("__g"))
         .agg(best.alias("__v"), F.count(F.lit(1)).alias("copies"))
         .select(F.col("__g")["k"].alias("key"), *[F.col("__v")[c].alias(c) for c in rest], "copies"))
    return type_versions(g, feed, keep=["copies"])


def rejects_of_groups(groups: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows of one feed from ``slot_groups``: keyless slots and rejected versions."""
    no_key = F.col("id").isNull()
    reason = F.when(no_key, F.lit("no_key")).when(F.col("in_scope") & F.col("reject_field").isNotNull(),
                                                  F.lit("bad_value"))
    repeat = F.array_repeat(F.lit(1), F.when(no_key, F.col("copies").cast("int")).otherwise(F.lit(1)))
    return (groups.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), *SLOT_META, "raw_id", "reason",
                    F.when(no_key, F.lit("")).otherwise(F.col("reject_field")).alias("field"),
                    F.explode(repeat).alias("__copy"))
            .drop("__copy"))


def keyless_slots(records: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows for slots whose id is missing, blank or not an integer."""
    return (records.where(parse_key(F.col("id")).isNull())
            .select(F.lit(feed).alias("feed"), *SLOT_META, F.col("id").alias("raw_id"),
                    F.lit("no_key").alias("reason"), F.lit("").alias("field")))


def rejected_versions(versions: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows for last versions that fail typing, naming the first bad field."""
    return (versions.where(F.col("reject_field").isNotNull())
            .select(F.lit(feed).alias("feed"), *SLOT_META, "raw_id",
                    F.lit("bad_value").alias("reason"), F.col("reject_field").alias("field")))


def slot_verdicts(records: DataFrame, feed: str) -> DataFrame:
    """Like ``slot_groups`` but keeping only each winner's typing verdict, not its values.

    Every slot is typed where it lies (a narrow row: key, position, scope,
    first failing field), and only those narrow rows are grouped, so the
    shuffle and sort carry no comment text.
    """
    key = parse_key(F.col("id"))
    typed = type_versions(records.withColumn("key", key), feed)
    keyless = F.col("id").isNull()
    group = F.struct(F.col("id").alias("k"), *[F.when(keyless, F.col(c)).alias(c) for c in SLOT_META])
    verdict = ["in_scope", "reject_field", "raw_id", *SLOT_META]
    best = F.max_by(F.struct(*[F.col(c) for c in verdict]), slot_order())
    return (typed.groupBy(group.alias("__g"))
            .agg(best.alias("__v"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("__g")["k"].alias("id"), *[F.col("__v")[c].alias(c) for c in verdict], "copies"))


def feed_rejects(user_records: DataFrame, issue_records: DataFrame, entry_records: DataFrame) -> DataFrame:
    """Quarantine rows for all three feeds: keyless slots and rejected last versions."""
    return (rejects_of_groups(slot_verdicts(user_records, "users"), "users")
            .unionByName(rejects_of_groups(slot_verdicts(issue_records, "issues"), "issues"))
            .unionByName(rejects_of_groups(slot_verdicts(entry_records, "time_entries"), "time_entries")))


def present_ids(records: DataFrame) -> DataFrame:
    """Distinct integer ids of all well-formed slots, rejected versions included."""
    return records.select(parse_key(F.col("id")).alias("id")).where(F.col("id").isNotNull()).distinct()


def expected_pages(total: Column, page_size: int = schemas.PAGE_SIZE) -> Column:
    """Pages a feed of ``total`` records must have: at least one, then ceil(total / size)."""
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(total / F.lit(page_size)).cast("bigint"))


def is_expected_offset(offset: Column, total: Column, page_size: int = schemas.PAGE_SIZE) -> Column:
    """Whether ``offset`` is one of the expected page offsets for ``total``."""
    return ((offset >= 0) & (offset % page_size == 0)
            & (offset < expected_pages(total, page_size) * page_size))


def _feed_facts(parsed: DataFrame, feed: str) -> DataFrame:
    """One fact row per landing ('p') and per integer id of a well-formed slot ('i')."""
    ids = F.transform(F.coalesce(F.col("records"), F.array()), lambda r: parse_key(r["id"]))
    values = F.concat(F.array(F.col("page_offset")),
                      F.when(F.col("well_formed"), F.filter(ids, lambda i: i.isNotNull()))
                      .otherwise(F.array().cast("array<bigint>")))
    return parsed.select(F.lit(feed).alias("feed"), "total_count", "well_formed",
                         F.posexplode_outer(values).alias("pos", "value")).select(
        "feed", F.when(F.col("pos") == 0, F.lit("p")).otherwise(F.lit("i")).alias("kind"), "value",
        F.when(F.col("pos") == 0, F.col("total_count")).alias("total_count"),
        (F.col("well_formed") & (F.col("pos") == 0)).alias("good_page"))


def feed_totals(landings: dict[str, DataFrame]) -> DataFrame:
    """Largest reported ``total_count`` per feed (0 if the feed has no landings)."""
    parts = [df.agg(F.coalesce(F.max("total_count"), F.lit(0).cast("bigint")).alias("total_count"))
             .select(F.lit(name).alias("feed"), "total_count") for name, df in landings.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_facts(parsed: dict[str, DataFrame]) -> DataFrame:
    """``(feed, kind, value, good_page)``: each page offset ('p') and each present id ('i') of the feeds once."""
    facts = reduce(DataFrame.unionByName, [_feed_facts(df, name) for name, df in parsed.items()])
    return facts.groupBy("feed", "kind", "value").agg(F.bool_or("good_page").alias("good_page"))


def feed_completeness(parsed: dict[str, DataFrame], landings: dict[str, DataFrame],
                      page_size: int = schemas.PAGE_SIZE) -> DataFrame:
    """Per feed: whether every expected page landed intact and enough ids came.

    ``parsed`` maps feed name to ``parse_landings`` output.  Pages and ids are
    deduplicated in one grouped aggregation over a single parse of the
    bodies; the per-feed totals (one row per feed) are then broadcast.
    """
    return completeness_of_facts(feed_facts(parsed), landings, page_size)


def completeness_of_facts(distinct: DataFrame, landings: dict[str, DataFrame],
                          page_size: int = schemas.PAGE_SIZE) -> DataFrame:
    """``feed_completeness`` from the output of ``feed_facts``."""
    totals = feed_totals(landings)
    expected = expected_pages(F.col("total_count"), page_size)
    counted = (distinct.join(F.broadcast(totals), "feed")
               .groupBy("feed").agg(
                   F.count_if(F.col("kind") == "i").alias("distinct_ids"),
                   F.count_if((F.col("kind") == "p") & F.col("good_page")
                              & is_expected_offset(F.col("value"), F.col("total_count"), page_size))
                   .alias("landed_pages")))
    return (totals.join(counted, "feed", "left")
            .select("feed", "total_count", expected.alias("expected_pages"),
                    F.coalesce("landed_pages", F.lit(0).cast("bigint")).alias("landed_pages"),
                    F.coalesce("distinct_ids", F.lit(0).cast("bigint")).alias("distinct_ids"))
            .withColumn("complete", (F.col("landed_pages") == F.col("expected_pages"))
                        & (F.col("distinct_ids") >= F.col("total_count")) & (F.col("total_count") > 0)))


def landing_summary(parsed: DataFrame) -> DataFrame:
    """One small row per landing: offset, reported total, fetch time, well-formed, record count."""
    n = F.when(F.col("well_formed"), F.coalesce(F.size("records"), F.lit(0))).otherwise(F.lit(0))
    return parsed.select("page_offset", "total_count", "fetched_at", "well_formed", n.cast("bigint").alias("records"))


def completeness_of(summaries: dict[str, DataFrame], versions: dict[str, DataFrame],
                    page_size: int = schemas.PAGE_SIZE) -> DataFrame:
    """``feed_completeness`` from landing summaries and ``slot_groups`` versions.

    The versions hold one row per integer id of the well-formed slots
    (rejected and out-of-scope ones included), so their id count is the
    feed's distinct-id count; no page body is parsed again.
    """
    totals = feed_totals(summaries)
    parts = None
    for name, summary in summaries.items():
        pages = (summary.where("well_formed").select(F.lit(name).alias("feed"), "page_offset").distinct()
                 .join(F.broadcast(totals), "feed")
                 .where(is_expected_offset(F.col("page_offset"), F.col("total_count"), page_size))
                 .agg(F.count(F.lit(1)).alias("landed_pages")))
        ids = versions[name].where(F.col("id").isNotNull()).agg(F.count(F.lit(1)).alias("distinct_ids"))
        row = pages.select(F.lit(name).alias("feed"), "landed_pages").join(
            ids.select(F.lit(name).alias("feed"), "distinct_ids"), "feed")
        parts = row if parts is None else parts.unionByName(row)
    return (totals.join(parts, "feed")
            .select("feed", "total_count", expected_pages(F.col("total_count"), page_size).alias("expected_pages"),
                    "landed_pages", "distinct_ids")
            .withColumn("complete", (F.col("landed_pages") == F.col("expected_pages"))
                        & (F.col("distinct_ids") >= F.col("total_count")) & (F.col("total_count") > 0)))


def page_landing_status(spark: SparkSession, parsed: dict[str, DataFrame], landings: dict[str, DataFrame],
                        page_size: int = schemas.PAGE_SIZE) -> DataFrame:
    """Fetch plan versus landings for every expected or landed page offset.

    The expected offsets are generated with ``spark.range`` per feed, so a
    feed of a billion pages is produced in parallel, not by one task.  Only the
    three per-feed page counts pass through the driver.
    """
    per_offset = None
    for name, df in parsed.items():
        n = F.when(F.col("well_formed"), F.coalesce(F.size("records"), F.lit(0))).cast("bigint")
        g = df.groupBy("page_offset").agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_if("well_formed").alias("good_landings"),
            F.max_by(n, F.when(F.col("well_formed"), F.col("fetched_at"))).alias("records"),
        ).withColumn("feed", F.lit(name))
        per_offset = g if per_offset is None else per_offset.unionByName(g)
    counts = {r["feed"]: r["pages"] for r in feed_totals(landings)
              .select("feed", expected_pages(F.col("total_count"), page_size).alias("pages")).collect()}
    plan = None
    for name in parsed:
        e = spark.range(0, counts[name]).select(F.lit(name).alias("feed"),
                                                (F.col("id") * page_size).alias("page_offset"))
        plan = e if plan is None else plan.unionByName(e)
    plan = plan.withColumn("expected", F.lit(True))
    return (plan.join(per_offset, ["feed", "page_offset"], "full_outer")
            .select("feed", "page_offset", F.coalesce("expected", F.lit(False)).alias("expected"),
                    F.coalesce("landings", F.lit(0).cast("bigint")).alias("landings"),
                    F.coalesce("good_landings", F.lit(0).cast("bigint")).alias("good_landings"),
                    F.coalesce("records", F.lit(0).cast("bigint")).alias("records")))


def repeated_feed_keys(records_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Keys seen in two or more slots, with their number of differing versions.

    Contents are compared by their SHA-256 digests, taken where the slots lie,
    so no comment text is shuffled.
    """
    out = None
    for name, rec in records_by_feed.items():
        content = [c for c in rec.columns if c not in SLOT_META and c != "id"]
        text = F.to_json(F.struct("id", *content), {"ignoreNullFields": "false"})
        g = (keyed_slots(rec).select("key", *SLOT_META, F.sha2(text, 256).alias("digest")).groupBy("key").agg(
            F.count(F.lit(1)).alias("slots"),
            F.count_distinct("digest").alias("versions"),
            F.max_by("page_offset", slot_order()).alias("last_page_offset"))
            .where(F.col("slots") >= 2)
            .select(F.lit(name).alias("feed"), F.col("key").alias("id"), "slots", "versions",
                    "last_page_offset"))
        out = g if out is None else out.unionByName(g)
    return out
