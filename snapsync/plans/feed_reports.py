"""Feed landings: flattened records, typed snapshots, rejects and completeness."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapsync.functions import parse_key
from snapsync.operators import feeds as FD
from snapsync.plans.inputs import Tables


log = logging.getLogger(__name__)


def _log_landing_counts(obs: Observation, feed: str) -> None:
    """Log the landing and malformed-landing counts once the records are computed."""
    def report() -> None:
        m = obs.get
        log.info("%s pages: %s landings, %s malformed skipped", feed, m["landings"], m["malformed_landings"])
    threading.Thread(target=report, daemon=True, name=f"{feed}-landing-counts").start()


def _records(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Record slots of one feed; malformed landings are skipped and counted (logged)."""
    obs = Observation(f"{feed}_landings")
    df = Tables(spark, base).records(feed, obs)
    _log_landing_counts(obs, feed)
    return df


def user_page_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record slot of every well-formed user page, raw text kept."""
    return _records(spark, base, "users")


def issue_page_records(spark: SparkSession, base: str) -> DataFrame:
    """Every issue slot with custom fields 5 (work order) and 9 (story points) as raw text."""
    return _records(spark, base, "issues")


def entry_page_records(spark: SparkSession, base: str) -> DataFrame:
    """Every time-entry slot, reference ids and names taken from attributes."""
    return _records(spark, base, "time_entries")


def typed_user_feed(spark: SparkSession, base: str) -> DataFrame:
    """Current user snapshot: one typed row per user id, last version wins."""
    return FD.typed_user_feed(Tables(spark, base).records("users"))


def typed_issue_feed(spark: SparkSession, base: str) -> DataFrame:
    """Current in-scope issue snapshot: work order a non-negative integer, points typed."""
    return FD.typed_issue_feed(Tables(spark, base).records("issues"))


def typed_time_entry_feed(spark: SparkSession, base: str) -> DataFrame:
    """Current time-entry snapshot: one typed row per id, rejected versions left out."""
    return FD.typed_entry_feed(Tables(spark, base).records("time_entries"))


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of all three feeds: keyless slots and rejected last versions, with the field."""
    t = Tables(spark, base)
    return FD.feed_rejects(t.records("users"), t.records("issues"), t.records("time_entries"))


def feed_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: expected and landed pages, distinct ids, and whether deletion may proceed."""
    t = Tables(spark, base)
    return FD.feed_completeness({f: t.parsed(f) for f in t.feeds}, {f: t.landings(f) for f in t.feeds})


def page_landing_status(spark: SparkSession, base: str) -> DataFrame:
    """Every expected or landed page offset with its landings, intact landings and records."""
    t = Tables(spark, base)
    return FD.page_landing_status(spark, {f: t.parsed(f) for f in t.feeds}, {f: t.landings(f) for f in t.feeds})


def repeated_feed_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys seen in several slots, with their number of differing versions (moving feed)."""
    t = Tables(spark, base)
    return FD.repeated_feed_keys({f: t.records(f) for f in t.feeds})


def approx_feed_key_count(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct record ids per feed, next to the reported total."""
    t = Tables(spark, base)
    out = None
    for f in t.feeds:
        est = (t.records(f).select(parse_key(F.col("id")).alias("k"))
               .agg(F.approx_count_distinct("k", rsd).cast("double").alias("ids_estimate"))
               .withColumn("feed", F.lit(f)))
        out = est if out is None else out.unionByName(est)
    totals = FD.feed_totals({f: t.landings(f) for f in t.feeds})
    return totals.join(out, "feed").select("feed", "ids_estimate", "total_count")
