"""Every version of a time entry that a sync has seen, with the period in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync import schemas

VALUES = schemas.ENTRY_FEED_COLUMNS
COLUMNS = ["id", *VALUES, "version", "valid_from", "valid_to"]


def first_versions(mirror: DataFrame) -> DataFrame:
    """The history as a mirror gives it: each live entry's open version 1, valid since before anyone looked."""
    never = F.lit(None).cast("timestamp")
    return mirror.where(~F.col("deleted")).select("id", *VALUES, F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to"))


def settled(rows: DataFrame) -> DataFrame:
    """One row per version: the one that says when it ended, if there is one."""
    rest = [c for c in COLUMNS if c not in ("id", "version")]
    chosen = F.max_by(F.struct(*rest), F.col("valid_to").isNotNull())
    return rows.groupBy("id", "version").agg(chosen.alias("v")).select("id", "version", "v.*").select(*COLUMNS)


def version_changes(history: DataFrame, versions: DataFrame, complete: bool, at: dt.datetime) -> DataFrame:
    """What a feed adds to the history at time ``at``: versions that end, with their end, and versions that open.

    ``versions`` are the feed's typed last versions.  A version ends when the
    feed shows other values, or lacks the entry although it is complete.
    Where the feed's record was rejected the open version stays.
    """
    last = (history.groupBy("id").agg(F.max_by(F.struct(*COLUMNS[1:]), "version").alias("last")))
    feed = (versions.where(F.col("id").isNotNull())
            .select("id", F.struct(*VALUES).alias("new"), (F.col("in_scope") & F.col("reject_field").isNull()).alias("usable")))
    both = last.join(feed, "id", "full_outer")
    is_open = F.coalesce(F.col("last").isNotNull() & F.col("last.valid_to").isNull(), F.lit(False))
    usable = F.coalesce("usable", F.lit(False))
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"last.{c}").eqNullSafe(F.col(f"new.{c}"))
    gone = F.lit(complete) & F.col("usable").isNull()

    def row(of: str, version: Column, start: Column, end: Column) -> Column:
        return F.struct("id", *[F.col(f"{of}.{c}").alias(c) for c in VALUES], version.cast("int").alias("version"),
                        start.alias("valid_from"), end.cast("timestamp").alias("valid_to"))

    now, number = F.lit(at), F.coalesce("last.version", F.lit(0))
    ended = F.when(is_open & (gone | usable & ~same), row("last", number, F.col("last.valid_from"), now))
    opened = F.when(usable & (~is_open | ~same), row("new", number + 1, now, F.lit(None)))
    return both.select(F.inline(F.array_compact(F.array(ended, opened))))
