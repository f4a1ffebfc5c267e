"""Keyed table maintenance: new and changed rows, upsert, soft delete.

Parquet has no row-level writes, so every operator returns the next
snapshot of a table as a DataFrame; jobs write it to a fresh folder.  All
joins are equi-joins on the key, which Spark plans as sort-merge (or
broadcast-hash when a side is measured small) with both sides hash
partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DIGEST_BYTES = 32


def new_rows(feed: DataFrame, mirror: DataFrame, key: str = "id") -> DataFrame:
    """Feed rows whose key the mirror has never seen."""
    return feed.join(mirror.select(key), key, "left_anti")


def _comparable(c: str, df: DataFrame) -> Column:
    """What two values are compared by: long texts by their SHA-256, so that a join needn't carry them."""
    if not isinstance(df.schema[c].dataType, StringType):
        return F.col(c)
    text = F.col(c).cast("binary")
    return F.when(F.length(text) > DIGEST_BYTES, F.unhex(F.sha2(text, 256))).otherwise(text)


def changed_rows(feed: DataFrame, mirror: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """Matched keys whose typed values differ, null-safely, with the changed column names.

    ``changed_columns`` lists differing names in ``cols`` order; the other
    columns carry the feed's values.  Equal rows produce nothing.  The mirror's
    long texts are not shuffled, only their digests.
    """
    m = mirror.select(key, *[_comparable(c, mirror).alias(f"__m_{c}") for c in cols])
    diff = F.array_compact(F.array(*[
        F.when(~_comparable(c, feed).eqNullSafe(F.col(f"__m_{c}")), F.lit(c)) for c in cols]))
    return (feed.join(m, key, "inner")
            .select(key, diff.alias("changed_columns"), *cols)
            .where(F.size("changed_columns") > 0))


def upsert(mirror: DataFrame, feed: DataFrame, feed_cols: list[str], defaults: dict,
           key: str = "id", markers: bool = False, usable: Column | None = None,
           gone_flag: str | None = None) -> DataFrame:
    """Insert new keys, overwrite feed columns of known keys, keep local state.

    A presence marker decides which side a value comes from, so a NULL in the
    feed overwrites a mirror value.  Mirror rows absent from the feed are kept
    unchanged; state columns of new keys take ``defaults``.  With ``markers``
    the result also has boolean ``__new`` and ``__changed`` columns (feed key
    unknown to the mirror; known key whose feed values differ, null-safely),
    so a job can count changes while it writes the result.

    Feed rows that aren't ``usable`` give no values and only show that their
    key is still there.  ``gone_flag`` names a flag to set on mirror rows whose
    key the feed lacks altogether; ``__gone`` marks where that changes it.
    """
    usable = F.lit(True) if usable is None else usable
    f = feed.select(key, *[F.col(c).alias(f"__f_{c}") for c in feed_cols], usable.alias("__in_feed"))
    m = mirror.withColumn("__in_mirror", F.lit(True))
    j = m.join(f, key, "full_outer").where(F.col("__in_mirror") | F.col("__in_feed"))
    gone = F.col("__in_feed").isNull()
    out = []
    for field in mirror.schema.fields:
        c = field.name
        if c == key:
            out.append(F.col(key))
        elif c in feed_cols:
            out.append(F.when(F.col("__in_feed"), F.col(f"__f_{c}")).otherwise(F.col(c)).alias(c))
        else:
            default = F.lit(defaults.get(c)).cast(field.dataType)
            kept = F.when(F.col("__in_mirror"), F.col(c)).otherwise(default)
            out.append((gone | kept if c == gone_flag else kept).alias(c))
    if markers:
        same = F.lit(True)
        for c in feed_cols:
            same = same & F.col(f"__f_{c}").eqNullSafe(F.col(c))
        in_feed = F.coalesce(F.col("__in_feed"), F.lit(False))
        in_mirror = F.coalesce(F.col("__in_mirror"), F.lit(False))
        out += [(in_feed & ~in_mirror).alias("__new"), (in_feed & in_mirror & ~same).alias("__changed")]
        if gone_flag:
            out.append((gone & ~F.col(gone_flag)).alias("__gone"))
    return j.select(*out)


def soft_delete(mirror: DataFrame, present: DataFrame, key: str = "id", flag: str = "deleted") -> DataFrame:
    """Set ``flag`` on rows whose key is not among ``present`` keys; never clear it.

    ``present`` must hold distinct keys.  Callers gate this on feed
    completeness: an empty or partial feed must not delete anything.
    """
    p = present.select(key, F.lit(True).alias("__present"))
    cols = [F.when(F.col("__present").isNull(), F.lit(True)).otherwise(F.col(flag)).alias(flag)
            if c == flag else F.col(c) for c in mirror.columns]
    return mirror.join(p, key, "left").select(*cols)


def vanished_rows(mirror: DataFrame, present: DataFrame, key: str = "id") -> DataFrame:
    """Not-yet-deleted mirror rows whose key is absent from ``present``."""
    return mirror.where(~F.col("deleted")).join(present.select(key), key, "left_anti")
