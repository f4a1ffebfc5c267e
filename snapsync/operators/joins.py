"""Equi-joins that stay balanced when one key holds a large share of the rows.

Time entries cluster on a catch-all overhead issue and on a service account;
in a shuffled join every row of such a key lands in one task.  The split
join finds the hot keys first (an aggregate over the key column, reduced
map-side), joins their rows against a broadcast of the few matching
dimension rows, and joins the remaining rows the usual way.  The hot-key
list is bounded by ``1 / hot_share`` entries, so it and the broadcast
dimension rows have a proven size limit.  No row is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.session import materialize

#: Rows that one task of a large join sorts at a time.
ROWS_PER_TASK = 250_000


def in_parts(df: DataFrame, rows: int, key: str) -> DataFrame:
    """``df`` split by ``key`` into as many parts as a join of ``rows`` rows needs.

    Adaptive execution sizes the tasks of a join by compressed bytes, so rows
    that compress well meet in few tasks, whose memory then grows with the
    table.  Joins of few rows are left to it.  Give both sides the same ``rows``.
    """
    parts = -(-rows // ROWS_PER_TASK)
    return df.repartition(parts, key) if parts > df.sparkSession.sparkContext.defaultParallelism else df


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Keys holding more than ``hot_share`` of the non-NULL rows (at most ``1 / hot_share``)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return [r[key] for r in counts.where(F.col("n") > F.lit(hot_share) * total).select(key).collect()]


def hot_keys_by_column(df: DataFrame, keys: list[str], hot_share: float = 0.01) -> dict[str, list]:
    """``hot_keys`` for several key columns of one table in a single grouped pass (grouping sets)."""
    sets = [[F.col(k)] for k in keys]
    counts = df.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    total = df.select(F.count(F.lit(1))).scalar()
    rows = counts.where(F.col("n") > F.lit(hot_share) * total).collect()
    found: dict[str, list] = {k: [] for k in keys}
    for r in rows:
        for i, k in enumerate(keys):
            grouped_by_k = not (r["gid"] >> (len(keys) - 1 - i)) & 1
            if grouped_by_k and r[k] is not None:
                found[k].append(r[k])
    return found


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   hot_share: float = 0.01, hot: list | None = None, rows: int = 0) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot fact keys joined against a broadcast.

    ``dim`` must hold each key at most once (a dimension keyed by ``key``),
    which bounds the broadcast side by the number of hot keys.  Supports
    inner, left, left_semi and left_anti joins.  ``rows`` is about how many
    facts there are, if known: many are joined in parts (``in_parts``).
    """
    hot = hot_keys(fact, key, hot_share) if hot is None else hot
    if not hot:
        return in_parts(fact, rows, key).join(in_parts(dim, rows, key), key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = (in_parts(fact.where(~is_hot | F.col(key).isNull()), rows, key)
                 .join(in_parts(dim.where(~is_hot), rows, key), key, how))
    return hot_part.unionByName(cold_part)


def numbered(df: DataFrame, keys: list[str], order: str, name: str = "n") -> DataFrame:
    """Rows numbered from 1 within equal ``keys``, by ascending ``order``.

    Rows are sorted across the cluster first and numbered within each slice;
    then each slice adds how many rows of its key the slices before it hold.
    A key with very many rows is thus numbered by many tasks.
    """
    slices = materialize(df.repartitionByRange(*keys, order).withColumn("__slice", F.spark_partition_id()), "numbered")
    held = slices.groupBy(*keys, "__slice").agg(F.count(F.lit(1)).alias("__held"))
    before = F.sum("__held").over(Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = held.select(*keys, "__slice", F.coalesce(before, F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(*keys, "__slice").orderBy(order))
    return (slices.withColumn("__place", place).join(offsets, [*keys, "__slice"])
            .withColumn(name, F.col("__before") + F.col("__place")).select(*df.columns, name))
