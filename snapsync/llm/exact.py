"""Exact duplicates by giving every text a number that only equal texts share.

A text is cut into blocks of a fixed size.  All blocks are sorted, and a
block's name is the place of the first one like it.  Then the names of adjacent
blocks are paired, and the pairs are sorted and named in the same way, until
each text has one name left.  Contents are compared in full and never by a
hash, so no two texts can share a name by accident.

Blocks that very many texts share are named beforehand: there are few of them,
and their rows needn't meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.session import materialize

BLOCK_BYTES = 8192
#: A block is named beforehand if it makes up this share of all blocks that occur more than once, so there are at most 500.
HOT_SHARE = 0.002
RESULTS = ["keep_id", "group_size", "kept"]
NO_NAME = -1 << 63


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(key, n, pos, block, row)``: every block of every text; the first one carries the other columns as ``row``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *RESULTS)]
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), text.alias("text"),
                        F.struct(F.struct(F.col(id_col).alias("id")).alias("id"), F.struct(*others).alias("others")).alias("row"))
    n = F.greatest(F.lit(1), F.ceil(F.length("text") / BLOCK_BYTES)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring("text", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    return (keyed.select("key", "row", n.alias("n"), F.posexplode(cut).alias("pos", "block"))
            .select("key", "n", "pos", "block", F.when(F.col("pos") == 0, F.col("row")).alias("row")))


def _hot_names(blocks: DataFrame) -> DataFrame | None:
    """``(block, hot)``: negative names of the blocks that make up a large share; None if there are none."""
    digest = F.xxhash64("block")
    repeated = materialize(blocks.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "exact")
    total = repeated.agg(F.sum("rows")).first()[0] or 0
    hot = [r["digest"] for r in repeated.where(F.col("rows") > HOT_SHARE * total).select("digest").collect()]
    if not hot:
        return None
    number = F.row_number().over(Window.orderBy("block")).cast("bigint")
    return materialize(blocks.where(digest.isin(hot)).select("block").distinct().select("block", (-number).alias("hot")), "exact")


def _place(value: str) -> Column:
    """Within rows sorted by ``value``: the place of the first row like this one, counted over all partitions."""
    return F.min("at").over(Window.partitionBy(value))


def _named_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(key, n, pos, name, row)``: the blocks with their names in place of their contents."""
    blocks = _blocks(docs, id_col, text_col)
    hot = _hot_names(blocks)
    marked = blocks.withColumn("hot", F.lit(None).cast("bigint")) if hot is None else blocks.join(F.broadcast(hot), "block", "left")
    # A block that has its name already needn't meet its equals, so its own key decides where it goes.
    value = F.when(F.col("hot").isNull(), F.col("block")).otherwise(F.col("key").cast("string").cast("binary"))
    ranked = (marked.withColumn("value", value).drop("block").repartition("value").sortWithinPartitions("value")
              .withColumn("at", F.monotonically_increasing_id()))
    return ranked.select("key", "n", "pos", F.coalesce("hot", _place("value")).alias("name"), "row")


def _paired(names: DataFrame) -> DataFrame:
    """One level up: each two adjacent names of a text become the name of their pair."""
    left, right = (F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1))
    pairs = (names.groupBy("key", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("pos") / 2).cast("int").alias("pos"))
             .agg(left.alias("left"), F.coalesce(right, F.lit(NO_NAME)).alias("right")))
    named = materialize(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                        .withColumn("name", F.monotonically_increasing_id()), "exact")
    return materialize(pairs.join(named, ["left", "right"]).select("key", "n", "pos", "name"), "exact")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without its text, and with ``keep_id``, ``group_size`` and ``kept`` added.

    Rows are in one group if their whole texts are identical; NULL counts as
    an empty text.  Of each group the row with the greatest id stays: ``kept``
    marks it and ``keep_id`` is its id.  A row with an id stays before one
    without; if several rows share the greatest id, one of them stays.  Columns
    of ``docs`` that have the names of results are replaced.
    """
    first = materialize(_named_blocks(docs, id_col, text_col), "exact")
    level, longest, names = 0, first.agg(F.max("n")).first()[0] or 1, first.drop("row")
    identities = [names.where("n = 1").select("key", F.lit(0).alias("level"), "name")]
    while longest > 1:
        level, longest, names = level + 1, -(-longest // 2), _paired(names.where("n > 1"))
        identities.append(names.where("n = 1").select("key", F.lit(level).alias("level"), "name"))
    # Texts on different levels differ in length, so their names are kept apart.
    rows = first.where("pos = 0").select("key", "row").join(reduce(DataFrame.unionByName, identities), "key")
    rows = materialize(rows, "exact")
    groups = materialize(rows.groupBy("level", "name").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("row.id", "key")).alias("last"))
                         .where("size > 1"), "exact")
    kept = F.coalesce(F.col("last.key") == F.col("key"), F.lit(True))
    keep_id = F.when(F.col("last").isNull(), F.col("row.id.id")).otherwise(F.col("last.id.id"))
    return (rows.join(groups, ["level", "name"], "left")
            .select("row.others.*", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
                    kept.alias("kept")))
