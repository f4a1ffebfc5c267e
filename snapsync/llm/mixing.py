"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of the words to take.  A document is then copied
``target / source size`` times on average: the whole part for certain, and the
fraction by rounding.  Fractions are rounded in pairs: words are moved between
two documents at random, keeping the sum of both, until one of them is taken
fully or not at all, and the other meets the next document.  The expected
copies of every document stay as they were, and the words taken from a source
miss its target by less than one document.

Large sources are rounded in many groups at once.  The one document that each
group leaves open goes up a tree of groups, where open documents are paired
again until one per source is left.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 11
GROUP_ROWS = 2000
ROUNDED = "source_no int, grp bigint, id bigint, digest string, words bigint, u double, rest double, extra int"


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> list[float]:
    """Words to take from each source, given their sizes in order; weights repeat.

    The total is ``share`` of all words, divided by weight.  A source gives at
    most ``most`` times its size; what exceeds that is shared among the others
    by weight until none is above.
    """
    if share > most:
        raise ValueError("the sources can't give that many words")
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, rest = [0.0] * len(sizes), share * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        per_weight = rest / sum(weight[i] for i in free)
        full = [i for i in free if per_weight * weight[i] > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else per_weight * weight[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair up one group's fractions; at most one document stays open (``extra`` is NULL).

    Long documents go first, so that many short ones can settle them and the
    one left open tends to be short.
    """
    rows = rows.sort_values(["words", "u", "id", "digest"], ascending=[False, True, True, True], ignore_index=True)
    words, u = rows["words"].tolist(), rows["u"].tolist()
    rest, extra = rows["rest"].tolist(), [None] * len(rows)
    held = None
    for i, n in enumerate(words):
        if held is None:
            held = i
            continue
        a, b, p, q = words[held], n, rest[held], rest[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        moved = up if u[i] * (up + down) < down else -down
        p, q = p + moved / a, q - moved / b
        settled = {j: round(x) for j, x in ((held, p), (i, q)) if min(x, 1 - x) < 1e-9}
        rest[held], rest[i] = p, q
        for j, x in settled.items():
            extra[j] = x
        held = next((j for j in (held, i) if j not in settled), None)
    return rows.assign(rest=rest, extra=pd.array(extra, "Int32"))


def mixed(docs: DataFrame, size_col: str = "size", id_col: str = "doc_id", source_col: str = "source",
          weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED,
          digest_col: str | None = None) -> DataFrame:
    """``(id, source, digest, size, source_size, target, copies)``: how often the mix takes each document.

    Sources are weighed in code point order, NULL last.  ``digest_col`` tells
    documents apart that share an id or have none.  Rows that agree in id,
    source and digest count as one document with the words of all.  A document without words is taken by the whole part of its
    source's rate only.  The same rows, seed and weights give the same mix.
    """
    digest = F.col(digest_col) if digest_col else F.lit("")
    sized = materialize(docs.groupBy(F.col(id_col).cast("bigint").alias("id"), F.col(source_col).alias("source"),
                                     digest.alias("digest"))
                        .agg(F.sum(F.coalesce(F.col(size_col), F.lit(0))).cast("bigint").alias("words")), "mixing")
    # One row per source reaches the driver, never one per document.
    sources = (sized.groupBy("source").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("source").asc_nulls_last()).collect())
    targets = source_targets([s["words"] for s in sources], weights, share)
    plan = materialize(docs.sparkSession.createDataFrame(
        [(i, s["source"], s["words"], t, t / s["words"] if s["words"] else 0.0, -(-s["n"] // GROUP_ROWS))
         for i, (s, t) in enumerate(zip(sources, targets))],
        "source_no int, source string, source_size bigint, target double, rate double, groups bigint"), "mixing")
    rated = (sized.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .withColumn("whole", F.floor("rate").cast("int")).withColumn("rest", F.col("rate") - F.col("whole"))
             .withColumn("u", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "digest"), 11) / F.lit(float(1 << 53))))
    open_rows = (rated.where((F.col("rest") > 0) & (F.col("words") > 0))
                 .select("source_no", F.pmod(F.xxhash64("id", "digest", F.lit(seed)), "groups").alias("grp"),
                         "id", "digest", "words", "u", "rest", F.lit(None).cast("int").alias("extra")))
    levels, groups = [], max([s["n"] for s in sources], default=0) // GROUP_ROWS + 1
    while True:
        level = materialize(open_rows.groupBy("source_no", "grp").applyInPandas(round_group, ROUNDED), "mixing")
        levels.append(level.where(F.col("extra").isNotNull()))
        open_rows = level.where(F.col("extra").isNull()).withColumn("grp", F.floor(F.col("grp") / GROUP_ROWS))
        if groups <= 1:
            break
        groups = -(-groups // GROUP_ROWS)
    levels.append(open_rows.withColumn("extra", (F.col("u") < F.col("rest")).cast("int")))
    rounded = reduce(DataFrame.unionByName, levels).select(
        F.struct("source_no", "id", "digest").alias("key"), "extra")
    return (rated.withColumn("key", F.struct("source_no", "id", "digest")).join(rounded, "key", "left")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "digest", F.col("words").alias("size"), "source_size", "target",
                    (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies")))
