"""A manifest of a dataset: hash trees that prove what each row holds.

The rows of a group, in order, are the leaves of a tree.  Each run of
``FAN_OUT`` consecutive nodes has one parent, the digest of all of them, until
one node is left.  The groups' last nodes are the leaves of one more tree,
whose last node stands for the whole dataset.

Nodes know their place, so the places of a node's siblings can be computed.
On every level each node is sent to the places of its siblings, and one
equi-join brings them together; the nodes in the first slot of a run then give
the parents.  A row's proof is what its siblings on all levels hold: with it,
the root can be computed anew from that row alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.session import materialize

FAN_OUT = 16
#: The siblings before and after the node on each level, from its own up to the root's children.
PROOF = "array<struct<before: binary, after: binary>>"
RESULTS = ["subroot", "root", "proof"]
NODE = ["tree", "place", "n", "digest"]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values; each is written with its length, so no two different rows give the same text."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def hash_of(digests: Column) -> Column:
    """SHA-256 of one or more digests (joined binaries), each written as lowercase hexadecimal text."""
    return F.sha2(F.lower(F.hex(digests)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the true one if the row was altered."""
    root = F.aggregate(proof, F.unhex(leaf), lambda h, s: F.unhex(hash_of(F.concat(s["before"], h, s["after"]))))
    return F.lower(F.hex(root))


def proof_digest(proof: Column) -> Column:
    """A digest of all siblings in a proof, from the leaf's up to the root's children."""
    return hash_of(F.aggregate(proof, F.lit(b""), lambda all_, s: F.concat(all_, s["before"], s["after"])))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``place`` in their tree by ``order``, and the number ``n`` of rows it has.

    Rows are sorted across the cluster; then each sorted part adds how many
    rows of a tree the parts before it hold.  No task needs all rows of a tree.
    """
    rows = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "manifest")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _together(siblings: Column) -> Column:
    return F.aggregate(siblings, F.lit(b""), lambda all_, s: F.concat(all_, s["digest"]))


def _with_siblings(nodes: DataFrame, parents_only: bool = False) -> DataFrame:
    """Nodes with the joined digests of their siblings ``before`` and ``after`` them.

    With ``parents_only`` just the nodes in the first slot of a run get theirs.
    """
    slot = F.col("place") % FAN_OUT
    slots = F.array(F.lit(0)) if parents_only else F.sequence(F.lit(0), F.lit(FAN_OUT - 1))
    sent = (nodes.select("tree", "n", F.struct("place", "digest").alias("sibling"), (F.col("place") - slot).alias("run"), F.explode(slots).alias("slot"))
            .select("tree", "sibling", (F.col("run") + F.col("slot")).alias("place"), "n")
            .where((F.col("place") != F.col("sibling.place")) & (F.col("place") < F.col("n"))))
    # At most FAN_OUT - 1 siblings meet at a place.
    met = sent.groupBy("tree", "place").agg(F.array_sort(F.collect_list("sibling")).alias("siblings"))
    own = nodes.where(slot == 0) if parents_only else nodes
    siblings = F.coalesce("siblings", F.array().cast("array<struct<place: bigint, digest: binary>>"))
    return (own.join(met, ["tree", "place"], "left").withColumn("siblings", siblings)
            .withColumn("before", _together(F.filter("siblings", lambda s: s["place"] < F.col("place"))))
            .withColumn("after", _together(F.filter("siblings", lambda s: s["place"] > F.col("place")))).drop("siblings"))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first; a tree ends on the level where it has one node."""
    levels, widest = [leaves], leaves.agg(F.max("n")).first()[0] or 1
    while widest > 1:
        digest = F.unhex(hash_of(F.concat("before", "digest", "after")))
        parents = _with_siblings(levels[-1].where("n > 1").select(*NODE), parents_only=True)
        levels.append(materialize(parents.select("tree", F.floor(F.col("place") / FAN_OUT).alias("place"),
                                                 F.ceil(F.col("n") / FAN_OUT).alias("n"), digest.alias("digest")), "manifest"))
        widest = -(-widest // FAN_OUT)
    return levels


def _last_nodes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.where("n = 1").select("tree", "digest") for level in levels])


def _proven(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The leaves with the ``subroot`` of their tree and their ``proof``.

    ``ends`` has both for the last node of each tree.  Proofs are passed down
    from parents to children, so the part that rows share is made once.
    """
    proven = None
    for at, level in reversed(list(enumerate(levels))):
        last = level.where("n = 1").join(ends, "tree")
        if proven is not None:
            above = proven.select("tree", F.col("place").alias("parent"), "subroot", F.col("proof").alias("above"))
            inner = (_with_siblings(level.where("n > 1")).withColumn("parent", F.floor(F.col("place") / FAN_OUT))
                     .join(above, ["tree", "parent"])
                     .withColumn("proof", F.concat(F.array(F.struct("before", "after")), "above")))
            last = last.unionByName(inner.select(*last.columns))
        proven = materialize(last, "manifest") if at else last
    return proven


def manifest(rows: DataFrame, group_col: str = "source", order_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``proof`` added.

    ``leaf_col`` holds each row's digest (see ``row_digest``).  A group's rows
    are in ascending order of ``order_col``, NULL first, and those that share
    a value in order of their digests.  Groups are in order of their names, NULL
    first, which is a group of its own.  Equal rows are leaves each.  Columns
    of ``rows`` that have the names of results are replaced.
    """
    # A mark before each name keeps NULL apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in RESULTS])
    leaves = materialize(rows.select(tree.alias("tree"), F.col(order_col).alias("by"), F.unhex(leaf_col).alias("digest"),
                                     others.alias("row")), "manifest")
    levels = _grown(_placed(leaves, "by", "digest").drop("by"))
    groups = _last_nodes(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _grown(_placed(groups, "group"))
    root = _last_nodes(top).select("tree", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    ends = _proven(top, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("proof"))
    whole = root.first()
    hexed = F.lower(F.hex("subroot"))
    return _proven(levels, materialize(ends, "manifest")).select(
        "row.*", hexed.alias("subroot"), F.lit(whole and whole["subroot"].hex()).cast("string").alias("root"), "proof")
