"""Connected components, and the account/staff identity graph built on them.

Components are found by alternating two steps on a set of edges that all point
from a larger to a smaller vertex.  The *large star* step re-points every edge
at the least neighbour of its lower end; the *small star* step ties all lower
neighbours of a vertex to the least of them.  Both keep components intact and
shorten paths by a factor per round, so a chain of ``n`` vertices needs about
``log n`` rounds, and the edge set never outgrows the input.

Every round is written to the session's shared checkpoint folder, so a lost
executor never replays earlier rounds.  The per-vertex minima of large graphs
are written too: the joins then shuffle both sides plainly, and adaptive
execution can split the partition of a vertex that very many edges share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapsync.functions import normal_mail
from snapsync.session import materialize

USER, STAFF, ADDRESS = 0, 1, 2
LARGE_EDGES = 1_000_000
TASK_EDGES = 100_000


def _kept(rows: DataFrame, large: bool) -> DataFrame:
    """Per-vertex minima as the joins need them: written if there are many (see above)."""
    return materialize(rows, "components") if large else rows


def _large_star(edges: DataFrame, large: bool) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _kept(both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m")).select("b", F.least("b", "m").alias("m")), large)
    return edges.join(least, "b").select("a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, large: bool) -> DataFrame:
    least = _kept(edges.groupBy("a").agg(F.min("b").alias("m")), large)
    ties = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return ties.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _packed(edges: DataFrame, most: int) -> DataFrame:
    """At most ``most`` edges in as many partitions as they fill, so that a small graph isn't written as many tiny files."""
    return edges.coalesce(max(edges.sparkSession.sparkContext.defaultParallelism, -(-most // TASK_EDGES)))


def _written(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Edges written and read back, and an order-free digest of them, taken on the way."""
    digest = Observation()
    watched = edges.observe(digest, F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    return materialize(watched, "components"), digest.get


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected ``edges(a, b)`` to ``(v, label)``: the least vertex of each component.

    Any orderable vertex type will do.  Self-loops, repeated edges and NULL
    ends are ignored; a vertex without an edge to another is not returned (it
    is its own component).
    """
    edges, before = _written(edges.where(F.col("a") != F.col("b"))
                             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    large = before["rows"] > LARGE_EDGES
    while before["rows"]:
        bent = materialize(_packed(_large_star(edges, large), before["rows"]), "components")
        edges, after = _written(_packed(_small_star(bent, large), before["rows"]))
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("v"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("v"), F.col("b").alias("label")).unionByName(roots)


def _vertex(rank: int, id_col: Column, mail_col: Column | None = None) -> Column:
    mail = mail_col if mail_col is not None else F.lit(None).cast("string")
    return F.struct(F.lit(rank).alias("r"), id_col.cast("bigint").alias("i"), mail.alias("m"))


def identity_clusters(spark: SparkSession, users: DataFrame, staff: DataFrame) -> DataFrame:
    """Tracker accounts and staff rows grouped through shared addresses or existing links.

    An address connects its holders only if both a user and a staff row hold
    it.  It is a vertex of its own, so it adds one edge per holder, never one
    per pair.
    """
    people = (users.select(_vertex(USER, F.col("id")).alias("v"), normal_mail(F.col("mail")).alias("nm"),
                           F.when(F.col("employee_id") != 0, F.col("employee_id")).alias("link"))
              .unionByName(staff.select(_vertex(STAFF, F.col("id")).alias("v"),
                                        normal_mail(F.col("email")).alias("nm"),
                                        F.lit(None).cast("bigint").alias("link"))))
    held = people.where(F.col("nm").isNotNull())
    shared = held.groupBy("nm").agg(F.min("v.r").alias("lo"), F.max("v.r").alias("hi")).where("lo < hi").select("nm")
    addresses = (held.join(shared, "nm", "left_semi")
                 .select(F.col("v").alias("a"), _vertex(ADDRESS, F.lit(0), F.col("nm")).alias("b")))
    links = (people.where(F.col("link").isNotNull())
             .join(staff.select(F.col("id").alias("link")), "link", "left_semi")
             .select(F.col("v").alias("a"), _vertex(STAFF, F.col("link")).alias("b")))
    labels = connected_components(addresses.unionByName(links))
    labelled = (people.join(labels, "v", "left")
                .select("v", F.coalesce("label", "v").alias("label")))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    key = F.concat(F.when(F.col("label.r") == USER, F.lit("u")).otherwise(F.lit("s")),
                   F.col("label.i").cast("string"))
    return (labelled.join(sizes, "label")
            .select(F.when(F.col("v.r") == USER, F.lit("user")).otherwise(F.lit("staff")).alias("kind"),
                    F.col("v.i").alias("id"), key.alias("cluster_key"), "size"))
