"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are assigned to the nearest of a set of unit centroids.  Two vectors
above the cosine threshold are at most a known distance apart, so a vector can
only have near duplicates in another cell if it lies that close to the plane
between both centroids; it then visits that cell too.  No link is lost at the
cells' borders.  Within a cell, vectors are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.operators.graph import connected_components
from snapsync.session import materialize

COSINE = 0.98
CELL_ROWS = 2000
MOST_CELLS = 1024
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1500
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; scaling by the largest part first avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centroids of unit vectors; fewer than ``cells`` if some stay empty."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:cells]]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1)
        centroids = sums[length > SLACK] / length[length > SLACK, None]
    return centroids


def _valid(vector: Column) -> Column:
    """Whether a vector has a direction: finite parts only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells(distinct: DataFrame, centroids: dict[int, np.ndarray], reach: float) -> DataFrame:
    """``(node, copies, label, dims, vector, home, cell)``: each vector in its own cell and those it visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(3).to_numpy(zero_copy_only=False)
            for size in np.unique(dims):
                rows = batch.filter(pa.array(dims == size))
                points, own = unit(np.stack(rows.column(4).to_numpy(zero_copy_only=False))), centroids[int(size)]
                near = points @ own.T
                home = near.argmax(axis=1)
                between = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))
                # A pair is compared in the lower of its two home cells, so vectors only visit lower ones.
                visits = near[np.arange(len(near)), home][:, None] - near <= (reach + SLACK) * between[home]
                visits &= np.arange(len(own)) < home[:, None]
                visits[np.arange(len(near)), home] = True
                row, cell = np.nonzero(visits)
                yield pa.RecordBatch.from_arrays([*rows.take(pa.array(row)).columns, pa.array(home[row].astype(np.int32)),
                                                  pa.array(cell.astype(np.int32))], [*rows.schema.names, "home", "cell"])

    return distinct.mapInArrow(run, "node bigint, copies bigint, label string, dims int, vector array<double>, "
                                    "home int, cell int")


def _links_in_block(cosine: float):
    """Links between a block of a cell's own vectors and a block of all vectors in that cell, visitors included."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, _, _, own_block, block = key
        points, copies = unit(np.stack(rows["vector"])), rows["copies"].to_numpy()
        own = np.flatnonzero(rows["own_block"] == own_block)
        others = np.flatnonzero(rows["block"] == block)
        a, b = np.nonzero(points[own] @ points[others].T >= cosine)
        a, b = own[a], others[b]
        a, b = a[a != b], b[a != b]
        # Two of the cell's own vectors meet a second time with their parts swapped; a visitor is only ever the other one.
        visits = rows["own_block"].isna().to_numpy()[b]
        n_links = np.bincount(a, copies[b], len(rows)) + np.bincount(b[visits], copies[a[visits]], len(rows))
        root = np.arange(len(rows))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            np.minimum.at(lower, b, root[a])
            if (lower == root).all():
                break
            root = lower
        node, linked = rows["node"].to_numpy(), np.union1d(a, b)
        return pd.DataFrame({"node": node[linked], "root": node[root[linked]], "n": n_links[linked].astype(np.int64)})
    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row.

    Vectors of the same label and length link if their cosine reaches the
    threshold.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the least id reachable over links, and ``kept`` marks
    the row that represents its component.  Rows without a label and vectors
    that are NULL, zero or not finite link with nothing.  Equal vectors are
    compared once, however many rows hold them.  Centroids are fitted on at
    most about ``SAMPLE_ROWS`` vectors; all vectors are compared.
    """
    rows = materialize(vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    comparable = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & _valid(F.col("vector")))
    distinct = materialize(comparable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
                           .select("node", "copies", "label", F.size("vector").alias("dims"), "vector"), "vectors")
    n = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / max(1, n)))
    by_length: dict[int, list] = {r["dims"]: [np.eye(1, r["dims"])[0]] for r in distinct.select("dims").distinct().collect()}
    for r in sample.select("dims", "vector").collect():
        by_length[r["dims"]].append(r["vector"])
    cells = min(MOST_CELLS, -(-n // CELL_ROWS))
    centroids = {dims: spherical_kmeans(unit(np.array(v[1:] or v)), cells) for dims, v in by_length.items()}

    placed = materialize(_cells(distinct, centroids, float(np.sqrt(2 - 2 * cosine))), "vectors")
    cell = ["label", "dims", "cell"]
    is_own = F.col("home") == F.col("cell")
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"),
                                       F.ceil(F.count_if(is_own) / BLOCK_ROWS).alias("own_blocks"))
    # A cell's own vectors meet all vectors in it; visitors don't meet each other, as another cell compares them.
    blocked = (placed.join(blocks.where("own_blocks > 0"), cell)
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("own_block", F.when(is_own, F.pmod(F.xxhash64("node"), "own_blocks"))))

    def meetings(count: str, own_block: Column, block: Column) -> Column:
        numbers = F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)
        return F.transform(numbers, lambda i: F.struct(F.coalesce(own_block, i).alias("i"), F.coalesce(block, i).alias("j")))

    free = F.lit(None).cast("bigint")
    as_other = meetings("own_blocks", free, F.col("block"))
    as_own = F.when(is_own, meetings("blocks", F.col("own_block"), free)).otherwise(F.array())
    paired = (blocked.withColumn("pair", F.explode(F.array_union(as_other, as_own)))
              .select(*cell, "pair.i", "pair.j", "node", "copies", "vector", "block", "own_block"))
    found = materialize(paired.groupBy(*cell, "i", "j")
                        .applyInPandas(_links_in_block(cosine), "node bigint, root bigint, n bigint"), "vectors")

    components = (connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
                  .select(F.col("v").alias("node"), F.col("label").alias("component")))
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = materialize(distinct.join(links, "node", "left").join(components, "node", "left")
                        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                F.coalesce("component", "node").alias("component")), "vectors")
    component = F.coalesce("component", "id")
    return (rows.join(nodes, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
