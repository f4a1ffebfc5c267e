"""Hard negatives: rows that score high against an anchor, but not as high as its positives.

Vectors are split into two halves, and each half has its own codebook.  Two
codes name a cell, and how far a code's members lie from it bounds the score
that any of them can reach.  An anchor visits cells in order of the sum of both
bounds, which a heap yields without listing all cells, and stops once no
unvisited cell can change its result.  So every result is exact.

Vectors are dealt into shards of neighbouring cells.  An anchor only goes to
the shards that can still matter: those whose bound reaches the score that it
has found in its own shard, or the lower end of the windows that its positives
set.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.session import materialize

POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives in percent of the positive's.
LEAST, MOST = 30, 90
SCALE = 256
SAMPLE_ROWS = 20_000
MOST_CODES = 64
CELL_ROWS = 20
SHARD_ROWS = 4000
#: Anchors that one task takes at once.
BLOCK_ROWS = 2000
LONG = (1 << 63) - 1
WINDOWS = "id bigint, label string, vector array<double>, windows array<struct<no: bigint, low: bigint, high: bigint>>"
HITS = "anchor bigint, no bigint, id bigint, score bigint"


def kmeans(points: np.ndarray, codes: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Centres of at most ``codes`` groups of points."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:codes]]
    for _ in range(rounds):
        nearest = nearest_code(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centres))
        centres = sums[held > 0] / held[held > 0, None]
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles; beyond the range of a long they stay at its end."""
    if np.abs(points).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 1 << 53:
        return (points @ query).astype(np.int64)
    exact = ([int(x) for x in row] for row in points)
    whole = [int(x) for x in query]
    return np.array([max(-LONG, min(LONG, sum(a * b for a, b in zip(row, whole)))) for row in exact], np.int64)


class Codebooks:
    """Both halves' codes, how far their members lie from them, and which cells hold vectors."""

    def __init__(self, codes: list[np.ndarray], radii: list[np.ndarray], cells: np.ndarray, families: int):
        self.codes, self.radii, self.cells, self.families = codes, radii, cells, families

    def bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each half, the most that each code's members can add to a query's score."""
        at, out = 0, []
        for codes, radii in zip(self.codes, self.radii):
            part = queries[:, at:at + codes.shape[1]]
            at += codes.shape[1]
            length = np.sqrt((part ** 2).sum(axis=1))[:, None]
            slack = 1e-9 * length * (np.sqrt((codes ** 2).sum(axis=1)) + radii) + 1e-6
            out.append(np.nan_to_num(part @ codes.T + length * radii + slack, nan=np.inf, posinf=np.inf))
        return out

    def family_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and family of cells, the highest score that a vector there can reach."""
        first, second = self.bounds(queries)
        best = np.full((len(queries), self.families), -np.inf)
        for code, held in enumerate(self.cells):
            if held.any():
                family = family_of(code, len(self.cells), self.families)
                best[:, family] = np.maximum(best[:, family], first[:, code] + second[:, held].max(axis=1))
        return best


def family_of(code, codes: int, families: int):
    """Families are runs of the first half's codes."""
    return code * families // codes


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """``(bound, i, j)`` of all pairs of codes, highest sum of bounds first.

    From each pair only the next one in either half can follow, so the heap
    holds the frontier and never all pairs.
    """
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)] if len(a) and len(b) else []
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def best_in_windows(scores: np.ndarray, ids: np.ndarray, windows: list, most: int) -> list[np.ndarray]:
    """For each window, the places of the best scores within it, ties by id."""
    order = np.lexsort((ids, -scores))
    return [order[(scores[order] >= w["low"]) & (scores[order] <= w["high"])][:most] for w in windows]


def _search(books: Codebooks, same_label: bool, most: int):
    """Finds each anchor's best rows within its windows in one shard."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            points, queries = np.stack(rows["vector"]), np.stack(anchors["vector"])
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            cells = rows.groupby(["first", "second"]).indices
            codes, others = (np.unique(rows[c]) for c in ("first", "second"))
            first, second = books.bounds(queries)
            for at, anchor in enumerate(anchors.itertuples()):
                fits = ((labels == anchor.label) & (ids != anchor.id)) if same_label else labels != anchor.label
                windows, todo, seen, held, goal = list(anchor.windows), [], np.empty(0, np.int64), 0, 64
                lowest = min(w["low"] for w in windows)
                scores, best = np.empty(0, np.int64), [np.empty(0, np.int64)] * len(anchor.windows)
                for bound, i, j in cells_by_bound(first[at][codes], second[at][others]):
                    members = cells.get((codes[i], others[j]))
                    # A window is certain once it is full of scores above the bound, or the bound is below it.
                    if held >= goal or bound < lowest:
                        new = np.concatenate([np.empty(0, np.int64), *todo])
                        seen, scores = np.append(seen, new), np.append(scores, products(points[new], queries[at]))
                        todo, held, goal = [], 0, 2 * goal
                        best = best_in_windows(scores, ids[seen], windows, most)
                        if all(bound < w["low"] or len(b) == most and scores[b[-1]] > bound for w, b in zip(windows, best)):
                            break
                    if members is not None:
                        members = members[fits[members]]
                        todo.append(members)
                        held += len(members)
                if todo:
                    new = np.concatenate(todo)
                    seen, scores = np.append(seen, new), np.append(scores, products(points[new], queries[at]))
                    best = best_in_windows(scores, ids[seen], windows, most)
                found += [(anchor.id, w["no"], ids[seen[b]], scores[b]) for w, places in zip(windows, best) for b in places]
        return pd.DataFrame(found, columns=[c.split()[0] for c in HITS.split(", ")])
    return run


def _routed(anchors: DataFrame, books: Codebooks, salts: Column) -> DataFrame:
    """Each anchor once per shard that can hold a score within its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                low = np.array([min(w["low"] for w in windows) for windows in batch.column(3).to_pylist()])
                reached = books.family_bounds(np.stack(batch.column(2).to_numpy(zero_copy_only=False))) >= low[:, None]
                row, family = np.nonzero(reached)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(family.astype(np.int32))],
                                                 [*batch.schema.names, "family"])

    routed = anchors.select("id", "label", "vector", "windows").mapInArrow(run, f"{WINDOWS}, family int")
    return routed.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))


def _best(hits: DataFrame, most: int) -> DataFrame:
    """The best hits of each window over all shards, numbered from 1; a shard gives at most ``most``."""
    order = Window.partitionBy("anchor", "no").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each part times ``scale``, rounded down, so that scores are exact; beyond the range of a long it stays at its end."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _fitted(rows: DataFrame, n: int, dims: int) -> list[np.ndarray]:
    """One codebook for each half, from at most about ``SAMPLE_ROWS`` vectors."""
    share = min(1.0, SAMPLE_ROWS / n)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share).select("vector").collect()
    points = np.array([r["vector"] for r in sample] or [[0.0] * dims], float)
    codes = max(1, min(MOST_CODES, round((n / CELL_ROWS) ** 0.5)))
    return [kmeans(part, codes) for part in (points[:, :dims // 2], points[:, dims // 2:])]


def _coded(rows: DataFrame, codes: list[np.ndarray]) -> DataFrame:
    """Rows with the code of each half, and how far they lie from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch.column(3).to_numpy(zero_copy_only=False))
                columns, at = list(batch.columns), 0
                for own in codes:
                    part = points[:, at:at + own.shape[1]]
                    at += own.shape[1]
                    code = nearest_code(part, own)
                    columns += [pa.array(code.astype(np.int32)), pa.array(np.sqrt(((part - own[code]) ** 2).sum(axis=1)))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "first", "first_radius", "second", "second_radius"])

    return rows.select("id", "label", "anchor", "vector").mapInArrow(
        run, "id bigint, label string, anchor boolean, vector array<double>, first int, first_radius double, "
             "second int, second_radius double")


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of the vectors in whole numbers (see
    ``whole_numbers``).  An anchor's positives are its best other rows of the
    same label.  For each, the negatives are the best rows of other labels that
    score from ``least`` to ``most`` percent of it, ranked from 1.  Ties go to
    the smaller id.

    Rows without an id or label, and vectors that are NULL or hold NULL or
    non-finite parts take no part.  Shorter vectors count as if zeros followed.
    Of rows that share an id the least by label and vector counts.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    given = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & _usable(vector)).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.struct(F.col(label_col).cast("string").alias("label"), whole_numbers(vector).alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = materialize(given.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives")
    n, dims = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector"))))

    codes = _fitted(rows, max(n, 1), dims)
    coded = materialize(_coded(rows, codes), "negatives")
    # One row per cell reaches the driver, at most MOST_CODES squared.
    cells = coded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("rows"), F.max("first_radius").alias("a"),
                                                 F.max("second_radius").alias("b")).collect()
    radii, held = [np.zeros(len(c)) for c in codes], np.zeros([len(c) for c in codes], bool)
    families = max(1, min(len(codes[0]), -(-n // SHARD_ROWS)))
    sizes = [0] * families
    for c in cells:
        held[c["first"], c["second"]] = True
        radii[0][c["first"]] = max(radii[0][c["first"]], c["a"])
        radii[1][c["second"]] = max(radii[1][c["second"]], c["b"])
        sizes[family_of(c["first"], len(codes[0]), families)] += c["rows"]
    books = Codebooks(codes, radii, held, families)

    salts = F.element_at(F.array(*[F.lit(max(1, -(-size // SHARD_ROWS))) for size in sizes]), F.col("family") + 1)
    shards = (coded.withColumn("family", F.floor(F.col("first") * families / len(codes[0])).cast("int"))
              .withColumn("salt", F.pmod(F.xxhash64("id"), salts).cast("int")))
    anchors = shards.where("anchor")
    blocks = -(-anchors.count() // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("int")
    dealt = shards.select("id", "label", "vector", "first", "second", "family", "salt",
                          F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))).alias("block"))

    def search(queries: DataFrame, same_label: bool, best: int) -> DataFrame:
        shard = ["family", "salt", "block"]
        hits = dealt.groupBy(*shard).cogroup(queries.withColumn("block", block).groupBy(*shard)).applyInPandas(
            _search(books, same_label, best), HITS)
        return materialize(_best(hits, best), "negatives")

    def window(no, low, high) -> Column:
        return F.struct(*[F.lit(v).cast("bigint").alias(name) if not isinstance(v, Column) else v.cast("bigint").alias(name)
                          for name, v in (("no", no), ("low", low), ("high", high))])

    near = search(anchors.withColumn("windows", F.array(window(0, -LONG, LONG))), True, positives)
    reached = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").alias("reached"))
    wide = (anchors.select("id", "label", "vector").join(reached, "id", "left")
            .withColumn("windows", F.array(window(0, F.coalesce("reached", F.lit(-LONG)), LONG))))
    chosen = search(_routed(wide, books, salts), True, positives)

    percent = F.col("score").cast("decimal(20,0)") / 100
    asked = (chosen.where("score >= 0").groupBy(F.col("anchor").alias("id"))
             .agg(F.collect_list(window(F.col("id"), F.ceil(percent * least), F.floor(percent * most))).alias("windows")))
    found = search(_routed(anchors.select("id", "label", "vector").join(asked, "id"), books, salts), False, negatives)
    scores = chosen.select("anchor", F.col("id").alias("no"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "no"]).select(
        F.col("anchor").alias("anchor_id"), F.col("no").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
