"""Exact duplicates, hash trees and hard negatives against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsync.llm import exact, manifest, negatives


@pytest.mark.parametrize("block", [4, 8192])
def test_equal_texts_share_a_group(spark, monkeypatch, block):
    monkeypatch.setattr(exact, "BLOCK_BYTES", block)
    texts = [None, "", "abcd", "abcdabcd", "abcdabcdabcd", "abcde", "abcdé", "abcd" * 9, "abcd" * 9 + "x", "abcd" * 8 + "abce", " abcd",
             "x" * 30_000 if block > 4 else "x" * 300]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(60)] + [(100 + i, "abcdabcd", "clash") for i in range(200)]
    rows += [(7, texts[7], "clash"), (None, "abcde", "clash"), (None, None, "clash"), (None, "alone", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string").withColumn("source", F.lit("s"))
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(-1 if i is None else i)
    want = sorted((i, max(g), len(g)) for g in groups.values() for i in g)
    got = exact.exact_duplicates(docs)
    assert got.columns == ["doc_id", "source", "keep_id", "group_size", "kept"]
    found = got.collect()
    assert sorted((-1 if r[0] is None else r[0], -1 if r[2] is None else r[2], r[3]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over some digests, and each leaf's siblings on all levels."""
    level, place, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, at in zip(proofs, place):
            run = level[at // 16 * 16:at // 16 * 16 + 16]
            proof += run[:at % 16] + run[at % 16 + 1:]
        level, place = [H(*level[at:at + 16]) for at in range(0, len(level), 16)], [at // 16 for at in place]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 300, None: 17, "": 16, "ä": 1, "a": 257}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_every_row_proves_the_root(spark, sizes):
    rows = [(i, source, f"text {i}" if i % 5 else None) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string").withColumn("root", F.lit("clash"))
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    got = manifest.manifest(leaves.repartition(5)).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof"),
        manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"), manifest.folded_root(F.col("root"), F.col("proof")).alias("forged"))
    got = {r["doc_id"]: r for r in got.collect()}
    size = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: [(i, H(size(i), size(t))) for i, source, t in rows if source == s] for s in order}
    trees = {s: tree([leaf for _, leaf in own[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    assert len(got) == len(rows)
    for s, above in zip(order, upper):
        for (i, leaf), proof in zip(own[s], trees[s][1]):
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"], r["folded"], r["proof"]) == (leaf, trees[s][0], root, root, H(*proof, *above))
            assert r["forged"] != root or len(rows) == 1


def test_a_manifest_takes_odd_rows(spark):
    rows = [(1, "a", "x")] * 3 + [(None, "a", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("leaf", manifest.row_digest(F.col("text")))
    got = manifest.manifest(docs)
    assert got.count() == 5 and got.where(manifest.folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert manifest.manifest(docs.limit(0)).count() == 0


def brute_negatives(rows):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items() if i != a}
        score = {i: max(-negatives.LONG, min(negatives.LONG, s)) for i, s in score.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in ranked if whole[i][0] != whole[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(a, p, at, i, score[p], score[i]) for at, i in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, cell", [(4000, 20), (60, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard, cell):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(negatives, "CELL_ROWS", cell)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 7))
    rows = [(i, i % 4, (centres[i % 12] + rng.normal(size=7) * 0.8).tolist()) for i in range(500)]
    rows += [(500 + i, i % 3, rows[10][2]) for i in range(150)]
    rows += [(700, 1, None), (710, None, [1.0] * 7), (720, 1, [float("nan")] * 7), (730, 1, [None] + [1.0] * 6), (740, 2, [2.0, 3.0]),
             (750, 2, []), (760, 9, [1.0] * 7), (None, 1, [1.0] * 7), (770, 3, [0.0] * 7), (780, 1, [1e12] * 7), (790, 2, [9e11] + [5e11] * 6)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + rows[:3]], "vec_id bigint, label int, embedding array<double>, score string")
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    pad = lambda v: v and v + [0.0] * (7 - len(v))
    want = brute_negatives([(i, label, pad(v) if v else v if v is None else [0.0] * 7) for i, label, v in rows])
    assert sorted(map(tuple, got.collect())) == want and {780, 790} & {r[0] for r in want}
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
