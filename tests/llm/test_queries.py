"""Queries over whole corpus tables against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from snapsync.llm import queries

WORDS = "one two three four five six seven eight nine ten".split()
LONG = " ".join(f"{a}{b}" for a in WORDS[:5] for b in WORDS)
TEXTS = [None, "", "too short to keep", LONG, " ".join(WORDS * 8), f"{LONG} under the MIT license, under the mit license: CC by-nc",
         "Apache License, Version 2.0 and more", "undermit the mit license"]
PLACES = {5: [50, 54, 58], 6: [0]}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", [None, "b", "a"][i % 3], len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    return path


def test_documents_fail_by_length_or_repetition(spark, folder):
    got = {r["doc_id"]: r for r in queries.document_quality(spark, folder).collect()}
    assert {i for i, r in got.items() if r["base_failed"]} == {0, 1, 2, 4, 6, 7}
    assert not any(r["kept"] for r in got.values() if r["base_failed"])


def test_places_of_license_phrases(spark, folder):
    for r in queries.license_mentions(spark, folder).collect():
        places = PLACES.get(r["doc_id"], [])
        assert (r["n_base"], r["first_word"], r["last_word"]) == (len(places), min(places, default=None), max(places, default=None))


def test_sources_are_weighed_in_order_with_null_last(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    size = {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    total = {s: sum(n for i, n in size.items() if i % 3 == s) for s in range(3)}
    # Sources a, b and none weigh 5, 2 and 1; none may give more than twice its words.
    target, free, rest = {}, {2: 5, 1: 2, 0: 1}, 1.5 * sum(total.values())
    while free:
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if share[s] > 2 * total[s]]
        target |= {s: 2 * total[s] for s in full} if full else share
        rest -= sum(target[s] for s in full)
        free = {s: w for s, w in free.items() if full and s not in full}
    for r in rows:
        source = r["doc_id"] % 3
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 2 * r["size"]
