"""Connected components and the identity graph on small graphs made up for the tests."""

from __future__ import annotations

import random

from snapsync.operators.graph import connected_components, identity_clusters


def labels(spark, edges, schema="a bigint, b bigint"):
    return {r["v"]: r["label"] for r in connected_components(spark.createDataFrame(edges, schema)).collect()}


def test_a_long_shuffled_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    assert labels(spark, list(zip(ids, ids[1:]))) == {i: 0 for i in range(1000)}


def test_stars_loops_repeats_and_nulls(spark):
    edges = [(9, i) for i in range(20, 400)] + [(5, 5), (3, 4), (4, 3), (3, 4), (None, 1), (2, None)]
    assert labels(spark, edges) == {3: 3, 4: 3, 9: 9} | {i: 9 for i in range(20, 400)}
    assert labels(spark, []) == {}


def test_an_address_connects_only_when_a_user_and_a_staff_row_hold_it(spark):
    users = spark.createDataFrame([(1, "a@x", 0), (2, "a@x", 0), (3, " B@x", 0), (4, "", 12), (5, None, 99)],
                                  "id bigint, mail string, employee_id bigint")
    staff = spark.createDataFrame([(10, "c@x"), (11, "c@x"), (12, "b@x"), (13, "b@x ")], "id bigint, email string")
    got = {(r["kind"], r["id"]): (r["cluster_key"], r["size"])
           for r in identity_clusters(spark, users, staff).collect()}
    alone = {("user", i): (f"u{i}", 1) for i in (1, 2, 5)} | {("staff", i): (f"s{i}", 1) for i in (10, 11)}
    together = [("user", 3), ("user", 4), ("staff", 12), ("staff", 13)]
    assert got == alone | {k: ("u3", 4) for k in together}
