"""The split join must equal the plain join for every join type, hot keys included."""

from __future__ import annotations

import pytest

from snapsync.operators.joins import hot_keys, hot_keys_by_column, split_hot_join
from tests.conftest import spark_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    # Made-up skewed facts: key 1 holds most rows, some keys are NULL or missing from the dimension.
    facts = spark.range(0, 5000).selectExpr(
        "id", "CASE WHEN id % 10 < 6 THEN 1 WHEN id % 97 = 0 THEN NULL ELSE id % 50 END AS k")
    dim = spark.range(0, 40).selectExpr("id AS k", "concat('name', id) AS name")
    assert hot_keys(facts, "k", 0.2) == [1]
    want = spark_rows(facts.join(dim, "k", how))
    assert spark_rows(split_hot_join(facts, dim, "k", how)) == want
    assert spark_rows(split_hot_join(facts, dim, "k", how, hot_share=0.2)) == want


def test_hot_keys_of_entries(spark):
    from tests.conftest import data_root
    entries = spark.read.parquet(f"{data_root()}/sf0.01/mirror_entries.parquet")
    assert 1 in hot_keys(entries, "issue_id", 0.05)


def test_hot_keys_by_column_matches_single_columns(spark):
    facts = spark.range(0, 3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS a", "CASE WHEN id % 4 = 0 THEN NULL ELSE id % 2 END AS b")
    both = hot_keys_by_column(facts, ["a", "b"], 0.2)
    assert sorted(both["a"]) == sorted(hot_keys(facts, "a", 0.2)) == [7]
    assert sorted(both["b"]) == [0, 1]


def test_large_joins_are_made_in_parts_that_grow_in_number(spark, monkeypatch):
    from snapsync.operators import joins
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    facts = spark.range(0, 5000).selectExpr("id", "CASE WHEN id % 97 = 0 THEN NULL ELSE id % 700 END AS k")
    dim = spark.range(0, 600).selectExpr("id AS k", "concat('name', id) AS name")
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined = split_hot_join(facts, dim, "k", how, rows=5000)
        assert spark_rows(joined) == spark_rows(facts.join(dim, "k", how))
        assert how not in ("inner", "left") or joined.rdd.getNumPartitions() == 50


def test_new_ledger_rows_are_found_in_parts_that_follow_the_number_of_entries(spark, monkeypatch):
    from snapsync.operators import joins
    from snapsync.operators.ledger import new_ledger_rows
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    enriched = spark.range(0, 4000).selectExpr("id", "id AS work_order_id", "current_date() AS work_date", "1.5 AS hours",
                                               "'a' AS who", "'b' AS comments")
    # Every third entry is in the ledger, some twice; other ledger rows name no entry.
    ledger = spark.range(0, 3000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN id % 700 * 3 END AS source_entry_id")
    rows = new_ledger_rows(enriched, ledger, 5000, rows=4000)
    held = {r[0] for r in ledger.select("source_entry_id").collect()}
    assert sorted(r["source_entry_id"] for r in rows.collect()) == [i for i in range(4000) if i not in held]
    assert rows.rdd.getNumPartitions() == 40
