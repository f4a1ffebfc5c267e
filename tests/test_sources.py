"""Sources and sinks round-trip through fresh folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from snapsync.sources import pages as P
from snapsync.sources.sinks import RunFolder, append_sink, keyed_change_sink
from snapsync.sources.tables import read_landings, table_scan
from tests.conftest import data_root, spark_rows


def test_xml_files_read_like_landing_rows(spark):
    base = f"{data_root()}/odd"
    folder = tempfile.mkdtemp(prefix="pages-")
    rows = read_landings(spark, base, "users").select("page_offset", "body").collect()
    for r in rows:
        with open(os.path.join(folder, f"{r['page_offset']}-{len(os.listdir(folder))}.xml"), "w",
                  encoding="utf-8") as f:
            f.write(r["body"])
    from_files = P.xml_feed_scan(spark, folder, P.USERS)
    from_rows = P.page_records(read_landings(spark, base, "users"), P.USERS).drop(*P.SLOT_META)
    assert spark_rows(from_files) == spark_rows(from_rows)


def test_table_scan_prunes_and_filters(spark):
    path = f"{data_root()}/sf0.01/work_ledger.parquet"
    df = table_scan(spark, path, ["id", "hours"], F.col("hours") > 4)
    assert df.columns == ["id", "hours"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hours), GreaterThan(hours,4" in plan
    assert df.where(F.col("hours") <= 4).count() == 0


def test_append_sink_skips_empty_and_appends(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="append-"), "ledger")
    rows = spark.range(0, 5).selectExpr("id", "CAST(id AS DECIMAL(18,4)) AS hours")
    assert append_sink(rows.where("id < 0"), target) == 0
    assert not os.path.exists(target)
    append_sink(rows, target)
    append_sink(rows.where("id >= 3"), target)
    assert spark.read.parquet(target).count() == 7


def test_change_set_and_run_folder(spark):
    root = tempfile.mkdtemp(prefix="run-")
    run = RunFolder(spark, root)
    df = run.write("t", spark.range(0, 3).withColumn("__hidden", F.lit(1)), {"rows": F.count(F.lit(1))})
    assert df.columns == ["id"] and run.metrics["t"]["rows"] == 3
    assert not run.is_committed()
    run.commit({"tables": ["t"]})
    assert run.is_committed()
    staging = os.path.join(root, "staging")
    keyed_change_sink(spark.createDataFrame([("delete", 5)], "action string, id bigint"), staging)
    assert spark.read.parquet(staging).first()["action"] == "delete"


@pytest.mark.parametrize("total,pages", [(0, 1), (1, 1), (100, 1), (101, 2), (250, 3)])
def test_fetcher_reads_every_page_once(spark, total, pages):
    from snapsync.sources.tracker_pages import fetch_pages
    folder = tempfile.mkdtemp(prefix="served-")
    # Made-up user pages served as files, one per offset.
    for offset in range(0, max(total, 1), 100):
        body = "".join(f"<user><id>{i}</id></user>" for i in range(offset, min(offset + 100, total)))
        with open(os.path.join(folder, f"{offset}.xml"), "w", encoding="utf-8") as f:
            f.write(f'<users total_count="{total}">{body}</users>')
    got = fetch_pages(spark, f"file://{folder}/{{offset}}.xml", pages_per_partition=1)
    rows = got.select("page_offset", "total_count").orderBy("page_offset").collect()
    assert [r["page_offset"] for r in rows] == [p * 100 for p in range(pages)]
    assert {r["total_count"] for r in rows} == {total}
    records = P.page_records(got, P.USERS)
    assert records.count() == total


def test_a_page_that_the_tracker_lacks_keeps_no_other_from_landing(spark):
    from snapsync.sources.tracker_pages import land_pages
    folder = tempfile.mkdtemp(prefix="served-")
    # Made-up user pages: the feed reports far more records than it has pages for, and one page in between is gone.
    for offset in (0, 200, 300):
        with open(os.path.join(folder, f"{offset}.xml"), "w", encoding="utf-8") as f:
            f.write(f'<users total_count="500000"><user><id>{offset}</id></user></users>')
    landed = land_pages(spark, f"file://{folder}/{{offset}}.xml", os.path.join(folder, "landed"))
    assert sorted(tuple(r) for r in landed.select("page_offset", "total_count").collect()) == [
        (0, 500000), (200, 500000), (300, 500000)]
    assert sorted(r["id"] for r in P.page_records(landed, P.USERS).select("id").collect()) == ["0", "200", "300"]
