"""Shared fixtures: a local Spark session, the table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time
from decimal import Decimal
import datetime as dt

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["user_pages", "issue_pages", "entry_pages", "mirror_users", "mirror_issues", "mirror_entries",
          "staff", "work_ledger", "work_orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    s = (SparkSession.builder.master("local[8]").appName("snapsync-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="snapsync-test-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v) if v is not None else ("n", None)


def norm_rows(rows) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list:
    cols = ", ".join(f'"{c}"' for c in columns)
    return norm_rows(con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall())
