"""Reading state tables and page landings from Parquet folders or JDBC."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snapsync import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One state table by name, with its declared schema (no inference)."""
    schema = schemas.STATE_TABLES.get(name) or (schemas.PAGES if name.endswith("_pages") else None)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Spread landings over all task slots when the scan yields fewer splits.

    Parsing XML bodies costs far more CPU than moving them, and a landing
    table written as a few large row groups would otherwise be parsed by a
    few tasks.  A large table already scans as many splits, and then this is
    a no-op (no shuffle is added).
    """
    slots = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        return pages.repartition(slots)
    return pages


def read_landings(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Landed pages of one feed ('users', 'issues' or 'time_entries')."""
    return spread_for_parsing(spark.read.schema(schemas.PAGES).parquet(table_path(base, schemas.PAGE_TABLES[feed])))


def table_scan(spark: SparkSession, source: str, columns=None, where=None, *, table: str | None = None,
               jdbc_options: dict | None = None) -> DataFrame:
    """Chosen columns and rows of a relational table.

    ``source`` is a Parquet path, or a ``jdbc:`` URL with ``table`` naming the
    table; ``jdbc_options`` may carry ``partitionColumn``/``lowerBound``/
    ``upperBound``/``numPartitions`` so the read is split across executors.
    Column pruning and the filter reach the scan (Parquet pushdown, or the
    JDBC ``WHERE`` clause).
    """
    if source.startswith("jdbc:"):
        opts = {"url": source, "dbtable": table, **(jdbc_options or {})}
        df = spark.read.format("jdbc").options(**opts).load()
    else:
        df = spark.read.parquet(source)
    if columns:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df
