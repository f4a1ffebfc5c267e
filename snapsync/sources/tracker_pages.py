"""Parallel page fetcher for a tracker feed served in offset pages.

A Python data source (``spark.read.format("tracker_pages")``): the driver
fetches page 0 once to learn ``total_count``, then deals the offsets
``0, size, 2*size, ...`` out to input partitions, and executors fetch their
pages concurrently.  A page that the tracker doesn't have gives no row, and
``feed_completeness`` then counts it as missing; any other failure ends the
fetch.  Every row is one landing: offset, the total that this page
reported (the first page's if it can't be read), fetch time and the raw body, ready for ``snapsync.sources.pages``.

Options:
- ``url``: page address with ``{offset}`` and ``{limit}`` placeholders
  (``http(s)://`` or ``file://``); filters such as the work-order scope go
  into the query string here.
- ``page_size`` (default 100), ``pages_per_partition`` (default 16; more when
  the feed would need over ``MOST_PARTITIONS`` partitions).
- ``header.<Name>``: request headers, e.g. an API key; they are sent as
  given and never logged.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from snapsync.sources.merged_table import MergedTable

#: A feed is fetched by at most so many tasks; the number of pages isn't limited.
MOST_PARTITIONS = 400
#: What a fetch finds out about a page.
ATTEMPT = {"page_offset": pa.int64(), "total_count": pa.int64(), "fetched_at": pa.timestamp("us", "UTC"),
           "body": pa.string(), "problem": pa.string()}
ATTEMPTS = "page_offset bigint, total_count bigint, fetched_at timestamp, body string, problem string, fetch int"


def reported_total(body: bytes) -> int | None:
    """``total_count`` of the page's root element; None if there is no such number."""
    parser = ElementTree.XMLPullParser(events=("start",))
    try:
        parser.feed(body)
        _, root = next(iter(parser.read_events()))
        return int(root.get("total_count", ""))
    except (ElementTree.ParseError, StopIteration, ValueError):
        return None


def _fetch(url: str, headers: dict, timeout: float = 60.0) -> bytes:
    req = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


def _is_absent(error: urllib.error.URLError) -> bool:
    """Whether the tracker answered that there is no such page."""
    return getattr(error, "code", None) in (404, 410) or isinstance(error.reason, FileNotFoundError)


class PageNumbers(InputPartition):
    """Every ``step``-th page from ``first``, so that pages missing at the end of a feed are shared out evenly."""

    def __init__(self, first: int, pages: int, step: int):
        super().__init__((first, pages, step))
        self.numbers = range(first, pages, step)


class TrackerPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.size = int(options.get("page_size", 100))
        self.per_partition = int(options.get("pages_per_partition", 16))
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}
        first = _fetch(self._page_url(0), self.headers)
        self.total = reported_total(first)
        if self.total is None:
            raise ValueError("the first page reports no total_count, so the number of pages is unknown")

    def _page_url(self, offset: int) -> str:
        return self.url.format(offset=offset, limit=self.size)

    def partitions(self):
        pages = max(1, math.ceil(self.total / self.size))
        partitions = min(math.ceil(pages / self.per_partition), MOST_PARTITIONS)
        return [PageNumbers(p, pages, partitions) for p in range(partitions)]

    def read(self, partition: PageNumbers):
        for p in partition.numbers:
            offset = p * self.size
            try:
                body = _fetch(self._page_url(offset), self.headers)
            except urllib.error.URLError as error:
                if _is_absent(error):
                    continue
                raise
            total = reported_total(body)
            row = [offset, self.total if total is None else total, dt.datetime.now(dt.timezone.utc), body.decode("utf-8")]
            # One page a batch, so that a task holds one body however many pages it fetches.
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, ATTEMPT.values())], list(ATTEMPT)[:len(row)])


class TrackerPagesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tracker_pages"

    def schema(self) -> str:
        return "page_offset bigint, total_count bigint, fetched_at timestamp, body string"

    def reader(self, schema):
        return TrackerPagesReader(self.options)


def fetch_pages(spark: SparkSession, url: str, page_size: int = 100, headers: dict | None = None,
                pages_per_partition: int = 16) -> DataFrame:
    """Landings of every page of one feed, fetched in parallel by executors."""
    # Ship this module's classes by value so Python workers need no install of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TrackerPagesSource)
    reader = (spark.read.format("tracker_pages").option("url", url).option("page_size", page_size)
              .option("pages_per_partition", pages_per_partition))
    for k, v in (headers or {}).items():
        reader = reader.option(f"header.{k}", v)
    return reader.load()


def land_pages(spark: SparkSession, url: str, target: str, **kwargs) -> DataFrame:
    """Fetch every page that the tracker has once and write the landings, so later reads never fetch again."""
    fetch_pages(spark, url, **kwargs).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def fetched(offsets: DataFrame, url: str, page_size: int = 100, headers: dict | None = None) -> DataFrame:
    """One row per offset: the landed page, or the ``problem`` that kept it from landing.

    A page that can't be fetched or isn't whole XML keeps no other from
    landing.  Executors fetch their offsets one page at a time.
    """
    # Ship this module's functions by value so Python workers need no install of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in batch.column(0).to_pylist():
                body, total, problem = None, None, None
                try:
                    text = _fetch(url.format(offset=offset, limit=page_size), headers or {})
                    total, body = int(ElementTree.fromstring(text).get("total_count") or 0), text.decode("utf-8")
                except (OSError, ValueError, ElementTree.ParseError) as error:
                    problem = f"{type(error).__name__}: {error}"
                row = [offset, total, dt.datetime.now(dt.timezone.utc), body, problem]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, ATTEMPT.values())], list(ATTEMPT))

    slots = offsets.sparkSession.sparkContext.defaultParallelism
    return offsets.select(F.col("page_offset").cast("bigint")).repartition(slots).mapInArrow(
        run, "page_offset bigint, total_count bigint, fetched_at timestamp, body string, problem string")


class PageLandings:
    """Pages of one feed that are fetched in several goes.

    Each fetch asks only for the pages that none before it could land, and
    leaves landed pages as they are.
    """

    def __init__(self, spark: SparkSession, folder: str, url: str, page_size: int = 100, headers: dict | None = None):
        self.spark, self.url, self.size, self.headers = spark, url, page_size, headers
        self.attempts = MergedTable(spark, folder, ATTEMPTS)

    def landed(self) -> DataFrame:
        """All landed pages, ready to be parsed, and the number of the ``fetch`` that landed each."""
        return self.attempts.read(self.attempts.last_step()).where(F.col("problem").isNull()).drop("problem")

    def _expected(self) -> DataFrame:
        """Offsets of all pages that the feed has, by the largest total that it reported."""
        total = self.landed().agg(F.max("total_count")).first()[0]
        if total is None:
            total = reported_total(_fetch(self.url.format(offset=0, limit=self.size), self.headers or {}))
        if total is None:
            raise ValueError("the first page reports no total_count, so the number of pages is unknown")
        return self.spark.range(0, max(1, math.ceil(total / self.size)) * self.size, self.size).select(F.col("id").alias("page_offset"))

    def fetch(self, offsets: DataFrame | None = None) -> DataFrame:
        """Fetch the pages that are still missing, and return ``(page_offset, problem)`` of those that still are.

        ``offsets`` names the pages to have; by default all that the feed reports.
        """
        step = self.attempts.last_step()
        step = 0 if step is None else step + 1
        wanted = (self._expected() if offsets is None else offsets).select("page_offset").distinct()
        missing = wanted.join(self.landed(), "page_offset", "left_anti")
        self.attempts.append(step, fetched(missing, self.url, self.size, self.headers).withColumn("fetch", F.lit(step + 1)))
        tried = self.attempts.scan(self.attempts.parts(step)[-1:])
        return tried.where(F.col("problem").isNotNull()).select("page_offset", "problem")
