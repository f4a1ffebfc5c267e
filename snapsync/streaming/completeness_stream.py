"""Streaming feed-completeness monitor.

The three landing tables are read as one stream.  The verdict needs to know how
many different record ids a feed has shown, and ids come again with every retry.
They are kept as bitmaps: one bit per id, 32,768 ids to a row.  Setting a bit
twice changes nothing, so landings may repeat and arrive in any order, and the
bitmaps of a micro-batch are merged into the earlier ones with a plain OR.
Offsets of intact pages, about one for a hundred ids, are kept as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.functions import parse_key
from snapsync.operators.feeds import expected_pages, is_expected_offset
from snapsync.session import fresh_folder
from snapsync.sources import pages as P
from snapsync.sources.merged_table import MOST_PARTS, MergedTable
from snapsync.sources.tables import table_path
from snapsync.streaming.entry_stream import landing_stream

IDS = "feed string, bucket bigint, bits binary"
PAGES = "feed string, page_offset bigint, total_count bigint"


def landed_ids(landings: DataFrame, feed: str) -> DataFrame:
    """Per landing: the reported total, the offset if the page is intact, and its integer record ids."""
    parsed = P.parse_landings(landings, P.SPECS[feed])
    ids = F.filter(F.transform("records", lambda r: parse_key(r["id"])), lambda i: i.isNotNull())
    return parsed.select(F.lit(feed).alias("feed"), "total_count", F.when(F.col("well_formed"), F.col("page_offset")).alias("page_offset"),
                         F.when(F.col("well_formed"), ids).alias("ids"))


def id_bitmaps(landed: DataFrame) -> DataFrame:
    """``(feed, bucket, bits)``: one bit for each different id."""
    ids = landed.select("feed", F.explode("ids").alias("id"))
    return (ids.groupBy("feed", F.bitmap_bucket_number("id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits")))


def merged_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("feed", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def merged_pages(pages: DataFrame) -> DataFrame:
    """Each intact page once, with the largest total reported along with it; malformed ones share a row."""
    return pages.groupBy("feed", "page_offset").agg(F.max("total_count").alias("total_count"))


def verdict(pages: DataFrame, bitmaps: DataFrame, page_size: int = schemas.PAGE_SIZE) -> DataFrame:
    """Completeness per feed from merged pages and bitmaps."""
    feeds = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, P.SPECS))).alias("feed"))
    reported = pages.groupBy("feed").agg(F.max("total_count").alias("total_count"))
    zero = F.lit(0).cast("bigint")
    totals = feeds.join(reported, "feed", "left").select("feed", F.coalesce("total_count", zero).alias("total_count"))
    landed = (pages.drop("total_count").join(F.broadcast(totals), "feed")
              .where(is_expected_offset(F.col("page_offset"), F.col("total_count"), page_size))
              .groupBy("feed").agg(F.count(F.lit(1)).alias("landed_pages")))
    ids = bitmaps.groupBy("feed").agg(F.sum(F.bitmap_count("bits")).alias("distinct_ids"))
    return (totals.join(landed, "feed", "left").join(ids, "feed", "left")
            .select("feed", "total_count", expected_pages(F.col("total_count"), page_size).alias("expected_pages"),
                    F.coalesce("landed_pages", zero).alias("landed_pages"), F.coalesce("distinct_ids", zero).alias("distinct_ids"))
            .withColumn("complete", (F.col("landed_pages") == F.col("expected_pages"))
                        & (F.col("distinct_ids") >= F.col("total_count")) & (F.col("total_count") > 0)))


class CompletenessMonitor:
    """What the landings under ``out`` have shown so far; also the stream's ``foreachBatch`` handler."""

    def __init__(self, spark: SparkSession, out: str, most_parts: int = MOST_PARTS):
        self.ids = MergedTable(spark, f"{out.rstrip('/')}/ids", IDS, merged_bitmaps, most_parts)
        self.pages = MergedTable(spark, f"{out.rstrip('/')}/pages", PAGES, merged_pages, most_parts)

    def __call__(self, landed: DataFrame, epoch: int) -> None:
        landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.ids.append(epoch, id_bitmaps(landed))
            self.pages.append(epoch, merged_pages(landed))
        finally:
            landed.unpersist()

    def current(self) -> DataFrame:
        """The verdict on all landings of completed micro-batches."""
        epoch = self.pages.last_step()
        return verdict(self.pages.read(epoch), self.ids.read(epoch))


def run_completeness_stream(spark: SparkSession, page_paths: dict[str, str], out: str,
                            max_files_per_trigger: int | None = None, most_parts: int = MOST_PARTS) -> DataFrame:
    """Process every available landing (restartable) and return the current verdict."""
    landed = [landed_ids(landing_stream(spark, path, max_files_per_trigger), feed) for feed, path in page_paths.items()]
    monitor = CompletenessMonitor(spark, out, most_parts)
    query = (reduce(DataFrame.unionByName, landed).writeStream.foreachBatch(monitor)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return monitor.current()


def stream_feed_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Completeness of the three feeds under ``base``, maintained by a restartable stream."""
    paths = {feed: table_path(base, table) for feed, table in schemas.PAGE_TABLES.items()}
    return run_completeness_stream(spark, paths, fresh_folder(spark, "completeness_stream"))
