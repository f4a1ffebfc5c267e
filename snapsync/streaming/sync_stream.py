"""The whole sync as one restartable stream over the page landings of all feeds.

Each micro-batch adds its landings to what the feeds showed so far: per feed a
summary of all landings and the last version of every record.  The state tables
are then derived anew from the starting state and those versions, as in a batch
run.  So nothing that an earlier micro-batch deleted or posted is final: a
later landing simply gives another result, in whatever order landings come.

A micro-batch writes to a run folder of its own and commits it as a whole.  One
that is repeated after a crash finds its commit or starts afresh.  Every
micro-batch writes all state tables, so use infrequent triggers.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync import schemas
from snapsync.operators import feeds as FD
from snapsync.plans.inputs import Tables
from snapsync.plans.sync_run import apply_feeds
from snapsync.session import fresh_folder
from snapsync.sources import pages as P
from snapsync.sources.sinks import RunFolder, committed_tables
from snapsync.sources.tables import read_if_present, table_path
from snapsync.streaming.entry_stream import landing_stream


def merged_versions(earlier: DataFrame, fresh: DataFrame) -> DataFrame:
    """The later of two versions of each record; slots without a key are kept by position and counted."""
    keyless = F.col("id").isNull()
    slot = F.struct("id", *[F.when(keyless, F.col(c)).alias(c) for c in P.SLOT_META])
    rest = [c for c in fresh.columns if c != "copies"]
    return (earlier.unionByName(fresh).groupBy(slot.alias("slot"))
            .agg(F.max_by(F.struct(*rest), FD.slot_order()).alias("v"), F.sum("copies").alias("copies"))
            .select("v.*", "copies"))


class SyncSink:
    """``foreachBatch`` handler: one committed run folder per micro-batch."""

    def __init__(self, spark: SparkSession, base: str, out: str):
        self.spark, self.base, self.out = spark, base, out.rstrip("/")

    def root(self, epoch: int) -> str:
        return f"{self.out}/epochs/{epoch}"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if committed_tables(self.spark, self.root(epoch)):
            return
        earlier = committed_tables(self.spark, self.root(epoch - 1)) if epoch else None
        if epoch and not earlier:
            raise RuntimeError(f"micro-batch {epoch - 1} was not committed to {self.out}")
        run, pages, versions = RunFolder(self.spark, self.root(epoch)), {}, {}
        for feed, spec in P.SPECS.items():
            # The pages are parsed once and kept while both tables are written.
            parsed = P.parse_landings(batch.where(F.col("feed") == feed).drop("feed"), spec).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                landed, latest = FD.landing_summary(parsed), FD.slot_groups(P.records_of_parsed(parsed, spec), feed)
                if earlier:
                    landed = self.spark.read.parquet(f"{earlier}/landings_{feed}.parquet").unionByName(landed)
                    latest = merged_versions(self.spark.read.parquet(f"{earlier}/versions_{feed}.parquet"), latest)
                bad = F.col("id").isNotNull() & F.col("in_scope") & F.col("reject_field").isNotNull()
                versions[feed] = run.write(f"versions_{feed}", latest, {"rejected": F.count_if(bad)})
                pages[feed] = run.write(f"landings_{feed}", landed, {
                    "landings": F.count(F.lit(1)), "malformed": F.count_if(~F.col("well_formed"))})
            finally:
                parsed.unpersist()
            run.write(f"rejects_{feed}", FD.rejects_of_groups(versions[feed], feed))
        apply_feeds(run, Tables(self.spark, self.base), pages, versions)


def run_sync_stream(spark: SparkSession, landings: str, base: str, out: str,
                    max_files_per_trigger: int | None = None) -> str:
    """Process all landings under ``landings`` that are new to ``out``, starting from the state tables in ``base``.

    Returns the ``tables`` folder of the last micro-batch, or ``base`` as long
    as no landing has arrived.  Progress is kept in ``out``, so the stream can
    be stopped and started again at any time.
    """
    out = out.rstrip("/")
    feeds = [landing_stream(spark, table_path(landings, table), max_files_per_trigger).withColumn("feed", F.lit(feed))
             for feed, table in schemas.PAGE_TABLES.items()]
    sink = SyncSink(spark, base, out)
    query = (reduce(DataFrame.unionByName, feeds).writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    markers = read_if_present(lambda: spark.read.text(f"{out}/epochs/*/_committed"))
    if markers is None:
        return base
    epochs = markers.select(
        F.regexp_extract("_metadata.file_path", r"/epochs/(\d+)/_committed/", 1).cast("bigint").alias("epoch"))
    return committed_tables(spark, sink.root(epochs.agg(F.max("epoch")).first()[0]))


def stream_sync_all(spark: SparkSession, base: str) -> DataFrame:
    """Stage counts after streaming all landings under ``base``."""
    return spark.read.parquet(f"{run_sync_stream(spark, base, base, fresh_folder(spark, 'sync_stream'))}/stage_counts.parquet")
