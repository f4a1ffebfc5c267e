"""Streaming sync of time-entry pages into the entry mirror.

Landings arrive as a file stream in any grouping and order.  Each micro-batch
is parsed once and adds the last version that it holds of each entry to a
*version table* (see ``MergedTable``), so it writes no more than what came in.
Reading merges: of all versions of an entry the one in the latest slot counts,
so a landing that arrives late never replaces a later version.  The mirror after
a micro-batch is the base mirror upserted with the versions up to then; after
all landings it equals a batch upsert over the whole page table.

Exactly once: source progress lives in the streaming checkpoint, and a
micro-batch that is repeated after a crash either finds itself completed or
starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from snapsync import schemas
from snapsync.operators import feeds as FD
from snapsync.operators import merge as M
from snapsync.session import fresh_folder
from snapsync.sources import pages as P
from snapsync.sources.merged_table import MOST_PARTS, MergedTable
from snapsync.sources.tables import table_path

SLOT = "page_offset bigint, fetched_at timestamp, position int"
VERSIONS = f"key bigint, {SLOT}, " + ", ".join(f"{column} string" for column in P.ENTRIES.columns)
REJECTS = f"feed string, {SLOT}, raw_id string, reason string, field string"


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page landings of one table folder or file, read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern may match a folder or a single file; a plain path of a stream must be a folder.
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")


def last_versions(slots: DataFrame) -> DataFrame:
    """The last version of each entry."""
    return FD.latest_per_key(slots, "key")


def mirror_from_versions(base_mirror: DataFrame, versions: DataFrame) -> DataFrame:
    feed = FD.feed_of_versions(FD.type_versions(versions, "time_entries"), "time_entries")
    return M.upsert(base_mirror, feed, schemas.ENTRY_FEED_COLUMNS, schemas.ENTRY_STATE_DEFAULTS)


class EntryMirror:
    """The entry mirror that a stream keeps under ``out``; also its ``foreachBatch`` handler.

    ``on_changes`` is called with the mirror rows of the entries that a
    micro-batch has shown, before the micro-batch is completed.
    """

    def __init__(self, spark: SparkSession, base_mirror_path: str, out: str,
                 on_changes: Callable[[DataFrame, int], None] | None = None, most_parts: int = MOST_PARTS):
        self.spark, self.base_mirror_path, self.on_changes = spark, base_mirror_path, on_changes
        self.versions = MergedTable(spark, f"{out.rstrip('/')}/versions", VERSIONS, last_versions, most_parts)
        self.rejects = MergedTable(spark, f"{out.rstrip('/')}/rejects", REJECTS, most_parts=most_parts)

    def base(self) -> DataFrame:
        return self.spark.read.schema(schemas.ENTRIES).parquet(self.base_mirror_path)

    def read(self, epoch: int | None) -> DataFrame:
        """The mirror after a micro-batch; before the first one it is the base mirror."""
        return self.base() if epoch is None else mirror_from_versions(self.base(), self.versions.read(epoch))

    def latest(self) -> DataFrame:
        return self.read(self.versions.last_step())

    def _changed(self, parts: list[str]) -> DataFrame:
        """Mirror rows of the entries in the last of the parts, as all parts together give them."""
        keys = self.versions.scan(parts[-1:]).select("key")
        versions = last_versions(self.versions.scan(parts).join(keys, "key", "left_semi"))
        return mirror_from_versions(self.base().join(keys.withColumnRenamed("key", "id"), "id", "left_semi"), versions)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.versions.parts(epoch) is not None:
            return
        parsed = P.parse_landings(batch, P.ENTRIES).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = P.records_of_parsed(parsed, P.ENTRIES)
            parts = self.versions.add(epoch, last_versions(FD.keyed_slots(records)))
            came = FD.type_versions(self.versions.scan(parts[-1:]), "time_entries")
            self.rejects.append(epoch, FD.keyless_slots(records, "time_entries")
                                .unionByName(FD.rejected_versions(came, "time_entries")))
        finally:
            parsed.unpersist()
        if self.on_changes is not None:
            self.on_changes(self._changed(parts), epoch)
        self.versions.complete(epoch, parts)


def run_entry_stream(spark: SparkSession, pages_path: str, base_mirror_path: str, out: str,
                     max_files_per_trigger: int | None = None, on_changes=None, most_parts: int = MOST_PARTS) -> DataFrame:
    """Process every available landing (restartable) and return the latest mirror."""
    mirror = EntryMirror(spark, base_mirror_path, out, on_changes, most_parts)
    query = (landing_stream(spark, pages_path, max_files_per_trigger).writeStream
             .foreachBatch(mirror)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return mirror.latest()


def stream_entry_pages_to_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Stream the entry landings under ``base`` into the entry mirror."""
    out = fresh_folder(spark, "entry_stream")
    return run_entry_stream(spark, table_path(base, "entry_pages"), table_path(base, "mirror_entries"), out)
