"""Continuous posting: entry pages stream into the mirror and on to the ledger.

Built on the entry-mirror stream.  A micro-batch looks only at the entries that
its pages have shown: those that are pending, whose issue is mirrored and that
the ledger doesn't yet hold are appended to it.  An entry that was shown before
needs no second look, since it was posted then or still can't be.  Appended rows
are kept apart from the base ledger, and a micro-batch that is repeated after a
crash never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync import schemas
from snapsync.operators import ledger as L
from snapsync.session import fresh_folder
from snapsync.sources.merged_table import MOST_PARTS, MergedTable
from snapsync.sources.tables import read_table, table_path
from snapsync.streaming.entry_stream import run_entry_stream


class LedgerPoster:
    def __init__(self, spark: SparkSession, base: str, out: str, most_parts: int = MOST_PARTS):
        self.spark, self.base = spark, base
        self.appended = MergedTable(spark, f"{out.rstrip('/')}/ledger_appends", schemas.LEDGER, most_parts=most_parts)

    def ledger(self, epoch: int | None) -> DataFrame:
        """The ledger after a micro-batch: the base ledger and all rows appended up to then."""
        return read_table(self.spark, self.base, "work_ledger").unionByName(self.appended.read(epoch))

    def latest(self) -> DataFrame:
        return self.ledger(self.appended.last_step())

    def __call__(self, changed: DataFrame, epoch: int) -> None:
        if self.appended.parts(epoch) is not None:
            return
        ledger = self.ledger(epoch - 1 if epoch else None)
        enriched = L.enrich_entries(changed, *(read_table(self.spark, self.base, name)
                                               for name in ("mirror_users", "staff", "mirror_issues")))
        base_id = L.next_ledger_base(ledger, read_table(self.spark, self.base, "mirror_entries"))
        self.appended.append(epoch, L.new_ledger_rows(enriched, ledger, base_id))


def run_ledger_stream(spark: SparkSession, pages_path: str, base: str, out: str,
                      max_files_per_trigger: int | None = None, most_parts: int = MOST_PARTS) -> tuple[DataFrame, DataFrame]:
    """Post the entries of every available landing (restartable); returns the ledger and the entry mirror that agrees with it."""
    poster = LedgerPoster(spark, base, out, most_parts)
    mirror = run_entry_stream(spark, pages_path, table_path(base, "mirror_entries"), f"{out}/mirror_stream",
                              max_files_per_trigger, on_changes=poster, most_parts=most_parts)
    return poster.latest(), L.mark_posted(mirror, poster.latest())


def stream_post_entries_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Stream the entry landings under ``base`` and post new entries; returns the ledger."""
    return run_ledger_stream(spark, table_path(base, "entry_pages"), base, fresh_folder(spark, "ledger_stream"))[0]
