"""Access to one folder of state tables and page landings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from snapsync.session import configure
from snapsync.sources import pages as P
from snapsync.schemas import LEDGER
from snapsync.sources.sinks import run_state
from snapsync.sources.tables import read_landings, read_table


class Tables:
    """State tables and landed pages under ``base`` (``<name>.parquet`` each).

    ``state`` optionally names another folder for the state tables, such as the
    ``tables`` folder of a committed run.  Tables that the run didn't write
    come from ``base``, and ledger rows that it appended are added to it.
    """

    def __init__(self, spark: SparkSession, base: str, state: str | None = None):
        self.spark = configure(spark)
        self.base = base
        self.state = state or base
        self.written = run_state(spark, self.state)

    def table(self, name: str) -> DataFrame:
        if self.written is None or name in self.written:
            return read_table(self.spark, self.state, name)
        table = read_table(self.spark, self.base, name)
        return table.unionByName(self.appended()) if name == "work_ledger" else table

    def appended(self) -> DataFrame:
        """Ledger rows that earlier posting runs appended to the ledger in ``base``."""
        if "work_ledger_appended" in (self.written or []):
            return self.spark.read.schema(LEDGER).parquet(f"{self.state}/work_ledger_appended.parquet")
        return self.spark.createDataFrame([], LEDGER)

    def landings(self, feed: str) -> DataFrame:
        return read_landings(self.spark, self.base, feed)

    def parsed(self, feed: str) -> DataFrame:
        return P.parse_landings(self.landings(feed), P.SPECS[feed])

    def records(self, feed: str, observation: Observation | None = None) -> DataFrame:
        return P.page_records(self.landings(feed), P.SPECS[feed], observation)

    @cached_property
    def feeds(self) -> list[str]:
        return list(P.SPECS)
