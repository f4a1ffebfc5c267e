"""Tables that change in small steps: changes are added, merged on reading, and compacted now and then.

Each step writes only its own rows, to a new folder.  A small manifest per step
then lists the folders that make up the table after it, so a step counts as a
whole or not at all, nothing is ever overwritten, and every step's state stays
readable.  Once ``most_parts`` folders have gathered, the next step merges them
into one first; a read thus scans few folders, however many steps there were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsync.sources.tables import read_if_present

MOST_PARTS = 20
MANIFEST = "step bigint, parts array<string>"


class MergedTable:
    """A table under ``root`` whose rows are those of all its parts after ``merge``.

    ``merge`` must give the same result for rows that it has merged before,
    such as keeping the last version of each key.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, most_parts: int = MOST_PARTS):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.merge, self.most_parts = merge, most_parts

    def parts(self, step: int) -> list[str] | None:
        """The parts of the table after ``step``; None if that step was never completed."""
        found = read_if_present(lambda: self.spark.read.schema(MANIFEST).json(f"{self.root}/steps/{step}/*"))
        row = found.first() if found is not None else None
        return None if row is None else row["parts"]

    def last_step(self) -> int | None:
        found = read_if_present(lambda: self.spark.read.schema(MANIFEST).json(f"{self.root}/steps/*/*"))
        return None if found is None else found.agg(F.max("step")).first()[0]

    def scan(self, parts: list[str]) -> DataFrame:
        """The rows of some parts as they were written; each part must be there."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/parts/{part}" for part in parts])

    def read(self, step: int | None) -> DataFrame:
        """The table after ``step``; without one, it has no rows."""
        parts = [] if step is None else self.parts(step)
        if parts is None:
            raise ValueError(f"step {step} of {self.root} was not completed")
        return self.merge(self.scan(parts))

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/parts/{part}")
        return part

    def add(self, step: int, changes: DataFrame) -> list[str]:
        """Write what ``step`` changes; it only counts once ``complete`` gets the parts returned here."""
        before = self.parts(step - 1) if step else []
        if before is None:
            raise ValueError(f"step {step - 1} of {self.root} was not completed")
        if len(before) >= self.most_parts:
            before = [self._write(self.merge(self.scan(before)))]
        return [*before, self._write(changes)]

    def complete(self, step: int, parts: list[str]) -> None:
        (self.spark.range(1).select(F.lit(step).cast("bigint").alias("step"), F.array(*map(F.lit, parts)).alias("parts"))
         .write.json(f"{self.root}/steps/{step}/{uuid.uuid4().hex}"))

    def append(self, step: int, changes: DataFrame) -> None:
        """Write and complete ``step``, unless it was completed before."""
        if self.parts(step) is None:
            self.complete(step, self.add(step, changes))
