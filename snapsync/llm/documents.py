"""Running a per-text Python function over a table of documents in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from snapsync.sources.tables import spread_for_parsing

SLICE_BYTES = 4_000_000


class Memory:
    """Remembers results by key within a bounded size, and forgets those not used lately.

    A full generation is kept as the old one while a new one fills up; what is
    still in use moves over.
    """

    def __init__(self, compute: Callable[[list], Iterable], size: int):
        self.compute, self.size = compute, size
        self.recent: dict = {}
        self.old: dict = {}

    def results(self, keys: Iterable) -> dict:
        """A map that holds at least these keys; valid until the next call."""
        if len(self.recent) > self.size:
            self.old, self.recent = self.recent, {}
        unknown = []
        for key in set(filterfalse(self.recent.__contains__, keys)):
            if key in self.old:
                self.recent[key] = self.old[key]
            else:
                unknown.append(key)
        if unknown:
            self.recent.update(zip(unknown, self.compute(unknown)))
        return self.recent


def small_slices(batch: pa.RecordBatch, text_at: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    before = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_pylist()])
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(before, before[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A corpus table, spread over all task slots where its files give fewer splits."""
    return spread_for_parsing(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"))


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              make: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """One row per document: its id and the values that a function finds in its text.

    ``make`` runs once per task and returns that function, so that tables and
    caches are built once.  ``schema`` declares the values in order.  Only the
    id and the text are read: other columns of ``docs`` can't clash.
    """
    ids = docs.select(F.col(id_col)).schema
    out = StructType([*ids.fields, *StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = make()
        for batch in batches:
            rows = [values_of(text.as_py()) for text in batch.column(1)]
            columns = zip(*rows) if rows else [[] for _ in arrow.names[1:]]
            arrays = [pa.array(c, field.type) for c, field in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, out)


def text_digest(text_col: str) -> Column:
    """A value that only equal texts share; NULL texts have one of their own."""
    return F.coalesce(F.sha2(F.col(text_col).cast("string"), 256), F.lit(""))


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return texts.map(lambda text: len(text.encode().split()) if text else 0)
