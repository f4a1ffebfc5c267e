"""Finding the tracker entries behind older ledger rows, and cleaning up double postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.joins import numbered, split_hot_join
from snapsync.operators.ledger import IMPORT_SUFFIX, pending_entries


def ledger_sources(ledger: DataFrame, entries: DataFrame, issues: DataFrame, suffix: str = IMPORT_SUFFIX) -> DataFrame:
    """``(id, source_entry_id, match)`` for every ledger row without a source entry.

    'named': an entry remembers this row as its own; the smallest such entry
    counts.  'content': a pending entry that no ledger row stems from would be
    posted with the same work order, date, hours and notes.  Equal rows and
    entries are paired in ascending order, each used once.  'none' otherwise.
    """
    unsourced = ledger.where(F.col("source_entry_id").isNull()).drop("source_entry_id")
    owners = (entries.where(F.col("ledger_id") != 0).groupBy(F.col("ledger_id").alias("id"))
              .agg(F.min(entries["id"]).alias("named")))
    named = unsourced.select("id").join(owners, "id")
    used = (ledger.select(F.col("source_entry_id").alias("id")).where(F.col("id").isNotNull())
            .unionByName(named.select(F.col("named").alias("id"))))

    content = ["work_order_id", "work_date", "hours", "notes"]
    # Only complete contents can match, since NULL equals nothing.
    rows = unsourced.join(named, "id", "left_anti").where(F.col("notes").endswith(suffix)).select("id", *content).dropna()
    open_entries = (split_hot_join(pending_entries(entries).join(used, "id", "left_anti"),
                                   issues.select(F.col("id").alias("issue_id"), "work_order_id"), "issue_id")
                    .select(F.col("id").alias("entry_id"), "work_order_id", F.col("spent_on").alias("work_date"), "hours",
                            F.concat("comments", F.lit(suffix)).alias("notes")).dropna())
    paired = (numbered(rows, content, "id").join(numbered(open_entries, content, "entry_id"), [*content, "n"])
              .select("id", "entry_id"))
    source = F.coalesce("named", "entry_id")
    match = (F.when(F.col("named").isNotNull(), F.lit("named")).when(F.col("entry_id").isNotNull(), F.lit("content"))
             .otherwise(F.lit("none")))
    return (unsourced.select("id").join(named, "id", "left").join(paired, "id", "left")
            .select("id", source.alias("source_entry_id"), match.alias("match")))


def with_sources(ledger: DataFrame, found: DataFrame) -> DataFrame:
    """The ledger with found sources filled in; a source that is set never changes."""
    sources = found.where(F.col("source_entry_id").isNotNull()).select("id", F.col("source_entry_id").alias("__found"))
    return ledger.join(sources, "id", "left").select(*[
        F.coalesce(c, "__found").alias(c) if c == "source_entry_id" else F.col(c) for c in ledger.columns])


def surplus_rows(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Ids of ledger rows to remove: repeated postings but the first, and all rows of retracted entries."""
    sourced = ledger.where(F.col("source_entry_id").isNotNull()).select("id", "source_entry_id")
    first = sourced.groupBy("source_entry_id").agg(F.min("id").alias("first"))
    retracted = entries.where("retracted").select(F.col("id").alias("source_entry_id"), F.lit(True).alias("retracted"))
    judged = first.join(retracted, "source_entry_id", "left")
    return sourced.join(judged, "source_entry_id").where(F.col("retracted") | (F.col("id") != F.col("first"))).select("id")


def entries_as_in_ledger(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """The entry mirror in which every entry with a ledger row is posted as that row.

    ``ledger`` holds at most one row per source entry.
    """
    rows = ledger.where(F.col("source_entry_id").isNotNull()).select(F.col("source_entry_id").alias("id"),
                                                                     F.col("id").alias("__row"))
    values = {"posted": F.col("__row").isNotNull() | F.col("posted"), "ledger_id": F.coalesce("__row", "ledger_id")}
    return entries.join(rows, "id", "left").select(*[values.get(c, F.col(c)).alias(c) for c in entries.columns])
