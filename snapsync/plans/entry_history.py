"""A history of time entries that is kept from sync to sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import history as H
from snapsync.plans.inputs import Tables
from snapsync.plans.sync import feed_is_complete, land_feed
from snapsync.session import fresh_folder
from snapsync.sources.merged_table import MergedTable
from snapsync.sources.sinks import RunFolder

SCHEMA = ("id bigint, issue_id bigint, user_id bigint, user_name string, activity_id bigint, activity_name string, "
          "hours decimal(18,4), comments string, spent_on date, created_on timestamp, updated_on timestamp, "
          "version int, valid_from timestamp, valid_to timestamp")


def entry_history(spark: SparkSession, out: str) -> MergedTable:
    """The history under ``out``: a run adds the versions that end or open with it, and never rewrites an ended one."""
    return MergedTable(spark, out, SCHEMA, H.settled)


def extend_history(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Bring the history under ``out`` up to date with the entry feed under ``base``, and return it.

    A new history starts from the entry mirror.  Changes count from the latest
    time at which a page was fetched, so a second run on the same feed adds nothing.
    """
    t, history = Tables(spark, base), entry_history(spark, out)
    history.append(0, H.first_versions(t.table("mirror_entries")))
    step = history.last_step() + 1
    summary, versions = land_feed(RunFolder(spark, fresh_folder(spark, "entry_history")), t, "time_entries")
    at = summary.agg(F.max("fetched_at")).first()[0]
    if at is not None:
        complete = feed_is_complete(summary, versions, "time_entries")
        history.append(step, H.version_changes(history.read(step - 1), versions, complete, at))
    return history.read(history.last_step())


def time_entry_history(spark: SparkSession, base: str) -> DataFrame:
    """A history that starts from the entry mirror and has seen the current feed."""
    return extend_history(spark, base, fresh_folder(spark, "entry_versions"))
