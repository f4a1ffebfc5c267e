"""snapsync: snapshot sync and reconciliation of work-tracking data on Spark.

The library turns landed XML pages of an issue tracker (users, issues, time
entries) into typed feeds, reconciles them with keyed mirror tables, links
tracker accounts to staff, posts and retracts time entries in a work ledger,
and re-plans work orders from story points.  Every operator takes and returns
DataFrames; jobs in ``snapsync.plans`` compose them and write new snapshots.
"""

__all__ = ["schemas"]
