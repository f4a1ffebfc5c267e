"""Sources and sinks: page landings, state tables (Parquet or JDBC), snapshots."""
