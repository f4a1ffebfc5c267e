"""Runnable jobs and reports: each takes a SparkSession and a folder of tables."""
