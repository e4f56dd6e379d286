"""Idempotent Parquet sinks whose writes can be retried after a crash without losing or duplicating rows.

All sinks write to a hidden staging folder and then rename it, so they require a shared file system with
atomic renames, such as HDFS.
"""
