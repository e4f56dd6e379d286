"""Entry points that run each job on a directory of input tables: ``plan(spark, data_dir)`` returns the result.

Plans that write tables use a new scratch workspace under ``spark.checkpoint.dir``. Each module has a
companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""
