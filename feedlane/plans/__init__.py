"""Runnable jobs over the project tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the project tables as ``<name>.parquet``. Jobs that keep
state or write tables (streams, sinks, saved models) use a fresh folder under the
session's ``spark.checkpoint.dir`` for every run. Where a job's answer can be stated in
SQL, the module keeps that SQL beside the job as a ``*_SQL`` constant, written for DuckDB
over views named like the tables; the tests compare the two.
"""
