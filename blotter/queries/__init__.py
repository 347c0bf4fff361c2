"""Predefined queries: functions of (spark, data_dir) that run an operator or a job on the standard tables.

`data_dir` holds each table as `<name>.parquet`. Jobs write to a new folder under `spark.checkpoint.dir`.
The `*_sql` modules provide equivalent DuckDB SQL, which the tests use as an independent reference.
"""
