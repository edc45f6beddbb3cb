"""Entry points that run each report and job against a directory of tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The directory is read-only: jobs
that modify a table work on a copy in the session's shared directory. Where the result can be
expressed in SQL, a matching ``*_SQL`` constant holds the DuckDB reference query used by the tests.
"""
