"""Runnable jobs. Each takes a session and the folder holding the input tables.

Jobs read only the tables and columns they need, build the result from the
operators, write tables under the shared folder named by
``spark.checkpoint.dir`` where the job keeps a table, and return the result as
a DataFrame. SQL constants beside a job state the same result for DuckDB over
the same tables (registered as views under their names); tests compare both.
"""
