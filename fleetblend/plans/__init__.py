"""Ready-made queries, each a function of a session and a folder of Parquet tables.

A query never changes that folder: where a job writes, it works on copies in a new place. Client,
time and settings come from an optional ``Scenario``. The ``*_sql`` modules state the same results
in DuckDB's SQL, for the tests to compare with.
"""
